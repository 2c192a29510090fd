"""Replay a recorded feed unchanged through a streaming job, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.columns import column
from quotemill.sources.files import deliver_once, stream_files
from quotemill.streaming.progress import Progress, await_all_terminations
from quotemill.workspace import new_scratch_path


def split_by_arrival(
    df: DataFrame, arrival_col: Column | str, *boundaries: object
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by ``arrival_col``. A row exactly on a boundary goes to the later batch."""
    boundary_conditions = [
        F.lit(True),
        *(column(arrival_col) >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_conditions)
    ]


def split_in_half(df: DataFrame, arrival_col: Column | str) -> list[DataFrame]:
    """Split ``df`` into two batches at the approximate median of the numeric ``arrival_col``."""
    median = df.agg(F.percentile_approx(arrival_col, 0.5, 100)).first()[0]
    return split_by_arrival(df, arrival_col, median or 0)


def replay_batches(
    batches: Sequence[DataFrame],
    start_job: Callable[
        [DataFrame, Progress], StreamingQuery | Sequence[StreamingQuery]
    ],
) -> None:
    """Write each batch to a landing directory, then resume the job from its checkpoint and wait for it to finish."""
    spark = batches[0].sparkSession
    schema = batches[0].schema
    scratch_path = new_scratch_path(spark, "replay")
    landing_path = f"{scratch_path}/landing"
    config = Progress(f"{scratch_path}/progress")
    for batch_id, batch_df in enumerate(batches):
        deliver_once(batch_df, landing_path, str(batch_id))
        await_all_terminations(
            start_job(stream_files(spark, landing_path, schema), config)
        )
