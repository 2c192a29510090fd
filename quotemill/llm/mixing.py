"""Sample a corpus to target token shares across multiple columns using iterative proportional fitting (raking)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import filter_by_row_keys
from quotemill.llm.tables import Materializer, materialize_table, working_tables
from quotemill.llm.tokens import TokenizerSettings
from quotemill.llm.topics import assign_topics
from quotemill.operators.joins import skew_safe_join
from quotemill.session import task_rows

# Cap cell weights, which would otherwise diverge when a target is infeasible.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class TemperatureSampling:
    """Weights each value by its token count raised to ``exponent``: 1 preserves the mix and 0 makes it uniform."""

    exponent: float


# Maps each column to per-value weights (which need not sum to 1) or to a rule that derives them.
MixTargets = Mapping[str, Mapping[object, float] | TemperatureSampling]

DEFAULT_MIX_TARGETS: MixTargets = {
    "source": TemperatureSampling(0.5),
    "lang": TemperatureSampling(0.7),
    "topic": TemperatureSampling(0.7),
}


def mix_documents(
    docs: DataFrame,
    tokenizer: TokenizerSettings,
    targets: MixTargets = DEFAULT_MIX_TARGETS,
    token_share: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by source, language and topic using ``calibrate_mix``, preserving all columns.

    Token counts and topics come from ``assign_topics``. Rows are deduplicated on id and text.
    """
    calibrated = calibrate_mix(
        assign_topics(docs, tokenizer), targets, token_share, seed
    )
    return filter_by_row_keys(docs, calibrated.filter("sampled"))


def calibrate_mix(
    docs: DataFrame,
    targets: MixTargets = DEFAULT_MIX_TARGETS,
    token_share: float = 0.6,
    seed: int = 0,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a sampling ``probability`` fitted to the targets and a ``sampled`` flag to every document.

    Requires ``doc_id``, ``n_tokens`` and the columns in ``targets``. Each combination of target column values is
    a cell. Cell weights are rescaled one column at a time so that each value gets its share of the token budget
    (``token_share`` of all tokens), until no probability changes by more than ``tolerance`` in a sweep. Sampling
    is without replacement: a value with too few tokens is fully included and misses its target (see ``mix_report``).

    Null is treated as a regular value, values without a weight are not sampled, and null or negative token counts
    are treated as 0. Sampling hashes the seed and id, so rows with the same id and cell get the same result. Empty
    input returns no rows. Extra columns are passed through unless they collide with an output column.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("a mix needs targets, and a token share in (0, 1]")
    margins = [f"margin_{i}" for i in range(len(targets))]
    rows = docs.drop("probability", "sampled").select(
        F.struct("*").alias("row"),
        _token_count().alias("tokens"),
        *(F.col(column).alias(margin) for column, margin in zip(targets, margins)),
    )
    with working_tables(docs.sparkSession, "mixing") as materialize:
        cells = materialize(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
        num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        weighted = cells.withColumn("weight", F.lit(float(token_share)))
        for margin, target in zip(margins, targets.values()):
            weighted = skew_safe_join(
                weighted,
                _compute_token_targets(
                    cells, margin, target, token_share * (total_tokens or 0)
                ),
                [margin],
            )
        if num_cells <= task_rows(docs.sparkSession):
            raked = _rake_local(weighted, margins, tolerance, max_sweeps)
        else:
            raked = _rake_distributed(
                materialize(weighted), margins, tolerance, max_sweeps, materialize
            )
        rates = materialize_table(
            raked.select(*margins, _sampling_probability().alias("probability")),
            "mixing-rates",
        )

    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id"), 11
    ) / float(1 << 53)
    return skew_safe_join(rows, rates, margins).select(
        "row.*", "probability", (uniform_draw < F.col("probability")).alias("sampled")
    )


def mix_report(
    calibrated: DataFrame,
    targets: MixTargets = DEFAULT_MIX_TARGETS,
    token_share: float = 0.6,
) -> DataFrame:
    """Compare the output of ``calibrate_mix`` with the targets, which may be infeasible for the corpus.

    Returns one row per ``margin`` and ``value`` (including null) with the available ``tokens``, ``target_tokens``,
    ``expected_tokens`` under the fitted probabilities and ``sampled_tokens``. Empty input returns no rows.
    """
    metrics = {
        "tokens": _token_count(),
        "expected_tokens": _token_count() * F.col("probability"),
        "sampled_tokens": _token_count() * F.col("sampled").cast("int"),
    }

    def summarize_margin(margin: str) -> DataFrame:
        by_value = calibrated.groupBy(F.col(margin).alias("value"))
        totals = materialize_table(
            by_value.agg(
                *(F.sum(metric).alias(name) for name, metric in metrics.items())
            ),
            "mix-totals",
        )
        budget = token_share * (totals.agg(F.sum("tokens")).first()[0] or 0)
        return skew_safe_join(
            totals,
            _compute_token_targets(totals, "value", targets[margin], budget),
            ["value"],
        ).select(
            F.lit(margin).alias("margin"),
            F.col("value").cast("string"),
            "tokens",
            F.col("value_goal").alias("target_tokens"),
            "expected_tokens",
            "sampled_tokens",
        )

    return reduce(DataFrame.union, map(summarize_margin, targets))


def _token_count() -> Column:
    return F.greatest(F.col("n_tokens").cast("long"), F.lit(0))


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _compute_token_targets(
    cells: DataFrame,
    margin: str,
    target: Mapping[object, float] | TemperatureSampling,
    budget: float,
) -> DataFrame:
    """Return the target token count for each value of a margin."""
    totals = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, TemperatureSampling):
        weighted = totals.withColumn("wish", F.pow("tokens", F.lit(target.exponent)))
    elif min(target.values(), default=0) < 0:
        raise ValueError("target weights cannot be negative")
    else:
        schema = f"{margin} {cells.schema[margin].dataType.simpleString()}, wish double"
        target_weights = cells.sparkSession.createDataFrame(
            [(value, float(weight)) for value, weight in target.items()], schema
        )
        weighted = skew_safe_join(totals, target_weights, [margin], "left")
    weight = F.coalesce(F.when(F.col("tokens") > 0, F.col("wish")), F.lit(0.0))
    total_weight = weighted.agg(F.sum(weight)).first()[0]
    return weighted.select(
        margin,
        (weight * (budget / total_weight if total_weight else 0.0)).alias(
            f"{margin}_goal"
        ),
    )


def _rake_local(
    cells: DataFrame, margins: list[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    """Rake a small cell table on the driver to avoid launching a Spark job per step."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    margin_codes = [
        table[margin].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for margin in margins
    ]
    margin_targets = [table[f"{margin}_goal"].to_numpy() for margin in margins]
    for _ in range(max_sweeps):
        prev_probabilities = np.minimum(weights, 1)
        for codes, target_tokens in zip(margin_codes, margin_targets):
            expected_tokens = np.bincount(codes, tokens * np.minimum(weights, 1))[codes]
            weights = np.minimum(
                weights
                * target_tokens
                / np.where(expected_tokens > 0, expected_tokens, np.inf),
                _MAX_WEIGHT,
            )
        if (
            np.abs(np.minimum(weights, 1) - prev_probabilities).max(initial=0)
            <= tolerance
        ):
            break
    raked = table.select(margins).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(
        raked, cells.select(*margins, "weight").schema
    )


def _rake_distributed(
    cells: DataFrame,
    margins: list[str],
    tolerance: float,
    max_sweeps: int,
    materialize: Materializer,
) -> DataFrame:
    """Run the same algorithm as ``_rake_local`` on the cluster, for any number of cells."""
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", _sampling_probability())
        for margin in margins:
            expected_tokens = cells.groupBy(margin).agg(
                F.sum(F.col("tokens") * _sampling_probability()).alias("reached")
            )
            new_weight = F.coalesce(
                F.try_divide(F.col("weight") * F.col(f"{margin}_goal"), "reached"),
                F.lit(0.0),
            )
            rescaled = skew_safe_join(cells, expected_tokens, [margin]).withColumn(
                "weight", F.least(new_weight, F.lit(_MAX_WEIGHT))
            )
            cells = materialize(rescaled.drop("reached"))
        if cells.filter(
            F.abs(_sampling_probability() - F.col("before")) > tolerance
        ).isEmpty():
            break
    return cells
