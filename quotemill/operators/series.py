"""Skew-safe running aggregates over ordered series.

``Window.partitionBy("symbol")`` would sort a hot symbol's entire history in one task. Instead, ``scan``
splits the series into blocks with a bounded row count and runs window functions within the
blocks in parallel. The carry-over from earlier blocks is computed from a summary with one
pre-aggregated row per block, then joined back using the blocks' existing partitioning.

``apply`` skips this overhead for short series, which run a whole chain of scans in one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.columns import earliest_present, latest_present, sort_key
from quotemill.operators.joins import skew_safe_join
from quotemill.session import task_rows
from quotemill.workspace import materialize

_BLOCK, _INHERITED = "_block", "_inherited"


@dataclass(frozen=True)
class RunningAggregate:
    """Definition of a running aggregate that can be computed block by block.

    ``within`` runs over the ordered rows of a block. ``summary`` aggregates a block; it receives an
    aggregate function that returns the block's last non-null value. ``inherited`` computes the carry-over
    from the ordered block summaries of a series. ``combine`` merges the within-block value with the carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Callable[[Column | str], Column]], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            _preceding_frame(row_window)
        ),
        summary=lambda last_non_null: last_non_null(value),
        inherited=lambda last_values, summary_window: F.last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(summary_window)),
        combine=F.coalesce,
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the maximum over the preceding rows."""
    return RunningAggregate(
        within=lambda row_window: F.max(value).over(_preceding_frame(row_window)),
        summary=lambda _: F.max(value),
        inherited=lambda max_values, summary_window: F.max(max_values).over(
            _preceding_frame(summary_window)
        ),
        combine=F.greatest,
    )


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        within=lambda row_window: F.coalesce(
            F.sum(value).over(_preceding_frame(row_window)), F.lit(0)
        ),
        summary=lambda _: F.sum(value),
        inherited=lambda sums, summary_window: F.sum(sums).over(
            _preceding_frame(summary_window)
        ),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def row_position() -> RunningAggregate:
    """Build an aggregate for the 1-based row number within the series."""
    return RunningAggregate(
        within=lambda row_window: F.row_number().over(row_window).cast("bigint"),
        summary=lambda _: F.count("*"),
        inherited=lambda counts, summary_window: F.sum(counts).over(
            _preceding_frame(summary_window)
        ),
        combine=lambda position, offset: position + F.coalesce(offset, F.lit(0)),
    )


def series_length() -> RunningAggregate:
    """Build an aggregate for the total row count of the series."""
    return RunningAggregate(
        within=lambda row_window: F.count("*").over(_unbounded_frame(row_window)),
        summary=lambda _: F.count("*"),
        inherited=lambda counts, summary_window: F.sum(counts).over(
            _unbounded_frame(summary_window)
        ),
        combine=lambda _, total: total,
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by the ``order`` columns.

    These columns must be non-null, and together they must uniquely identify a row.
    """

    keys: Sequence[str]
    order: Sequence[str]
    long: bool = True

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, Series], DataFrame],
        bound: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a per-series ``transform``, splitting only oversized series into blocks.

        Pass ``bound`` to avoid counting ``rows``. It must have a subset of their columns, and its group sizes
        must be upper bounds on the lengths of the matching series.
        """
        key_rows = rows.select(*self.keys) if bound is None else bound
        keys = key_rows.columns
        short_series = replace(self, long=False)
        hot_keys = (
            key_rows.groupBy(*keys)
            .count()
            .filter(F.col("count") > task_rows(rows.sparkSession))
        )
        if hot_keys.isEmpty():
            return transform(rows, short_series)
        hot_keys = materialize(hot_keys, "busy")
        regular_rows, skewed_rows = (
            skew_safe_join(rows, hot_keys, keys, how) for how in ("anti", "semi")
        )
        return transform(regular_rows, short_series).unionByName(
            transform(skewed_rows, replace(self, long=True))
        )

    def add(
        self,
        rows: DataFrame,
        *,
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregate columns by passing a single ``scan`` to ``apply``."""
        return self.apply(
            rows, lambda df, series: series.scan(df, backwards=backwards, **aggregates)
        )

    def in_blocks(self, rows: DataFrame, column_name: str) -> DataFrame:
        """Add a block ID that is non-decreasing within each series, regardless of how closely its rows are spaced.

        The result is materialized to keep the IDs stable and avoid recomputation in chained scans.
        """
        row_id = F.monotonically_increasing_id()
        block_id = F.call_function("div", row_id, F.lit(task_rows(rows.sparkSession)))
        return materialize(
            rows.orderBy(*self.keys, *self.order).withColumn(column_name, block_id),
            "blocks",
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregate columns, computed in ascending order, or descending if ``backwards`` is set."""
        direction, agg_func = (
            (F.desc, earliest_present) if backwards else (F.asc, latest_present)
        )
        ordered_window = Window.orderBy(*map(direction, self.order))
        if not self.long:
            series_window = ordered_window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: agg.within(series_window) for name, agg in aggregates.items()}
            )

        def last_non_null(value: Column | str) -> Column:
            return agg_func(value, sort_key(self.order))

        block_key = [*self.keys, _BLOCK]
        block_window = ordered_window.partitionBy(*block_key)
        summary_window = Window.partitionBy(*self.keys).orderBy(direction(_BLOCK))
        carry = F.struct(
            *(
                agg.inherited(F.col(name), summary_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        block_rows = self.in_blocks(rows, _BLOCK)
        summaries = block_rows.groupBy(*block_key).agg(
            *(
                agg.summary(last_non_null).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return (
            block_rows.join(
                summaries.select(*block_key, carry.alias(_INHERITED)).hint(
                    "shuffle_hash"
                ),
                block_key,
            )
            .withColumns(
                {
                    name: agg.combine(agg.within(block_window), F.col(_INHERITED)[name])
                    for name, agg in aggregates.items()
                }
            )
            .select(*rows.columns, *aggregates)
        )


SYMBOL_WINDOWS = Series(keys=("symbol",), order=("window_start",))
