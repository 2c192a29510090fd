"""Pairwise return correlations and correlated groups of watchlist symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import utc_day
from quotemill.functions.columns import all_not_null, explode_range
from quotemill.functions.numeric import finite, pct_change, is_positive
from quotemill.operators.components import component_roots
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.responses import get_watched_symbols, explode_watchlists
from quotemill.session import task_rows
from quotemill.workspace import materialize

_BLOCK_KEY = ("day", "lane")
_BLOCK_BARS = 1024


def watchlist_correlations(
    watchlists: DataFrame, bars: DataFrame, min_shared_bars: int = 10, tile: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of bar returns for symbol pairs sharing a watchlist and ``min_shared_bars`` bars.

    Pairs come only from watchlists, which avoids a self-join of all symbols on timestamp. Each pair is joined to
    packed blocks of returns, spreading a frequently listed symbol over many tasks, and each block is partially
    aggregated to the pair's co-moments in the task that unpacks it. The smaller block is shuffled to the larger
    one, so a heavily traded symbol's bars are not shuffled once per pair. ``tile`` is the approximate maximum
    number of watchlist entries on each side of the pairing within one task.
    """
    packed_returns = materialize(_pack_returns(bars), "returns")
    eligible_symbols = (
        packed_returns.groupBy("symbol")
        .agg(F.sum("bars").alias("bars"))
        .filter(F.col("bars") >= min_shared_bars)
    )
    pairs = _build_watchlist_pairs(
        skew_safe_join(
            explode_watchlists(watchlists), eligible_symbols, ["symbol"], "semi"
        ),
        tile,
    )

    def get_block_sizes(side: str) -> DataFrame:
        return packed_returns.select(
            F.col("symbol").alias(f"symbol_{side}"),
            *_BLOCK_KEY,
            F.col("bars").alias(f"bars_{side}"),
        )

    def join_block(
        df: DataFrame, output_col: str, if_a_smaller: str, if_b_smaller: str
    ) -> DataFrame:
        blocks = packed_returns.select(
            "symbol", *_BLOCK_KEY, F.col("changes").alias(output_col)
        )
        return skew_safe_join(
            df.withColumn("symbol", choose_by_size(if_a_smaller, if_b_smaller)),
            blocks,
            ["symbol", *_BLOCK_KEY],
        )

    def choose_by_size(if_a_smaller: str, if_b_smaller: str) -> Column:
        return F.when(
            F.col("bars_a") <= F.col("bars_b"), F.col(if_a_smaller)
        ).otherwise(F.col(if_b_smaller))

    pair_blocks = skew_safe_join(
        skew_safe_join(pairs, get_block_sizes("a"), ["symbol_a"]),
        get_block_sizes("b"),
        ["symbol_b", *_BLOCK_KEY],
    )
    joined_blocks = join_block(
        join_block(pair_blocks, "few", "symbol_a", "symbol_b"),
        "many",
        "symbol_b",
        "symbol_a",
    )
    aligned_returns = F.map_values(
        F.map_zip_with(
            "few", "many", lambda _, x, y: F.struct(x.alias("x"), y.alias("y"))
        )
    )
    paired_returns = (
        joined_blocks.select(
            "symbol_a", "symbol_b", "bars_a", "bars_b", F.inline(aligned_returns)
        )
        .filter(all_not_null(["x", "y"]))
        .select(
            "symbol_a",
            "symbol_b",
            choose_by_size("x", "y").alias("a"),
            choose_by_size("y", "x").alias("b"),
        )
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        paired_returns.groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("shared_bars"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("shared_bars") >= min_shared_bars)
    )


def _pack_returns(bars: DataFrame) -> DataFrame:
    """Pack each symbol's returns into one timestamp-keyed map per day and hash bucket (``lane``).

    Each day's bucket count is sized for the symbol with the most bars on that day.
    """
    returns = bars.filter(is_positive("open") & is_positive("close")).select(
        "symbol",
        utc_day("timestamp").alias("day"),
        "timestamp",
        pct_change("close", "open").alias("change"),
    )
    num_buckets = F.ceil(
        F.max("count") / min(task_rows(bars.sparkSession), _BLOCK_BARS)
    )
    bucket_counts = (
        returns.groupBy("symbol", "day")
        .count()
        .groupBy("day")
        .agg(num_buckets.alias("lanes"))
    )
    bucketed = skew_safe_join(returns, bucket_counts, ["day"]).withColumn(
        "lane", F.pmod(F.xxhash64("timestamp"), F.col("lanes"))
    )
    returns_by_timestamp = F.map_from_entries(
        F.collect_list(F.struct("timestamp", "change"))
    )
    return bucketed.groupBy("symbol", *_BLOCK_KEY).agg(
        F.count("*").alias("bars"), returns_by_timestamp.alias("changes")
    )


def _build_watchlist_pairs(entries: DataFrame, tile: int) -> DataFrame:
    """Return the distinct symbol pairs that share a watchlist. Long lists are hash-bucketed to split the self-join."""
    bucket_counts = entries.groupBy("list_id").agg(
        F.ceil(F.count("*") / tile).alias("parts")
    )
    with_counts = skew_safe_join(entries, bucket_counts, ["list_id"])
    bucket = F.pmod(F.xxhash64("symbol"), F.col("parts"))
    all_buckets = explode_range(F.col("parts"))
    left = with_counts.select(
        "list_id",
        F.col("symbol").alias("symbol_a"),
        bucket.alias("a"),
        all_buckets.alias("b"),
    )
    right = with_counts.select(
        "list_id",
        F.col("symbol").alias("symbol_b"),
        all_buckets.alias("a"),
        bucket.alias("b"),
    )
    pairs = left.join(right, ["list_id", "a", "b"]).filter(
        F.col("symbol_a") < F.col("symbol_b")
    )
    return pairs.select("symbol_a", "symbol_b").distinct()


def correlated_groups(
    watchlists: DataFrame, bars: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Group watched symbols into connected components, using correlations of at least ``threshold`` as edges."""
    edges = watchlist_correlations(watchlists, bars).filter(
        finite("correlation") >= threshold
    )
    roots = component_roots(edges.select("symbol_a", "symbol_b")).withColumnRenamed(
        "node", "symbol"
    )
    members = (
        get_watched_symbols(watchlists)
        .join(roots, "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return skew_safe_join(members, group_sizes, ["group_symbol"])
