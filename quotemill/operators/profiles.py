"""Lightweight profiling of the tick feed. Only small partial aggregates are shuffled, never the raw ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.functions.clock import floor_time, utc_day
from quotemill.functions.numeric import finite
from quotemill.operators.windows import drop_null_keys

# Each input partition produces one sketch per day. They are first merged into this many buckets, so
# that no single task has to merge all of a day's sketches.
_MERGE_BUCKETS = 256


def estimate_price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day, within a rank error of 1 / ``accuracy``."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx("price", list(probabilities.values()), accuracy)
    return (
        drop_null_keys(ticks)
        .filter(finite("price").isNotNull())
        .groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("ticks"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def estimate_distinct_keys(
    ticks: DataFrame, size: timedelta = defaults.WINDOW, precision: int = 14
) -> DataFrame:
    """Estimate distinct symbol and window counts per arrival day, plus a grand total row with a null day.

    Uses HyperLogLog sketches with ``2 ** precision`` registers; the default has a standard error of 0.8%.
    """
    key_hashes = {
        "symbols": F.xxhash64("symbol"),
        "windows": F.xxhash64("symbol", floor_time("timestamp", size)),
    }
    sketches = (
        drop_null_keys(ticks)
        .withColumns(
            {
                "day": utc_day("received_at"),
                "lane": F.spark_partition_id() % _MERGE_BUCKETS,
            }
        )
        .groupBy("day", "lane")
        .agg(
            F.count("*").alias("ticks"),
            *(
                F.hll_sketch_agg(key, precision).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the
    # estimate depend only on the distinct keys.
    merged_sketches = {
        name: F.hll_union(F.hll_union_agg(name), F.hll_union_agg(name))
        for name in key_hashes
    }
    agg_exprs = [F.coalesce(F.sum("ticks"), F.lit(0)).alias("ticks")]
    agg_exprs += [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return (
        sketches.groupBy("day")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def find_frequent_symbols(ticks: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return the symbols that account for at least ``min_fraction`` of the ticks.

    The counts are exact: a partition's per-symbol counts are no larger than a frequent-items sketch
    would be, and unlike sketches they merge in parallel.
    """
    counts = (
        ticks.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("ticks"))
    )
    with_total = counts.withColumn("total_ticks", counts.agg(F.sum("ticks")).scalar())
    return with_total.filter(F.col("ticks") / F.col("total_ticks") >= min_fraction)
