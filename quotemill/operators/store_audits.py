"""Data quality checks for invalid bars, gaps, revisions and mismatches between stores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.functions.clock import floor_time, to_micros, shift_time, utc_day
from quotemill.functions.columns import all_not_null, with_columns_computed_once
from quotemill.functions.numeric import nullify_non_finite
from quotemill.operators.series import Series, previous_non_null
from quotemill.operators.windows import drop_null_keys
from quotemill.schemas import (
    BAR_KEY,
    BAR_PRICES,
    BAR_VALUES,
    STORED_PRICE_TYPE,
    WINDOW_KEY,
    WINDOW_MEASURES,
    WINDOW_PRICES,
)


def find_bar_violations(
    bars: DataFrame, bar_interval: timedelta = defaults.WINDOW
) -> DataFrame:
    """Return one row per bar and violated validation ``rule``."""
    high, low = F.col("high"), F.col("low")
    rules = {
        "missing_value": ~all_not_null(BAR_VALUES),
        "high_below_low": high < low,
        "outside_range": (F.greatest("open", "close") > high)
        | (F.least("open", "close") < low),
        "price_not_positive": F.least(*BAR_PRICES) <= 0,
        "negative_volume": F.col("volume") < 0,
        "off_grid": F.col("timestamp") != floor_time("timestamp", bar_interval),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        nullify_non_finite(bars)
        .select(*BAR_KEY, F.explode(violations).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def find_bar_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return bars whose first and last writes differ, which would make the two raw stores inconsistent."""
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    incoming_versions = (
        nullify_non_finite(drop_null_keys(incoming))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("arrivals"),
            *(
                F.struct(
                    *(agg_func(name, "write_id").alias(name) for name in BAR_VALUES)
                ).alias(version)
                for version, agg_func in agg_funcs.items()
            ),
        )
    )
    stored_versions = nullify_non_finite(stored).select(
        *BAR_KEY, F.struct(*BAR_VALUES).alias("stored")
    )
    first = F.coalesce("stored", "first")
    last = F.col("last")
    changed_fields = [
        F.when(~first[name].eqNullSafe(last[name]), name) for name in BAR_VALUES
    ]
    return (
        incoming_versions.join(stored_versions, list(BAR_KEY), "left")
        .filter(first != last)
        .select(
            *BAR_KEY,
            (F.col("arrivals") + F.isnotnull("stored").cast("int")).alias("writes"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            first["close"].alias("first_close"),
            last["close"].alias("last_close"),
            first["volume"].alias("first_volume"),
            last["volume"].alias("last_volume"),
        )
    )


def compare_stores(
    primary: DataFrame, relational: DataFrame, how: str = "full"
) -> DataFrame:
    """Join each window's ``primary`` and ``relational`` values and add a match ``status`` at relational precision."""
    compared_columns = ("window_end", *WINDOW_MEASURES)
    left = F.col("primary")
    right = F.col("relational")

    def field_matches(name: str) -> Column:
        if name not in WINDOW_PRICES:
            return left[name].eqNullSafe(right[name])
        # A price that overflows the scale-4 decimal type casts to null, but must not be treated as missing.
        both_null = left[name].isNull() & right[name].isNull()
        return F.coalesce(
            left[name].try_cast(STORED_PRICE_TYPE) == right[name], both_null
        )

    changed_fields = F.concat_ws(
        ",", *(F.when(~field_matches(name), name) for name in compared_columns)
    )
    status = (
        F.when(right.isNull(), "only_primary")
        .when(left.isNull(), "only_relational")
        .when(F.col("changed_fields") != "", "different")
        .otherwise("equal")
    )
    joined = (
        nullify_non_finite(primary)
        .select(*WINDOW_KEY, F.struct(*compared_columns).alias("primary"))
        .join(
            relational.select(
                *WINDOW_KEY, F.struct(*compared_columns).alias("relational")
            ),
            list(WINDOW_KEY),
            how,
        )
    )
    in_both_stores = all_not_null([left, right])
    return with_columns_computed_once(
        joined, changed_fields=F.when(in_both_stores, changed_fields)
    ).withColumn("status", status)


def find_store_differences(primary: DataFrame, relational: DataFrame) -> DataFrame:
    """Return windows that are missing from one store or whose values differ between stores."""
    volume_columns = (
        F.col(f"{store}.total_volume").alias(f"{store}_volume")
        for store in ("primary", "relational")
    )
    differences = compare_stores(primary, relational).filter(F.col("status") != "equal")
    return differences.select(*WINDOW_KEY, "status", "changed_fields", *volume_columns)


def find_history_gaps(
    windows: DataFrame, bars: DataFrame, size: timedelta = defaults.WINDOW
) -> DataFrame:
    """Find intraday gaps in each symbol's windows and count the raw bars available to backfill them.

    Windows and bars are sorted into one timeline per symbol and day to avoid a range join.
    """
    timeline = (
        windows.select(
            "symbol", F.col("window_start").alias("timestamp"), "window_start"
        )
        .unionByName(bars.select(*BAR_KEY), allowMissingColumns=True)
        .withColumns({"day": utc_day("timestamp"), "is_bar": F.isnull("window_start")})
    )
    intraday_series = Series(["symbol", "day"], ["timestamp", "is_bar"])
    candidate_gaps = (
        intraday_series.add(
            timeline, gap_start=previous_non_null(shift_time("window_start", size))
        )
        .groupBy("symbol", "day", "gap_start")
        .agg(
            F.max("window_start").alias("gap_end"),
            F.count_if(
                F.col("is_bar") & (F.col("timestamp") >= F.col("gap_start"))
            ).alias("raw_bars"),
        )
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return candidate_gaps.filter(gap_micros > 0).select(
        "symbol",
        "gap_start",
        "gap_end",
        F.ceil(gap_micros / to_micros(size)).alias("missing_windows"),
        "raw_bars",
    )
