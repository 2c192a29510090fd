"""Exact deduplication using most-significant-digit (MSD) radix partitioning. Texts are compared byte for byte."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import (
    WHITE_SPACE,
    filter_by_row_keys,
    row_key,
    sanitize_text,
)
from quotemill.llm.tables import Materializer, materialize_table, working_tables

_DIGIT_GROWTH_FACTOR = 8
_MAX_DIGIT_BYTES = 1 << 20
_BRANCH_KEY = ["group", "digit", "ended"]


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space."""
    # The pattern skips single spaces, which are by far the most common case.
    return F.regexp_replace(
        sanitize_text(), rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " "
    )


def find_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size`` and ``kept`` added and ``text`` dropped.

    Documents with the same ``normalised_text`` form a group, and the lowest ID in each group is kept.
    Documents are first grouped by their leading bytes. Groups with multiple members are then split by the
    following bytes until each has one member or its texts are exhausted. The digit width grows eightfold
    per pass, up to 1 MiB, so few passes are needed and those after the first process only likely duplicates.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. A null ID is kept
    only if its group has no non-null ID. Empty input returns no rows. Extra columns are passed through
    unless their names collide with output columns.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    input_docs = docs.drop("keep_id", "group_size", "kept")
    df = input_docs.select(
        F.struct("*").dropFields("text").alias("row"),
        F.lit(0).cast("long").alias("group"),
        normalised_text().cast("binary").alias("rest"),
    )
    digit_bytes, resolved_dfs = first_digit_bytes, []
    with working_tables(docs.sparkSession, "radix") as materialize:
        while True:
            df, all_resolved = _split_groups(df, digit_bytes, materialize)
            resolved_dfs.append(
                df.filter("group IS NULL").select("row.*", "keep_id", "group_size")
            )
            if all_resolved:
                break
            df, digit_bytes = df.filter("group IS NOT NULL"), min(
                digit_bytes * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES
            )
        results = reduce(DataFrame.union, resolved_dfs).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
        )
        return materialize_table(results, "exact-duplicates")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document, with all its columns, from each group found by ``find_exact_duplicates``."""
    return filter_by_row_keys(
        docs,
        find_exact_duplicates(
            docs.select("doc_id", "text", row_key().alias("row_key"))
        ).filter("kept"),
    )


def _split_groups(
    df: DataFrame, digit_bytes: int, materialize: Materializer
) -> tuple[DataFrame, bool]:
    """Split each ``group`` by the next digit of ``rest``. Return the rows and whether all are resolved.

    Resolved rows have a null ``group``. Branch counts are partially aggregated before the shuffle, and Spark
    can split skewed partitions when joining them back, so a group of any size is distributed across tasks.
    """
    remaining_bytes = F.col("rest")
    with_digit = df.select(
        "row",
        "group",
        F.substring(remaining_bytes, 1, digit_bytes).alias("digit"),
        (F.length(remaining_bytes) <= digit_bytes).alias("ended"),
        F.substr(remaining_bytes, F.lit(digit_bytes + 1)).alias("rest"),
    )
    branch_counts = with_digit.groupBy(*_BRANCH_KEY).agg(
        F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    subgroup_id = F.when(~F.col("ended"), F.monotonically_increasing_id())
    branches = materialize(
        branch_counts.filter("group_size > 1").withColumn("subgroup", subgroup_id)
    )
    regrouped = with_digit.join(branches, _BRANCH_KEY, "left").select(
        "row",
        F.col("subgroup").alias("group"),
        F.when(F.col("subgroup").isNotNull(), remaining_bytes).alias("rest"),
        F.coalesce("keep_id", "row.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    return materialize(regrouped), branches.filter("NOT ended").isEmpty()
