"""Helpers for document DataFrames: text sanitization, row keys and text-derived columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.arrays import bounded_slices

# ASCII whitespace that separates words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` (nulls last) and distinguishes texts with the same ID."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid collisions with internal columns."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys``, deduplicated by ID and text."""
    return (
        wrap_with_row_key(docs)
        .join(keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is evaluated once per row regardless of downstream filters, because Catalyst does not
    inline expressions from a generator.
    """
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def with_text_columns(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], Mapping],
    schema: str,
    batch_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to text batches of about ``batch_bytes`` bytes."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in bounded_slices(batch, batch_bytes):
                columns = compute_fn(texts)
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return with_struct_fields(docs, compute_columns(sanitize_text()))
