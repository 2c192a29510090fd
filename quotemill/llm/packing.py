"""Pack tokenized documents into sequences for a fixed context window using a corpus-wide least-squares plan."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.packing_plan import PackingPattern, plan_patterns
from quotemill.llm.tables import materialize_table
from quotemill.llm.tokens import ID_BYTES, TokenizerSettings, with_token_ids

CONTEXT_LENGTH = 4096

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerSettings,
    window: int = CONTEXT_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences that contain every token exactly once.

    Null or empty text is packed as just the end-of-text token, and long text is split into chunks. Duplicate rows
    are each packed, null ids are preserved, empty input returns no sequences and extra columns are ignored.
    """
    return assemble_sequences(
        assign_chunks(chunk_documents(docs, tokenizer, window), window), window, pad_id
    )


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerSettings, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and binary ``ids``.

    Only documents longer than ``window`` are split, into full-length chunks plus a remainder.
    """
    doc_tokens = F.col("doc_tokens")
    start = F.col("start")
    tokenized = with_token_ids(docs.select("doc_id", "text"), tokenizer)
    exploded = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    )
    ids = F.substr(
        F.col("ids"), (start * ID_BYTES + 1).cast("int"), F.lit(window * ID_BYTES)
    )
    length = F.least(doc_tokens - start, F.lit(window))
    return exploded.select(
        "doc_id", start, length.alias("length"), doc_tokens, ids.alias("ids")
    )


def assign_chunks(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3, classes: int = 512
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Chunks must have a ``doc_id``, a ``start`` and a ``length`` from 1 to ``window``. Only the length histogram is
    collected to the driver, for ``plan_patterns``. Ties between equal-length chunks are broken by hash, so the result
    is independent of partitioning. Extra columns are passed through unless they collide with an output column.
    """
    chunks = materialize_table(chunks.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    counts = dict(
        chunks.groupBy(F.when(length.between(1, window), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {window}")
    histogram = np.array([counts.get(n, 0) for n in range(window + 1)])
    slots = _build_slots(chunks.sparkSession, plan_patterns(histogram, depth, classes))

    rank_in_slot = F.col("rank") - F.col("first_rank")
    joined = _rank_within_length(chunks, histogram).join(F.broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").select(
        "piece.*",
        (F.col("first_sequence") + F.expr("(rank - first_rank) DIV copies")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % F.col("copies") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``starts``, ``lengths`` and ``ids``.

    The three arrays describe the chunks in order. ``ids`` holds little-endian unsigned 32-bit integers. It is
    padded to ``window`` unless the token count is a power of two, in which case it can be batched unpadded.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *(
            F.col("pieces")[name].alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ),
        F.rpad(
            ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table from chunk length and rank range to sequences. The context length bounds its size."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += pattern.repeats
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            names=_SLOT_COLUMNS,
        )
    )


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the chunks of each length from 0, salting a length's n chunks into about sqrt(n) groups to limit skew."""
    salt_counts = F.expr(
        f"array({', '.join(str(math.isqrt(count) + 1) for count in histogram.tolist())})"
    )
    length = F.col("length")
    salt = F.pmod(F.xxhash64("doc_id", "start"), salt_counts[length.cast("int")])
    salted = chunks.select(F.struct("*").alias("piece"), length, salt.alias("share"))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("base"))
    )
    salted_window = Window.partitionBy("length", "share").orderBy(F.xxhash64("piece"))
    ranked = salted.withColumn("place", F.row_number().over(salted_window) - 1).join(
        rank_offsets, ["length", "share"]
    )
    return ranked.select(
        "piece", "length", (F.col("base") + F.col("place")).alias("rank")
    )
