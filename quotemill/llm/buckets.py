"""Find the LSH band keys shared by multiple texts.

Each text has dozens of band keys, and nearly all of them are unique. Keys are therefore shuffled in
packed binary blocks (16 bytes per key), and only shared keys are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import RaggedArray, from_binary, run_starts, to_binary

_KEYS_PER_FLUSH = 1 << 20
_KEYS_PER_TASK = 1 << 19
_BLOCK_SCHEMA = "part int, shared boolean, keys binary, digests binary"
_MEMBER_SCHEMA = "bucket long, digest long"


def find_shared_buckets(
    df: DataFrame, band_keys_fn: Callable[[pa.Array], np.ndarray], total_keys: int
) -> DataFrame:
    """Return each ``digest`` that shares a band key with another, with the shared keys as ``buckets``.

    ``df`` must have a 64-bit ``digest``, equal for exact duplicates, and a ``content`` column that
    ``band_keys_fn`` maps to one row of keys per value. ``total_keys`` is the estimated key count, used to
    choose the number of partitions. Row order within each partition must be deterministic so that a
    retried task emits the same blocks.
    """
    num_partitions = max(
        math.ceil(total_keys / _KEYS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, keys = [], []
        for batch in batches:
            unique_digests, unique_indices = np.unique(
                batch["digest"].to_numpy(), return_index=True
            )
            digests.append(unique_digests)
            keys.append(band_keys_fn(batch["content"].take(unique_indices)))
            if sum(block.size for block in keys) >= _KEYS_PER_FLUSH:
                yield from _partition_band_keys(
                    np.concatenate(digests), np.concatenate(keys), num_partitions
                )
                digests, keys = [], []
        if keys:
            yield from _partition_band_keys(
                np.concatenate(digests), np.concatenate(keys), num_partitions
            )

    blocks = df.select("digest", "content").mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    members = (
        blocks.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(_find_bucket_members, _MEMBER_SCHEMA)
    )
    return members.groupBy("digest").agg(F.collect_set("bucket").alias("buckets"))


def _partition_band_keys(
    digests: np.ndarray, keys: np.ndarray, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed blocks with one representative digest per band key, partitioned by key.

    Texts that share a key within the batch are already known to be bucket members. They are partitioned
    by digest instead to avoid skew, so even a bucket with a third of all texts is spread across all partitions.
    """
    digests, unique_indices = np.unique(digests.view(np.uint64), return_index=True)
    digests = np.repeat(digests, keys.shape[1])
    keys = keys[unique_indices].ravel()
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    bucket_sizes = np.diff(starts, append=len(keys))
    representatives = order[starts]
    members = np.sort(order[np.repeat(bucket_sizes > 1, bucket_sizes)])
    for is_shared, indices, partition_keys in (
        (False, representatives, keys),
        (True, members, digests),
    ):
        partition_ids = (partition_keys[indices] >> np.uint64(32)) * np.uint64(
            num_partitions
        ) >> np.uint64(32)
        offsets = np.append(run_starts(partition_ids), len(partition_ids))
        yield pa.record_batch(
            {
                "part": partition_ids[offsets[:-1]].astype(np.int32),
                "shared": np.full(len(offsets) - 1, is_shared),
                "keys": to_binary(RaggedArray(keys[indices], offsets)),
                "digests": to_binary(RaggedArray(digests[indices], offsets)),
            }
        )


def _find_bucket_members(blocks: pa.Table) -> pa.Table:
    keys = from_binary(blocks["keys"], "i8")
    digests = from_binary(blocks["digests"], "i8").values
    is_known_member = np.repeat(blocks["shared"].to_numpy(), keys.lengths)
    order = np.argsort(keys.values)
    keys = keys.values[order]
    digests = digests[order]
    is_known_member = is_known_member[order]
    starts = run_starts(keys)
    has_multiple_digests = np.minimum.reduceat(digests, starts) != np.maximum.reduceat(
        digests, starts
    )
    is_member = is_known_member | np.repeat(
        has_multiple_digests, np.diff(starts, append=len(keys))
    )
    return pa.table({"bucket": keys[is_member], "digest": digests[is_member]})
