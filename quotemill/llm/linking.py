"""Cluster LSH candidates into connected components without materializing all pairs in a bucket.

The result matches an all-pairs comparison within each bucket, but is computed in two passes:

1. Compare each text with the closest few representatives of its buckets. This takes linear time and
   connects most of a near-duplicate cluster, regardless of its size.
2. Split buckets that still contain multiple components into bounded-size blocks, and compare pairs of
   blocks (tiles). Pairs within a bucket's largest component are skipped. Each tile is prefiltered on
   odd sketches, loads text only for the remaining candidates, and returns a spanning forest.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    bounded_ranges,
    matrix_from_binary,
    lengths_to_offsets,
    run_starts,
    to_binary,
)
from quotemill.llm.documents import with_text_columns
from quotemill.llm.minhash import (
    BAND_NUMBERS,
    SKETCH_BITS,
    SKETCH_SAMPLES,
    MinHashLSH,
    odd_sketches,
    compute_signatures,
    sketch_distance,
)
from quotemill.llm.shingles import unique_shingles
from quotemill.llm.tables import Materializer
from quotemill.llm.union_find import find_roots
from quotemill.operators.joins import skew_safe_join
from quotemill.session import get_task_count, task_rows

_HEADS_TRIED = 3
_BLOCK_BYTES = 1 << 20
_BLOCK_MEMBERS = 128
_PAIRS_PER_BATCH = 1 << 16

_TILE_KEY = ["bucket", "left_block", "right_block"]
_TILE_MEMBER_COLUMNS = [*_TILE_KEY, "block", "node", "component"]
_EDGE_SCHEMA = "node long, root long"


def find_duplicate_members(
    candidates: DataFrame, similarity: MinHashLSH, materialize: Materializer
) -> DataFrame:
    """Return each duplicate's ``position`` and its ``leader``, the minimum position in its component.

    Leaders themselves are excluded. Each candidate must have a unique, sortable ``position``, its LSH keys
    in ``buckets`` and a ``text`` with at least one shingle.
    """
    sketched = with_text_columns(
        candidates.select("position", "buckets", "text"),
        partial(_compute_sketches, similarity=similarity),
        "sketch array<long>, bands binary",
        _BLOCK_BYTES,
    )
    min_weight = _BLOCK_BYTES // min(_BLOCK_MEMBERS, task_rows(candidates.sparkSession))
    weight = F.least(
        F.greatest(F.octet_length("text"), F.lit(min_weight)), F.lit(_BLOCK_BYTES)
    )
    nodes = materialize(
        sketched.withColumns(
            {"node": F.monotonically_increasing_id(), "weight": weight}
        )
    )

    roots = find_roots(_link_to_representatives(nodes, similarity), materialize)
    roots = find_roots(
        roots.unionByName(_link_within_tiles(nodes, roots, similarity)), materialize
    )

    members = _with_components(nodes.select("node", "position"), roots)
    leaders = members.groupBy("component").agg(F.min("position").alias("leader"))
    return (
        skew_safe_join(members, leaders, ["component"])
        .filter("position <> leader")
        .select("position", "leader")
    )


def _compute_sketches(texts: pa.Array, similarity: MinHashLSH) -> dict:
    signatures = compute_signatures(
        similarity.shingles(texts), max(SKETCH_SAMPLES, similarity.band_samples)
    )
    sketches = odd_sketches(signatures).view(np.int64)
    return {
        "sketch": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * sketches.shape[1], sketches.ravel()
        ),
        "bands": to_binary(
            (similarity.band_keys(signatures) >> np.uint64(32)).astype(np.uint32)
        ),
    }


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _link_to_representatives(nodes: DataFrame, similarity: MinHashLSH) -> DataFrame:
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    representatives = members.groupBy("bucket").agg(F.min("node").alias("head"))
    pairs = (
        skew_safe_join(members, representatives, ["bucket"])
        .filter("node <> head")
        .select("node", "head")
        .distinct()
    )

    rep_nodes = nodes.select(
        F.col("node").alias("head"),
        *(F.col(c).alias(f"head_{c}") for c in ("sketch", "text")),
    )
    sketched = pairs.join(rep_nodes.drop("head_text"), "head").join(
        nodes.select("node", "sketch", "text"), "node"
    )
    scored = sketched.withColumn(
        "distance", _hamming_distance(F.col("sketch"), F.col("head_sketch"))
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("distance", "head"))
    ranked = scored.filter(F.col("distance") <= similarity.max_distance).withColumn(
        "rank", rank
    )
    top_pairs = ranked.filter(F.col("rank") <= _HEADS_TRIED).join(
        rep_nodes.drop("head_sketch"), "head"
    )

    weight = (F.octet_length("text") + F.octet_length("head_text")).alias("weight")
    texts = top_pairs.select("node", "head", "text", "head_text", weight)
    return texts.mapInArrow(partial(_verify_pairs, similarity=similarity), _EDGE_SCHEMA)


def _hamming_distance(left: Column, right: Column) -> Column:
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word]))
        for word in range(SKETCH_BITS // 64)
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in bounded_ranges(batch["weight"].to_numpy(), _BLOCK_BYTES):
            pairs = batch[start:end]
            group_starts = run_starts(pairs["head"].to_numpy())
            node_shingles, rep_shingles = similarity.shingles(
                pairs["text"]
            ), similarity.shingles(pairs["head_text"].take(group_starts))
            match_masks = [
                similarity.confirm(
                    unique_shingles(rep_shingles.row(group)),
                    [unique_shingles(node_shingles.row(row)) for row in range(lo, hi)],
                )
                for group, (lo, hi) in enumerate(
                    zip(group_starts, [*group_starts[1:], len(pairs)])
                )
            ]
            yield pa.record_batch(
                {"node": pairs["node"], "root": pairs["head"]}
            ).filter(np.concatenate(match_masks))


def _link_within_tiles(
    nodes: DataFrame, roots: DataFrame, similarity: MinHashLSH
) -> DataFrame:
    def load_tiles(tile_members: DataFrame, *columns: str) -> DataFrame:
        joined = tile_members.join(
            nodes.select("node", "weight", "sketch", "bands", *columns), "node"
        )
        return joined.repartition(
            get_task_count(nodes.sparkSession), *_TILE_KEY
        ).sortWithinPartitions(*_TILE_KEY, "block", "node")

    tile_members = _assign_tiles(
        _with_components(nodes.select("node", "weight", "buckets"), roots)
    )
    candidates = load_tiles(tile_members).mapInArrow(
        partial(_prefilter_tiles, similarity=similarity), tile_members.schema
    )
    return load_tiles(candidates, "text").mapInArrow(
        partial(_verify_tiles, similarity=similarity), _EDGE_SCHEMA
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Return one row per member and tile containing its block, for buckets with multiple components.

    The bucket's largest component gets the highest block numbers.
    """
    members = nodes.select(
        "node", "component", "weight", F.explode("buckets").alias("bucket")
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / _BLOCK_BYTES).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_BYTES).alias(
            "other_blocks"
        ),
    )
    block = F.col("block")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    in_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    assigned = skew_safe_join(
        members, buckets.filter(other_blocks > 0), ["bucket"]
    ).select(
        "bucket",
        "node",
        "component",
        F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks))
        .otherwise(F.pmod(node_hash, other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
            )
        ).alias("partner"),
    )
    tile_columns = {
        "left_block": F.least(block, "partner"),
        "right_block": F.greatest(block, "partner"),
    }
    return assigned.withColumns(tile_columns).select(*_TILE_MEMBER_COLUMNS)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches with a total weight of about ``weight``, without splitting a tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_starts(*(rows[name].to_numpy() for name in _TILE_KEY))
        for start_tile, end_tile in bounded_ranges(
            np.diff(lengths_to_offsets(rows["weight"].to_numpy())[starts]), weight
        ):
            yield rows[starts[start_tile] : starts[end_tile]]
        pending = [rows[starts[-1] :]]
    yield from pending


def _find_candidate_pairs(
    tiles: pa.RecordBatch, similarity: MinHashLSH
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's pairs that span two components and are within the sketch distance limit.

    A pair that shares multiple buckets is emitted only for its first matching band.
    """
    bucket, left_block, right_block, block, _, component = (
        tiles[name].to_numpy() for name in _TILE_MEMBER_COLUMNS
    )
    sketches = (
        tiles["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tiles), -1)
    )
    bands = matrix_from_binary(tiles["bands"], "u4")

    def get_run_ends(*keys: np.ndarray) -> np.ndarray:
        bounds = np.append(
            run_starts(bucket, left_block, right_block, *keys), len(tiles)
        )
        return np.repeat(bounds[1:], np.diff(bounds))

    right_starts = np.where(
        left_block == right_block, np.arange(len(tiles)) + 1, get_run_ends(block)
    )
    pair_counts = get_run_ends() - right_starts
    for start, end in bounded_ranges(pair_counts, _PAIRS_PER_BATCH):
        counts = pair_counts[start:end]
        left = np.repeat(np.arange(start, end), counts)
        right = np.arange(len(left)) + np.repeat(
            right_starts[start:end] - lengths_to_offsets(counts)[:-1], counts
        )
        is_cross_component = component[left] != component[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
        is_close = (
            sketch_distance(sketches[left], sketches[right]) <= similarity.max_distance
        )
        left, right = left[is_close], right[is_close]
        is_first_band = (bands[left] == bands[right]).argmax(axis=1) == bucket[
            left
        ] % BAND_NUMBERS
        yield left[is_first_band], right[is_first_band]


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    for tiles in _rebatch_by_tile(batches, 16 * _BLOCK_BYTES):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _find_candidate_pairs(tiles, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(_TILE_MEMBER_COLUMNS).filter(is_candidate)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: MinHashLSH
) -> Iterator[pa.RecordBatch]:
    for tiles in _rebatch_by_tile(batches, _BLOCK_BYTES):
        shingles = similarity.shingles(tiles["text"])
        shingle_sets = [unique_shingles(shingles.row(row)) for row in range(len(tiles))]
        components = tiles["component"].to_numpy()
        roots = components.copy()
        for left, right in _find_candidate_pairs(tiles, similarity):
            starts = run_starts(left)
            for row, candidates in zip(left[starts], np.split(right, starts[1:])):
                candidates = candidates[roots[candidates] != roots[row]]
                if (
                    len(candidates)
                    and (
                        is_match := similarity.confirm(
                            shingle_sets[row], [shingle_sets[i] for i in candidates]
                        )
                    ).any()
                ):
                    roots_to_merge = np.append(roots[candidates[is_match]], roots[row])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        yield pa.record_batch({"node": components, "root": roots}).filter(
            components != roots
        )
