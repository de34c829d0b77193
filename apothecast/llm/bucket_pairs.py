"""Candidate pair generation within buckets, without enumerating every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.similarity_sketch import SimilarityConfig, fold_bitmap
from apothecast.operators.joins import Lookup

TILE_SIZE = 512


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Return at most one pair ``(a, b)`` per node: the node and the pivot with which it shares the most buckets."""
    shared_bucket_counts = (
        members.filter("node != pivot").groupBy("node", "pivot").count()
    )
    return shared_bucket_counts.groupBy(F.col("node").alias("a")).agg(
        F.expr("max_by(pivot, struct(count, -pivot))").alias("b")
    )


def find_unresolved_buckets(members: DataFrame, tile_size: int = TILE_SIZE) -> Lookup:
    """Return the buckets that span multiple connected components, with each bucket's largest component as ``core``.

    Only non-core members need to be compared with the rest. ``left_blocks`` is the number of blocks needed for the
    non-core members, and ``right_blocks`` the number needed for all members.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        *alias_columns(
            core="max_by(component, count)",
            members="sum(count)",
            left_blocks=f"ceil((sum(count) - max(count)) / {tile_size})",
            right_blocks=f"ceil(sum(count) / {tile_size})",
        )
    )
    return Lookup.of(buckets.filter("left_blocks > 0"), ["bucket"], "members")


def find_cross_component_pairs(
    members: DataFrame,
    bitmaps: DataFrame,
    similarity: SimilarityConfig,
    exhaustive: bool,
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` from different components that share a bucket and pass the bitmap filter.

    ``members`` must include the columns from ``find_unresolved_buckets``; ``bitmaps`` has ``node``, ``size`` and
    ``bitmap``. A large bucket is split into tiles that together cover it. Unless ``exhaustive`` is set, a tile emits
    only enough pairs to connect its components, assuming every pair passes verification.
    """
    is_non_core = "component != core"
    left_block = "pmod(hash(node), left_blocks)"
    right_block = "pmod(hash(node, 1), right_blocks)"
    tiles_sql = f"""array_union(
        transform(sequence(0L, left_blocks - 1), i -> struct(i AS i, {right_block} AS j)),
        if({is_non_core}, transform(sequence(0L, right_blocks - 1), j -> struct({left_block} AS i, j AS j)), array()))"""
    tile_members = members.join(bitmaps, "node").select(
        "*", F.inline(F.expr(tiles_sql))
    )
    member_sql = f"struct(node, component, size, {is_non_core} AND i = {left_block} AS is_left, j = {right_block} AS is_right, bitmap)"
    # The emitted pairs depend on member order, so sort to keep task retries deterministic.
    tiles = tile_members.groupBy("bucket", "i", "j").agg(
        F.expr(f"sort_array(collect_list({member_sql}))").alias("members")
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_pairs = [
                pair
                for tile in batch["members"]
                for pair in _tile_pairs(tile.values, similarity, exhaustive)
            ]
            yield pa.record_batch(
                list(np.array(batch_pairs, np.int64).reshape(-1, 4).T),
                ["a", "b", "in_a", "in_b"],
            )

    pairs = tiles.select("members").mapInArrow(
        generate_pairs, "a bigint, b bigint, in_a bigint, in_b bigint"
    )
    left_key, right_key = ("a", "b") if exhaustive else ("in_a", "in_b")
    deduplicated = pairs.groupBy(
        F.least(left_key, right_key), F.greatest(left_key, right_key)
    ).agg(F.min(F.struct("a", "b")).alias("pair"))
    return deduplicated.select("pair.*")


def _tile_pairs(
    tile: pa.StructArray, similarity: SimilarityConfig, exhaustive: bool
) -> Iterator[tuple[int, int, int, int]]:
    *scalar_fields, bitmaps = tile.flatten()
    nodes, components, sizes, is_left, is_right = map(np.asarray, scalar_fields)
    bitmaps = bitmaps.to_pylist()
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    merged_components = components.copy()
    for width in sorted(set(widths.tolist())):
        # Each pair is compared at the width of its narrower bitmap.
        eligible = np.flatnonzero(
            (widths >= width)
            & (sizes * similarity.percent <= sizes[widths == width].max() * 100)
        )
        folded_bitmaps = np.array(
            [fold_bitmap(bitmaps[member], width) for member in eligible]
        )
        for position in np.flatnonzero(is_left[eligible]):
            left = eligible[position]
            should_compare = (
                is_right
                & (merged_components != merged_components[left])
                & (np.minimum(widths, widths[left]) == width)
            )[eligible]
            candidates = eligible[should_compare]
            hamming_distances = np.bitwise_count(
                folded_bitmaps[should_compare] ^ folded_bitmaps[position]
            ).sum(axis=1, dtype=np.int64)
            min_differences = np.maximum(
                hamming_distances, abs(sizes[candidates] - sizes[left])
            )
            passes_filter = similarity.allows(
                min_differences, sizes[candidates] + sizes[left]
            )
            if not passes_filter.any():
                continue
            candidates = candidates[passes_filter][
                np.argsort(min_differences[passes_filter])
            ]
            if not exhaustive:
                matched_components, closest = np.unique(
                    merged_components[candidates], return_index=True
                )
                candidates = candidates[closest]
                merged_components[np.isin(merged_components, matched_components)] = (
                    merged_components[left]
                )
            yield from (
                (nodes[left], nodes[right], components[left], components[right])
                for right in candidates
            )
