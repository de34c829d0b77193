"""Near-duplicate detection and removal: group similar documents and keep one per group.

1. Compute a sketch of every text. Texts with identical shingle sets collapse into one node.
2. Assign nodes whose sketches match in an LSH band to the same bucket.
3. Compare each node with one bucket pivot. This connects even a very large group in a linear number of comparisons.
4. In buckets that still span several components, compare the members outside the largest component with all others,
   prefiltering by bitmap. Verify just enough pairs to connect the components, and fall back to all remaining pairs
   only if one is rejected.

Every edge is verified against the two full shingle sets, so the groups are identical to those from an all-pairs
comparison within every bucket. Bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.bucket_pairs import (
    TILE_SIZE,
    find_cross_component_pairs,
    pivot_pairs,
    find_unresolved_buckets,
)
from apothecast.llm.columns import (
    DOCUMENT_KEY,
    with_document_key,
    null_to_empty,
    own,
    with_results,
)
from apothecast.llm.components import connected_components, relabel
from apothecast.llm.similarity_sketch import SimilarityConfig, parity_bitmap
from apothecast.llm.tasks import list_array, slice_text_batches
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import top_per_group
from apothecast.sources.inputs import repartition_if_small
from apothecast.sources.scratch import materialize_with_metrics, staged

_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, size bigint, digest binary, bitmap binary, buckets array<bigint>"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each input row.

    Texts that are null or contain no words never match. Rows that share an id are treated as separate documents, and
    every row whose id equals its group's id is ``kept``. A group's id is null only if all its members' ids are null.
    """
    sketches, assignments = _group_duplicates(
        with_document_key(docs), similarity, tile_side
    )
    df = assignments.attach_evenly(sketches).withColumn(
        "component_id", F.coalesce("first_id", "doc_id")
    )
    return df.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per group, choosing the smallest id. Documents without words are always kept."""
    keyed_docs = with_document_key(docs)
    _, assignments = _group_duplicates(keyed_docs, similarity, TILE_SIZE)
    labelled = assignments.attach_evenly(keyed_docs)
    deduplicated = labelled.filter("is_first IS NULL OR is_first AND rows = 1")
    if not assignments.rows.filter("is_first AND rows > 1").isEmpty():
        tiebreaker = F.struct(*map(own, docs.columns)).cast("string")
        first_per_key = top_per_group(
            labelled.filter("is_first AND rows > 1"), DOCUMENT_KEY, [tiebreaker], 1
        )
        deduplicated = deduplicated.union(first_per_key.drop("_rank"))
    return with_results(deduplicated)


def _group_duplicates(
    rows: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> tuple[DataFrame, Lookup]:
    """Return the sketches of all rows, and the group assignment of each document that has duplicates."""
    texts = rows.select(
        *DOCUMENT_KEY, null_to_empty(own("text")).cast("binary").alias("text")
    )
    sketches = staged(
        _compute_sketches(texts, similarity).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    non_empty = sketches.filter("size > 0")
    digest_counts = non_empty.groupBy("digest").agg(
        *alias_columns(original="min(place)", copies="count(*)")
    )
    duplicate_digests = Lookup.of(
        digest_counts.filter("copies > 1"), ["digest"], "copies"
    )
    with_nodes = duplicate_digests.attach(non_empty, salt_by=["place"]).withColumn(
        "node", F.coalesce("original", "place")
    )
    components = _find_similarity_components(
        with_nodes.filter("node = place"), sketches, texts, similarity, tile_side
    )

    duplicates = components.attach(with_nodes, salt_by=["place"]).filter(
        "component IS NOT NULL OR copies > 1"
    )
    members = staged(
        duplicates.groupBy(
            *DOCUMENT_KEY, F.coalesce("component", "node").alias("group")
        ).count()
    )
    representatives = members.groupBy("group").agg(
        *alias_columns(
            first="min(struct(doc_id IS NULL, doc_id, text_hash))", n="count(*)"
        )
    )
    assignments = Lookup.of(representatives, ["group"], "n").attach(
        members, salt_by=DOCUMENT_KEY
    )
    is_first = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    assignments = assignments.select(
        *DOCUMENT_KEY,
        *alias_columns(rows="count", first_id="first.doc_id", is_first=is_first),
    )
    return sketches, Lookup.of(assignments, DOCUMENT_KEY)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = [
                similarity.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            band_keys = similarity.band_keys(
                [hashes for hashes in shingle_sets if len(hashes)]
            )
            sketch_columns = {
                "size": sizes,
                "digest": [sha256(hashes).digest() for hashes in shingle_sets],
                "bitmap": [parity_bitmap(hashes) for hashes in shingle_sets],
                "buckets": list_array(
                    (sizes > 0) * similarity.bands, band_keys.ravel()
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | sketch_columns
            )

    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _find_similarity_components(
    nodes: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int,
) -> Lookup:
    """Return the connected component of every node that has at least one near duplicate."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(*alias_columns(pivot="min(node)", n="count(*)"))
        .filter("n > 1")
    )
    members = staged(
        Lookup.of(shared_buckets, ["bucket"], "n")
        .attach(node_buckets, "inner", ["node"])
        .drop("n")
    )
    candidate_nodes = Lookup.of(members.select("node").distinct(), ["node"])
    candidate_sketches = candidate_nodes.matching(
        sketches.withColumnRenamed("place", "node")
    )
    node_lookup = Lookup.of(
        candidate_sketches.select("node", *DOCUMENT_KEY), DOCUMENT_KEY
    )
    candidate_texts = (
        node_lookup.attach_evenly(texts, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    text_lookup = Lookup.of(candidate_texts, ["node"], keep=staged)

    edges, _ = _confirmed(pivot_pairs(members), text_lookup, similarity)
    components = connected_components(edges)
    for exhaustive in (False, True):
        members = relabel(
            members.selectExpr("bucket", "node", "node AS component"),
            "component",
            components,
        )
        unresolved_buckets = find_unresolved_buckets(members, tile_side)
        if unresolved_buckets.is_empty:
            break
        members = staged(unresolved_buckets.attach(members, "inner", ["node"]))
        pairs = find_cross_component_pairs(
            members,
            candidate_sketches.select("node", "size", "bitmap"),
            similarity,
            exhaustive,
        )
        new_edges, num_rejected = _confirmed(pairs, text_lookup, similarity)
        edges = edges.union(new_edges)
        components = connected_components(edges)
        if not num_rejected:
            break
    return components


def _confirmed(
    pairs: DataFrame, texts: Lookup, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Verify candidate pairs ``(a, b)`` on their full shingle sets. Return the matches and the number rejected."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            shingle_sets = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(batch["text_a"], batch["text_b"])
            )
            is_similar = [
                similarity.allows(len(a) + len(b) - 2 * len(a & b), len(a) + len(b))
                for a, b in shingle_sets
            ]
            yield batch.select(["a", "b"]).append_column(
                "alike", pa.array(is_similar, pa.bool_())
            )

    pairs = staged(pairs)
    endpoints = Lookup.of(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), ["node"]
    )
    if endpoints.is_empty:
        return pairs, 0
    endpoint_texts = replace(texts, rows=endpoints.matching(texts.rows))
    text_pairs = repartition_if_small(pairs)
    for side in ("a", "b"):
        text_pairs = endpoint_texts.renamed(node=side, text=f"text_{side}").attach(
            text_pairs, "inner", ["a", "b"], counted=pairs
        )
    compared = text_pairs.mapInArrow(verify_pairs, "a bigint, b bigint, alike boolean")
    compared, metrics = materialize_with_metrics(
        compared, staged, refused="count_if(NOT alike)"
    )
    return compared.filter("alike").drop("alike"), metrics["refused"]
