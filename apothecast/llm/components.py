"""Connected components of arbitrarily large graphs, computed by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.tasks import rebatch
from apothecast.operators.joins import Lookup
from apothecast.session import BLOCK_ROWS, get_size_setting
from apothecast.sources.scratch import materialize_with_metrics, staged


def connected_components(edges: DataFrame, level: int = 0) -> Lookup:
    """Map each ``node`` in the edge list ``(a, b)`` to its ``component``, identified by one of its member nodes.

    Each task finds the components of its own partition, one block at a time, so high-degree nodes cause no skew.
    Each node is then contracted into its lowest-ranked local leader, and the contracted graph is processed
    recursively. Ranks are hashes that are reseeded at each level, so that long chains also shrink by a constant
    factor. Every level is staged to shared storage.
    """
    block_rows = get_size_setting(edges.sparkSession, BLOCK_ROWS)
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b"), staged, count="count(*)"
    )
    if metrics["count"] <= block_rows:
        return Lookup.of(
            _find_local_components(edges.coalesce(1), block_rows, level).toDF(
                "node", "component"
            ),
            ["node"],
        )

    local_components = staged(_find_local_components(edges, block_rows, level))
    leaders = local_components.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader", F.lit(level))).alias("component")
    )
    leader_lookup = Lookup.of(leaders, ["node"])
    cross_edges = relabel(
        relabel(local_components, "node", leader_lookup), "leader", leader_lookup
    ).filter("node != leader")
    contracted_edges = cross_edges.select(
        *alias_columns(a="least(node, leader)", b="greatest(node, leader)")
    ).distinct()
    return Lookup.of(
        relabel(
            leader_lookup.rows,
            "component",
            connected_components(contracted_edges, level + 1),
        ),
        ["node"],
    )


def relabel(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Isolated nodes keep their own id."""
    joined = components.renamed(node=column, component="_found").attach(
        df, salt_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_found", column)).drop("_found")


def _find_local_components(edges: DataFrame, block_rows: int, level: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, block_rows):
            a, b, rank_a, rank_b = map(np.asarray, table.columns)
            _, first_indices, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes[
                        _min_component_labels(*endpoints.reshape(2, -1), len(nodes))
                    ],
                }
            )

    ranked = edges.select(
        "a",
        "b",
        *alias_columns(rank_a=f"xxhash64(a, {level})", rank_b=f"xxhash64(b, {level})"),
    )
    return ranked.mapInArrow(label_partition, "node bigint, leader bigint")


def _min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while not np.array_equal(parent[left], parent[right]):
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
