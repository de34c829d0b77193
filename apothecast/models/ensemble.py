"""Fitted regression trees: scoring DataFrames and persisting ensembles as a node table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NODE_SCHEMA = """tree int, node int, value double, error_removed double, feature_index int, threshold double,
            left int, right int, weight double, depth int"""


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays, with nodes indexed breadth-first from the root at 0.

    Rows above a node's threshold go to the right child, at index ``left + 1``. A leaf points to itself as its left
    child and has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    error_removed: np.ndarray
    depth: int

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.left != np.arange(len(self.left))

    def descend(
        self,
        columns: np.ndarray,
        row_indices: np.ndarray,
        node_ids: np.ndarray,
        levels: int,
    ) -> np.ndarray:
        """Return the node ``levels`` below ``node_ids`` that each selected row of a features-by-rows array reaches."""
        flat_values = columns.ravel()
        offsets = self.feature.astype(np.intp) * columns.shape[1]
        for _ in range(levels):
            node_ids = take_unchecked(self.left, node_ids) + (
                take_unchecked(
                    flat_values, take_unchecked(offsets, node_ids) + row_indices
                )
                > take_unchecked(self.threshold, node_ids)
            )
        return node_ids


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices`` using NumPy's fastest ``take`` mode. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def feature_columns(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> np.ndarray:
    """Return the feature columns of a batch as a features-by-rows array."""
    columns = np.array(
        [batch.column(name).to_numpy(zero_copy_only=False) for name in features],
        dtype=np.float64,
    )
    if np.isnan(columns).any():
        raise ValueError(
            "tree models need features without nulls or NaN; fill the gaps first"
        )
    return columns


@dataclass(frozen=True)
class Ensemble:
    """A weighted tree ensemble. Its size is bounded by tree count and depth, regardless of data volume."""

    trees: Sequence[Tree]
    weights: Sequence[float]

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match the MLlib ensemble API."""
        return len(self.trees)

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the trees for ``weighted_trees``, as plain arrays that deserialise without this package."""
        return spark.sparkContext.broadcast(
            [(vars(tree), weight) for tree, weight in zip(self.trees, self.weights)]
        )

    def add_total(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the weighted sum of the tree predictions for each row."""
        broadcast_trees = self.shared(df.sparkSession)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = weighted_trees(broadcast_trees)
            for batch in batches:
                columns = feature_columns(batch, features)
                row_indices = np.arange(len(batch))
                total = np.zeros(len(batch))
                for tree, weight in trees:
                    total += weight * tree.value.take(
                        tree.descend(
                            columns, row_indices, np.zeros_like(row_indices), tree.depth
                        )
                    )
                yield batch.append_column(output_col, pa.array(total))

        return df.mapInArrow(
            predict_batches,
            StructType([*df.schema, *StructType.fromDDL(f"{output_col} double")]),
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. For leaves, ``feature_index``, ``left`` and ``right`` are -1."""
        broadcast_trees = self.shared(spark)

        def build_node_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = weighted_trees(broadcast_trees)
            for tree_id in (
                tree_id
                for batch in batches
                for tree_id in batch.column("id").to_pylist()
            ):
                tree, weight = trees[tree_id]
                is_split = tree.is_split
                num_nodes = len(tree.left)
                yield pa.record_batch(
                    {
                        "tree": np.full(num_nodes, tree_id, np.int32),
                        "node": np.arange(num_nodes, dtype=np.int32),
                        "value": tree.value,
                        "error_removed": tree.error_removed,
                        "feature_index": np.where(is_split, tree.feature, -1).astype(
                            np.int32
                        ),
                        "threshold": np.where(is_split, tree.threshold, 0.0),
                        "left": np.where(is_split, tree.left, -1).astype(np.int32),
                        "right": np.where(is_split, tree.left + 1, -1).astype(np.int32),
                        "weight": np.full(num_nodes, weight, np.float64),
                        "depth": np.full(num_nodes, tree.depth, np.int32),
                    }
                )

        return spark.range(len(self.trees)).mapInArrow(build_node_batches, _NODE_SCHEMA)

    def save(self, path: str) -> None:
        """Write the node table as Parquet to a new directory."""
        self.nodes(SparkSession.active()).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> Ensemble:
        """Load the ensemble saved at ``path``."""
        table = SparkSession.active().read.parquet(path).toArrow()
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree_offsets = np.flatnonzero(table["node"].to_numpy() == 0)[1:]
        column_chunks = {
            name: np.split(table[name].to_numpy(), tree_offsets)
            for name in table.column_names
        }
        nodes_by_tree = [
            dict(zip(column_chunks, nodes)) for nodes in zip(*column_chunks.values())
        ]
        return cls(
            [_tree_from_nodes(nodes) for nodes in nodes_by_tree],
            [float(nodes["weight"][0]) for nodes in nodes_by_tree],
        )


def weighted_trees(broadcast_trees: Broadcast) -> list[tuple[Tree, float]]:
    """Return the ``(tree, weight)`` pairs of a broadcast ensemble."""
    return [(Tree(**arrays), weight) for arrays, weight in broadcast_trees.value]


def _tree_from_nodes(nodes: dict[str, np.ndarray]) -> Tree:
    is_split = nodes["feature_index"] >= 0
    return Tree(
        feature=np.maximum(nodes["feature_index"], 0),
        threshold=np.where(is_split, nodes["threshold"], np.inf),
        left=np.where(is_split, nodes["left"], nodes["node"]).astype(np.intp),
        value=nodes["value"],
        error_removed=nodes["error_removed"],
        depth=int(nodes["depth"][0]),
    )
