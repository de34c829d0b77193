"""Per-prediction feature attributions for tree models.

Each split on the path from root to leaf changes the expected demand, and that change is attributed to the split
feature. Summed over all trees, the contributions and the root values add up exactly to the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apothecast.functions import alias_columns
from apothecast.functions.numbers import floor_at_zero
from apothecast.models.ensemble import Ensemble, Tree, weighted_trees
from apothecast.models.trees import TreeModel
from apothecast.operators.features import FEATURES
from apothecast.schemas import row_key

_ATTRIBUTION_SCHEMA = "contributions array<double>, by_size array<int>, total double"


def explain(model: TreeModel | None, df: DataFrame) -> DataFrame:
    """Return one row per prediction and feature, with its value, ``contribution`` and rank by absolute contribution.

    ``predicted_demand`` is ``base_value`` plus the prediction's contributions, floored at 0. The result is empty if
    ``model`` is None.
    """
    if model is None:
        df, features, ensemble = df.limit(0), FEATURES, Ensemble([], [])
    else:
        features, ensemble = model.features, model.weighted
    base_value = float(
        sum(
            tree.value[0] * weight
            for tree, weight in zip(ensemble.trees, ensemble.weights)
        )
    )
    shared_ensemble = ensemble.shared(df.sparkSession)

    def add_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = weighted_trees(shared_ensemble)
        for batch in batches:
            values = (
                batch.column("feature_values")
                .flatten()
                .to_numpy()
                .reshape(-1, len(features))
            )
            contributions = _compute_contributions(trees, values)
            order = np.argsort(-np.abs(contributions), axis=1, kind="stable").astype(
                np.int32
            )
            batch = batch.append_column(
                "contributions", _to_list_array(contributions)
            ).append_column("by_size", _to_list_array(order))
            yield batch.append_column(
                "total", pa.array(sum(contributions.T, base_value))
            )

    id_columns = [*row_key(df), "drug", "region", "demand_date"]
    inputs = df.select(
        *id_columns, F.array(*features).cast("array<double>").alias("feature_values")
    )
    explained = inputs.mapInArrow(
        add_contributions,
        StructType([*inputs.schema, *StructType.fromDDL(_ATTRIBUTION_SCHEMA)]),
    )
    return explained.select("*", F.posexplode("by_size").alias("place", "n")).select(
        *id_columns,
        *alias_columns(
            feature=F.get(F.lit(list(features)), "n"),
            feature_value="feature_values[n]",
            contribution="contributions[n]",
            contribution_rank="place + 1",
            base_value=F.lit(base_value),
            predicted_demand=floor_at_zero("total"),
        ),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _compute_contributions(
    trees: Sequence[tuple[Tree, float]], values: np.ndarray
) -> np.ndarray:
    """Sum contributions by traversing each tree level by level for all rows. Rows already at a leaf add zero."""
    flat_values = values.ravel()
    contributions = np.zeros(values.size)
    row_offsets = np.arange(len(values)) * values.shape[1]
    for tree, weight in trees:
        node = np.zeros_like(row_offsets)
        node_values = tree.value * weight
        split_features = tree.feature.astype(np.intp)
        parent_value = node_values[0]
        for _ in range(tree.depth):
            flat_indices = row_offsets + split_features.take(node)
            node = tree.left.take(node) + (
                flat_values.take(flat_indices) > tree.threshold.take(node)
            )
            child_value = node_values.take(node)
            np.add.at(contributions, flat_indices, child_value - parent_value)
            parent_value = child_value
    return contributions.reshape(values.shape)
