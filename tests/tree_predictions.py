"""Fit and score small tree models. As a script, run on a given number of cores and write the predictions to Parquet."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from apothecast.models.comparison import predict_test_rows
from apothecast.models.trees import BoostedTrees, Forest, TrainingSet
from apothecast.session import TREE_PARTITION_ROWS, create_session
from apothecast.settings import BoostingSettings, ForestSettings


def fit_and_predict_partitioned(matrix: DataFrame) -> DataFrame:
    """Fit a forest and boosted trees on more than four partitions and return their test-set predictions."""
    matrix.sparkSession.conf.set(TREE_PARTITION_ROWS, "50")
    training = TrainingSet.of(matrix)
    matrix.sparkSession.conf.unset(TREE_PARTITION_ROWS)
    assert training.rows.rdd.getNumPartitions() > 4
    forest = Forest.fit(training, ForestSettings(trees=5, max_depth=4))
    boosted = BoostedTrees.fit(training, BoostingSettings(trees=3, max_depth=2))
    return predict_test_rows(forest, matrix).union(predict_test_rows(boosted, matrix))


if __name__ == "__main__":
    cores, source, target = sys.argv[1:]
    fit_and_predict_partitioned(
        create_session(f"local[{cores}]").read.parquet(source)
    ).write.parquet(target)
