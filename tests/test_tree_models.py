"""Tests for tree models: held-out accuracy of full-size ensembles and behaviour of small ones."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from apothecast.models import attributions
from apothecast.models.comparison import (
    BOOSTING,
    FOREST,
    RIDGE,
    compare_models,
    predict_test_rows,
)
from apothecast.models.trees import (
    BoostedTrees,
    Forest,
    TrainingSet,
    top_feature_importances,
)
from apothecast.operators.features import FEATURES, TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.operators.history import HISTORY_COLUMNS
from apothecast.queries import data
from apothecast.settings import BoostingSettings, ForestSettings
from tests import tree_predictions
from tests.helpers import assert_same_rows, get_sample_dir

SMALL_MODEL_FITTERS = {
    FOREST: lambda training: Forest.fit(
        training, ForestSettings(trees=11, max_depth=5)
    ),
    BOOSTING: lambda training: BoostedTrees.fit(
        training, BoostingSettings(trees=4, max_depth=3, learning_rate=0.5)
    ),
}


@pytest.fixture(params=SMALL_MODEL_FITTERS)
def fit(request):
    return lambda df: SMALL_MODEL_FITTERS[request.param](TrainingSet.of(df))


def test_full_size_models_beat_mean_and_rolling_mean_baselines_on_test_set(spark):
    matrix = data.matrix(spark, get_sample_dir("sf0.1"))
    assert matrix.where(TRAIN_FILTER).count() > 100_000
    comparison = compare_models(matrix)
    rolling_rmse = (
        matrix.where(TEST_FILTER)
        .agg(F.expr(f"sqrt(avg(pow(demand_rolling_30d - {TARGET}, 2)))"))
        .first()[0]
    )
    training_mean = matrix.where(TRAIN_FILTER).agg(F.avg(TARGET)).first()[0]
    metrics = {row.model_name: row for row in comparison.metrics.collect()}
    assert comparison.models[FOREST].model.getNumTrees == 200
    assert comparison.models[BOOSTING].model.getNumTrees == 200
    assert comparison.best == min(
        [FOREST, BOOSTING], key=lambda name: metrics[name].rmse
    )
    assert not metrics[RIDGE].is_best
    for name in (FOREST, BOOSTING):
        scored = comparison.predictions_of(name).toPandas()
        errors = scored.predicted_demand - scored.target
        rmse = np.sqrt((errors**2).mean())
        baseline_rmse = np.sqrt(((training_mean - scored.target) ** 2).mean())
        assert (
            len(scored) == metrics[name].test_rows == matrix.where(TEST_FILTER).count()
        )
        assert metrics[name].rmse == pytest.approx(rmse, abs=0.0051)
        assert rmse <= 0.75 * baseline_rmse and rmse < rolling_rmse
        position_bias = errors.groupby([scored.drug, scored.region]).transform("mean")
        assert position_bias.abs().mean() <= 0.2 * scored.target.mean()
        importances = {
            row.feature: row.importance
            for row in sorted(comparison.importances_of(name).collect())
        }
        expected_top_features = {"prescription_volume", *HISTORY_COLUMNS}
        assert (
            len(importances) == 15 and next(iter(importances)) in expected_top_features
        )
        assert (
            sum(
                importance
                for feature, importance in importances.items()
                if feature in expected_top_features
            )
            > 0.5
        )


def test_synthetic_signal_is_learned_and_explained(spark, matrix, fit):
    synthetic_df = matrix.withColumn(TARGET, F.expr("100D * promotion + age / 10 - 30"))
    model = fit(synthetic_df)
    importances = {
        row.feature: row.importance
        for row in top_feature_importances(spark, model, len(FEATURES)).collect()
    }
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["promotion"] > 0.95
    )

    predictions = (
        predict_test_rows(model, synthetic_df)
        .select("row_id", "predicted_demand")
        .collect()
    )
    assert min(value for _, value in predictions) == 0
    explanations = attributions.explain(
        model, synthetic_df.where(TEST_FILTER)
    ).toPandas()
    assert len(explanations) == len(predictions) * len(FEATURES)
    assert set(explanations[explanations.contribution_rank == 1].feature) == {
        "promotion"
    }
    by_row = explanations.groupby("row_id")
    assert_same_rows(
        (by_row.contribution.sum() + by_row.base_value.first()).clip(lower=0).items(),
        predictions,
    )
    assert_same_rows(by_row.predicted_demand.first().items(), predictions)


def test_fit_is_independent_of_test_rows_and_row_order(matrix, fit):
    perturbed_df = matrix.withColumn(
        TARGET, F.expr(f"if({TEST_FILTER}, 1e9, {TARGET})")
    ).repartition(3, "region")
    first, second = (
        predict_test_rows(fit(df), matrix).collect() for df in (matrix, perturbed_df)
    )
    assert_same_rows(first, second)


def test_fit_is_independent_of_core_count(spark, matrix, tmp_path):
    input_path = str(tmp_path / "matrix")
    output_path = str(tmp_path / "one core")
    matrix.write.parquet(input_path)
    command = [
        sys.executable,
        "-m",
        tree_predictions.__name__,
        "1",
        input_path,
        output_path,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert_same_rows(
        tree_predictions.fit_and_predict_partitioned(matrix),
        spark.read.parquet(output_path).collect(),
    )


def test_max_bins_controls_split_granularity(spark, matrix):
    training = TrainingSet.of(
        matrix.withColumn(TARGET, F.col("day_of_year")), ["day_of_year"]
    )
    forests = (
        Forest.fit(training, ForestSettings(trees=1, max_depth=7, max_bins=bins))
        for bins in (4, 128)
    )
    coarse_count, fine_count = (
        forest.nodes(spark).where("left > 0").select("threshold").distinct().count()
        for forest in forests
    )
    assert coarse_count <= 3 and fine_count > 31


def test_constant_target_produces_no_splits(spark, matrix, fit):
    constant_df = matrix.withColumn(TARGET, F.lit(8.0))
    model = fit(constant_df)
    assert {
        row.predicted_demand for row in predict_test_rows(model, constant_df).collect()
    } == {8.0}
    assert [
        row.importance for row in top_feature_importances(spark, model).collect()
    ] == [0.0] * 15


def test_boosting_importances_sum_to_squared_error_reduction(spark, matrix):
    model = BoostedTrees.fit(
        TrainingSet.of(matrix), BoostingSettings(trees=4, max_depth=2, subsample=1.0)
    )
    scored = model.predict(matrix.where(TRAIN_FILTER)).toPandas()
    sse_reduction = (
        len(scored) * scored.target.var(ddof=0)
        - ((scored.predicted_demand - scored.target) ** 2).sum()
    )
    assert model.error_removed(spark).agg(F.sum("amount")).first()[0] == pytest.approx(
        sse_reduction
    )
