"""Queries for training, comparing and explaining demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.models import attributions, experiments, horizon, ridge
from apothecast.models.comparison import compare_models, predict_test_rows
from apothecast.models.trees import BoostedTrees, Forest, TrainingSet
from apothecast.operators.facts import build_demand_history
from apothecast.operators.features import TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.operators.summaries import monthly_summary
from apothecast.plans.training import METRICS_TABLE
from apothecast.queries import data
from apothecast.sources.store import Store


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest prediction for each record in the test period."""
    features_df = data.matrix(spark, data_dir)
    training_set = TrainingSet.of(features_df)
    return predict_test_rows(
        training_set and Forest.fit(training_set), features_df
    ).drop("demand")


def boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient-boosted trees prediction for each record in the test period."""
    features_df = data.matrix(spark, data_dir)
    training_set = TrainingSet.of(features_df)
    return predict_test_rows(
        training_set and BoostedTrees.fit(training_set), features_df
    ).drop("demand")


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge baseline prediction for each record in the test period."""
    features_df = data.matrix(spark, data_dir)
    return predict_test_rows(
        ridge.fit_ridge(features_df.filter(TRAIN_FILTER)), features_df
    ).drop("demand")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test metrics of the three models as JSON and read them back."""
    return Store.scratch(spark)[METRICS_TABLE].export(
        compare_models(data.matrix(spark, data_dir)).metrics, "json"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of the best tree model."""
    comparison = compare_models(data.matrix(spark, data_dir))
    return comparison.importances_of(comparison.best)


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature attributions for each test prediction of the best tree model."""
    features_df = data.matrix(spark, data_dir)
    comparison = compare_models(features_df)
    attributions_df = attributions.explain(
        comparison.models.get(comparison.best), features_df.filter(TEST_FILTER)
    )
    return attributions_df.withColumn(
        "model_name", F.lit(comparison.best).cast("string")
    )


def ridge_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from per-drug ridge models, using the pooled model for drugs with too little data."""
    predictions_df = ridge.forecast_per_drug(data.matrix(spark, data_dir))
    return predictions_df.select(
        "row_id", "drug", "model_scope", TARGET, "predicted_demand"
    )


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the gain from retraining the ridge model at the start of each test month."""
    return experiments.retraining_backtest(data.matrix(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's test error with each feature group removed in turn."""
    return experiments.ablation(data.matrix(spark, data_dir))


def recursive_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 14 observations for each drug."""
    return horizon.recursive_forecast(
        *build_demand_history(data.records(spark, data_dir))
    )


def series_benchmark_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a seasonal forecast of each drug's mean demand with actuals for the eight months from the cutoff."""
    return horizon.seasonal_benchmark(
        monthly_summary(data.cleaned_records(spark, data_dir), prescriptions=False)
    )
