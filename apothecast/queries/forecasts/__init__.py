"""Queries that store and evaluate forecasts from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import evaluation, forecasts
from apothecast.plans.merges import CURRENT_FORECASTS_TABLE, merge_forecasts
from apothecast.plans.training import METRICS_TABLE
from apothecast.queries import data
from apothecast.settings import STANDARD_SETTINGS
from apothecast.sources.store import Store


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's latest valid forecast per record."""
    store = Store.scratch(spark)
    merge_forecasts(data.table(spark, data_dir, "forecast_log"), store)
    return store[CURRENT_FORECASTS_TABLE].read()


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each external model's accuracy metrics as JSON and read them back."""
    return Store.scratch(spark)[METRICS_TABLE].export(
        evaluation.model_metrics(data.forecast_pairs(spark, data_dir)), "json"
    )


def best_model_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate external model for each drug and compare it with the baseline."""
    return evaluation.best_model_per_drug(data.forecast_pairs(spark, data_dir))


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias and error by age group, promotion and region."""
    return evaluation.segment_errors(data.forecast_pairs(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual demand and the best model's forecast for the first three drugs over the test period."""
    latest_forecasts = data.forecasts(spark, data_dir)
    cleaned = data.cleaned_records(spark, data_dir)
    return forecasts.actual_vs_predicted(
        latest_forecasts,
        cleaned,
        STANDARD_SETTINGS.cutoff,
        STANDARD_SETTINGS.charted_drugs,
    )


def forecast_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly forecast and actual totals at national, regional and drug level."""
    return evaluation.forecast_hierarchy(data.forecast_pairs(spark, data_dir))


def challenger_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of external models on the records that both forecast, overall and per region."""
    return evaluation.challenger_evaluation(data.forecast_pairs(spark, data_dir))
