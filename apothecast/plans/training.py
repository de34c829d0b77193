"""Train models on the fact table and produce model metrics and inventory recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from apothecast.models.comparison import Comparison, compare_models
from apothecast.operators import summaries
from apothecast.operators.features import TARGET, feature_matrix
from apothecast.operators.inventory import POSITION_KEY, inventory_policy
from apothecast.plans.delivery import deliver
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.scratch import scratch_scope
from apothecast.sources.store import Store

METRICS_TABLE = "model_metrics"
RECOMMENDATIONS_TABLE = "inventory_recommendations"

_log = logging.getLogger(__name__)


def run_training(
    facts: DataFrame,
    store: Store,
    settings: Settings = STANDARD_SETTINGS,
    model_name: str | None = None,
) -> DataFrame:
    """Train and compare the models, and return inventory recommendations from the best model's test predictions.

    ``model_name`` overrides model selection. Writes the metrics as JSON, the recommendations as CSV, and the chart
    tables: feature importances, actual vs. predicted demand, monthly trend and demand by season.
    """
    with scratch_scope(store.spark):
        comparison = compare_models(
            feature_matrix(facts, settings.cutoff, settings.refit_codes), settings
        )
        return _publish(
            comparison, model_name or comparison.best, facts, store, settings
        )


def _publish(
    comparison: Comparison,
    model_name: str | None,
    facts: DataFrame,
    store: Store,
    settings: Settings,
) -> DataFrame:
    _log.info("planning stock with the model %s", model_name)
    predictions = (
        comparison.predictions_of(model_name)
        .drop(TARGET)
        .withColumnRenamed("demand", "actual_demand")
    )
    chart_builders = {
        "feature_importance": lambda: comparison.importances_of(model_name),
        "actual_vs_predicted": lambda: summaries.take_first_series(
            predictions, settings.charted_drugs
        ),
        "monthly_trend": lambda: summaries.monthly_trend(facts),
        "box_stats_by_season": lambda: summaries.season_box_stats(
            facts, settings.seasons
        ),
    }
    deliver(store, chart_builders)
    store[METRICS_TABLE].export(comparison.metrics, "json")
    recommendations = inventory_policy(
        predictions, [*POSITION_KEY, "model_name"], policy=settings.policy
    )
    return store[RECOMMENDATIONS_TABLE].export(recommendations, "csv")
