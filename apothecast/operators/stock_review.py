"""Diagnostics and alternative policies for stock recommendations, based on actual demand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from apothecast.functions import alias_columns
from apothecast.operators.evaluation import error_metrics
from apothecast.operators.features import (
    TEST_FILTER,
    TRAIN_FILTER,
    add_split,
    median_imputed_columns,
)
from apothecast.operators.inventory import MODEL_POSITION_KEY, POSITION_KEY, recommend
from apothecast.operators.series import add_running_totals
from apothecast.settings import CUTOFF, InventoryPolicy

# A drug gets the first class whose threshold exceeds the cumulative demand share of higher-volume drugs, otherwise C.
VOLUME_CLASSES = {"A": 0.8, "B": 0.95}
# A drug gets the first class whose threshold exceeds its coefficient of variation, otherwise Z.
VARIABILITY_CLASSES = {"X": 0.5, "Y": 1.0}


def error_based_policy(
    predictions: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Build recommendations with safety stock based on a model's RMSE instead of its forecasts' standard deviation.

    A constant forecast has zero variance and would otherwise get no safety stock.
    """
    metrics = predictions.groupBy(*MODEL_POSITION_KEY).agg(
        *error_metrics("pair_count", "rmse"),
        *alias_columns(mean="avg(predicted_demand)"),
    )
    recommendations = recommend(metrics.withColumnRenamed("rmse", "deviation"), policy)
    return recommendations.withColumnRenamed("std_daily_demand", "rmse")


def compute_position_stats(facts: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Compute the training row count (``train_rows``) and mean test demand (``avg_target``) per drug and region."""
    with_split = add_split(facts, cutoff)
    aggregates = alias_columns(
        train_rows=f"count_if({TRAIN_FILTER})",
        avg_target=f"avg(demand) FILTER (WHERE {TEST_FILTER})",
    )
    return (
        with_split.withColumns(median_imputed_columns(with_split, ["demand"]))
        .groupBy(*POSITION_KEY)
        .agg(*aggregates)
    )


def demand_classes(facts: DataFrame) -> DataFrame:
    """Classify each drug by volume (ABC) and variability (XYZ) to help prioritise planning.

    Drugs without positive total demand are excluded. The variability class is null for a drug with a single value.
    """
    aggregates = alias_columns(
        demand="sum(demand)", variation="try_divide(stddev_samp(demand), avg(demand))"
    )
    drug_stats = (
        facts.filter("drug IS NOT NULL")
        .groupBy("drug")
        .agg(*aggregates)
        .filter("demand > 0")
    )
    with_sort_key = drug_stats.selectExpr(
        "*", "'all' AS scope", "-round(demand, 6) AS place"
    )
    cumulative = add_running_totals(
        with_sort_key, ["scope"], ["place", "drug"], ["demand"]
    )
    return cumulative.withColumnRenamed("total_demand", "overall").select(
        "drug",
        *alias_columns(
            total_demand="demand",
            demand_share="demand / overall",
            volume_class=_classification_sql(
                "(running_demand - demand) / overall", VOLUME_CLASSES, "C"
            ),
            variation="variation",
            variability_class=_classification_sql(
                "variation", VARIABILITY_CLASSES, "Z"
            ),
        ),
    )


def _classification_sql(
    expr: str, thresholds: Mapping[str, float], default_class: str
) -> str:
    cases = " ".join(
        f"WHEN {expr} < {threshold}D THEN '{name}'"
        for name, threshold in thresholds.items()
    )
    return f"CASE {cases} WHEN {expr} IS NOT NULL THEN '{default_class}' END"
