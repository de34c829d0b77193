"""Select externally supplied forecasts and join them to actual demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import start_of_day
from apothecast.functions.numbers import floor_at_zero, is_finite
from apothecast.operators.cleaning import parse_records
from apothecast.operators.evaluation import BASELINE, best_model_name, model_metrics
from apothecast.operators.ranking import latest_per_key
from apothecast.operators.summaries import take_first_series

FORECAST_KEY = ("model_name", "row_id")
ISSUE_ORDER = ("issued_at", "forecast_id")


def filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the forecasts whose predicted demand is finite."""
    return forecast_log.filter(is_finite("predicted_demand"))


def current_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest valid forecast per model and record, clipping negatives to 0 except for the baseline."""
    latest_df = latest_per_key(
        filter_valid_forecasts(forecast_log), FORECAST_KEY, ISSUE_ORDER
    )
    prediction = F.col("predicted_demand")
    clipped = F.when(F.col("model_name") == BASELINE, prediction).otherwise(
        floor_at_zero(prediction)
    )
    return latest_df.select(
        *FORECAST_KEY,
        "forecast_id",
        "issued_at",
        "drug",
        "region",
        clipped.alias("predicted_demand"),
    )


def join_actuals(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join forecasts to the cleaned records that have a non-null ``actual_demand``."""
    actuals = facts.withColumnRenamed("demand", "actual_demand").filter(
        "actual_demand IS NOT NULL"
    )
    return forecasts.select(*FORECAST_KEY, "predicted_demand").join(actuals, "row_id")


def actual_vs_predicted(
    forecasts: DataFrame, facts: DataFrame, cutoff: date, num_drugs: int
) -> DataFrame:
    """Return test-period actuals for the first ``num_drugs`` drugs, left joined to the best model's forecasts."""
    best_model = F.lit(
        best_model_name(model_metrics(join_actuals(forecasts, facts)))
    ).cast("string")
    test_df = facts.filter(F.col("demand_date") >= start_of_day(cutoff))
    series = take_first_series(
        test_df.selectExpr("row_id", "drug", "demand_date", "demand AS actual_demand"),
        num_drugs,
    )
    predictions = forecasts.filter(F.col("model_name") == best_model).select(
        "row_id", "predicted_demand"
    )
    joined_df = series.join(predictions, "row_id", "left").withColumn(
        "model_name", best_model
    )
    return joined_df.select(
        "row_id",
        "drug",
        "demand_date",
        "series_position",
        "actual_demand",
        "model_name",
        "predicted_demand",
    )


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Deduplicate valid forecasts by ID, keeping superseded ones, and drop the supplied ``drug`` and ``region``."""
    return (
        filter_valid_forecasts(forecast_log)
        .drop("drug", "region")
        .dropDuplicates(["forecast_id"])
    )


def extract_actuals(records: DataFrame) -> DataFrame:
    """Return unclipped demand from the raw records with a valid date and non-null demand."""
    return (
        parse_records(records)
        .filter("demand IS NOT NULL")
        .select("row_id", "drug", "demand_date", "demand")
    )


def forecast_errors(matched_df: DataFrame) -> DataFrame:
    """Compute the error and lead time of forecasts already joined to actual demand."""
    metric_cols = alias_columns(
        actual_demand="demand",
        forecast_error="predicted_demand - demand",
        lead_days="datediff(CAST(demand_date AS date), CAST(issued_at AS date))",
    )
    return matched_df.select(
        "forecast_id",
        *FORECAST_KEY,
        "drug",
        "demand_date",
        "predicted_demand",
        *metric_cols,
    )
