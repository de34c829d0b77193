"""Queries for the individual data cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.functions import alias_columns
from apothecast.functions.dates import CALENDAR_PARTS, year_month
from apothecast.operators import cleaning, quality
from apothecast.operators.cleaning import DrugStatistics
from apothecast.operators.facts import build_demand_history
from apothecast.operators.history import HISTORY_COLUMNS
from apothecast.plans.etl import quarantine_invalid_dates
from apothecast.queries import data
from apothecast.sources.store import Store


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features for each record with a valid date."""
    with_calendar = cleaning.add_calendar_columns(
        cleaning.parse_dates(data.records(spark, data_dir))
    )
    extra_columns = alias_columns(
        day_of_week="weekday(demand_date)", year_month=year_month("demand_date")
    )
    return with_calendar.select(
        "row_id", "demand_date", *CALENDAR_PARTS, *extra_columns
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast demand, prescription volume and age to numbers, replacing invalid values with null."""
    return cleaning.coerce_numbers(data.records(spark, data_dir)).select(
        "row_id", *cleaning.MEASURES
    )


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned age code, promotion flag and categories for each record."""
    cleaned = cleaning.clean_coded_columns(data.records(spark, data_dir))
    return cleaned.select(
        "row_id", "drug", "age_group", "promotion", *cleaning.FILLED_CATEGORIES
    )


def clip_demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw demand, clipped demand and the drug's upper bound for each record with a valid date."""
    parsed = cleaning.parse_records(data.records(spark, data_dir))
    with_bounds = DrugStatistics.fit(parsed, ["demand"]).attach(parsed)
    demand_columns = alias_columns(
        raw_demand="demand",
        upper_bound="upper_bound",
        clipped_demand=cleaning.clipped_demand(),
    )
    return with_bounds.select("row_id", "drug", *demand_columns)


def impute_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prescription volumes with the per-drug median for records with a valid date."""
    parsed = cleaning.parse_records(data.records(spark, data_dir))
    imputed_columns = alias_columns(
        prescription_volume=cleaning.imputed_prescriptions(),
        was_imputed="prescription_volume IS NULL AND prescription_median IS NOT NULL",
    )
    return (
        DrugStatistics.fit(parsed, ["prescription_volume"])
        .attach(parsed)
        .select("row_id", "drug", *imputed_columns)
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lags and rolling means for records with a valid date, filling nulls with the overall median demand."""
    history, _ = build_demand_history(data.records(spark, data_dir))
    return history.select("row_id", "drug", "demand_date", "demand", *HISTORY_COLUMNS)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type and drug, and quarantine the records that cleaning would drop."""
    records = data.records(spark, data_dir)
    quarantine_invalid_dates(records, Store.scratch(spark))
    return quality.quality_report(records)
