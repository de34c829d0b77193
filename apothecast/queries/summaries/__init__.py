"""Exploratory queries over the cleaned demand data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import cleaning, summaries
from apothecast.operators.facts import build_facts
from apothecast.operators.quantiles import Histogram
from apothecast.queries import data
from apothecast.settings import STANDARD_SETTINGS


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's size, missing values, drugs and date range."""
    return summaries.profile_facts(build_facts(data.records(spark, data_dir)))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct drugs and seasons of records with a valid date, sorted by name."""
    cleaned_df = cleaning.clean_coded_columns(
        cleaning.parse_dates(data.records(spark, data_dir))
    )
    return summaries.distinct_members(cleaned_df, ["drug", "season"])


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three cleaned rows when sorted by date and by drug."""
    return summaries.preview(data.cleaned_records(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand for every combination of month and drug."""
    return summaries.monthly_trend(data.cleaned_records(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's mean demand by month of the year."""
    return summaries.seasonal_profile(data.cleaned_records(spark, data_dir))


def region_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean demand per region."""
    return summaries.mean_demand_by_region(data.cleaned_records(spark, data_dir))


def describe_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, spread and quartiles of demand per drug."""
    return summaries.describe_demand(_demand_histogram_by_drug(spark, data_dir))


def box_stats_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of demand per drug."""
    return summaries.box_stats(_demand_histogram_by_drug(spark, data_dir))


def box_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of demand for each configured season."""
    return summaries.season_box_stats(
        data.cleaned_records(spark, data_dir), STANDARD_SETTINGS.seasons
    )


def promotion_uplift_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand uplift from promotions per drug."""
    return summaries.uplift_by_drug(data.cleaned_records(spark, data_dir), "promotion")


def _demand_histogram_by_drug(spark: SparkSession, data_dir: str) -> Histogram:
    parsed_df = cleaning.parse_records(data.records(spark, data_dir)).filter(
        "drug IS NOT NULL"
    )
    return cleaning.DrugStatistics.fit(parsed_df, ["demand"]).clipped_histogram(
        ["drug"]
    )
