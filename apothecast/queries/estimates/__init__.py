"""Low-cost approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import sketches
from apothecast.operators.cleaning import parse_dates, parse_records
from apothecast.queries import data


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper clipping bound for each drug."""
    return sketches.approx_clip_bounds(parse_records(data.records(spark, data_dir)))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of drugs, inventory positions and texts, per year and overall."""
    return sketches.approx_distinct_profile(parse_dates(data.records(spark, data_dir)))


def approx_bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that account for roughly 0.1% or more of all occurrences, with approximate counts."""
    return sketches.frequent_phrases(data.bigrams(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail error quantiles per external model and region."""
    return sketches.approx_error_quantiles(data.forecast_pairs(spark, data_dir))
