"""Feature engineering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import features
from apothecast.operators.cleaning import parse_dates, clean_coded_columns
from apothecast.operators.facts import build_facts
from apothecast.operators.signals import add_signals
from apothecast.queries import data
from apothecast.settings import LOADING_SENTIMENT
from apothecast.sources.store import Store

_MATRIX_COLUMNS = ("row_id", "split_name", *features.FEATURES, features.TARGET)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by train/test split, and summarize each split."""
    split = features.add_split(build_facts(data.records(spark, data_dir)))
    return features.split_summary(
        Store.scratch(spark)["demand_splits"].replace(
            split, partition_by=["split_name"]
        )
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding for each value of the six categorical features."""
    cleaned = clean_coded_columns(parse_dates(data.text_records(spark, data_dir)))
    return features.category_codes(
        features.add_split(add_signals(cleaned, LOADING_SENTIMENT))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 features and the target for each record with a valid date."""
    return data.matrix(spark, data_dir).select(*_MATRIX_COLUMNS)


def refit_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with label encodings fitted separately for the test set."""
    return data.matrix(spark, data_dir, refit=True).select(*_MATRIX_COLUMNS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feature matrix using the training set's mean and standard deviation."""
    return features.standardize(feature_matrix(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature and the target between the training and test periods."""
    return features.compute_feature_drift(
        features.numeric_features(build_facts(data.records(spark, data_dir)))
    )
