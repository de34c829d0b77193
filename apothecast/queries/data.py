"""Input datasets shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators.cleaning import (
    DrugStatistics,
    clean_records,
    parse_dates,
    parse_records,
)
from apothecast.operators.facts import build_facts
from apothecast.operators.features import feature_matrix
from apothecast.operators.forecasts import current_forecasts, join_actuals
from apothecast.operators.phrases import record_bigrams, stage_documents
from apothecast.sources.inputs import (
    read_input,
    repartition_if_small,
    collect_stop_words,
    stream_input,
    table_path,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return read_input(spark, table_path(data_dir, name), name)


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_input(spark, table_path(data_dir, name), name)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw demand records."""
    return table(spark, data_dir, "demand_records")


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw demand records, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(records(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the stop words to exclude from key phrases."""
    return collect_stop_words(table(spark, data_dir, "stop_words"))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a valid date, after cleaning codes and clipping demand."""
    return clean_records(records(spark, data_dir))


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records, repartitioning small inputs to parallelize text processing."""
    raw = records(spark, data_dir)
    return clean_records(
        repartition_if_small(raw), DrugStatistics.fit(parse_records(raw), ["demand"])
    )


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams from the three text columns of each record with a valid date.

    The result is materialized so that both TF-IDF passes can reuse it.
    """
    return stage_documents(
        record_bigrams(
            parse_dates(text_records(spark, data_dir)), stop_words(spark, data_dir)
        )
    )


def matrix(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Build the feature matrix for all records with a valid date."""
    return feature_matrix(build_facts(records(spark, data_dir)), refit=refit)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each external model's latest forecast per record."""
    return current_forecasts(table(spark, data_dir, "forecast_log"))


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to the clipped actual demand."""
    return join_actuals(forecasts(spark, data_dir), cleaned_records(spark, data_dir))
