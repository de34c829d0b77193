"""Streaming queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.models.comparison import predict_test_rows
from apothecast.models.ridge import fit_ridge
from apothecast.operators.features import TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.operators.joins import Lookup
from apothecast.queries import data
from apothecast.schemas import Schema, to_ddl
from apothecast.settings import CUTOFF
from apothecast.sources.inputs import stream_parquet
from apothecast.sources.scratch import new_scratch_path
from apothecast.sources.store import Store
from apothecast.streaming import demand, forecasts, news, training, workbooks
from apothecast.streaming.sinks import Sink


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the latest valid upload for each file name."""
    return workbooks.start_workbook_ingest(
        data.stream(spark, data_dir, "demand_workbooks"), _create_scratch_sink(spark)
    ).finish()


def stream_news_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment and demand signal for each news item."""
    return news.start_news_signals(
        data.stream(spark, data_dir, "news_feed"), _create_scratch_sink(spark)
    ).finish()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return news sentiment features per drug and day."""
    return news.start_daily_sentiment(
        data.stream(spark, data_dir, "news_feed"), _create_scratch_sink(spark)
    ).finish()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand statistics using clip bounds fixed at the training cutoff."""
    sink = _create_scratch_sink(spark)
    record_stream = data.stream(spark, data_dir, "demand_records")
    return demand.start_monthly_summary(
        record_stream, _clip_bounds_lookup(spark, data_dir, sink), sink
    ).finish()


def stream_latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and rolling mean features for each drug's next record."""
    sink = _create_scratch_sink(spark)
    record_stream = data.stream(spark, data_dir, "demand_records")
    return demand.start_latest_history(
        record_stream, _clip_bounds_lookup(spark, data_dir, sink), sink
    ).finish()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ridge model, then use the saved model to score a stream of test-period feature rows."""
    sink = _create_scratch_sink(spark)
    features_df = data.matrix(spark, data_dir)
    model = fit_ridge(features_df.filter(TRAIN_FILTER))
    if model is None:
        return predict_test_rows(None, features_df).drop("demand", TARGET)
    model.save(sink.store[demand.RIDGE_MODEL])
    feature_stream = _as_stream(features_df.filter(TEST_FILTER), demand.FEATURE_SCHEMA)
    return demand.start_model_scoring(
        feature_stream, sink.store[demand.RIDGE_MODEL], sink
    ).finish()


def stream_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model for each twelve-month window from a stream of feature rows."""
    labelled_stream = _as_stream(data.matrix(spark, data_dir), training.LABELLED_SCHEMA)
    return training.start_model_training(
        labelled_stream, _create_scratch_sink(spark)
    ).finish()


def stream_inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory recommendations after processing all forecasts and revisions."""
    return forecasts.start_inventory_policy(
        data.stream(spark, data_dir, "forecast_log"), _create_scratch_sink(spark)
    ).finish()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and lead time of each forecast that has a matching demand record."""
    forecast_stream = data.stream(spark, data_dir, "forecast_log")
    record_stream = data.stream(spark, data_dir, "demand_records")
    return forecasts.start_forecast_errors(
        forecast_stream, record_stream, _create_scratch_sink(spark)
    ).finish()


def _as_stream(df: DataFrame, schema: Schema) -> DataFrame:
    source_dir = new_scratch_path(df.sparkSession, "feature-rows")
    df.select(*schema).write.parquet(source_dir)
    return stream_parquet(df.sparkSession, source_dir, to_ddl(schema))


def _create_scratch_sink(spark: SparkSession) -> Sink:
    return Sink(Store.scratch(spark))


def _clip_bounds_lookup(spark: SparkSession, data_dir: str, sink: Sink) -> Lookup:
    return demand.load_or_fit_clip_bounds(
        data.records(spark, data_dir), CUTOFF, sink.store[demand.CLIP_BOUNDS]
    )
