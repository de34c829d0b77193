"""Queries that extract sentiment and demand signals from text and relate them to demand."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import text_effects
from apothecast.operators.cleaning import parse_dates
from apothecast.operators.keyword_lists import score_keyword_lists
from apothecast.operators.news import add_news_features
from apothecast.operators.signals import add_signals, enrich_texts, text_column_names
from apothecast.operators.summaries import uplift_by_drug
from apothecast.plans.text_report import CORRELATION_COLUMNS
from apothecast.queries import data
from apothecast.settings import (
    DEMAND_DRIVERS,
    FULL_SENTIMENT,
    LOADING_SENTIMENT,
    NOTEBOOK_DRIVERS,
    NOTEBOOK_SENTIMENT,
)


def etl_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sentiment labels using the ETL lexicon."""
    labelled_df = add_signals(data.text_records(spark, data_dir), LOADING_SENTIMENT)
    return labelled_df.select(
        "row_id", *text_column_names("sentiment"), "overall_sentiment"
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's scores and labels using the full sentiment lexicon."""
    scored_df = add_signals(data.text_records(spark, data_dir), FULL_SENTIMENT)
    return scored_df.select(
        "row_id",
        *text_column_names("score"),
        *text_column_names("sentiment"),
        "avg_sentiment_score",
        "final_sentiment",
    )


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record by whether its text indicates higher or lower demand."""
    labelled_df = add_signals(data.text_records(spark, data_dir), DEMAND_DRIVERS)
    return labelled_df.select(
        "row_id", *text_column_names(DEMAND_DRIVERS.suffix), "demand_driver"
    )


def notebook_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sentiment and demand signal using the notebook preset's smaller lexicons."""
    scored_df = add_signals(
        data.text_records(spark, data_dir), NOTEBOOK_SENTIMENT, NOTEBOOK_DRIVERS
    )
    return scored_df.select(
        "row_id",
        *text_column_names("score"),
        *text_column_names("sentiment"),
        "overall_sentiment",
        "demand_driver",
    )


def text_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows enriched with all text signals and the combined text."""
    return _enriched_records(spark, data_dir).select(
        "row_id",
        "drug",
        "demand_date",
        "demand",
        *text_column_names("score"),
        "avg_sentiment_score",
        *text_column_names("sentiment"),
        "overall_sentiment",
        "final_sentiment",
        *text_column_names(DEMAND_DRIVERS.suffix),
        "demand_driver",
        "combined_text",
    )


def custom_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hits and score for every user-defined keyword list it matches."""
    return score_keyword_lists(
        data.text_records(spark, data_dir), data.table(spark, data_dir, "keyword_lists")
    )


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of labels assigned by the three built-in sentiment lexicons."""
    signals_by_column = {
        "etl_label": LOADING_SENTIMENT,
        "nlp_label": FULL_SENTIMENT,
        "notebook_label": NOTEBOOK_SENTIMENT,
    }
    signals = (
        replace(signal, vote=column) for column, signal in signals_by_column.items()
    )
    return text_effects.label_combinations(
        add_signals(data.text_records(spark, data_dir), *signals),
        list(signals_by_column),
    )


def demand_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean demand for each sentiment label and demand signal."""
    label_columns = ["overall_sentiment", "final_sentiment", "demand_driver"]
    return text_effects.demand_by_label(
        _enriched_records(spark, data_dir), label_columns
    )


def driver_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each drug's mean demand by demand signal (boosting, neutral or reducing)."""
    return text_effects.pivot_demand_by_signal(
        add_signals(data.cleaned_texts(spark, data_dir), DEMAND_DRIVERS)
    )


def sentiment_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the sentiment scores and demand."""
    return text_effects.correlation_matrix(
        add_signals(data.cleaned_texts(spark, data_dir), FULL_SENTIMENT),
        CORRELATION_COLUMNS,
    )


def sentiment_uplift_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand uplift per drug for each sentiment label relative to the other labels."""
    return uplift_by_drug(
        add_signals(data.cleaned_texts(spark, data_dir), FULL_SENTIMENT),
        "final_sentiment",
    )


def keyword_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each demand keyword and the mean demand with and without it."""
    return text_effects.keyword_effects(data.cleaned_texts(spark, data_dir))


def news_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time sentiment features for each dated record from the previous week's news about its drug."""
    features_df = add_news_features(
        parse_dates(data.records(spark, data_dir)),
        data.table(spark, data_dir, "news_feed"),
    )
    return features_df.select(
        "row_id", "drug", "news_count", "negative_count", "avg_news_score"
    )


def _enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_texts(data.cleaned_texts(spark, data_dir), LOADING_SENTIMENT)
