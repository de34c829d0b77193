"""Compute news signals per item, aggregate them by drug and day, and add them to demand records as features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.joins import Lookup
from apothecast.operators.signals import add_signals
from apothecast.settings import DEMAND_DRIVERS, FULL_SENTIMENT

NEWS_WINDOW_DAYS = 7

_BODY_SIGNALS = (
    replace(FULL_SENTIMENT, texts=("body",), vote="sentiment", mean_score="score"),
    replace(DEMAND_DRIVERS, texts=("body",)),
)


def score_news(news: DataFrame) -> DataFrame:
    """Replace ``body`` with ``score``, ``sentiment`` and ``demand_driver``, then deduplicate by ``news_id``.

    Scoring first keeps the body text out of the shuffle and, when streaming, out of the state store.
    """
    passthrough_cols = [column for column in news.columns if column != "body"]
    scored_df = add_signals(news, *_BODY_SIGNALS).select(
        *passthrough_cols, "score", "sentiment", "demand_driver"
    )
    return scored_df.dropDuplicates(["news_id"])


def extract_drug_mentions(scored_df: DataFrame) -> DataFrame:
    """Explode each dated news item to one row per distinct drug, adding the publication date as ``news_day``."""
    dated_df = scored_df.filter("published_at IS NOT NULL").withColumn(
        "news_day", F.expr("CAST(published_at AS date)")
    )
    return (
        dated_df.withColumn("drug", F.explode(F.array_distinct("drugs")))
        .filter("drug IS NOT NULL")
        .drop("drugs")
    )


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate item counts, label counts and mean score per drug and day. Supports batch and streaming input."""
    agg_exprs = alias_columns(
        news_count="count(*)",
        positive_count="count_if(sentiment = 'Positive')",
        negative_count="count_if(sentiment = 'Negative')",
        boost_count="count_if(demand_driver = 'Boost')",
        reduce_count="count_if(demand_driver = 'Reduce')",
        avg_score="avg(score)",
    )
    return (
        extract_drug_mentions(score_news(news))
        .groupBy("drug", "news_day")
        .agg(*agg_exprs)
    )


def add_news_features(
    df: DataFrame, news: DataFrame, window_days: int = NEWS_WINDOW_DAYS
) -> DataFrame:
    """Add each drug's news sentiment over the preceding ``window_days``, as of the start of the row's demand date.

    News is pre-aggregated by drug and day, then exploded to the dates it applies to, so each record joins to at most
    one row regardless of news volume.
    """
    mentions = extract_drug_mentions(score_news(news))
    first_usable_offset = (
        "greatest(datediff(CAST(received_at AS date), news_day), 0) + 1"
    )
    in_window_df = mentions.withColumn("first_use", F.expr(first_usable_offset)).filter(
        f"first_use <= {window_days}"
    )
    daily_df = in_window_df.groupBy("drug", "news_day", "first_use").agg(
        *alias_columns(
            items="count(*)",
            negative="count_if(sentiment = 'Negative')",
            total="sum(score)",
        )
    )
    exploded_df = daily_df.withColumn(
        "ahead", F.expr(f"explode(sequence(first_use, {window_days}))")
    )
    features_df = exploded_df.groupBy(
        "drug", *alias_columns(_day="date_add(news_day, ahead)")
    ).agg(
        *alias_columns(
            news_count="sum(items)",
            negative_count="sum(negative)",
            avg_news_score="sum(total) / sum(items)",
        )
    )
    joined_df = Lookup.of(features_df, ["drug", "_day"]).attach(
        df.withColumn("_day", F.expr("CAST(demand_date AS date)"))
    )
    return joined_df.fillna(0, ["news_count", "negative_count"]).drop("_day")
