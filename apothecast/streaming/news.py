"""Streaming jobs for the news feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apothecast.operators.news import daily_sentiment, score_news
from apothecast.streaming.sinks import Sink, StreamJob


def start_news_signals(news: DataFrame, sink: Sink) -> StreamJob:
    """Start a stream that scores each news item and writes it exactly once, even with duplicate or late delivery."""
    return sink.append(
        score_news(news.select("news_id", "published_at", "channel", "body")),
        "news_signals",
    )


def start_daily_sentiment(news: DataFrame, sink: Sink) -> StreamJob:
    """Start a stream that maintains daily sentiment features per drug. Late items update their publication day."""
    return sink.upsert(daily_sentiment(news), "daily_sentiment", ["drug", "news_day"])
