"""Keyword-based sentiment and demand signals from free text. These need no shuffle and support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions.text import (
    combine_text,
    count_keyword_hits,
    lower_text,
    majority_vote,
    polarity_label,
    polarity_score,
    row_mean,
)
from apothecast.schemas import TEXT_COLUMNS
from apothecast.settings import DEMAND_DRIVERS, FULL_SENTIMENT, Signal


def text_column_names(
    suffix: str, text_columns: tuple[str, ...] = tuple(TEXT_COLUMNS)
) -> list[str]:
    """Return the derived column name for each text column, such as ``event_score``."""
    return [f"{TEXT_COLUMNS.get(column, column)}_{suffix}" for column in text_columns]


def add_signals(df: DataFrame, *signals: Signal) -> DataFrame:
    """Add the columns for each signal. Later signals overwrite earlier columns of the same name.

    All hits are counted in one projection, so a keyword shared by several lexicons is only searched for once.
    """
    lowercased = {
        f"_lower_{column}": lower_text(column)
        for signal in signals
        for column in signal.texts
    }
    hit_counts = {
        f"_{polarity}_{index}_{column}": count_keyword_hits(
            f"_lower_{column}", keywords
        )
        for index, signal in enumerate(signals)
        for polarity, keywords in (
            ("up", signal.lexicon.up),
            ("down", signal.lexicon.down),
        )
        for column in signal.texts
    }
    df = df.withColumns(lowercased).withColumns(hit_counts)
    for index, signal in enumerate(signals):
        df = _add_signal_columns(df, index, signal)
    return df.drop(*lowercased, *hit_counts)


def _add_signal_columns(df: DataFrame, index: int, signal: Signal) -> DataFrame:
    hit_counts = [
        (F.col(f"_up_{index}_{column}"), F.col(f"_down_{index}_{column}"))
        for column in signal.texts
    ]
    labels = text_column_names(signal.suffix, signal.texts)
    scores = text_column_names("score", signal.texts)
    columns = {
        name: polarity_label(*hits, signal.lexicon)
        for name, hits in zip(labels, hit_counts)
    }
    if signal.scored:
        columns |= {
            name: polarity_score(*hits) for name, hits in zip(scores, hit_counts)
        }
    overall_columns = {signal.vote: majority_vote(labels)}
    if signal.mean_score:
        overall_columns[signal.mean_score] = row_mean(scores)
    return df.withColumns(columns).withColumns(overall_columns)


def enrich_texts(facts: DataFrame, *base_signals: Signal) -> DataFrame:
    """Add full sentiment scores, demand signals and the combined text.

    Per-text sentiment labels are overwritten. ``overall_sentiment`` is unchanged unless ``base_signals`` set it.
    """
    enriched = add_signals(facts, *base_signals, FULL_SENTIMENT, DEMAND_DRIVERS)
    return enriched.withColumn("combined_text", combine_text(*TEXT_COLUMNS))
