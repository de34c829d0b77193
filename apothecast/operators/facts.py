"""Build the fact table: cleaned records with calendar, sentiment and history features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apothecast.functions.dates import CALENDAR_PARTS
from apothecast.operators import cleaning, history
from apothecast.operators.cleaning import DrugStatistics
from apothecast.operators.signals import add_signals, text_column_names
from apothecast.schemas import SHEET_SCHEMA, require_columns, row_key
from apothecast.session import run_concurrently
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.inputs import repartition_if_small

DERIVED_MEASURES = ("demand", "prescription_volume", *history.HISTORY_COLUMNS)


def fact_columns(settings: Settings = STANDARD_SETTINGS) -> list[str]:
    """Return the fact table's column names, excluding the row key."""
    sentiment = settings.sentiment
    score_columns = (
        text_column_names("score", sentiment.texts) if sentiment.scored else []
    )
    return [
        *SHEET_SCHEMA,
        *CALENDAR_PARTS,
        *text_column_names(sentiment.suffix, sentiment.texts),
        sentiment.vote,
        *history.HISTORY_COLUMNS,
        *score_columns,
    ]


def raw_measures(parsed_df: DataFrame) -> DataFrame:
    """Select only the columns needed to compute ``DERIVED_MEASURES`` from parsed records."""
    return parsed_df.select(
        *row_key(parsed_df), "drug", "demand_date", "demand", "prescription_volume"
    )


def build_facts(raw_df: DataFrame, settings: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Clean and enrich raw records. Records without a valid date are dropped; duplicates are kept."""
    key_columns = row_key(raw_df)
    require_columns(raw_df, [*key_columns, *SHEET_SCHEMA], "demand records")
    raw_df = raw_df.select(*key_columns, *SHEET_SCHEMA)
    statistics = DrugStatistics.fit(cleaning.parse_records(raw_df))

    def enrich() -> DataFrame:
        # Label sentiment before the shuffle so the text columns can be pruned when a caller selects only the labels.
        return derive_measures(
            add_signals(
                cleaning.parse_records(repartition_if_small(raw_df)), settings.sentiment
            ),
            statistics,
        )

    median, enriched_df = run_concurrently(
        raw_df.sparkSession, [statistics.overall_median, enrich]
    )
    return finalize_facts(history.fill_history_nulls(enriched_df, median), settings)


def finalize_facts(df: DataFrame, settings: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Apply the row-level transformations and select the fact columns. Expects derived measures and sentiment."""
    facts_df = cleaning.add_calendar_columns(
        cleaning.clean_coded_columns(df, settings.fill_categories)
    )
    return facts_df.select(*row_key(df), *fact_columns(settings))


def derive_measures(df: DataFrame, statistics: DrugStatistics) -> DataFrame:
    """Apply the per-drug transformations: clip demand, impute prescriptions and add history features (nulls unfilled).

    The rows are shuffled once, in blocks of bounded size, whether or not the statistics can be broadcast.
    """
    blocks = history.plan_series_blocks(
        df, statistics.lookup.total_weight, statistics.lookup.max_weight
    )
    assigned_df = blocks.assign_with_lead_in(df, ["demand"], history.LOOKBACK_ROWS)
    cleaned_df = cleaning.apply_statistics(
        blocks.attach(assigned_df, statistics.lookup)
    )
    return history.add_history_by_block(cleaned_df, blocks).select(
        *df.columns, *history.HISTORY_COLUMNS
    )


def build_demand_history(raw_df: DataFrame) -> tuple[DataFrame, float | None]:
    """Return cleaned records with history features, and the median used to fill nulls in those features.

    Sentiment labeling and prescription imputation are skipped.
    """
    parsed_df = cleaning.parse_records(raw_df)
    statistics = DrugStatistics.fit(parsed_df, ["demand"])
    median = statistics.overall_median()
    return (
        cleaning.clean_coded_columns(
            history.fill_history_nulls(derive_measures(parsed_df, statistics), median)
        ),
        median,
    )
