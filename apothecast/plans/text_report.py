"""Analyse the news text attached to records and its relationship to demand."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators import text_effects
from apothecast.operators.phrases import (
    record_bigrams,
    stage_documents,
    top_phrases,
    top_phrases_per_group,
)
from apothecast.operators.signals import add_signals, enrich_texts, text_column_names
from apothecast.plans.delivery import deliver
from apothecast.schemas import row_key
from apothecast.session import run_concurrently
from apothecast.settings import NOTEBOOK_DRIVERS, NOTEBOOK_SENTIMENT
from apothecast.sources.scratch import checkpointed, scratch_scope, staged
from apothecast.sources.store import Store

TEXT_REPORT_TABLE = "text_report"
CORRELATION_COLUMNS = (*text_column_names("score"), "avg_sentiment_score", "demand")
TOP_BIGRAMS = 15
TOP_BIGRAMS_PER_DRUG = 5


def run_text_report(
    facts: DataFrame, stop_words: Sequence[str], store: Store
) -> DataFrame:
    """Write each section to ``text_report_<section>`` and their union, in long format, to ``text_report``."""
    with scratch_scope(store.spark):
        return store[TEXT_REPORT_TABLE].replace(
            to_long_format(_write_sections(facts, stop_words, store))
        )


def _write_sections(
    facts: DataFrame, stop_words: Sequence[str], store: Store
) -> dict[str, DataFrame]:
    text_features = enrich_texts(facts).select(
        "drug", "final_sentiment", "demand_driver", *CORRELATION_COLUMNS
    )
    bigrams = record_bigrams(facts, stop_words)
    # Materialize keyword signals and bigrams once to avoid recomputing them for each section.
    signals, documents = run_concurrently(
        store.spark, [lambda: staged(text_features), lambda: stage_documents(bigrams)]
    )
    label_stats = checkpointed(
        text_effects.demand_by_label(signals, ["final_sentiment", "demand_driver"])
    )
    builders = {
        "drug_bigram": lambda: top_phrases_per_group(
            documents, row_key(facts), ["drug"], TOP_BIGRAMS_PER_DRUG
        ),
        "top_bigram": lambda: top_phrases(documents, TOP_BIGRAMS),
        "correlation": lambda: text_effects.correlation_matrix(
            signals, CORRELATION_COLUMNS
        ),
        "driver_pivot": lambda: _unpivot_signals(
            text_effects.pivot_demand_by_signal(signals)
        ),
        "sentiment_count": lambda: _select_label_metric(
            label_stats, "final_sentiment", "row_count"
        ),
        "driver_count": lambda: _select_label_metric(
            label_stats, "demand_driver", "row_count"
        ),
        "sentiment_demand": lambda: _select_label_metric(
            label_stats, "final_sentiment", "avg_demand"
        ),
        "driver_demand": lambda: _select_label_metric(
            label_stats, "demand_driver", "avg_demand"
        ),
    }
    section_tables = deliver(
        store,
        {f"{TEXT_REPORT_TABLE}_{name}": builder for name, builder in builders.items()},
    )
    return dict(zip(builders, section_tables.values()))


def notebook_text_report(cleaned: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Build the notebook preset's report: label counts, demand by sentiment and the top 20 event and news bigrams."""
    signals = add_signals(cleaned, NOTEBOOK_SENTIMENT, NOTEBOOK_DRIVERS)
    label_stats = checkpointed(
        text_effects.demand_by_label(signals, ["overall_sentiment", "demand_driver"])
    )
    documents = stage_documents(
        record_bigrams(cleaned, stop_words, ["event_text", "market_news"])
    )
    sections = {
        "sentiment_count": _select_label_metric(
            label_stats, "overall_sentiment", "row_count"
        ),
        "driver_count": _select_label_metric(label_stats, "demand_driver", "row_count"),
        "sentiment_demand": _select_label_metric(
            label_stats, "overall_sentiment", "avg_demand"
        ),
        "top_bigram": top_phrases(documents, 20, vocabulary_size=50),
    }
    return to_long_format(sections).drop("detail")


def to_long_format(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sections into one DataFrame with columns ``section_name``, ``item``, ``detail`` and ``figure``.

    Each section has one or two label columns followed by a metric column.
    """

    def normalize_section(name: str, section: DataFrame) -> DataFrame:
        item, *detail_columns, metric = section.drop(
            "phrase_rank", "pair_count"
        ).columns
        detail = detail_columns[0] if detail_columns else F.lit("")
        return section.select(
            *alias_columns(
                section_name=F.lit(name),
                item=item,
                detail=detail,
                figure=f"double({metric})",
            )
        )

    return reduce(
        DataFrame.unionByName,
        (normalize_section(*section) for section in sections.items()),
    )


def _select_label_metric(
    label_stats: DataFrame, label_kind: str, metric: str
) -> DataFrame:
    return label_stats.filter(F.col("label_kind") == label_kind).select("label", metric)


def _unpivot_signals(pivot: DataFrame) -> DataFrame:
    by_label = pivot.withColumnsRenamed(
        {column: label for label, column in text_effects.SIGNAL_COLUMNS.items()}
    )
    return by_label.unpivot(
        "drug", list(text_effects.SIGNAL_COLUMNS), "demand_driver", "avg_demand"
    )
