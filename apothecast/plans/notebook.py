"""Run the end-to-end pipeline with the notebook preset and produce a one-row summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.models.comparison import FOREST
from apothecast.operators import inventory, summaries
from apothecast.operators.evaluation import METRIC_DECIMALS
from apothecast.operators.quantiles import Histogram
from apothecast.plans.delivery import deliver
from apothecast.plans.etl import FACTS_TABLE, load
from apothecast.plans.text_report import notebook_text_report
from apothecast.plans.training import METRICS_TABLE, run_training
from apothecast.session import run_concurrently
from apothecast.settings import NOTEBOOK_SETTINGS, Settings
from apothecast.sources.store import Store


def run_notebook(
    source: DataFrame,
    stop_words: Sequence[str],
    store: Store,
    settings: Settings = NOTEBOOK_SETTINGS,
) -> DataFrame:
    """Run ETL, exploratory analysis, training, text analysis and inventory planning, and return the stored summary.

    Inventory recommendations always use the random forest model.
    """
    load(source, store, settings)
    facts = store[FACTS_TABLE].read()
    recommendations, _ = run_concurrently(
        store.spark,
        [
            lambda: run_training(facts, store, settings, FOREST),
            lambda: _run_exploratory_analysis(facts, stop_words, store),
        ],
    )
    store["top_inventory"].replace(inventory.top_positions(recommendations))
    return store["run_summary"].replace(
        build_run_summary(facts, store[METRICS_TABLE].read(), recommendations)
    )


def _run_exploratory_analysis(
    facts: DataFrame, stop_words: Sequence[str], store: Store
) -> None:
    demand_histogram = Histogram.of(
        facts.filter("drug IS NOT NULL"), ["drug"], "demand"
    )
    builders = {
        "notebook_text_report": lambda: notebook_text_report(facts, stop_words),
        "describe_by_drug": lambda: summaries.describe_demand(demand_histogram),
        "box_stats_by_drug": lambda: summaries.box_stats(demand_histogram),
        "seasonal_profile": lambda: summaries.seasonal_profile(facts),
        "region_mean_demand": lambda: summaries.mean_demand_by_region(facts),
    }
    deliver(store, builders)


def build_run_summary(
    facts: DataFrame, metrics: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one row with dataset statistics, random forest metrics and the highest-priority recommendation."""
    accuracy = metrics.filter(F.col("model_name") == FOREST).select(
        F.struct(*METRIC_DECIMALS)
    )
    top_columns = alias_columns(
        top_drug="drug", top_region="region", top_reorder_point="reorder_point"
    )
    priority = inventory.highest_priority(recommendations).select(
        F.struct("policy_count", *top_columns)
    )
    fact_stats = facts.agg(
        *alias_columns(
            record_count="count(*)",
            drug_count="count(DISTINCT drug)",
            first_date="CAST(min(demand_date) AS date)",
            last_date="CAST(max(demand_date) AS date)",
            positive_rows="count_if(overall_sentiment = 'Positive')",
            neutral_rows="count_if(overall_sentiment = 'Neutral')",
            negative_rows="count_if(overall_sentiment = 'Negative')",
        )
    )
    summary = fact_stats.withColumns(
        {"accuracy": accuracy.scalar(), "priority": priority.scalar()}
    )
    return summary.select(*fact_stats.columns, "accuracy.*", "priority.*")
