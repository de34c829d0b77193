"""Queries that build and maintain the stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.functions.dates import start_of_day
from apothecast.operators import summaries
from apothecast.operators.cleaning import DrugStatistics, clean_records, parse_records
from apothecast.plans import merges
from apothecast.plans.etl import FACTS_TABLE, MONTHLY_TABLE, get_or_build_facts, run_etl
from apothecast.plans.refresh import refresh_facts
from apothecast.queries import data
from apothecast.settings import NOTEBOOK_SETTINGS
from apothecast.sources.store import Store


def demand_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records and return the stored fact table."""
    store = Store.scratch(spark)
    run_etl(data.records(spark, data_dir), store)
    return store[FACTS_TABLE].read()


def notebook_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records with the notebook preset and return the stored fact table."""
    store = Store.scratch(spark)
    run_etl(data.records(spark, data_dir), store, NOTEBOOK_SETTINGS)
    return store[FACTS_TABLE].read()


def monthly_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly statistics per drug. Text and history features are not required."""
    records = data.records(spark, data_dir)
    cleaned = clean_records(records, DrugStatistics.fit(parse_records(records)))
    return Store.scratch(spark)[MONTHLY_TABLE].replace(
        summaries.monthly_summary(cleaned)
    )


def load_or_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in a new store, read it again without rebuilding, and summarize it by year."""
    store = Store.scratch(spark)
    read_records = partial(data.records, spark, data_dir)
    get_or_build_facts(store, read_records)
    return summaries.summarize_coverage_by(
        get_or_build_facts(store, read_records),
        "year_num",
        total_demand="coalesce(sum(demand), 0D)",
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored raw records and return the result."""
    store = Store.scratch(spark)
    merges.initialize_records_table(data.records(spark, data_dir), store)
    merges.merge_corrections(data.table(spark, data_dir, "demand_corrections"), store)
    return merges.read_corrected_records(store)


def incremental_demand_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Load records ingested before ``since``, merge the rest incrementally, and return the changed fact rows."""
    store = Store.scratch(spark)
    records = data.records(spark, data_dir)
    run_etl(records.filter(F.col("loaded_at") < start_of_day(since)), store)
    return refresh_facts(records, store)
