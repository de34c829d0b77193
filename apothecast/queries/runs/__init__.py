"""End-to-end pipeline runs, from raw records to reports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.functions.dates import start_of_day
from apothecast.operators.inventory import POLICY_COLUMNS, POSITION_KEY
from apothecast.operators.stock_review import compute_position_stats
from apothecast.plans import text_report as text_analysis
from apothecast.plans.etl import FACTS_TABLE, get_or_build_facts, run_etl
from apothecast.plans.notebook import run_notebook
from apothecast.plans.scoring import (
    PREDICTION_COLUMNS,
    FittedState,
    NoTrainingDataError,
    score_records,
)
from apothecast.plans.stages import count_output_rows, run_stages
from apothecast.plans.training import RECOMMENDATIONS_TABLE, run_training
from apothecast.queries import data
from apothecast.schemas import to_ddl
from apothecast.settings import CUTOFF, STANDARD_SETTINGS
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.store import Store

_SCORED = {
    "row_id": "bigint",
    "drug": "string",
    "region": "string",
    "demand_date": "timestamp_ntz",
    "drug_code": "int",
    **dict.fromkeys(
        ["prescription_volume", "demand_lag_1", "demand_rolling_30d"], "double"
    ),
    **dict.fromkeys(PREDICTION_COLUMNS.values(), "double"),
}


def forecast_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the models, and return the best model's inventory recommendations."""
    store = Store.scratch(spark)
    return run_training(
        get_or_build_facts(store, partial(data.records, spark, data_dir)), store
    )


def workbook_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on uploaded workbooks, accepting day-first dates, and return inventory recommendations."""
    store = Store.scratch(spark)
    settings = replace(STANDARD_SETTINGS, date_formats=("dd/MM/yyyy",))
    run_stages(
        partial(data.table, spark, data_dir, "demand_workbooks"), None, store, settings
    )
    joined_df = (
        store[RECOMMENDATIONS_TABLE]
        .read()
        .join(compute_position_stats(store[FACTS_TABLE].read()), list(POSITION_KEY))
    )
    return joined_df.select(
        *POSITION_KEY,
        "model_name",
        "train_rows",
        "forecast_count",
        "avg_target",
        *POLICY_COLUMNS,
    )


def score_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on records loaded before the cutoff, save the fitted state, and use it to score later records."""
    store = Store.scratch(spark)
    records_df = data.records(spark, data_dir)
    loaded_before_cutoff = F.col("loaded_at") < start_of_day(CUTOFF)
    run_etl(records_df.filter(loaded_before_cutoff), store)
    try:
        FittedState.fit(store).save(store)
    except NoTrainingDataError:
        return create_local_dataframe(spark, [], to_ddl(_SCORED))
    return score_records(records_df.filter(~loaded_before_cutoff), store).select(
        *_SCORED
    )


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run text analysis on the stored fact table and return all result tables in long format."""
    store = Store.scratch(spark)
    facts_df = get_or_build_facts(store, partial(data.records, spark, data_dir))
    return text_analysis.run_text_report(
        facts_df, data.stop_words(spark, data_dir), store
    )


def notebook_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts, demand by sentiment and the top 20 bigrams using the notebook preset."""
    return text_analysis.notebook_text_report(
        data.cleaned_texts(spark, data_dir), data.stop_words(spark, data_dir)
    )


def end_to_end_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the notebook preset and return its final summary."""
    return run_notebook(
        data.records(spark, data_dir),
        data.stop_words(spark, data_dir),
        Store.scratch(spark),
    )


def staged_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage, resume with the remaining two stages, and return the row count of each output."""
    store = Store.scratch(spark)
    run_pipeline = partial(
        run_stages,
        partial(data.records, spark, data_dir),
        data.stop_words(spark, data_dir),
        store,
    )
    run_pipeline(stages=["load"])
    run_pipeline()
    return count_output_rows(store)
