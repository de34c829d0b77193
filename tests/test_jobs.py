"""Tests for batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from random import Random

import pytest

from apothecast.models.comparison import BOOSTING, FOREST, RIDGE
from apothecast.operators.facts import build_facts
from apothecast.plans import merges
from apothecast.plans.etl import (
    FACTS_TABLE,
    MONTHLY_TABLE,
    QUARANTINE_TABLE,
    LoadReport,
    get_or_build_facts,
    quarantine_invalid_dates,
    run_etl,
)
from apothecast.plans.notebook import run_notebook
from apothecast.plans.refresh import refresh_facts
from apothecast.plans.stages import count_output_rows, run_stages
from apothecast.plans.training import METRICS_TABLE, RECOMMENDATIONS_TABLE
from apothecast.queries import data
from apothecast.queries.inventory import replenishment_backtest
from apothecast.settings import (
    NOTEBOOK_SETTINGS,
    STANDARD_SETTINGS,
    BoostingSettings,
    ForestSettings,
    InventoryPolicy,
)
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    make_record,
    run_sql,
    fail_before_commit,
)

SMALL_ENSEMBLE_SETTINGS = {
    "forest": ForestSettings(trees=4, max_depth=4),
    "boosting": BoostingSettings(trees=2, max_depth=3),
}


def make_shuffled_batches(spark, table_name: str) -> list:
    """Split a table into three random batches and replay the first one at the end."""
    rows = make_edge_case_tables()[table_name]
    Random(2).shuffle(rows)
    return [make_input_df(spark, table_name, rows[start::3]) for start in (0, 1, 2, 0)]


def test_etl_overwrites_existing_tables_and_returns_load_report(spark, awkward, store):
    run_etl(
        make_input_df(
            spark, "demand_records", [make_record(1, demand_date="1999-01-01")]
        ),
        store,
    )
    records = data.records(spark, awkward)
    report = run_etl(records.repartition(7), store)
    row_count, _, null_count, *_ = run_sql("dataset_profile", awkward).fetchall()[0]
    assert report == LoadReport(records.count(), row_count, null_count)
    assert_matches_sql(store[FACTS_TABLE].read(), "demand_etl", awkward)
    assert_matches_sql(store[MONTHLY_TABLE].read(), "monthly_demand_summary", awkward)
    quarantine_invalid_dates(records, store)
    assert_same_rows(
        store[QUARANTINE_TABLE].read(),
        records.join(store[FACTS_TABLE].read(), "row_id", "left_anti").collect(),
    )


def test_builds_fact_table_only_when_no_committed_version_exists(spark, store):
    spark.range(5).write.parquet(f"{store[FACTS_TABLE].location}/000001")
    get_or_build_facts(
        store, lambda: make_input_df(spark, "demand_records", [make_record(1)])
    )
    folders = store[FACTS_TABLE].folders()
    get_or_build_facts(store, lambda: pytest.fail("the raw records were read again"))
    assert store[FACTS_TABLE].folders() == folders
    assert_same_rows(
        spark.sql("SELECT row_id, demand_date FROM drug_demand"),
        [(1, datetime(2024, 1, 1))],
    )


def test_merge_corrections_is_idempotent_and_order_independent(spark, awkward, store):
    merges.initialize_records_table(data.records(spark, awkward), store)
    for batch in make_shuffled_batches(spark, "demand_corrections"):
        merges.merge_corrections(batch, store)
    assert_matches_sql(
        merges.read_corrected_records(store), "apply_corrections", awkward
    )
    corrections = make_edge_case_tables()["demand_corrections"]
    invalid_ids = {
        row["correction_id"]
        for row in corrections
        if row["change_kind"] not in ("upsert", "delete")
    }
    assert_same_rows(
        store[merges.CORRECTIONS_QUARANTINE_TABLE].read().select("correction_id"),
        zip(invalid_ids),
    )


def test_only_newer_upsert_restores_deleted_record(spark, store):
    merges.initialize_records_table(
        make_input_df(spark, "demand_records", [make_record(1)]), store
    )
    for day, kind, expected in (
        (2, "delete", []),
        (1, "upsert", []),
        (3, "upsert", [(1, 3)]),
    ):
        change = {
            "correction_id": day,
            "row_id": 1,
            "changed_at": datetime(2020, 1, day),
            "change_kind": kind,
        }
        merges.merge_corrections(
            make_input_df(spark, "demand_corrections", [change]), store
        )
        assert_same_rows(
            merges.read_corrected_records(store).select("row_id", "correction_id"),
            expected,
        )


def test_merge_forecasts_is_idempotent_and_order_independent(spark, awkward, store):
    for batch in make_shuffled_batches(spark, "forecast_log"):
        merges.merge_forecasts(batch, store)
    assert_matches_sql(
        store[merges.CURRENT_FORECASTS_TABLE].read(), "current_forecasts", awkward
    )


def test_retrying_failed_refresh_matches_full_load(spark, awkward, store):
    records = data.records(spark, awkward)
    run_etl(records.filter("year(loaded_at) < 2025"), store)
    with fail_before_commit(FACTS_TABLE), pytest.raises(Stopped):
        refresh_facts(records, store)
    assert_matches_sql(
        refresh_facts(records, store), "incremental_demand_refresh", awkward
    )
    assert_matches_sql(store[FACTS_TABLE].read(), "demand_etl", awkward)
    assert_matches_sql(store[MONTHLY_TABLE].read(), "monthly_demand_summary", awkward)
    folders = store[FACTS_TABLE].folders()
    assert refresh_facts(records, store).collect() == []
    assert store[FACTS_TABLE].folders() == folders


def test_median_change_updates_drugs_without_new_records(spark, store, either_scale):
    rows = [
        make_record(1, demand="10"),
        make_record(2, drug="B", demand="30", loaded_at=datetime(2025, 1, 1)),
    ]
    records = make_input_df(spark, "demand_records", rows)
    run_etl(records.filter("row_id = 1"), store)
    changes = refresh_facts(records, store).select(
        "row_id", "change_kind", "demand_lag_1"
    )
    assert_same_rows(changes, [(1, "updated", 20.0), (2, "inserted", 20.0)])
    assert_same_rows(store[FACTS_TABLE].read(), build_facts(records).collect())


def test_incremental_refresh_requires_only_new_records(spark, store):
    rows = [
        make_record(day, demand_date=f"2024-01-0{day}", demand=str(10 * day))
        for day in (1, 2, 3, 4)
    ]
    rows = [make_record(10 + n, drug="Untouched", demand="7") for n in range(9)] + rows
    run_etl(make_input_df(spark, "demand_records", rows[:-1]), store)
    changes = refresh_facts(make_input_df(spark, "demand_records", rows[-1:]), store)
    assert_same_rows(
        changes.select("row_id", "change_kind", "demand_lag_1"), [(4, "inserted", 30.0)]
    )
    assert_same_rows(
        store[MONTHLY_TABLE].read().select("drug", "total_demand"),
        [("A", 100.0), ("Untouched", 63.0)],
    )
    assert_same_rows(
        store[FACTS_TABLE].read(),
        build_facts(make_input_df(spark, "demand_records", rows)).collect(),
    )
    assert_same_rows(
        spark.read.parquet(f"{store[FACTS_TABLE].folders()[-1]}/year_num=2024").select(
            "row_id"
        ),
        [(4,)],
    )


def test_failed_refresh_must_be_retried_before_next_refresh(spark, store):
    first, second, third = (
        make_input_df(spark, "demand_records", [make_record(n, demand="5")])
        for n in range(3)
    )
    run_etl(first, store)
    with fail_before_commit(FACTS_TABLE), pytest.raises(Stopped):
        refresh_facts(second, store)
    folders = store[MONTHLY_TABLE].folders()
    with pytest.raises(ValueError, match="repeat"):
        refresh_facts(third, store)
    assert store[MONTHLY_TABLE].folders() == folders


def test_stages_resume_after_failure_and_rerun_when_inputs_change(
    spark, awkward, store
):
    def run(policy: InventoryPolicy = InventoryPolicy(), **options) -> list[str]:
        settings = replace(STANDARD_SETTINGS, policy=policy, **SMALL_ENSEMBLE_SETTINGS)
        stop_words = data.stop_words(spark, awkward)
        return run_stages(
            lambda: data.records(spark, awkward), stop_words, store, settings, **options
        )

    with fail_before_commit(MONTHLY_TABLE), pytest.raises(Stopped):
        run()
    assert run(stages=["load"]) == ["load"]
    assert run() == ["train", "report"]
    assert run() == []
    assert_matches_sql(count_output_rows(store), "staged_batch_run", awkward)
    for chart in ("monthly_trend", "box_stats_by_season"):
        assert_matches_sql(store[chart].read(), chart, awkward)
    is_best_by_model = {
        row.model_name: row.is_best for row in store[METRICS_TABLE].read().collect()
    }
    (selected_model,) = {
        row.model_name for row in store[RECOMMENDATIONS_TABLE].read().collect()
    }
    assert is_best_by_model == {
        name: name == selected_model for name in (FOREST, BOOSTING, RIDGE)
    }
    assert (
        store["feature_importance"].read().count()
        == store["text_report_top_bigram"].read().count()
        == 15
    )
    assert store["actual_vs_predicted"].read().select("drug").distinct().count() == 3

    assert run(InventoryPolicy(service_z=0)) == ["train"]
    assert {
        row.safety_stock for row in store[RECOMMENDATIONS_TABLE].read().collect()
    } == {0.0}
    store[FACTS_TABLE].upsert(
        store[FACTS_TABLE].read().filter("drug = 'Zed'"), ["row_id"]
    )
    assert run(stages=["load", "report"]) == ["report"]


def test_notebook_summary_matches_output_tables(spark, awkward, store):
    settings = replace(NOTEBOOK_SETTINGS, **SMALL_ENSEMBLE_SETTINGS)
    (summary,) = run_notebook(
        data.records(spark, awkward), data.stop_words(spark, awkward), store, settings
    ).collect()
    facts = run_sql("notebook_etl", awkward).df()
    label_counts = facts.overall_sentiment.value_counts()
    date_range = facts.demand_date.min().date(), facts.demand_date.max().date()
    assert summary[:7] == (
        len(facts),
        facts.drug.nunique(),
        *date_range,
        label_counts.Positive,
        label_counts.Neutral,
        label_counts.Negative,
    )
    forest_metrics = (
        store[METRICS_TABLE].read().filter(f"model_name = '{FOREST}'").first()
    )
    assert summary[7:11] == (
        forest_metrics.mae,
        forest_metrics.rmse,
        forest_metrics.r2,
        forest_metrics.mape_pct,
    )
    recommendations = store[RECOMMENDATIONS_TABLE].read().collect()
    top_row = min(
        recommendations, key=lambda row: (-row.reorder_point, row.drug, row.region)
    )
    position_count = (
        facts[facts.demand_date >= "2024-06-01"].groupby(["drug", "region"]).ngroups
    )
    assert summary[11:] == (
        position_count,
        top_row.drug,
        top_row.region,
        top_row.reorder_point,
    )
    assert {row.model_name for row in recommendations} == {FOREST}
    assert "avg_prescription" not in store[MONTHLY_TABLE].read().columns
    assert store["top_inventory"].read().count() == 10
    for table in (
        "notebook_text_report",
        "describe_by_drug",
        "box_stats_by_drug",
        "seasonal_profile",
    ):
        assert_matches_sql(store[table].read(), table, awkward)
