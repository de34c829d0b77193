"""End-to-end tests for CLI commands, from input paths to output tables."""

from __future__ import annotations

import pytest

from apothecast.cli import main
from apothecast.operators.cleaning import parse_dates
from apothecast.operators.features import feature_matrix
from apothecast.operators.stock_review import compute_position_stats
from apothecast.plans.etl import FACTS_TABLE
from apothecast.plans.merges import RECORDS_TABLE
from apothecast.sources.inputs import table_path
from tests.awkward import make_demand_workbook
from tests.helpers import assert_same_rows, make_record

INPUT_OPTIONS = {
    "records": "demand_records",
    "source": "demand_records",
    "build-from": "demand_records",
    "uploads": "demand_workbooks",
    "corrections": "demand_corrections",
    "forecasts": "forecast_log",
    "news": "news_feed",
    "stop-words": "stop_words",
}


@pytest.fixture
def run(awkward, store):
    """Return a CLI runner that expands each bare input option name to --option=<test table path>."""

    def run_command(line: str) -> None:
        args = (
            (
                f"--{arg}={table_path(awkward, INPUT_OPTIONS[arg])}"
                if arg in INPUT_OPTIONS
                else arg
            )
            for arg in line.split()
        )
        main([*args, f"--store={store.location}"])

    return run_command


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("load-uploads uploads", "monthly_agg"),
        ("check records", "data_quality_report"),
        ("merge-forecasts forecasts", "current_forecasts"),
        ("run source stop-words --trees=1", "text_report"),
        ("notebook source stop-words --trees=1", "run_summary"),
        ("stream-uploads uploads", "workbook_rows"),
        ("stream-news news", "news_signals"),
        ("stream-sentiment news", "daily_sentiment"),
        ("stream-monthly records", "live_monthly_summary"),
        ("stream-history records --cutoff=2024-03-01", "latest_history"),
        ("stream-policy forecasts", "live_inventory_policy"),
        ("stream-errors forecasts records", "forecast_errors"),
    ],
)
def test_command_writes_output_table(run, store, line, table):
    run(line)
    assert not store[table].read().isEmpty()


def test_load_accepts_custom_date_pattern(run, store):
    run("load records --date-pattern=dd/MM/yyyy")
    assert not store[FACTS_TABLE].read().filter("demand_date = '2022-03-14'").isEmpty()


def test_corrections_propagate_to_fact_table(run, store):
    run("correct records corrections")
    run("load-corrected")
    corrected = parse_dates(store[RECORDS_TABLE].read()).select("row_id", "drug")
    assert_same_rows(
        store[FACTS_TABLE].read().select("row_id", "drug"), corrected.collect()
    )


def test_train_builds_missing_fact_table_and_applies_options(run, store):
    run(f"train build-from --trees=1 --service-z=0 --output={store.location}/plan")
    assert {
        row.safety_stock
        for row in store["plan/inventory_recommendations"].read().collect()
    } == {0.0}


def test_downstream_commands_run_after_load(run, store, tmp_path, capsys):
    run("load records")
    run("refresh records")
    assert store["refresh_changes"].read().isEmpty()
    run("report stop-words")
    run("save-ridge")
    feature_matrix(store[FACTS_TABLE].read()).write.parquet(str(tmp_path / "features"))
    run(f"stream-scoring --features={tmp_path}/features")
    assert store["live_predictions"].read().count() == store[FACTS_TABLE].read().count()
    run(f"stream-training --features={tmp_path}/features")
    assert not store["rolling_models"].read().isEmpty()
    run("save-models --trees=1")
    run("score records")
    assert store["scored_records"].read().count() == store[FACTS_TABLE].read().count()
    run("show --table=text_report_sentiment_count")
    assert "Positive" in capsys.readouterr().out


def test_loads_workbook_directory(run, store, tmp_path):
    (tmp_path / "may.xlsx").write_bytes(
        make_demand_workbook(
            [{"demand_date": "2024-05-01", "drug": "A", "demand": "4"}]
        )
    )
    run(f"load-workbooks --folder={tmp_path}")
    assert [row.demand for row in store[FACTS_TABLE].read().collect()] == [4.0]


def test_full_pipeline_requires_only_workbook_directory(spark, run, store, tmp_path):
    demand_by_date = {
        "2024-05-01": "4",
        "02/05/2024": "4",
        "01/06/2024": "3",
        "2024-06-09": None,
        "31/06/2024": "9",
    }
    rows = [
        make_record(0, demand_date=day, demand=n, event_text="the flu is spreading")
        for day, n in demand_by_date.items()
    ]
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "May.XLSX").write_bytes(make_demand_workbook(rows))
    (tmp_path / "books" / "broken.xlsx").write_bytes(b"made-up junk")
    run(f"run --source={tmp_path}/books --trees=1 --date-pattern=dd/MM/yyyy")
    recommendations = spark.read.csv(
        f"{store.location}/inventory_recommendations.csv", header=True
    )
    assert_same_rows(
        recommendations.select("drug", "region", "forecast_count", "reorder_point"),
        [("A", "Unknown", "2", "28.0")],
    )
    assert spark.read.json(f"{store.location}/model_metrics.json").count() == 3
    assert_same_rows(
        store["text_report_top_bigram"].read().select("phrase"), [("flu spreading",)]
    )
    assert_same_rows(
        store["rejected_workbooks"].read().select("file_name"), [("broken.xlsx",)]
    )
    assert_same_rows(
        compute_position_stats(store[FACTS_TABLE].read()), [("A", "Unknown", 2, 3.0)]
    )
    run("backtest")
    assert_same_rows(store["backtest_orders"].read().select("units"), [(56.0,)])
