"""Check queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import pytest

from apothecast.operators.stock_backtest import DailyDemand, achieved_service_levels
from apothecast.plans.replenishment import ORDERS_TABLE, run_backtest
from apothecast.sources.inputs import create_local_dataframe, table_path
from tests.helpers import get_all_queries, assert_same_rows, make_record, write_input

NEGATIVE_NEWS = {"event_text": "Recall", "market_news": "a recall"}
RECORDS = [
    make_record(
        1,
        demand_date="2024-05-30",
        demand="10",
        region="N",
        promotion=0,
        prescription_volume="1",
    ),
    make_record(
        2,
        demand_date="2024-06-01",
        demand="20",
        region="N",
        promotion=0,
        age_group="G!",
    ),
    make_record(
        3,
        demand_date="2024-06-02",
        demand="60",
        region="S",
        promotion=1,
        **NEGATIVE_NEWS,
    ),
    make_record(
        4, demand_date="2024-06-03", demand="5", region="N", promotion=0, drug="B"
    ),
    make_record(
        5, demand_date="2024-06-03", demand="5", region="N", promotion=0, drug="B"
    ),
    make_record(6, demand_date="2024-05-01", demand="12d", drug="C"),
    make_record(7, demand_date="2024-02-30", demand="-1", drug="C"),
]
FORECASTS = [
    ("m", 2, "A", "N", 23.0),
    ("m", 3, "A", "S", 56.0),
    ("m", 4, "B", "N", 4.0),
    ("m", 5, "B", "N", 8.0),
]
FORECASTS += [("rival", 4, None, None, 5.0), ("rival", 5, None, None, 5.0)]
NEWS = [
    (datetime(2024, 5, 25), datetime(2024, 5, 25), "recall"),
    (datetime(2024, 5, 31), datetime(2024, 6, 1, 8), "launch"),
    (datetime(2024, 5, 31), datetime(2024, 5, 31), "nothing"),
]

# Query name -> (filter condition, expected rows).
EXPECTED = {
    "data_quality_report": (
        "true",
        [
            ("A", 3, 0, 0, 0, 0, 0, 2, 1, 0),
            ("B", 2, 0, 0, 0, 0, 0, 2, 0, 1),
            ("C", 2, 1, 0, 1, 0, 0, 1, 0, 0),
        ],
    ),
    "demand_classes": (
        "true",
        [("A", 90.0, 0.9, "A", sqrt(700) / 30, "Y"), ("B", 10.0, 0.1, "B", 0.0, "X")],
    ),
    "promotion_uplift_by_drug": (
        "true",
        [
            ("A", 1, 1, 60.0, 15.0, 4.0),
            ("A", 0, 2, 15.0, 60.0, 0.25),
            ("B", 0, 2, 5.0, None, None),
        ],
    ),
    "sentiment_uplift_by_drug": (
        "true",
        [
            ("A", "Negative", 1, 60.0, 15.0, 4.0),
            ("A", "Neutral", 2, 15.0, 60.0, 0.25),
            ("B", "Neutral", 2, 5.0, None, None),
        ],
    ),
    "keyword_demand_effect": (
        "keyword IN ('recall', 'surge')",
        [("recall", "Reduce", 1, 1, 60.0, 10.0), ("surge", "Boost", 0, 0, None, 20.0)],
    ),
    "news_sentiment_features": (
        "row_id <= 4",
        [
            (1, "A", 1, 1, -1.0),
            (2, "A", 2, 1, -0.5),
            (3, "A", 2, 0, 0.5),
            (4, "B", 0, 0, None),
        ],
    ),
    "feature_drift": (
        "feature IN ('target', 'month_num')",
        [("target", 10.0, 22.5, 0.5), ("month_num", 5.0, 6.0, 1.0)],
    ),
    "forecast_hierarchy": (
        "model_name = 'm' AND NOT region <=> 'S'",
        [
            ("m", "2024-06", "national", None, None, 4, 91.0, 90.0),
            ("m", "2024-06", "regional", "N", None, 3, 35.0, 30.0),
            ("m", "2024-06", "drug", "N", "A", 1, 23.0, 20.0),
            ("m", "2024-06", "drug", "N", "B", 2, 12.0, 10.0),
        ],
    ),
    "segment_errors": (
        "model_name = 'm' AND segment IN ('G1', '1', 'N')",
        [
            ("m", "age_group", "G1", 1, 3.0, 3.0, 3.0, 15.0),
            ("m", "promotion", "1", 1, -4.0, 4.0, 4.0, 20 / 3),
            ("m", "region", "N", 3, 5 / 3, 7 / 3, sqrt(19 / 3), 95 / 3),
        ],
    ),
    "challenger_evaluation": (
        "region IS NULL",
        [
            ("m", "rival", None, 2, sqrt(5), 0.0, 5.0, 1.25, "undecided"),
            ("rival", "m", None, 2, 0.0, sqrt(5), -5.0, -1.25, "undecided"),
        ],
    ),
    "inventory_scenarios": (
        "service_pct = 99 AND lead_days = 3",
        [
            ("m", "N", 99, 3, 2.33, 2, 11.0, 98.0),
            ("m", "S", 99, 3, 2.33, 1, 0.0, 168.0),
        ],
    ),
    "sparse_region_policy": (
        "region = 'S'",
        [("m", "A", "S", 1, True, 39.5, 23.33, 102.0, 378.0, 553.0)],
    ),
    "error_based_policy": (
        "model_name = 'm' AND drug = 'B'",
        [("m", "B", "N", 2, 6.0, 2.24, 10.0, 52.0, 84.0)],
    ),
}

FACTS_SCHEMA = "drug string, region string, demand_date timestamp_ntz, demand double"
RECOMMENDATIONS_SCHEMA = "model_name string, drug string, region string, reorder_point double, optimal_order_qty double"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    columns = ("model_name", "row_id", "drug", "region", "predicted_demand")
    common_fields = {"issued_at": datetime(2024, 5, 1)}
    forecasts = [
        dict(zip(columns, row), forecast_id=n, **common_fields)
        for n, row in enumerate(FORECASTS)
    ]
    columns = ("published_at", "received_at", "body")
    news = [
        dict(zip(columns, row), news_id=n, drugs=["A"]) for n, row in enumerate(NEWS)
    ]
    for name, rows in (
        ("demand_records", RECORDS),
        ("forecast_log", forecasts),
        ("news_feed", news),
    ):
        write_input(table_path(folder, name), name, rows)
    return folder


@pytest.fixture
def june(spark):
    """Demand facts where June 1-10 has positive demand only on the 1st (30 + 20), 3rd (25) and 9th (40)."""
    demands = [
        (5, 31, 900.0),
        (6, 1, 30.0),
        (6, 1, 20.0),
        (6, 3, 25.0),
        (6, 4, -5.0),
        (6, 9, 40.0),
        (6, 10, None),
    ]
    rows = [
        ("A", "N", datetime(2024, month, day, 9), units)
        for month, day, units in demands
    ]
    return create_local_dataframe(spark, rows, FACTS_SCHEMA)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, tables, name):
    condition, expected = EXPECTED[name]
    assert_same_rows(get_all_queries()[name](spark, tables).filter(condition), expected)


def test_lead_times_use_calendar_days_and_include_all_demand(spark, june):
    recommendations = [
        ("low", "A", "N", 64.0, 1.0),
        ("exact", "A", "N", 75.0, 1.0),
        ("idle", "B", "N", -1.0, 1.0),
    ]
    service_levels = achieved_service_levels(
        create_local_dataframe(spark, recommendations, RECOMMENDATIONS_SCHEMA),
        DailyDemand.of(june),
    )
    # Demand in the four lead-time windows is 75, 25, 65 and 40 units.
    expected = [("low", 4, 2, 0.5), ("exact", 4, 0, 1.0), ("idle", 4, 4, 0.0)]
    assert_same_rows(service_levels.drop("drug", "region", "reorder_point"), expected)


def test_demand_without_forecast_counts_against_reorder_point(spark, tmp_path):
    days = ["2024-06-01", "2024-06-01", "2024-06-08"]
    records = [
        make_record(n, demand_date=day, demand="40", region="N")
        for n, day in enumerate(days)
    ]
    forecast = {
        "forecast_id": 1,
        "row_id": 0,
        "model_name": "m",
        "issued_at": datetime(2024, 5, 1),
    }
    forecast |= {"drug": "A", "region": "N", "predicted_demand": 10.0}
    write_input(table_path(tmp_path, "demand_records"), "demand_records", records)
    write_input(table_path(tmp_path, "forecast_log"), "forecast_log", [forecast])
    assert_same_rows(
        get_all_queries()["achieved_service_levels"](spark, str(tmp_path)),
        [("m", "A", "N", 70.0, 2, 1, 0.5)],
    )


def test_backtest_computes_orders_lost_sales_and_stock_on_hand(spark, june, store):
    recommendations = [
        ("m", "A", "N", 60.0, 20.0),
        ("m", "B", "N", 5.0, 3.0),
        ("m", "C", "N", 5.0, 0.0),
    ]
    result_df = run_backtest(
        create_local_dataframe(spark, recommendations, RECOMMENDATIONS_SCHEMA),
        june,
        store,
    )
    # End-of-day stock for drug A is 10, 10, 0, 0, 0, 0, 0, 60, 20 and 40 units.
    expected_a = (3, 120.0, 115.0, 15.0, 1, 14.0, 40.0, 40.0)
    expected_b = (1, 3.0, 0.0, 0.0, 0, 5.9, 8.0, 0.0)
    assert_same_rows(
        result_df, [recommendations[0] + expected_a, recommendations[1] + expected_b]
    )
    orders = [("A", 1, 60.0), ("A", 3, 20.0), ("A", 9, 40.0), ("B", 1, 3.0)]
    expected_orders = [
        ("m", drug, "N", date(2024, 6, day), date(2024, 6, day + 7), units)
        for drug, day, units in orders
    ]
    assert_same_rows(store[ORDERS_TABLE].read(), expected_orders)
