"""Test operators on small inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from apothecast.operators import (
    evaluation,
    features,
    inventory,
    summaries,
    text_effects,
)
from apothecast.operators.cleaning import clean_records
from apothecast.operators.facts import build_facts
from apothecast.operators.keyword_lists import score_keyword_lists
from apothecast.operators.phrases import (
    ngram_documents,
    top_phrases,
    top_phrases_per_group,
)
from apothecast.operators.quantiles import Histogram
from apothecast.queries import data
from apothecast.schemas import MissingColumnsError
from apothecast.settings import InventoryPolicy
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    make_record,
)

PREDICTIONS_SCHEMA = "model_name string, actual_demand double, predicted_demand double"


def test_outliers_are_clipped_to_per_drug_bounds(spark):
    demands = ["-5", *map(str, range(1, 20)), "10000000", None]
    rows = [make_record(n, demand=demand) for n, demand in enumerate(demands)]
    rows += [
        make_record(90, demand="7", drug=None),
        make_record(91, demand="1e9", demand_date="never"),
    ]
    cleaned_df = clean_records(make_input_df(spark, "demand_records", rows)).select(
        "row_id", "demand"
    )
    assert_same_rows(
        cleaned_df, [*enumerate([*map(float, range(20)), 73.0, None]), (90, None)]
    )


def test_missing_values_are_imputed_with_global_or_per_drug_median(spark):
    raw_values = [("10", "10"), (None, None), ("30", "20"), ("50", "junk")]
    rows = [
        make_record(n, demand=demand, prescription_volume=volume)
        for n, (demand, volume) in enumerate(raw_values)
    ]
    facts_df = build_facts(
        make_input_df(spark, "demand_records", [*rows, make_record(4, drug="B")])
    )
    expected = [
        (0, 10.0, 30.0, 30.0),
        (1, 15.0, 10.0, 10.0),
        (2, 20.0, 30.0, 10.0),
        (3, 15.0, 30.0, 20.0),
    ]
    expected.append((4, None, 30.0, 30.0))
    assert_same_rows(
        facts_df.select(
            "row_id", "prescription_volume", "demand_lag_1", "demand_rolling_7d"
        ),
        expected,
    )


def test_missing_columns_fail_fast_with_column_names(spark):
    records_df = make_input_df(spark, "demand_records", [make_record(1)])
    with pytest.raises(MissingColumnsError, match="region, age$"):
        build_facts(records_df.drop("age", "region"))
    with pytest.raises(MissingColumnsError, match="demand_lag_1"):
        features.feature_matrix(records_df)


def test_trend_is_null_for_month_without_demand(spark):
    rows = [
        make_record(1, demand="4"),
        make_record(2, demand="6"),
        make_record(3, drug="B", demand="7", demand_date="2024-03-09"),
    ]
    trend_df = summaries.monthly_trend(
        clean_records(make_input_df(spark, "demand_records", rows))
    )
    assert_same_rows(
        summaries.pivot_trend_by_drug(trend_df, ["A", "B"]),
        [("2024-01", 5.0, None), ("2024-03", None, 7.0)],
    )


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    rows = [("spike", x) for x in (1.0, 2.0, 3.0, 4.0, 100.0)] + [
        ("fence", x) for x in (1.0, 2.0, 3.0, 4.0, 7.0)
    ]
    histogram = Histogram.of(
        create_local_dataframe(spark, [*rows, ("none", None)], "drug string, x double"),
        ["drug"],
        "x",
    )
    expected = [
        ("spike", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
        ("fence", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
    ]
    assert_same_rows(summaries.box_stats(histogram), expected)


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 5.0, 0.1),
        (4.0, 3.0, 0.1),
        (9.0, None, 0.1),
        (None, 7.0, 0.1),
    ]
    correlation_df = text_effects.correlation_matrix(
        create_local_dataframe(spark, rows, "a double, b double, c double"), "abc"
    )
    pair_stats = {row[:2]: row[2:] for row in correlation_df.collect()}
    assert (
        pair_stats["a", "b"]
        == pair_stats["b", "a"]
        == (3, pytest.approx(0.3273, abs=1e-4))
    )
    assert (pair_stats["a", "a"], pair_stats["a", "c"], pair_stats["c", "c"]) == (
        (4, 1.0),
        (4, None),
        (5, None),
    )


def test_ngrams_span_removed_stop_words_and_require_enough_tokens(spark):
    texts_df = create_local_dataframe(
        spark, enumerate(["ban the new drug", "ban", None]), "row_id int, x string"
    )
    expected = [(0, 2, ["ban new", "new drug"]), (0, 3, ["ban new drug"])]
    expected += [(row_id, size, []) for row_id in (1, 2) for size in (2, 3)]
    assert_same_rows(
        ngram_documents(texts_df, ["row_id"], "x", ["the"], [2, 3]), expected
    )


def test_empty_documents_count_towards_mean_tfidf(spark):
    texts = ["pain reliever demand", "pain the reliever", ""]
    documents_df = ngram_documents(
        create_local_dataframe(spark, enumerate(texts), "row_id int, x string"),
        ["row_id"],
        "x",
        ["the"],
        [2],
    )
    expected = [("pain reliever", 1, 0.5351), ("reliever demand", 2, 0.2653)]
    assert_same_rows(top_phrases(documents_df, 5), expected)
    per_size_df = top_phrases_per_group(documents_df, ["row_id"], ["ngram_size"], 5)
    assert_same_rows(per_size_df, [(2, *row) for row in expected])
    assert_same_rows(
        top_phrases(documents_df, 5, vocabulary_size=1), [("pain reliever", 1, 0.6667)]
    )
    assert top_phrases(documents_df.filter("row_id = 2"), 5).collect() == []


def test_keyword_scores_match_sql_when_large_keyword_table_is_joined(
    spark, awkward, either_scale
):
    scores_df = score_keyword_lists(
        data.records(spark, awkward),
        data.table(spark, awkward, "keyword_lists"),
        max_inlined=3,
    )
    assert_matches_sql(scores_df, "custom_keyword_scores", awkward)


def test_unseen_categories_share_next_code_and_null_sorts_last(spark):
    rows = [("train", category) for category in ("a", "b", "b", None)] + [
        ("test", category) for category in ("b", "B", "d")
    ]
    codes_df = features.category_codes(
        create_local_dataframe(spark, rows, "split_name string, drug string"), ["drug"]
    )
    expected = [
        ("B", 0, 1, 3, 0),
        ("a", 1, 0, 0, None),
        ("b", 2, 1, 1, 1),
        ("d", 0, 1, 3, 2),
        (None, 1, 0, 2, None),
    ]
    assert_same_rows(codes_df.drop("feature"), expected)


def test_standardize_uses_training_statistics(spark):
    df = create_local_dataframe(
        spark,
        [("train", 1, 7), ("train", 3, 7), ("test", 5, 9)],
        "split_name string, x int, flat int",
    )
    assert_same_rows(
        features.standardize(df, ["x", "flat"]),
        [("train", -1.0, 0.0), ("train", 1.0, 0.0), ("test", 3.0, 2.0)],
    )


def test_metrics_handle_zero_and_constant_actuals(spark):
    rows = [
        ("varied", actual, predicted)
        for actual, predicted in ((0.0, 2.0), (10.0, 8.0), (20.0, 25.0), (30.0, 30.0))
    ]
    rows += [("baseline", 0.1, 0.1)] * 3 + [("zeros", 0.0, 5.0)] * 2
    expected = [
        ("varied", 4, 2.25, 2.87, 0.934, 15.0, True),
        ("baseline", 3, 0.0, 0.0, 1.0, 0.0, False),
        ("zeros", 2, 5.0, 5.0, 0.0, None, False),
    ]
    assert_same_rows(
        evaluation.model_metrics(
            create_local_dataframe(spark, rows, PREDICTIONS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize(("preference", "best"), [((), "a"), (("b", "a"), "b")])
def test_model_ties_after_rounding_are_broken_by_preference_then_name(
    spark, preference, best
):
    predictions_df = create_local_dataframe(
        spark,
        [("a", 0.0, 1.004), ("b", 0.0, 1.003), ("c", 0.0, 1.001)],
        PREDICTIONS_SCHEMA,
    )
    assert (
        evaluation.best_model_name(
            evaluation.model_metrics(predictions_df, preference=preference)
        )
        == best
    )


def test_stock_levels_use_forecast_mean_and_stddev(spark):
    rows = [("A", "East", x) for x in (70.0, 80.0, 90.0)] + [
        ("A", "", 1.5),
        (None, "East", 9.0),
        ("A", None, 9.0),
    ]
    forecasts_df = create_local_dataframe(
        spark, rows, "drug string, region string, predicted_demand double"
    )
    default_policy_df = inventory.inventory_policy(forecasts_df)
    assert_same_rows(
        default_policy_df,
        [
            ("A", "East", 3, 80.0, 10.0, 44.0, 604.0, 1120.0),
            ("A", "", 1, 1.5, 0.0, 0.0, 10.0, 21.0),
        ],
    )
    assert_same_rows(
        inventory.highest_priority(default_policy_df), [("A", "East", 604.0, 2)]
    )
    custom_policy_df = inventory.inventory_policy(
        forecasts_df, policy=InventoryPolicy(service_z=2.0, lead_days=4, cover_days=10)
    )
    assert tuple(custom_policy_df.filter("region = 'East'").first())[-3:] == (
        40.0,
        360.0,
        800.0,
    )


def test_stock_levels_are_rounded_to_whole_units(spark):
    stats_df = create_local_dataframe(
        spark,
        [(84.37, 27.0), (92.58, 30.04), (71.54, 14.24)],
        "mean double, deviation double",
    )
    levels_df = inventory.recommend(stats_df).select(
        "safety_stock", "reorder_point", "optimal_order_qty"
    )
    assert_same_rows(
        levels_df,
        [(118.0, 708.0, 1181.0), (131.0, 779.0, 1296.0), (62.0, 563.0, 1002.0)],
    )
