"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pytest

from apothecast.queries import data, estimates
from tests.helpers import run_sql, get_sample_dir


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_sample_dir("sf0.01")


def assert_near_rank(values, estimate: float, quantile: float) -> None:
    rank_tolerance = 0.001 * len(values) + 1
    assert (values < estimate - 1e-9).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate + 1e-9).sum() >= quantile * len(values) - rank_tolerance


def dated_texts(data_dir: str):
    return (
        run_sql("cleaned_records", data_dir)
        .df()
        .merge(run_sql("combined_texts", data_dir).df())
    )


def test_clip_bounds(spark, folder):
    groups = dict(
        iter(
            run_sql("dated_measures", folder)
            .df()
            .dropna(subset="demand")
            .groupby("drug")
            .demand
        )
    )
    rows = estimates.approx_clip_bounds(spark, folder).collect()
    assert {row.drug: row.value_count for row in rows} == {
        drug: len(values) for drug, values in groups.items()
    }
    for row in rows:
        assert row.upper_bound == row.p95 + 3 * (row.p95 - row.p05)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_rank(groups[row.drug], estimate, quantile)


def test_error_quantiles(spark, folder):
    groups = dict(
        iter(
            run_sql("forecast_pairs", folder)
            .df()
            .groupby(["model_name", "region"])
            .miss
        )
    )
    rows = estimates.approx_error_quantiles(spark, folder).collect()
    assert {row[:2]: row.pair_count for row in rows} == {
        key: len(errors) for key, errors in groups.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99)):
            assert_near_rank(groups[row[:2]].abs(), estimate, quantile)


def test_distinct_counts(spark, folder):
    records = dated_texts(folder)
    periods = {"all": records} | {
        str(year): rows for year, rows in records.groupby("year_num")
    }
    actual = estimates.approx_distinct_profile(spark, folder).collect()
    assert {row.period_name: row.row_count for row in actual} == {
        name: len(rows) for name, rows in periods.items()
    }
    for row in actual:
        for estimate, columns in zip(
            row[2:], (["drug"], ["drug", "region"], ["combined_text"])
        ):
            exact_count = len(
                periods[row.period_name][columns].dropna().drop_duplicates()
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_frequent_bigrams(spark, folder):
    stop_words = set(data.stop_words(spark, folder))
    exact_counts = Counter(
        " ".join(bigram)
        for text in dated_texts(folder).combined_text
        for bigram in pairwise(
            word
            for word in re.findall("[a-z]{3,}", text.lower())
            if word not in stop_words
        )
    )
    total = exact_counts.total()
    actual = {
        row.phrase: row
        for row in estimates.approx_bigram_vocabulary(spark, folder).collect()
    }
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.001 * total
    } <= set(actual)
    for phrase, row in actual.items():
        assert exact_counts[phrase] >= 0.0005 * total and row.total_count == total
        assert abs(row.estimated_count - exact_counts[phrase]) <= 0.0005 * total
