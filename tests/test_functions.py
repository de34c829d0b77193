"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apothecast.functions import codes, dates, lexicons, numbers, text
from apothecast.operators.signals import add_signals
from apothecast.settings import Signal
from apothecast.sources.inputs import create_local_dataframe


def evaluate(spark, expression, values, data_type="string") -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def check(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_accepts_only_valid_iso_dates_and_timestamps(spark):
    valid = [
        "2020-02-29",
        " 2020-02-29 ",
        "2020-02-29T23:59:59",
        "1678-01-01",
        "2261-12-31 23:59:59",
    ]
    invalid = [
        None,
        "",
        "bad",
        "2020-02-30",
        "2021-02-29",
        "1677-12-31",
        "2262-01-01",
        "2020-1-1",
        "2020-01",
    ]
    invalid += [
        "2020-01-01 24:00:00",
        "2020-01-01 10:00",
        "2020-01-01T10:00:00Z",
        "\t2020-01-01",
        "2020-01-01\n",
    ]
    check(
        spark,
        dates.is_valid_date("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_converts_custom_date_formats_to_iso(spark):
    cases = {
        "14/03/2022": "2022-03-14",
        "2022-03-14 10:00:00": "2022-03-14 10:00:00",
        "soon": "soon",
        None: None,
    }
    check(spark, dates.to_iso_date("x", ["dd/MM/yyyy"]), cases)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    parts = F.array(*dates.calendar_parts("x").values())
    cases = {
        datetime(2021, 1, 1): [2021, 1, 1, 1, 53],
        datetime(2024, 12, 30, 23): [2024, 12, 365, 4, 1],
    }
    check(spark, parts, cases, "timestamp_ntz")


def test_excel_serial_date_conversion_is_time_zone_independent(spark):
    cases = {
        43831.0: "2020-01-01 00:00:00",
        43831.999999: "2020-01-02 00:00:00",
        43408.02083333: "2018-11-04 00:30:00",
    }
    cases |= {-1.5: "1899-12-28 12:00:00", 1e300: None, None: None}
    cases |= {
        -81082.0: None,
        -81081.0: "1678-01-01 00:00:00",
        132219.0: "2261-12-31 00:00:00",
        132220.0: None,
    }
    check(spark, dates.serial_to_iso(F.col("x")), cases, "double")


def test_malformed_numbers_parse_to_null(spark):
    cases = {" 12 ": 12.0, "37.": 37.0, ".5": 0.5, "+4E1": 40.0, "-1e-2": -0.01}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "12d",
        "0x1F",
        "1,250",
        "65+",
        "1e999",
        "\t1",
        "1\n",
        "١٢",
        "1.2.3",
    ]
    check(spark, numbers.parse_number("x"), cases | dict.fromkeys(invalid))
    check(
        spark,
        numbers.parse_integer("x"),
        {"-1": -1, "+2": 2, "1.0": None, "yes": None, "9" * 12: None},
    )


@pytest.mark.parametrize(
    ("bound", "expected"),
    [
        (10.0, [0.0, 0.0, 5.0, 10.0, None]),
        (-3.0, [-3.0, -1.0, 0.0, 0.0, None]),
        (None, [None] * 5),
    ],
)
def test_clipping_preserves_nulls_and_accepts_negative_bound(spark, bound, expected):
    clipped = numbers.clip_to_bound("x", F.lit(bound).cast("double"))
    assert evaluate(spark, clipped, [-5.0, -1.0, 5.0, 50.0, None], "double") == expected


def test_ties_round_to_even_despite_summation_error(spark):
    check(
        spark,
        numbers.round_half_even("x"),
        {2.5: 2.0, 3.5: 4.0, 2.5 + 1e-12: 2.0, 2.500001: 3.0, -2.5: -2.0},
        "double",
    )
    check(
        spark,
        numbers.round_half_even("x", 2),
        {1.015: 1.02, 1.025: 1.02, 2.675: 2.68, None: None},
        "double",
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.integers(0, 10**6).map(lambda n: n / 1000),
        min_size=1,
        max_size=50,
    )
)
def test_rounding_without_tolerance_matches_numpy(spark, values):
    assert (
        evaluate(spark, numbers.round_half_even("x", 2, 0), values, "double")
        == np.round(values, 2).tolist()
    )


def test_normalises_codes_and_flags(spark):
    cases = {
        "A!001": "A1001",
        "\tA!!02\u00a0": "A1102",
        " a b ": "a b",
        " ": "",
        None: "Unknown",
    }
    check(spark, codes.repair_code("x"), cases)
    check(spark, codes.binary_flag("x"), {0: 0, 1: 1, 2: 1, -1: 1, None: 1}, "int")
    check(
        spark,
        codes.binary_flag("x", off="", missing=0),
        {"No": 1, "0": 1, "": 0, None: 0},
    )


def test_tokenize_extracts_runs_of_at_least_three_ascii_letters(spark):
    cases = {
        "COVID-19 flu, an FDA-ok drug": ["covid", "flu", "fda", "drug"],
        "pénurie": ["nurie"],
        "": [],
        None: [],
    }
    check(spark, text.tokenize("x"), cases)


def test_combine_text_preserves_separators_around_nulls(spark):
    check(
        spark,
        text.combine_text(F.lit("a"), "x", F.lit("b")),
        {None: "a  b", " x": "a  x b"},
    )


def test_majority_vote_falls_back_to_neutral(spark):
    df = create_local_dataframe(
        spark, ["PPN", "PNP", "NPP", "PNX"], "a string, b string, c string"
    )
    assert [
        row[0] for row in df.select(text.majority_vote(["a", "b", "c"])).collect()
    ] == ["P", "P", "P", "Neutral"]


# All headlines are synthetic.
@pytest.mark.parametrize(
    ("lexicon", "headline", "score", "label"),
    [
        (lexicons.FULL_SENTIMENT, "Agency approves new antibiotic", 1.0, "Positive"),
        (
            lexicons.LOADING_SENTIMENT,
            "Urban clinics launch new drug programme",
            1 / 3,
            "Positive",
        ),
        (
            lexicons.LOADING_SENTIMENT,
            "Growth slows as concern over expired stock rises",
            0.0,
            "Neutral",
        ),
        (
            lexicons.FULL_SENTIMENT,
            "Growth slows as concern over expired stock rises",
            -1 / 3,
            "Negative",
        ),
        (
            lexicons.NOTEBOOK_SENTIMENT,
            "Growth slows as concern over expired stock rises",
            1.0,
            "Positive",
        ),
        (
            lexicons.DEMAND_DRIVERS,
            "Regulator approves batch RECALL after recall",
            1 / 3,
            "Boost",
        ),
        (lexicons.NOTEBOOK_DRIVERS, "Regulator approves batch recall", 0.0, "Neutral"),
        (lexicons.DEMAND_DRIVERS, "supply\tchain", 0.0, "Neutral"),
        (lexicons.DEMAND_DRIVERS, None, 0.0, "Neutral"),
    ],
)
def test_keywords_match_as_substrings(spark, lexicon, headline, score, label):
    signal = Signal(lexicon, "label", "vote", texts=("body",), scored=True)
    row = add_signals(
        create_local_dataframe(spark, [(headline,)], "body string"), signal
    ).first()
    assert (row.body_score, row.body_label, row.vote) == (
        pytest.approx(score),
        label,
        label,
    )
