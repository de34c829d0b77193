"""Small input tables covering edge cases. All names, news and corrupted cells are synthetic test data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from apothecast.schemas import SHEET_SCHEMA
from apothecast.sources.workbooks import HEADERS
from tests.xlsx_files import workbook

DRUGS = ["Hot"] * 6 + ["hot", "Hot ", "Édel", "Zed", "Zed", "", "😀", "～", None]
REGIONS = [
    "North",
    "North",
    "Far, Isles",
    ' "Quoted" ',
    "Île",
    "",
    "Unknown",
    "two\nlines",
    None,
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "14/03/2022",
    "9999-12-31",
    "2024-01-01 24:00:00",
    "2024-01-01\n",
    "2024-1-1",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "12d",
    "1,250",
    "1e999",
    "-5",
    "0",
    " 12 ",
    "37.",
    ".5",
    "8E1",
    "9000000",
]
SIDES = ["up", "down", "down", "Up"]
WORDS = "Approves new drug urban RECALL supply chain trial the and of relief winter Pénurie 15% a.b it's".split()


def make_demand_workbook(records: Sequence[dict]) -> bytes:
    """Build a valid workbook with ``records`` in the Main sheet, starting at row 2."""
    rows = {
        row_num: [record.get(name) for name in SHEET_SCHEMA]
        for row_num, record in enumerate(records, start=2)
    }
    return workbook(
        {
            "Main": {1: list(HEADERS.values()), **rows},
            "Lookup Data": {1: ["Code"], 2: ["K1"]},
        }
    )


def make_upload(
    workbook_id: int, file_name: str, day: int, content: bytes | None
) -> dict:
    """Build one row of the ``demand_workbooks`` table."""
    uploaded_at = datetime(2024, 1, day)
    return {
        "workbook_id": workbook_id,
        "file_name": file_name,
        "uploaded_at": uploaded_at,
        "file_bytes": content,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    sheet_rows = [_random_sheet_row(rng) for _ in range(420)]
    sheet_rows += [
        _random_sheet_row(rng) | {"drug": "Negative", "demand": str(-rng.randint(7, 8))}
        for _ in range(8)
    ]
    sheet_rows += [
        _random_sheet_row(rng) | {"drug": "Constant", "demand": "0.1"}
        for _ in range(40)
    ]
    sheet_rows += [
        _random_sheet_row(rng)
        | {"drug": "Blank", "demand": None, "prescription_volume": None}
        for _ in range(4)
    ]
    sheet_rows += [
        {"drug": "Newcomer", "demand_date": "2024-06-01", "demand": "3"},
        {},
        *sheet_rows[:15],
    ]
    row_ids = rng.sample(range(-50, 5000), len(sheet_rows))
    records = [
        row | {"row_id": row_id, "loaded_at": _random_timestamp(rng)}
        for row, row_id in zip(sheet_rows, row_ids)
    ]
    referenced_ids = [*row_ids[:90], 9001, 9002]
    corrections = [
        _random_sheet_row(rng)
        | {"correction_id": n, "row_id": rng.choice(referenced_ids[-30:])}
        | {"changed_at": datetime(2024, 1, rng.randint(1, 3))}
        | {"change_kind": rng.choice(["upsert", "upsert", "delete", "Delete", None])}
        for n in range(90)
    ]
    forecasts = [
        {
            "forecast_id": n,
            "row_id": rng.choice(referenced_ids),
            "model_name": rng.choice(["baseline", "Baseline", "canopy"]),
            "issued_at": datetime(2024, 6, rng.randint(1, 3)),
            "drug": rng.choice(DRUGS),
            "region": rng.choice(REGIONS),
            "predicted_demand": rng.choice(
                [None, math.nan, math.inf, -4.5, *[rng.randrange(99_000) / 1000] * 9]
            ),
        }
        for n in range(450)
    ]
    news = [_random_news_item(rng, n) for n in range(260)]
    keywords = [
        "approve",
        "approve",
        "RECALL",
        "15%",
        "a.b",
        "pénurie",
        "it's",
        "e",
        " t",
        "\\",
        "${x}",
        "",
        None,
    ]
    return {
        "demand_records": records,
        "demand_corrections": corrections + corrections[:10],
        "forecast_log": forecasts + forecasts[:30],
        "news_feed": news + news[:30],
        "demand_workbooks": [
            make_upload(1, "a.xlsx", 1, make_demand_workbook(sheet_rows[:30])),
            make_upload(2, "a.xlsx", 2, make_demand_workbook(sheet_rows[30:90])),
            make_upload(3, "a.xlsx", 3, b"not a workbook"),
            make_upload(4, "b.xlsx", 1, make_demand_workbook(sheet_rows[90:150])),
        ],
        "keyword_lists": [
            {
                "entry_id": n,
                "list_name": rng.choice("ab"),
                "side": rng.choice(SIDES),
                "keyword": word,
            }
            for n, word in enumerate(keywords * 2)
        ],
        "stop_words": [{"word": word} for word in ("the", "and", "of")],
        "documents": [
            {
                "doc_id": n,
                "lang": rng.choice(["en", "EN", "", None]),
                "text": _random_text(rng),
            }
            for n in range(60)
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(
        days=2 * rng.randrange(200), hours=rng.choice([0, 0, 0, 7, 23])
    )


def _number(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.2 else str(rng.randint(1, 90))
    )


def _random_text(rng: Random) -> str | None:
    separator = rng.choice([" ", " ", "\t", "-"])
    return (
        None
        if rng.random() < 0.2
        else separator.join(rng.choices(WORDS, k=rng.randrange(9)))
    )


def _random_sheet_row(rng: Random) -> dict:
    timestamp = _random_timestamp(rng)
    valid_dates = [
        timestamp.date().isoformat(),
        timestamp.isoformat(),
        f" {timestamp} ",
    ]
    return {
        "demand_date": rng.choice(
            INVALID_DATES if rng.random() < 0.08 else valid_dates
        ),
        "drug": rng.choice(DRUGS),
        "demand": _number(rng),
        "region": rng.choice(REGIONS),
        "season": rng.choice(["Winter", "Fall", "Autumn", "winter", " Spring", None]),
        "month_name": rng.choice(["Jan", None]),
        "weekday_num": rng.choice([0, 3, 6, None]),
        "promotion": rng.choice([0, 0, 1, 2, -1, None]),
        "prescription_volume": _number(rng),
        "age_group": rng.choice(
            ["G1130", "G!!30", "\tG1145\u00a0", "\u3000g 1 ", "  ", "", None]
        ),
        "age": rng.choice(["33", "61", "65+", None]),
        "drug_type": rng.choice(["T1", "T2", None]),
        "category": rng.choice(["K1", "", None]),
        **{
            column: _random_text(rng)
            for column in ("event_text", "market_news", "press_release")
        },
    }


def _random_news_item(rng: Random, news_id: int) -> dict:
    published_at = _random_timestamp(rng) + timedelta(days=rng.randrange(2))
    return {
        "news_id": news_id,
        "published_at": None if rng.random() < 0.05 else published_at,
        "received_at": published_at
        + timedelta(hours=rng.choice([-30, 0, 1, 24, 100, 400])),
        "channel": rng.choice(["event", None]),
        "drugs": None if rng.random() < 0.1 else rng.choices(DRUGS, k=rng.randrange(4)),
        "body": _random_text(rng),
    }
