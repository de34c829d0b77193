"""Tests for workbook parsing and loading, using generated xlsx files that include corrupt ones."""

from __future__ import annotations

import tracemalloc
from datetime import datetime

import pytest

from apothecast.plans.etl import (
    FACTS_TABLE,
    MONTHLY_TABLE,
    REJECTED_WORKBOOKS_TABLE,
    run_workbook_etl,
)
from apothecast.queries import data
from apothecast.queries.workbooks import (
    workbook_audit,
    workbook_lookup_scan,
    workbook_main_scan,
)
from apothecast.schemas import SHEET_SCHEMA
from apothecast.sources import workbooks
from apothecast.sources.inputs import table_path
from apothecast.sources.workbooks import CHUNK_ROWS, HEADERS, REQUIRED_HEADERS
from tests.awkward import make_edge_case_tables, make_demand_workbook, make_upload
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    write_input,
)
from tests.xlsx_files import RawCell, workbook

ERROR = RawCell("e", "<v>#N/A</v>")
LOOKUP_SHEET = {"Lookup Data": {1: ["Code"], 2: ["K1"]}}


def parse_workbook_contents(spark, *contents):
    uploads = [
        make_upload(n, f"{n}.xlsx", 1, content) for n, content in enumerate(contents)
    ]
    return workbooks.parse_workbooks(make_input_df(spark, "demand_workbooks", uploads))


def test_audit_reports_first_validation_failure(spark):
    main_sheet = {
        "Main": {
            1: [*REQUIRED_HEADERS, None, "Extra"],
            2: ["x"],
            3: ["", ERROR],
            9: [None, 0],
        }
    }
    valid = workbook(LOOKUP_SHEET | main_sheet)
    bad_header = workbook(
        LOOKUP_SHEET | {"Main": {1: ["date", *REQUIRED_HEADERS[1:-1]]}}
    )
    missing_header = workbook({"Lookup Data": {}, "Main": {2: REQUIRED_HEADERS}})
    cases = {
        valid: ("ok", "", 15, 2, 1),
        None: ("unreadable", None, None, None, None),
        b"": ("unreadable", None, None, None, None),
        valid[:-40]: ("unreadable", None, None, None, None),
        workbook(LOOKUP_SHEET | {"Main": {1: [RawCell("n", "<v>")]}}): (
            "unreadable",
            None,
            None,
            None,
            None,
        ),
        workbook(LOOKUP_SHEET | {"main": main_sheet["Main"]}): (
            "no_main",
            None,
            None,
            None,
            1,
        ),
        workbook(main_sheet): ("no_lookup", "", 15, 2, None),
        bad_header: ("bad_header", "Date,Press_Release", 13, 0, 1),
        missing_header: ("bad_header", ",".join(REQUIRED_HEADERS), 0, 1, 0),
    }
    audit_df = workbooks.audit_workbooks(parse_workbook_contents(spark, *cases)).drop(
        "file_name", "uploaded_at"
    )
    assert_same_rows(
        audit_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_parses_stored_text_for_all_cell_types(spark):
    rich_text_cell = RawCell(
        "inlineStr",
        "<is><r><rPr><b/></rPr><t>Bold </t></r><r><t>text</t></r><rPh><t>reading</t></rPh></is>",
    )
    rows = {
        1: ["Promotion", "Demand", "Date", "Drug", *[None] * 24, *REQUIRED_HEADERS],
        2: [
            True,
            RawCell("n", "<f>1+2</f><v>3.50</v>"),
            43831.5,
            rich_text_cell,
            *[None] * 24,
            "ignored twin",
        ],
        5: ["yes", ERROR, "43831", " padded "],
        6: [1.5, "", 9e9, RawCell("str", '<f>"a"</f><v>cached</v>')],
        7: [None, None, True],
    }
    expected = [
        (2, 1, "3.50", "2020-01-01 12:00:00", "Bold text", None),
        (5, None, None, "43831", " padded ", None),
        (6, None, None, None, "cached", None),
        (7, None, None, "1", None, None),
    ]
    chunks = parse_workbook_contents(
        spark,
        *(workbook(LOOKUP_SHEET | {"Main": rows}, shared) for shared in (True, False)),
    )
    result_df = workbooks.main_rows(chunks).select(
        "sheet_row", "promotion", "demand", "demand_date", "drug", "weekday_num"
    )
    assert_same_rows(result_df, expected * 2)


def test_long_sheet_is_fully_read_in_chunks(spark):
    count = 2 * CHUNK_ROWS + 3
    chunks = parse_workbook_contents(
        spark, make_demand_workbook([{"demand": str(n)} for n in range(count)])
    )
    assert_same_rows(
        workbooks.main_rows(chunks).select("sheet_row", "demand"),
        [(n + 2, str(n)) for n in range(count)],
    )
    assert_same_rows(
        workbooks.audit_workbooks(chunks).select("main_rows", "lookup_rows"),
        [(count, 1)],
    )


def test_extracts_lookup_cells_with_headers_regardless_of_main_sheet(spark):
    content = workbook(
        {
            "Lookup Data": {
                1: ["Code", None, "Date"],
                3: ["K1", False, 43831, "far"],
                4: ["", ERROR],
            }
        }
    )
    expected = [
        (0, 3, 1, "Code", "K1"),
        (0, 3, 2, None, "0"),
        (0, 3, 3, "Date", "43831"),
        (0, 3, 4, None, "far"),
    ]
    assert_same_rows(
        workbooks.extract_lookup_cells(
            parse_workbook_contents(spark, content, b"junk")
        ),
        expected,
    )


def test_workbook_etl_matches_record_etl_on_latest_uploads(
    spark, awkward, store, tmp_path
):
    source_rows = make_edge_case_tables()["demand_records"]
    rows_by_workbook = {2: source_rows[30:90], 4: source_rows[90:150]}
    records = [
        {name: row[name] for name in SHEET_SCHEMA if row[name] != ""}
        | {"row_id": 1000 * workbook_id + sheet_row, "loaded_at": datetime(2024, 1, 1)}
        for workbook_id, rows in rows_by_workbook.items()
        for sheet_row, row in enumerate(rows, start=2)
    ]
    write_input(table_path(tmp_path, "demand_records"), "demand_records", records)
    report = run_workbook_etl(data.table(spark, awkward, "demand_workbooks"), store)
    facts = (
        store[FACTS_TABLE]
        .read()
        .selectExpr(
            "1000 * workbook_id + sheet_row AS row_id",
            "* EXCEPT (workbook_id, sheet_row)",
        )
    )
    assert_matches_sql(facts, "demand_etl", tmp_path)
    assert_matches_sql(store[MONTHLY_TABLE].read(), "monthly_demand_summary", tmp_path)
    assert_same_rows(
        store[REJECTED_WORKBOOKS_TABLE].read().select("workbook_id", "status"),
        [(3, "unreadable")],
    )
    assert (
        report.workbooks_loaded,
        report.workbooks_rejected,
        report.lookup_rows_read,
    ) == (2, 1, 2)
    assert (report.load.rows_read, report.load.rows_written) == (120, facts.count())


@pytest.mark.parametrize(("count", "column"), [(2_500, "XFD"), (40_000, "A")])
def test_wide_or_long_sheet_is_read_with_bounded_memory(count, column):
    rows = dict.fromkeys(range(2, count + 2), [RawCell("n", "<v>1</v>", column)])
    content = workbook(LOOKUP_SHEET | {"Main": {1: REQUIRED_HEADERS, **rows}})
    tracemalloc.start()
    rows_read = sum(
        len(chunk["main_rows"])
        for chunk in workbooks._iter_chunks({"file_bytes": content})
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows_read == count and peak_bytes < 12_000_000


def test_read_folder_assigns_workbook_ids_by_relative_path(spark, tmp_path):
    names = ["MAY.XLSX", "north region/april.xlsx", "north region/may.xlsx"]
    for folder, write_order in (
        (tmp_path / "first", names),
        (tmp_path / "a copy" / "deeper", names[::-1]),
    ):
        (folder / "north region").mkdir(parents=True)
        (folder / "notes.txt").write_text("not a workbook")
        for name in write_order:
            (folder / name).write_bytes(
                workbook(
                    LOOKUP_SHEET | {"Main": {1: [*HEADERS.values()], 2: [1, name]}}
                )
            )
        result_df = workbooks.main_rows(
            workbooks.parse_workbooks(workbooks.read_folder(spark, f"{folder}/"))
        )
        expected = [
            (workbook_id, name, 2, name) for workbook_id, name in enumerate(names, 1)
        ]
        assert_same_rows(
            result_df.select("workbook_id", "file_name", "sheet_row", "drug"), expected
        )


def test_sample_scan_row_counts_match_audit(spark, sample):
    audit_rows = workbook_audit(spark, sample).collect()
    main_counts = workbook_main_scan(spark, sample).groupBy("workbook_id").count()
    lookup_rows = (
        workbook_lookup_scan(spark, sample)
        .select("workbook_id", "sheet_row")
        .distinct()
    )
    lookup_counts = lookup_rows.groupBy("workbook_id").count()
    assert any(row.status == "ok" for row in audit_rows)
    assert_same_rows(
        main_counts,
        [
            (row.workbook_id, row.main_rows)
            for row in audit_rows
            if row.status == "ok" and row.main_rows
        ],
    )
    assert_same_rows(
        lookup_counts,
        [(row.workbook_id, row.lookup_rows) for row in audit_rows if row.lookup_rows],
    )
