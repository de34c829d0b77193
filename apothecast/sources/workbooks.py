"""Parse uploaded demand workbooks in parallel, one file per call, then validate and transform them with Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apothecast.functions import alias_columns
from apothecast.functions.dates import serial_to_iso
from apothecast.functions.numbers import parse_integer, parse_number
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import latest_per_key
from apothecast.operators.series import add_row_numbers
from apothecast.schemas import INPUT_SCHEMAS, SHEET_SCHEMA, require_columns
from apothecast.sources.files import Files
from apothecast.sources.inputs import repartition_if_small
from apothecast.sources.xlsx import SheetRow, Workbook

SHEETS = {"main": "Main", "lookup": "Lookup Data"}

# Maps each raw table column to its header in row 1 of the Main sheet.
HEADERS = {
    "demand_date": "Date",
    "drug": "Drug",
    "demand": "Demand",
    "region": "Region",
    "season": "Season",
    "month_name": "Month",
    "weekday_num": "Weekday",
    "promotion": "Promotion",
    "prescription_volume": "Prescription_Volume",
    "age_group": "age_group",
    "age": "Age",
    "drug_type": "Drug_Type",
    "category": "Category",
    "event_text": "Event",
    "market_news": "Market_News",
    "press_release": "Press_Release",
}
REQUIRED_HEADERS = [
    header for header in HEADERS.values() if header not in ("Month", "Weekday")
]
UPLOAD_ORDER_COLUMNS = ("uploaded_at", "workbook_id")
CHUNK_ROWS = 5_000

_CHUNK_BYTES = 8 * 1024 * 1024
_BYTES_PER_CELL = 64
_ROWS_TYPE = (
    "array<struct<sheet_row: int, cells: map<int, string>, numeric: array<int>>>"
)
_CHUNK_SCHEMA = (
    "workbook_id bigint, file_name string, uploaded_at timestamp_ntz, readable boolean, "
    f"main_header array<string>, main_rows {_ROWS_TYPE}, lookup_header array<string>, lookup_rows {_ROWS_TYPE}"
)


def _read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )


def has_workbooks(spark: SparkSession, input_dir: str) -> bool:
    """Return whether there are any xlsx files under ``input_dir``."""
    return not _read_workbook_files(spark, input_dir).isEmpty()


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the xlsx files under ``input_dir`` as uploads, named by relative path and assigned IDs in path order.

    The ID breaks ties between rows with the same date, so a copy of the directory produces the same history.
    """
    files_df = _read_workbook_files(spark, input_dir)
    depth = len(
        [part for part in Files(spark, input_dir).uri(input_dir).split("/") if part]
    )
    named_files_df = files_df.withColumn(
        "file_name", F.regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "")
    )
    ids_df = add_row_numbers(
        named_files_df.selectExpr("0 AS folder", "file_name"),
        ["folder"],
        ["file_name"],
        "workbook_id",
    )
    uploads_df = Lookup.of(ids_df, ["file_name"]).attach_evenly(named_files_df)
    return uploads_df.select(
        "workbook_id",
        "file_name",
        *alias_columns(
            uploaded_at="CAST(modificationTime AS timestamp_ntz)", file_bytes="content"
        ),
    )


def parse_workbooks(uploads_df: DataFrame) -> DataFrame:
    """Parse each upload into one or more chunks of sheet rows, each with the workbook's headers and status.

    Every chunk carries the validation status, so downstream scans need neither a join nor a second parse.
    """
    require_columns(uploads_df, INPUT_SCHEMAS["demand_workbooks"], "workbook uploads")
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for chunk in _iter_chunks(batch.slice(row_index, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pylist([chunk], arrow_schema)

    chunks_df = repartition_if_small(
        uploads_df.select(*INPUT_SCHEMAS["demand_workbooks"])
    ).mapInArrow(parse_batches, schema)
    missing_headers = F.array_join(
        F.array_except(F.lit(REQUIRED_HEADERS), "main_header"), ","
    )
    status = """CASE WHEN NOT readable THEN 'unreadable'
                     WHEN main_header IS NULL THEN 'no_main'
                     WHEN lookup_header IS NULL THEN 'no_lookup'
                     WHEN missing_headers != '' THEN 'bad_header'
                     ELSE 'ok' END"""
    return chunks_df.withColumn("missing_headers", missing_headers).withColumn(
        "status", F.expr(status)
    )


def _iter_chunks(upload: dict) -> Iterator[dict]:
    """Yield the chunks of one upload.

    The first pass reads headers and detects corruption. Small workbooks are buffered; large ones are parsed again.
    """
    buffered: list[tuple[str, list[SheetRow]]] | None = []
    try:
        workbook = Workbook(upload.pop("file_bytes") or b"", SHEETS.values())
        headers = {
            prefix: {} for prefix, name in SHEETS.items() if name in workbook.sheets
        }
        for prefix, rows in _iter_row_batches(workbook):
            headers[prefix] = headers[prefix] or next(
                (row.cells for row in rows if row.sheet_row == 1), {}
            )
            buffered = (
                [*buffered, (prefix, rows)]
                if buffered is not None and len(buffered) < len(SHEETS)
                else None
            )
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any error from the zip, deflate or XML layers, and must not fail the job.
        yield {**upload, "readable": False}
        return
    base_chunk = {**upload, "readable": True}
    for prefix, cells in headers.items():
        base_chunk[f"{prefix}_header"] = [
            cells.get(column + 1) for column in range(max(cells, default=0))
        ]
        base_chunk[f"{prefix}_rows"] = []
    if not headers:
        yield base_chunk
    for prefix, rows in _iter_row_batches(workbook) if buffered is None else buffered:
        yield {
            **base_chunk,
            f"{prefix}_rows": [row for row in rows if row.sheet_row > 1],
        }


def _iter_row_batches(workbook: Workbook) -> Iterator[tuple[str, list[SheetRow]]]:
    """Yield the rows of each available sheet in one or more batches of bounded size."""
    for prefix, name in SHEETS.items():
        if name in workbook.sheets:
            rows, batch_bytes = [], 0
            for row in workbook.rows(name):
                if len(rows) == CHUNK_ROWS or batch_bytes > _CHUNK_BYTES:
                    yield prefix, rows
                    rows, batch_bytes = [], 0
                rows.append(row)
                batch_bytes += _BYTES_PER_CELL * len(row.cells) + sum(
                    map(len, row.cells.values())
                )
            yield prefix, rows


def audit_workbooks(chunks_df: DataFrame) -> DataFrame:
    """Return each upload's status and sheet dimensions. Counts are null for missing sheets."""
    return chunks_df.groupBy(
        "workbook_id", "file_name", "uploaded_at", "status", "missing_headers"
    ).agg(
        *alias_columns(
            main_columns="max(array_size(array_compact(main_header)))",
            main_rows="sum(array_size(main_rows))",
            lookup_rows="sum(array_size(lookup_rows))",
        )
    )


def rejected(audit_df: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with the rejection reason."""
    return audit_df.where("status != 'ok'").drop(
        "main_columns", "main_rows", "lookup_rows"
    )


def get_latest_uploads(audit_df: DataFrame) -> DataFrame:
    """Return the latest valid upload for each file name. Rejected uploads never supersede valid ones."""
    return latest_per_key(
        audit_df.where("status = 'ok'"), ["file_name"], UPLOAD_ORDER_COLUMNS
    )


def main_rows(chunks_df: DataFrame) -> DataFrame:
    """Extract raw records from the Main sheet of valid workbooks, resolving columns by header name."""
    position_exprs = {
        f"{name}_at": f"nullif(int(array_position(main_header, '{HEADERS[name]}')), 0)"
        for name in SHEET_SCHEMA
    }
    valid_df = chunks_df.where("status = 'ok'").select(
        "file_name",
        *UPLOAD_ORDER_COLUMNS,
        "main_rows",
        *alias_columns(**position_exprs),
    )
    rows_df = valid_df.select(
        "file_name", *UPLOAD_ORDER_COLUMNS, *position_exprs, F.inline("main_rows")
    )
    return rows_df.select(
        "file_name",
        *UPLOAD_ORDER_COLUMNS,
        "sheet_row",
        *(_parse_sheet_column(name).alias(name) for name in SHEET_SCHEMA),
    )


def _parse_sheet_column(name: str) -> Column:
    text = F.expr(f"try_element_at(cells, {name}_at)")
    if name == "demand_date":
        is_serial = F.expr("array_contains(numeric, demand_date_at)")
        return F.when(is_serial, serial_to_iso(parse_number(text))).otherwise(text)
    return parse_integer(text) if SHEET_SCHEMA[name] == "int" else text


def extract_lookup_cells(chunks_df: DataFrame) -> DataFrame:
    """Return the non-empty cells of the Lookup Data sheet in long format, since its columns vary between files."""
    rows_df = chunks_df.select("workbook_id", "lookup_header", F.inline("lookup_rows"))
    cells_df = rows_df.select("*", F.explode("cells").alias("column_num", "cell_text"))
    header_expr = "get(lookup_header, column_num - 1) AS header"
    return cells_df.selectExpr(
        "workbook_id", "sheet_row", "column_num", header_expr, "cell_text"
    )
