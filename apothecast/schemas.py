"""Schemas for the input tables and the cleaned fact table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

SHEET_SCHEMA: Schema = {
    "demand_date": "string",
    "drug": "string",
    "demand": "string",
    "region": "string",
    "season": "string",
    "month_name": "string",
    "weekday_num": "int",
    "promotion": "int",
    "prescription_volume": "string",
    "age_group": "string",
    "age": "string",
    "drug_type": "string",
    "category": "string",
    "event_text": "string",
    "market_news": "string",
    "press_release": "string",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "demand_records": {
        "row_id": "bigint",
        **SHEET_SCHEMA,
        "loaded_at": "timestamp_ntz",
    },
    "demand_workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "demand_corrections": {
        "correction_id": "bigint",
        "row_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **SHEET_SCHEMA,
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "row_id": "bigint",
        "model_name": "string",
        "issued_at": "timestamp_ntz",
        "drug": "string",
        "region": "string",
        "predicted_demand": "double",
    },
    "news_feed": {
        "news_id": "bigint",
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "channel": "string",
        "drugs": "array<string>",
        "body": "string",
    },
    "keyword_lists": {
        "entry_id": "bigint",
        "list_name": "string",
        "side": "string",
        "keyword": "string",
    },
    "stop_words": {"word": "string"},
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
}

# Maps each free-text column to the prefix of its derived columns.
TEXT_COLUMNS = {
    "event_text": "event",
    "market_news": "market_news",
    "press_release": "press_release",
}

RECORD_KEY = ("row_id",)
SHEET_ROW_KEY = ("workbook_id", "sheet_row")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{input_name}: missing columns {', '.join(missing_columns)}"
        )


def row_key(df: DataFrame) -> tuple[str, ...]:
    """Return the key columns that identify an observation and break ties within a date."""
    columns = set(df.columns)
    return (
        SHEET_ROW_KEY
        if columns >= set(SHEET_ROW_KEY) and not columns >= set(RECORD_KEY)
        else RECORD_KEY
    )
