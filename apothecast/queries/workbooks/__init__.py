"""Queries for ingesting uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.plans.etl import FACTS_TABLE, run_workbook_etl, validate_workbooks
from apothecast.queries import data
from apothecast.schemas import SHEET_SCHEMA, SHEET_ROW_KEY
from apothecast.sources import workbooks
from apothecast.sources.store import Store


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and the dimensions of its two sheets."""
    chunks_df = workbooks.parse_workbooks(
        data.table(spark, data_dir, "demand_workbooks")
    )
    return workbooks.audit_workbooks(chunks_df).drop("uploaded_at")


def workbook_main_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of all valid uploads, including older versions. Invalid uploads are recorded as rejected."""
    chunks_df, _, _ = validate_workbooks(
        data.table(spark, data_dir, "demand_workbooks"), Store.scratch(spark)
    )
    return workbooks.main_rows(chunks_df).select(*SHEET_ROW_KEY, *SHEET_SCHEMA)


def workbook_lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the uploaded lookup sheets, with its header."""
    return workbooks.extract_lookup_cells(
        workbooks.parse_workbooks(data.table(spark, data_dir, "demand_workbooks"))
    )


def workbook_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid upload for each file name and return the stored fact table."""
    store = Store.scratch(spark)
    run_workbook_etl(data.table(spark, data_dir, "demand_workbooks"), store)
    return store[FACTS_TABLE].read()
