"""Streaming ingestion of uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.operators.joins import Lookup
from apothecast.plans.etl import validate_workbooks
from apothecast.plans.merges import filter_newer_than_stored
from apothecast.schemas import SHEET_SCHEMA
from apothecast.sources.store import DELETED, Store
from apothecast.sources.workbooks import (
    UPLOAD_ORDER_COLUMNS,
    get_latest_uploads,
    main_rows,
)
from apothecast.streaming.sinks import Sink, StreamJob

WORKBOOK_ROWS = "workbook_rows"
WORKBOOK_VERSIONS = "workbook_versions"


def start_workbook_ingest(uploads_df: DataFrame, sink: Sink) -> StreamJob:
    """Start a stream that maintains a raw table of rows from the latest valid upload for each file name."""
    # Parsing a workbook costs far more than shuffling it, so repartition every batch across all cores.
    repartitioned_df = uploads_df.repartition(
        sink.store.spark.sparkContext.defaultParallelism, "workbook_id"
    )
    job = sink.merge(
        repartitioned_df,
        WORKBOOK_ROWS,
        lambda batch_df, _: merge_uploads(batch_df, sink.store),
    )
    return StreamJob(
        job.query,
        lambda: job.read().select(
            "file_name", "sheet_row", "workbook_id", *SHEET_SCHEMA
        ),
    )


def merge_uploads(uploads_df: DataFrame, store: Store) -> None:
    """Replace all rows for each file name that has a valid upload newer than the stored version.

    Versions are tracked in a table with one row per file name, which avoids scanning sheet rows. That table is
    written last: a batch replayed before that write rewrites the same rows, and one replayed after it writes none.
    """
    rows_table = store[WORKBOOK_ROWS]
    versions_table = store[WORKBOOK_VERSIONS]
    chunks_df, audit_df, _ = validate_workbooks(uploads_df, store, cumulative=True)
    new_versions_df = filter_newer_than_stored(
        get_latest_uploads(audit_df),
        versions_table,
        ["file_name"],
        UPLOAD_ORDER_COLUMNS,
    )
    new_versions = Lookup.of(new_versions_df, ["workbook_id"])
    if new_versions.is_empty and rows_table.exists():
        return
    empty_files_df = new_versions.rows.filter("main_rows = 0").select("file_name")
    updates_df = main_rows(new_versions.matching(chunks_df)).unionByName(
        empty_files_df, allowMissingColumns=True
    )
    rows_table.upsert(
        updates_df.withColumn(DELETED, F.isnull("sheet_row")), ["file_name"]
    )
    versions_table.upsert(
        new_versions.rows.select("file_name", *UPLOAD_ORDER_COLUMNS), ["file_name"]
    )
