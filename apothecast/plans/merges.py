"""Idempotent merges that keep the latest version of each row, even when batches arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.operators.forecasts import FORECAST_KEY, ISSUE_ORDER, current_forecasts
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import latest_per_key
from apothecast.schemas import RECORD_KEY, SHEET_SCHEMA
from apothecast.sources.store import DELETED, Store, Table

RECORDS_TABLE = "demand_records"
CORRECTIONS_QUARANTINE_TABLE = "corrections_quarantine"
CURRENT_FORECASTS_TABLE = "current_forecasts"

_CHANGE_ORDER = ("changed_at", "correction_id")


def filter_newer_than_stored(
    updates: DataFrame, table: Table, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the ``updates`` (one per key) that are newer by ``order_by`` than any stored row or tombstone for their key."""
    return (
        filter_newer_versions(
            Lookup.of(updates, keys), table.read_with_deleted(), order_by
        )
        if table.exists()
        else updates
    )


def filter_newer_versions(
    updates: Lookup, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Keep the ``updates`` that have no stored row for their key, or are newer than it by ``order_by``."""
    stored_versions = stored.filter(F.isnotnull(order_by[0])).select(
        *updates.keys, F.struct(*order_by).alias("_stored")
    )
    is_newer = F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
    joined = updates.rows.join(
        updates.matching(stored_versions), list(updates.keys), "left"
    )
    return joined.filter(is_newer).select(*updates.rows.columns)


def initialize_records_table(records: DataFrame, store: Store) -> None:
    """Write the initial snapshot of raw records that corrections are merged into."""
    null_change_columns = [
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS correction_id",
    ]
    store[RECORDS_TABLE].replace(
        records.selectExpr(*RECORD_KEY, *SHEET_SCHEMA, *null_change_columns)
    )


def merge_corrections(corrections: DataFrame, store: Store) -> None:
    """Apply a batch of upserts and deletes to the stored records, and quarantine any other change type.

    A delete leaves a timestamped tombstone, so a late-arriving older upsert cannot restore the record.
    """
    is_supported = F.expr("coalesce(change_kind IN ('upsert', 'delete'), false)")
    store[CORRECTIONS_QUARANTINE_TABLE].upsert(
        corrections.filter(~is_supported).distinct(), ["correction_id"]
    )
    latest = latest_per_key(corrections.filter(is_supported), RECORD_KEY, _CHANGE_ORDER)
    updates = latest.selectExpr(
        *RECORD_KEY,
        *SHEET_SCHEMA,
        *_CHANGE_ORDER,
        f"change_kind = 'delete' AS {DELETED}",
    )
    table = store[RECORDS_TABLE]
    table.upsert(
        filter_newer_than_stored(updates, table, RECORD_KEY, _CHANGE_ORDER), RECORD_KEY
    )


def read_corrected_records(store: Store) -> DataFrame:
    """Read the stored records, each with the ``correction_id`` that last changed it."""
    return store[RECORDS_TABLE].read().drop("changed_at")


def merge_forecasts(forecast_log: DataFrame, store: Store) -> None:
    """Upsert a batch of supplied forecasts, keeping the latest forecast per model and record."""
    table = store[CURRENT_FORECASTS_TABLE]
    table.upsert(
        filter_newer_than_stored(
            current_forecasts(forecast_log), table, FORECAST_KEY, ISSUE_ORDER
        ),
        FORECAST_KEY,
    )
