"""ETL jobs that load raw records or workbooks into the fact table and its monthly summary."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from apothecast.operators.cleaning import normalize_date_formats, parse_records
from apothecast.operators.facts import build_facts, raw_measures
from apothecast.operators.joins import Lookup
from apothecast.operators.quality import get_invalid_date_records
from apothecast.operators.summaries import monthly_summary, count_null_cells
from apothecast.schemas import SHEET_SCHEMA, SHEET_ROW_KEY
from apothecast.session import run_concurrently
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources import workbooks
from apothecast.sources.scratch import materialize_with_metrics, scratch_scope, staged
from apothecast.sources.store import Store

FACTS_TABLE = "drug_demand"
MONTHLY_TABLE = "monthly_agg"
RAW_MEASURES_TABLE = "raw_measures"
QUARANTINE_TABLE = "records_quarantine"
REJECTED_WORKBOOKS_TABLE = "rejected_workbooks"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row and null counts for a load."""

    rows_read: int
    rows_written: int
    null_cells: int


@dataclass(frozen=True)
class WorkbookReport:
    """Metrics for a workbook load. ``load.rows_read`` counts rows from the Main sheet."""

    workbooks_loaded: int
    workbooks_rejected: int
    lookup_rows_read: int
    load: LoadReport


def run_etl(
    records: DataFrame, store: Store, settings: Settings = STANDARD_SETTINGS
) -> LoadReport:
    """Overwrite the fact table (partitioned by year), its monthly summary and the raw measures used for refreshes."""
    records = normalize_date_formats(records, settings.date_formats)
    facts = build_facts(records, settings)
    write_facts = partial(store[FACTS_TABLE].replace, partition_by=["year_num"])
    stored, metrics = materialize_with_metrics(
        facts, write_facts, rows_written="count(*)", null_cells=count_null_cells(facts)
    )
    write_summary = partial(
        store[MONTHLY_TABLE].replace,
        monthly_summary(stored, settings.monthly_prescriptions),
    )
    write_raw_measures = partial(
        store[RAW_MEASURES_TABLE].replace, raw_measures(parse_records(records))
    )
    rows_read, *_ = run_concurrently(
        store.spark, [records.count, write_summary, write_raw_measures]
    )
    report = LoadReport(rows_read, **metrics)
    _log.info("loaded %s: %s", store.location, report)
    return report


def quarantine_invalid_dates(records: DataFrame, store: Store) -> None:
    """Overwrite the quarantine table with the unmodified records that a load drops for lacking a valid date."""
    store[QUARANTINE_TABLE].replace(get_invalid_date_records(records))


def validate_workbooks(
    uploads: DataFrame, store: Store, cumulative: bool = False
) -> tuple[DataFrame, DataFrame, int]:
    """Parse each upload once and record the invalid ones. Return the chunks, audit results and rejection count.

    The rejected workbooks table is overwritten, or upserted into if ``cumulative`` is set.
    """
    chunks = staged(workbooks.parse_workbooks(uploads))
    audited, metrics = materialize_with_metrics(
        workbooks.audit_workbooks(chunks), rejected="count_if(status != 'ok')"
    )
    rejected_table = store[REJECTED_WORKBOOKS_TABLE]
    if not (cumulative and rejected_table.exists()):
        rejected_table.replace(workbooks.rejected(audited))
    elif metrics["rejected"]:
        rejected_table.upsert(workbooks.rejected(audited), ["workbook_id"])
    if metrics["rejected"]:
        _log.warning(
            "rejected %d workbooks; see %s",
            metrics["rejected"],
            rejected_table.location,
        )
    return chunks, audited, metrics["rejected"]


def run_workbook_etl(
    uploads: DataFrame, store: Store, settings: Settings = STANDARD_SETTINGS
) -> WorkbookReport:
    """Load the latest valid upload for each file name. Statistics and history are computed across all of them."""
    with scratch_scope(store.spark):
        chunks, audited, num_rejected = validate_workbooks(uploads, store)
        latest = Lookup.of(
            workbooks.get_latest_uploads(audited), ["workbook_id"], "lookup_rows"
        )
        records = staged(
            workbooks.main_rows(latest.matching(chunks)).select(
                *SHEET_ROW_KEY, *SHEET_SCHEMA
            )
        )
        report = WorkbookReport(
            latest.rows.count(),
            num_rejected,
            latest.total_weight,
            run_etl(records, store, settings),
        )
    _log.info("loaded workbooks into %s: %s", store.location, report)
    return report


def load(
    source: DataFrame, store: Store, settings: Settings = STANDARD_SETTINGS
) -> LoadReport:
    """Load raw records or workbook uploads, depending on the schema of ``source``."""
    if "file_bytes" in source.columns:
        return run_workbook_etl(source, store, settings).load
    return run_etl(source, store, settings)


def get_or_build_facts(
    store: Store,
    read_input: Callable[[], DataFrame] | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return the stored fact table and register it as the temporary view ``drug_demand``.

    A fully written table is reused even if stale. ``read_input`` is called to build it only if there is none.
    """
    if read_input and not store[FACTS_TABLE].exists():
        load(read_input(), store, settings)
    facts = store[FACTS_TABLE].read()
    facts.createOrReplaceTempView(FACTS_TABLE)
    return facts
