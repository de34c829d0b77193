"""Incrementally refresh the fact table and monthly summary with new and late-arriving records."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.cleaning import (
    DrugStatistics,
    add_calendar_columns,
    normalize_date_formats,
    parse_records,
)
from apothecast.operators.facts import (
    DERIVED_MEASURES,
    derive_measures,
    finalize_facts,
    raw_measures,
)
from apothecast.operators.history import add_history_features, fill_history_nulls
from apothecast.operators.joins import Lookup
from apothecast.operators.quantiles import exact_median
from apothecast.operators.signals import add_signals
from apothecast.operators.summaries import MONTH_KEY, monthly_summary
from apothecast.plans.etl import FACTS_TABLE, MONTHLY_TABLE, RAW_MEASURES_TABLE
from apothecast.schemas import RECORD_KEY, SHEET_SCHEMA, require_columns
from apothecast.session import BLOCK_ROWS, run_concurrently, get_size_setting
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.inputs import repartition_if_small
from apothecast.sources.scratch import materialize_with_metrics, staged
from apothecast.sources.store import Store, apply_upserts

CHANGE_TOLERANCE = 1e-6

_BLOCK_ROWS_PER_LISTED_DRUG = 64
_log = logging.getLogger(__name__)


def refresh_facts(
    records: DataFrame, store: Store, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Merge records that are not yet stored, producing the same tables as a full load.

    ``records`` may contain only new records or the full history. Only numeric measures are recomputed, from the stored
    raw measures; stored text is not reprocessed. The fact table is written last, so retrying an interrupted refresh
    detects the same changes. The source must be append-only: run a full load after corrections or deletions.

    Returns the inserted and updated rows, ignoring numeric changes within ``CHANGE_TOLERANCE``.
    """
    facts = store[FACTS_TABLE].read()
    measures = store[RAW_MEASURES_TABLE].read()
    require_columns(facts, RECORD_KEY, "a fact table that is refreshed from records")
    incoming = parse_records(
        normalize_date_formats(
            records.select(*RECORD_KEY, *SHEET_SCHEMA), settings.date_formats
        )
    )
    new_keys = Lookup.of(
        incoming.select("row_id").join(facts, "row_id", "left_anti").distinct(),
        RECORD_KEY,
    )
    if new_keys.is_empty:
        _log.info("refreshing %s with 0 new records", store.location)
        return _select_changes(facts.limit(0).withColumn("change_kind", F.lit("")))
    new_records, counts = materialize_with_metrics(
        new_keys.attach_evenly(new_keys.screened(incoming), "inner"),
        staged,
        new="count(*)",
    )
    _log.info("refreshing %s with %d new records", store.location, counts["new"])

    compared, existing_facts = _recompute_affected_drugs(
        new_records,
        counts["new"],
        apply_upserts(measures, raw_measures(new_records), RECORD_KEY),
        facts,
    )
    changed_measures = compared.filter("differs").select("row_id", *DERIVED_MEASURES)
    change_lookup, enriched, *_ = run_concurrently(
        store.spark,
        [
            lambda: Lookup.of(changed_measures, RECORD_KEY, keep=staged),
            lambda: add_signals(repartition_if_small(new_records), settings.sentiment),
            lambda: _refresh_monthly_summary(
                add_calendar_columns(compared), store, settings
            ),
            lambda: store[RAW_MEASURES_TABLE].upsert(
                raw_measures(new_records), RECORD_KEY
            ),
        ],
    )
    existing_facts = change_lookup.screened(existing_facts)
    inserted, updated = (
        change_lookup.attach_evenly(df.drop(*DERIVED_MEASURES), "inner")
        for df in (enriched, existing_facts)
    )
    store[FACTS_TABLE].upsert(
        finalize_facts(inserted, settings).unionByName(updated),
        ["year_num", *RECORD_KEY],
    )
    return _select_changes(compared)


def _select_changes(compared: DataFrame) -> DataFrame:
    return compared.filter("change_kind IS NOT NULL").select(
        "row_id", "change_kind", "drug", *DERIVED_MEASURES
    )


def _recompute_affected_drugs(
    new_records: DataFrame, new_count: int, measures: DataFrame, facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed measures with change flags, and the existing fact rows, for all affected drugs.

    Drugs with new records are always affected. Other drugs are affected only if the overall median changes, since it
    fills nulls in every series. In that case their statistics stay the same and only history features are recomputed.
    """
    spark = facts.sparkSession
    split_by_drug = _make_drug_splitter(new_records)
    (affected_measures, _), (affected_facts, other_facts) = split_by_drug(
        measures
    ), split_by_drug(facts)
    jobs = [
        lambda: DrugStatistics.fit(affected_measures),
        lambda: exact_median(facts, "demand"),
    ]
    statistics, old_median = run_concurrently(spark, jobs)
    before = F.struct(*DERIVED_MEASURES).alias("before")

    def join_previous_measures() -> tuple[DataFrame, dict]:
        df = derive_measures(affected_measures, statistics).join(
            affected_facts.select("row_id", before), "row_id", "full"
        )
        return materialize_with_metrics(
            df, staged, one_sided="count_if(before IS NULL OR demand_date IS NULL)"
        )

    def compute_new_median() -> float | None:
        clipped = statistics.clipped_histogram(["measure"]).rows.select(
            "value", "weight"
        )
        return exact_median(
            other_facts.selectExpr("demand AS value", "1 AS weight").union(clipped),
            "value",
            "weight",
        )

    (joined, join_metrics), new_median = run_concurrently(
        spark, [join_previous_measures, compute_new_median]
    )
    if join_metrics["one_sided"] != new_count:
        raise ValueError(
            f"{RAW_MEASURES_TABLE} and {FACTS_TABLE} disagree: repeat the load or refresh that was stopped"
        )
    if new_median == old_median:
        return _detect_changes(fill_history_nulls(joined, new_median)), affected_facts
    other_history = staged(
        add_history_features(other_facts.select(*measures.columns, before))
    )
    return (
        _detect_changes(
            fill_history_nulls(joined.unionByName(other_history), new_median)
        ),
        facts,
    )


def _make_drug_splitter(
    new_records: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits a DataFrame into rows for drugs with new records and all other rows.

    Small drug sets use an IN filter so that predicate pushdown can skip row groups. Larger sets use semi and anti joins.
    """
    drugs = new_records.select("drug").distinct()
    drug = F.col("drug")
    max_filter_values = (
        get_size_setting(new_records.sparkSession, BLOCK_ROWS)
        // _BLOCK_ROWS_PER_LISTED_DRUG
    )
    drug_names = {row.drug for row in drugs.take(max_filter_values + 1)}
    if len(drug_names) <= max_filter_values:
        is_affected = (drug.isNotNull() & drug.isin(sorted(drug_names - {None}))) | (
            drug.isNull() & F.lit(None in drug_names)
        )
        return lambda df: (df.filter(is_affected), df.filter(~is_affected))
    drug_lookup = Lookup.of(drugs, ["drug"])
    return lambda df: (
        drug_lookup.attach(df, "left_semi"),
        drug_lookup.attach(df, "left_anti"),
    )


def _detect_changes(joined: DataFrame) -> DataFrame:
    """Compare the derived measures with their previous values in ``before``.

    ``differs`` flags any difference. ``change_kind`` labels inserts and updates, ignoring numeric changes within
    ``CHANGE_TOLERANCE``.
    """
    update_condition = " OR ".join(
        f"coalesce(abs({name} - before.{name}) > {CHANGE_TOLERANCE}, ({name} IS NULL) != (before.{name} IS NULL))"
        for name in DERIVED_MEASURES
    )
    change_columns = alias_columns(
        differs=f"NOT (before <=> struct({', '.join(DERIVED_MEASURES)}))",
        change_kind=f"CASE WHEN before IS NULL THEN 'inserted' WHEN {update_condition} THEN 'updated' END",
    )
    return joined.select("*", *change_columns)


def _refresh_monthly_summary(
    compared: DataFrame, store: Store, settings: Settings
) -> None:
    affected_keys = compared.filter("differs").select(*MONTH_KEY).distinct()
    summary = monthly_summary(compared, settings.monthly_prescriptions)
    store[MONTHLY_TABLE].upsert(
        summary.join(affected_keys, list(MONTH_KEY), "left_semi"), MONTH_KEY
    )
