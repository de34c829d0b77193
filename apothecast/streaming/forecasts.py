"""Streams over supplied forecasts. What they must remember lies in shelved tables, not in the streams' state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.forecasts import (
    FORECAST_KEY,
    ISSUE_ORDER,
    extract_actuals,
    current_forecasts,
    forecast_errors,
    deduplicate_forecasts,
)
from apothecast.operators.inventory import (
    MODEL_POSITION_KEY,
    compute_forecast_stats,
    recommend,
)
from apothecast.operators.joins import Lookup
from apothecast.plans.merges import filter_newer_versions
from apothecast.schemas import RECORD_KEY
from apothecast.settings import InventoryPolicy
from apothecast.sources.scratch import materialize_with_metrics, staged
from apothecast.sources.store import DELETED, Store, Table, apply_upserts
from apothecast.streaming.shelves import (
    BUCKET_COLUMN,
    BucketedTable,
    with_bucket,
    collect_buckets,
)
from apothecast.streaming.sinks import Sink, StreamJob

LIVE_POLICY = "live_inventory_policy"
LIVE_FORECASTS = "live_forecasts"
FORECAST_ERRORS = "forecast_errors"
KNOWN_DEMANDS = "known_demands"
PENDING_FORECASTS = "waiting_forecasts"

_POSITION_BUCKET_KEY = (*MODEL_POSITION_KEY, BUCKET_COLUMN)


def start_forecast_errors(log: DataFrame, records: DataFrame, sink: Sink) -> StreamJob:
    """Log every forecast's error as soon as both it and its record have arrived, whichever comes first."""
    actuals = extract_actuals(records)
    arrivals = log.unionByName(actuals, allowMissingColumns=True)

    def merge(batch: DataFrame, _: int) -> None:
        batch, found = materialize_with_metrics(
            with_bucket(batch), staged, shelves=f"collect_set({BUCKET_COLUMN})"
        )
        forecasts = deduplicate_forecasts(
            batch.filter("forecast_id IS NOT NULL").select(*log.columns)
        )
        demands = batch.filter("forecast_id IS NULL").select(*actuals.columns)
        match_forecasts(forecasts, demands, found["shelves"], sink.store)

    job = sink.merge(arrivals, FORECAST_ERRORS, merge)
    return StreamJob(job.query, lambda: job.read().drop(BUCKET_COLUMN))


def match_forecasts(
    forecasts: DataFrame, demands: DataFrame, shelves: list[int], store: Store
) -> None:
    """Match a batch's forecasts, and those that still wait on its ``shelves``, with the demands known by now.

    The forecasts of a hot record are dealt out over several tasks. Errors are stored first and a forecast stops
    waiting last, so a replayed batch neither loses nor doubles one.
    """
    errors, waiting = (
        BucketedTable(store[name], ["forecast_id"])
        for name in (FORECAST_ERRORS, PENDING_FORECASTS)
    )
    known = BucketedTable(store[KNOWN_DEMANDS], RECORD_KEY)
    waited = waiting.read(shelves, forecasts).withColumn("has_waited", F.lit(True))
    open_forecasts = apply_upserts(
        forecasts.withColumn("has_waited", F.lit(False)), waited, ["forecast_id"]
    )
    asked = Lookup.of(open_forecasts.groupBy("row_id").count(), RECORD_KEY)
    answers = asked.attach_evenly(
        apply_upserts(known.read(shelves, demands), demands, RECORD_KEY), "inner"
    )
    outcomes = staged(
        Lookup.of(answers, RECORD_KEY, "count").attach(
            open_forecasts, salt_by=["forecast_id"]
        )
    )

    matched = forecast_errors(outcomes.filter("demand IS NOT NULL"))
    errors.upsert(
        matched.join(errors.read(shelves, matched), "forecast_id", "left_anti")
    )
    known.upsert(demands)
    moved = outcomes.filter("has_waited = (demand IS NOT NULL)")
    waiting.upsert(moved.select(*forecasts.columns, F.col("has_waited").alias(DELETED)))


def start_inventory_policy(
    log: DataFrame, sink: Sink, policy: InventoryPolicy = InventoryPolicy()
) -> StreamJob:
    """Keep the recommendations current as forecasts are issued and revised."""
    job = sink.merge(
        log,
        LIVE_POLICY,
        lambda batch, _: upsert_inventory_policy(batch, sink.store, policy),
    )
    return StreamJob(job.query, lambda: job.read().drop("parts"))


def upsert_inventory_policy(
    log: DataFrame, store: Store, policy: InventoryPolicy = InventoryPolicy()
) -> None:
    """Plan anew the positions that a batch adds a forecast to or takes one from, and remove those left empty.

    A position keeps the count, mean and deviation of its forecasts on each shelf as its ``parts``, so only the shelves
    of the batch are read. Nothing is ever subtracted, so a withdrawn spike leaves no rounding error behind.

    The forecasts are stored last. A batch that is replayed before that finds the same parts again; one that is
    replayed after it finds nothing new.
    """
    forecasts = BucketedTable(store[LIVE_FORECASTS], FORECAST_KEY)
    offered = Lookup.of(with_bucket(current_forecasts(log)), FORECAST_KEY)
    stored = forecasts.read(collect_buckets(offered.rows), offered.rows)
    newer = Lookup.of(filter_newer_versions(offered, stored, ISSUE_ORDER), FORECAST_KEY)
    if newer.is_empty and forecasts.table.exists():
        return
    moved = newer.matching(stored).unionByName(newer.rows)
    touched = Lookup.of(
        moved.select(*_POSITION_BUCKET_KEY).dropna().distinct(), _POSITION_BUCKET_KEY
    )
    members = touched.attach(
        apply_upserts(stored, newer.rows, FORECAST_KEY), "left_semi"
    )
    _recompute_recommendations(
        store[LIVE_POLICY],
        touched.rows,
        compute_forecast_stats(members, _POSITION_BUCKET_KEY),
        policy,
    )
    forecasts.upsert(newer.rows)


def _recompute_recommendations(
    recommendations: Table,
    touched: DataFrame,
    parts: DataFrame,
    policy: InventoryPolicy,
) -> None:
    positions = Lookup.of(
        touched.select(*MODEL_POSITION_KEY).distinct(), MODEL_POSITION_KEY
    )
    if recommendations.exists():
        earlier = positions.matching(recommendations.read()).select(
            *MODEL_POSITION_KEY, F.inline("parts")
        )
        parts = parts.unionByName(
            earlier.join(touched, list(_POSITION_BUCKET_KEY), "left_anti")
        )
    pooled = parts.groupBy(*MODEL_POSITION_KEY).agg(
        *alias_columns(
            forecast_count="sum(forecast_count)",
            mean="sum(forecast_count * mean) / sum(forecast_count)",
            parts=f"collect_list(struct({BUCKET_COLUMN}, forecast_count, mean, deviation))",
        )
    )
    squares = """aggregate(parts, 0D, (total, part) ->
        total + (part.forecast_count - 1) * pow(part.deviation, 2) + part.forecast_count * pow(part.mean - mean, 2))"""
    spread = pooled.withColumn(
        "deviation", F.expr(f"sqrt({squares} / greatest(forecast_count - 1, 1))")
    )
    planned = positions.rows.join(
        recommend(spread, policy), list(MODEL_POSITION_KEY), "left"
    )
    recommendations.upsert(
        planned.withColumn(DELETED, F.isnull("forecast_count")), MODEL_POSITION_KEY
    )
