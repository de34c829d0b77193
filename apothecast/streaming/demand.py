"""Streaming jobs for demand records."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import start_of_day
from apothecast.models.ridge import RidgeModel
from apothecast.operators.cleaning import (
    DrugStatistics,
    add_calendar_columns,
    clipped_live_demand,
    parse_records,
)
from apothecast.operators.features import CODE_COLUMNS, NUMERIC_FEATURES
from apothecast.operators.history import (
    LOOKBACK_ROWS,
    next_history_features,
    get_series_tails,
)
from apothecast.operators.joins import Lookup
from apothecast.operators.summaries import MONTH_KEY, demand_aggregates
from apothecast.schemas import Schema
from apothecast.sources.store import Table
from apothecast.streaming.sinks import Sink, StreamJob

CLIP_BOUNDS = "clip_bounds"
RIDGE_MODEL = "ridge_model"

FEATURE_SCHEMA: Schema = {
    "row_id": "bigint",
    "drug": "string",
    "region": "string",
    "demand_date": "timestamp_ntz",
    **dict.fromkeys(CODE_COLUMNS, "int"),
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
}


def load_or_fit_clip_bounds(records: DataFrame, cutoff: date, table: Table) -> Lookup:
    """Return each drug's clip bound as of the cutoff. Bounds are fitted once and saved so restarts reuse them."""
    if not table.exists():
        train_df = parse_records(records).filter(
            F.col("demand_date") < start_of_day(cutoff)
        )
        table.replace(
            DrugStatistics.fit(train_df, ["demand"]).lookup.rows.drop(
                "prescription_median"
            )
        )
    return Lookup.of(table.read(), ["drug"], "drug_rows")


def clean_live_records(records: DataFrame, bounds: Lookup) -> DataFrame:
    """Keep records with a valid date and a non-null drug, and clip their demand to the fitted bounds."""
    valid_df = (
        parse_records(records)
        .filter("drug IS NOT NULL")
        .select("row_id", "drug", "demand_date", "demand")
    )
    return (
        bounds.attach(valid_df)
        .withColumn("demand", clipped_live_demand())
        .select(*valid_df.columns)
    )


def start_monthly_summary(records: DataFrame, bounds: Lookup, sink: Sink) -> StreamJob:
    """Start a stream that maintains demand statistics per drug and month."""
    monthly_groups = add_calendar_columns(clean_live_records(records, bounds)).groupBy(
        *MONTH_KEY
    )
    summary_df = monthly_groups.agg(
        *alias_columns(row_count="count(*)"), *demand_aggregates()
    )
    return sink.upsert(summary_df, "live_monthly_summary", MONTH_KEY)


def start_latest_history(records: DataFrame, bounds: Lookup, sink: Sink) -> StreamJob:
    """Start a stream that maintains lags and rolling means for each drug's next record, in event-time order."""
    table = sink.store["latest_history"]
    job = sink.merge(
        clean_live_records(records, bounds),
        "latest_history",
        partial(merge_history, table),
    )
    return StreamJob(job.query, lambda: table.read().drop("recent", "batch_id"))


def merge_history(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into each drug's stored lookback window, skipping drugs it was already applied to.

    The batch is pre-aggregated to a row count and a lookback window per drug, so hot keys do not skew the merge.
    """
    counts_df = rows.groupBy("drug").agg(*alias_columns(new_rows="count(*)"))
    updates_df = (
        get_series_tails(rows)
        .withColumnRenamed("recent", "new_recent")
        .join(counts_df, "drug")
    )
    if table.exists():
        affected_drugs = Lookup.of(updates_df, ["drug"])
        stored_df = affected_drugs.matching(table.read()).select(
            "drug", "row_count", "recent", "batch_id"
        )
        unapplied_df = affected_drugs.rows.join(stored_df, "drug", "left").filter(
            f"batch_id IS NULL OR batch_id < {batch_id}"
        )
        updates_df = unapplied_df.selectExpr(
            "drug",
            "new_rows + coalesce(row_count, 0) AS new_rows",
            f"slice(sort_array(concat(new_recent, coalesce(recent, array())), false), 1, {LOOKBACK_ROWS}) AS new_recent",
        )
    feature_columns = alias_columns(
        row_count="new_rows",
        last_date="new_recent[0].demand_date",
        last_row_id="new_recent[0].row_id",
        **next_history_features("new_recent.demand"),
        recent="new_recent",
        batch_id=f"{batch_id}L",
    )
    table.upsert(updates_df.select("drug", *feature_columns), ["drug"])


def start_model_scoring(
    features_df: DataFrame, model_table: Table, sink: Sink
) -> StreamJob:
    """Start a stream that scores each feature row with a previously saved ridge model and appends the prediction."""
    scored_df = RidgeModel.load(model_table).predict(features_df)
    return sink.append(
        scored_df.select("row_id", "drug", "region", "demand_date", "predicted_demand"),
        "live_predictions",
    )
