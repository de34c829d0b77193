"""Online learning: ridge models over rolling windows of months, updated as labelled feature rows arrive."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame

from apothecast.functions.dates import year_month
from apothecast.models.moments import MOMENTS_SCHEMA, Moments, collect_moments_by_group
from apothecast.models.ridge import RidgeModel
from apothecast.operators.features import FEATURES, TARGET
from apothecast.schemas import Schema
from apothecast.settings import RIDGE_PENALTY
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.store import Store
from apothecast.streaming.demand import FEATURE_SCHEMA
from apothecast.streaming.sinks import Sink, StreamJob

ROLLING_MODELS = "rolling_models"
MONTHLY_MOMENTS = "monthly_moments"
WINDOW_MONTHS = 12

LABELLED_SCHEMA: Schema = {**FEATURE_SCHEMA, TARGET: "double"}

_COLUMNS = (*FEATURES, TARGET)
_MODEL_SCHEMA = """year_month string, feature string, train_rows bigint,
    feature_mean double, feature_scale double, coefficient double, intercept double"""


def start_model_training(
    train_df: DataFrame,
    sink: Sink,
    window_months: int = WINDOW_MONTHS,
    penalty: float = RIDGE_PENALTY,
) -> StreamJob:
    """Start a stream that maintains a ridge model for each month with data, fit on the trailing ``window_months``."""

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_training_rows(batch_df, batch_id, sink.store, window_months, penalty)

    return sink.merge(train_df, ROLLING_MODELS, train_on_batch)


def merge_training_rows(
    batch_df: DataFrame, batch_id: int, store: Store, window_months: int, penalty: float
) -> None:
    """Merge a micro-batch into the monthly moments and refit the models for the affected windows.

    Historical rows are never rescanned: each month is summarised by one row of moments, so state is bounded by the
    number of months. The stored batch ID prevents double counting on replay.
    """
    batch_moments = collect_moments_by_group(
        batch_df, year_month("demand_date"), _COLUMNS
    )
    table = store[MONTHLY_MOMENTS]
    stored_rows = (
        {row["group"]: row for row in table.read().collect()} if table.exists() else {}
    )
    monthly_moments = {
        month: Moments.from_row(row) for month, row in stored_rows.items()
    }
    for month, moments in batch_moments.items():
        if month not in stored_rows:
            monthly_moments[month] = moments
        elif stored_rows[month].batch_id < batch_id:
            monthly_moments[month] += moments
    updated_rows = (
        (month, *monthly_moments[month].to_row().values(), batch_id)
        for month in batch_moments
    )
    table.upsert(
        create_local_dataframe(
            store.spark, updated_rows, f"{MOMENTS_SCHEMA}, batch_id bigint"
        ),
        ["group"],
    )

    windows = {
        end: [
            month
            for month in monthly_moments
            if 0 <= _months_between(month, end) < window_months
        ]
        for end in monthly_moments
    }
    window_moments = {
        end: reduce(add, (monthly_moments[month] for month in sorted(window)))
        for end, window in windows.items()
        if batch_moments.keys() & window
    }
    models_df = create_local_dataframe(
        store.spark, _fit_window_models(window_moments, penalty), _MODEL_SCHEMA
    )
    store[ROLLING_MODELS].upsert(models_df, ["year_month"])


def _months_between(start: str, end: str) -> int:
    return 12 * (int(end[:4]) - int(start[:4])) + int(end[5:]) - int(start[5:])


def _fit_window_models(
    window_moments: Mapping[str, Moments], penalty: float
) -> Iterator[tuple]:
    for month, moments in window_moments.items():
        model = RidgeModel.solve(moments, _COLUMNS, penalty)
        for feature, *feature_params in zip(
            model.features, model.means, model.scales, model.coefficients
        ):
            yield month, feature, moments.row_count, *feature_params, model.intercept
