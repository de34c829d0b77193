"""Streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from apothecast.models.ridge import fit_ridge
from apothecast.operators.features import FEATURES
from apothecast.operators.forecasts import current_forecasts
from apothecast.operators.inventory import MODEL_POSITION_KEY, inventory_policy
from apothecast.plans.etl import REJECTED_WORKBOOKS_TABLE
from apothecast.queries import data
from apothecast.schemas import to_ddl
from apothecast.settings import CUTOFF
from apothecast.sources.inputs import stream_input, stream_parquet
from apothecast.streaming import demand, forecasts, news, training, workbooks
from apothecast.streaming.sinks import Sink, StreamJob
from tests.awkward import make_edge_case_tables, make_demand_workbook, make_upload
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    make_input_df,
    fail_before_commit,
    write_input,
)


class StreamingInput:
    """A file source that delivers one table's edge-case rows in random order, in three batches."""

    def __init__(self, spark, folder: Path, name: str) -> None:
        self.spark = spark
        self.folder = folder / name
        self.name = name
        self.rows = make_edge_case_tables()[name]
        Random(8).shuffle(self.rows)

    def deliver(self, batch_index: int) -> None:
        write_input(
            self.folder / f"{batch_index}.parquet", self.name, self.rows[batch_index::3]
        )

    def stream(self):
        return stream_input(self.spark, str(self.folder), self.name, files_per_batch=1)


def delete_last_commit(store) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = Path(store.location).glob("stream_checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_with_replay(store, start: Callable[[], StreamJob], *sources: StreamingInput):
    for source in sources:
        source.deliver(0)
        source.deliver(1)
    start().wait()
    delete_last_commit(store)
    for source in sources:
        source.deliver(2)
    return start().finish()


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (news.start_news_signals, "stream_news_signals"),
        (news.start_daily_sentiment, "stream_daily_sentiment"),
    ],
)
def test_news_streams(spark, awkward, store, tmp_path, start, name):
    source = StreamingInput(spark, tmp_path, "news_feed")
    assert_matches_sql(
        run_with_replay(store, lambda: start(source.stream(), Sink(store)), source),
        name,
        awkward,
    )


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (demand.start_monthly_summary, "stream_monthly_summary"),
        (demand.start_latest_history, "stream_latest_history"),
    ],
)
def test_record_streams(spark, awkward, store, tmp_path, start, name):
    source = StreamingInput(spark, tmp_path, "demand_records")
    bounds = demand.load_or_fit_clip_bounds(
        data.records(spark, awkward), CUTOFF, store[demand.CLIP_BOUNDS]
    )
    assert_matches_sql(
        run_with_replay(
            store, lambda: start(source.stream(), bounds, Sink(store)), source
        ),
        name,
        awkward,
    )


def test_restart_reuses_clip_bounds(spark, awkward, store):
    records = data.records(spark, awkward)
    first, second = (
        demand.load_or_fit_clip_bounds(df, CUTOFF, store[demand.CLIP_BOUNDS])
        for df in (records, records.limit(9))
    )
    assert_same_rows(first.rows, second.rows.collect())


def test_forecasts_join_records_regardless_of_arrival_order(
    spark, awkward, store, tmp_path
):
    forecast_log = StreamingInput(spark, tmp_path, "forecast_log")
    records = StreamingInput(spark, tmp_path, "demand_records")

    def start() -> StreamJob:
        return forecasts.start_forecast_errors(
            forecast_log.stream(), records.stream(), Sink(store)
        )

    assert_matches_sql(
        run_with_replay(store, start, forecast_log, records),
        "stream_forecast_errors",
        awkward,
    )


@pytest.mark.parametrize(
    "stopped_at", [forecasts.KNOWN_DEMANDS, forecasts.PENDING_FORECASTS]
)
def test_forecast_error_stream_recovers_from_partial_batch_write(
    spark, awkward, store, tmp_path, stopped_at
):
    forecast_log = StreamingInput(spark, tmp_path, "forecast_log")
    records = StreamingInput(spark, tmp_path, "demand_records")

    def run_batches(*batch_indices: int):
        for source, batch_index in product((forecast_log, records), batch_indices):
            source.deliver(batch_index)
        return forecasts.start_forecast_errors(
            forecast_log.stream(), records.stream(), Sink(store)
        ).finish()

    run_batches(0)
    with fail_before_commit(stopped_at), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_batches(1)
    assert_matches_sql(run_batches(2), "stream_forecast_errors", awkward)


def make_forecasts(
    spark,
    row_id_expr: str,
    first_id: int = 0,
    count: int = 4_000,
    value: str = "id % 7",
):
    return spark.range(first_id, first_id + count).selectExpr(
        "id AS forecast_id",
        f"bigint({row_id_expr}) AS row_id",
        "'m' AS model_name",
        "TIMESTAMP_NTZ '2024-06-01' AS issued_at",
        "'A' AS drug",
        "'N' AS region",
        f"double({value}) AS predicted_demand",
    )


def corrupt_files(store, pattern: str) -> None:
    """Overwrite matching files with invalid bytes so that any attempt to read them fails."""
    files = list(Path(store.location).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"junk" * 10)


def test_small_forecast_batch_reads_only_affected_partition(spark, store):
    history = make_forecasts(spark, "100 * id", value="if(id = 0, 1e100, id % 7)")
    revision = make_forecasts(spark, "0", first_id=9_000, count=1)
    forecasts.upsert_inventory_policy(history, store)
    corrupt_files(store, f"{forecasts.LIVE_FORECASTS}/*/shelf=[1-6]/*.parquet")
    forecasts.upsert_inventory_policy(revision, store)
    expected = inventory_policy(
        current_forecasts(history.union(revision)), MODEL_POSITION_KEY
    ).collect()
    assert_same_rows(store[forecasts.LIVE_POLICY].read().drop("parts"), expected)


def test_late_forecasts_for_hot_key_are_salted_and_read_one_partition(
    spark, store, large_scale
):
    early_df = make_forecasts(spark, "100 * id").drop("drug", "region")
    late_df = make_forecasts(spark, "100", first_id=9_000).drop("drug", "region")
    demand_df = early_df.selectExpr(
        "row_id", "'A' AS drug", "issued_at AS demand_date", "3D AS demand"
    )
    forecasts.match_forecasts(early_df, demand_df, list(range(7)), store)
    corrupt_files(store, "*/*/shelf=[1-6]/*.parquet")
    with executed_plans(spark) as plans:
        forecasts.match_forecasts(late_df, demand_df.limit(0), [0], store)
    assert any(
        "hashpartitioning" in line and "_salt" in line
        for plan in plans
        for line in plan.splitlines()
    )
    assert (
        store[forecasts.FORECAST_ERRORS]
        .read()
        .where("shelf = 0 AND row_id = 100")
        .count()
        == 4_001
    )


def test_new_upload_does_not_scan_stored_sheet_rows(spark, store):
    def merge(*uploads: tuple) -> None:
        content = make_demand_workbook([{"drug": "A"}])
        workbooks.merge_uploads(
            make_input_df(
                spark, "demand_workbooks", (make_upload(*u, content) for u in uploads)
            ),
            store,
        )

    merge((1, "a", 2), (2, "b", 2))
    corrupt_files(store, f"{workbooks.WORKBOOK_ROWS}/*/*.parquet")
    merge((3, "a", 1), (4, "b", 3))
    assert_same_rows(
        spark.read.parquet(store[workbooks.WORKBOOK_ROWS].folders()[-1]).select(
            "workbook_id"
        ),
        [(4,)],
    )


def test_rolling_models_match_batch_fit_per_window(spark, matrix, store, tmp_path):
    matrix.select(*training.LABELLED_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "rows")
    )
    stream_df = stream_parquet(
        spark,
        str(tmp_path / "rows"),
        to_ddl(training.LABELLED_SCHEMA),
        files_per_batch=1,
    )
    with fail_before_commit(training.ROLLING_MODELS), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        training.start_model_training(stream_df, Sink(store)).wait()
    training.start_model_training(stream_df, Sink(store)).wait()
    delete_last_commit(store)
    result_df = training.start_model_training(stream_df, Sink(store)).finish()

    matrix_pdf, expected = matrix.toPandas(), []
    months = matrix_pdf.demand_date.dt.to_period("M")
    for month in months.unique():
        window = matrix_pdf[months.between(month - 11, month)]
        x, y = window[list(FEATURES)].to_numpy(float), window.target.to_numpy()
        scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
        z = (x - x.mean(axis=0)) / scales
        weights = np.linalg.solve(z.T @ z + 10 * np.eye(len(FEATURES)), z.T @ y)
        feature_params = zip(FEATURES, x.mean(axis=0), scales, weights)
        expected += [
            (str(month), feature, len(y), *params, y.mean())
            for feature, *params in feature_params
        ]
    assert_same_rows(result_df, expected, 1e-7)


def test_predictions_are_written_exactly_once(spark, matrix, store, tmp_path):
    model = fit_ridge(matrix)
    model.save(store[demand.RIDGE_MODEL])
    matrix.select(*demand.FEATURE_SCHEMA).repartition(2).write.parquet(
        str(tmp_path / "rows")
    )
    stream_df = stream_parquet(
        spark, str(tmp_path / "rows"), to_ddl(demand.FEATURE_SCHEMA), files_per_batch=1
    )
    demand.start_model_scoring(stream_df, store[demand.RIDGE_MODEL], Sink(store)).wait()
    delete_last_commit(store)
    result_df = demand.start_model_scoring(
        stream_df, store[demand.RIDGE_MODEL], Sink(store)
    ).finish()
    assert_same_rows(
        result_df, model.predict(matrix).select(*result_df.columns).collect()
    )


def test_only_newer_valid_upload_replaces_file_rows(spark, store, tmp_path):
    def make_xlsx(*drugs: str) -> bytes:
        return make_demand_workbook([{"drug": drug} for drug in drugs])

    batches = [
        [
            make_upload(1, "shrinks", 1, make_xlsx(*"ab")),
            make_upload(2, "empties", 1, make_xlsx("c")),
            make_upload(3, "stays", 5, make_xlsx("d")),
        ],
        [
            make_upload(4, "shrinks", 1, make_xlsx("e")),
            make_upload(5, "empties", 3, make_xlsx()),
            make_upload(6, "stays", 9, b"cut short"),
        ],
        [
            make_upload(7, "empties", 2, make_xlsx("f")),
            make_upload(8, "stays", 4, make_xlsx("g")),
            make_upload(9, "copy", 1, make_xlsx("d")),
        ],
    ]
    for batch_index, uploads in enumerate(batches):
        write_input(
            tmp_path / "uploads" / f"{batch_index}.parquet", "demand_workbooks", uploads
        )
        stream_df = stream_input(spark, str(tmp_path / "uploads"), "demand_workbooks")
        result_df = workbooks.start_workbook_ingest(stream_df, Sink(store)).finish()
        if batch_index == 1:
            delete_last_commit(store)
    expected = [("shrinks", 2, 4, "e"), ("stays", 2, 3, "d"), ("copy", 2, 9, "d")]
    assert_same_rows(
        result_df.select("file_name", "sheet_row", "workbook_id", "drug"), expected
    )
    assert_same_rows(
        store[REJECTED_WORKBOOKS_TABLE].read().select("workbook_id", "status"),
        [(6, "unreadable")],
    )
