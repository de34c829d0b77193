"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from apothecast.functions import alias_columns
from apothecast.session import is_single_machine
from apothecast.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"run-{uuid.uuid4().hex}"
_scope_locations: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="apothecast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared scratch path, deleted when its ``scratch_scope`` ends or otherwise on application exit."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    Files(spark, run_dir).make_scratch(run_dir)
    location = f"{run_dir}/{prefix}-{uuid.uuid4().hex}"
    _scope_locations.get([]).append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this scope on exit. DataFrames backed by them must not be used later."""
    locations: list[str] = []
    token = _scope_locations.set(locations)
    try:
        yield
    finally:
        _scope_locations.reset(token)
        for location in locations:
            Files(spark, location).remove_scratch(location)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly to truncate lineage. Best for aggregates that are read back in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Best for large tables whose readers benefit from column pruning."""
    return stage_result(rows.sparkSession, lambda: rows)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` as Parquet and immediately free the scratch space used to build it."""
    location = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        df = build()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
    **metrics: Column | str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` using ``keep`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, *alias_columns(**metrics)))
    return materialized_df, observation.get
