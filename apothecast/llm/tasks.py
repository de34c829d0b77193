"""Helpers for the steps that run in Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from apothecast.session import apply_defaults

T = TypeVar("T")

SLICE_BYTES = 4 * 1024 * 1024


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *model_args: Any
) -> Callable[[], T]:
    """Broadcast model data of bounded size and return a getter that caches ``factory(*model_args)`` per worker."""
    apply_defaults(spark)
    broadcast = spark.sparkContext.broadcast({"model": model_args})

    def get_or_create() -> T:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["model"])
        return worker_cache["built"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices whose total size is below ``limit`` plus the size of their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of the ``text`` column, to bound a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Combine or split batches into tables of ``batch_size`` rows; the last may have fewer."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
