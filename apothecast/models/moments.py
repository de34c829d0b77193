"""Per-group means and co-moments: the sufficient statistics for fitting a linear model.

Moments are mergeable, so a single scan supports any number of fits on feature subsets or unions of groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import as_column

_ARRAYS = ("mean", "comoment", "low", "high")
MOMENTS_SCHEMA = "group string, row_count bigint, " + ", ".join(
    f"{name} array<double>" for name in _ARRAYS
)
_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "row_count": pa.int64(),
        **dict.fromkeys(_ARRAYS, pa.list_(pa.float64())),
    }
)
_GROUPS_PER_BATCH = 1_024
_MERGE_PARTITIONS = 1_024


@dataclass(frozen=True)
class Moments:
    """Row count, means, co-moments (sums of products of deviations), minima and maxima of a set of columns."""

    row_count: int
    mean: np.ndarray
    comoment: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        """Compute the moments of a matrix with one observation per row."""
        mean = values.mean(axis=0)
        centered = values - mean
        return cls(
            len(values),
            mean,
            centered.T @ centered,
            values.min(axis=0),
            values.max(axis=0),
        )

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        """Deserialize a row produced by ``compute_grouped_moments``."""
        mean, comoment, minima, maxima = (np.array(row[name]) for name in _ARRAYS)
        return cls(
            row["row_count"], mean, comoment.reshape(len(mean), -1), minima, maxima
        )

    def to_row(self) -> dict:
        """Serialize to the columns of ``MOMENTS_SCHEMA``, excluding ``group``."""
        return {"row_count": self.row_count} | {
            name: getattr(self, name).ravel() for name in _ARRAYS
        }

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        total_count = self.row_count + other.row_count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (
            self.row_count * other.row_count / total_count
        )
        return Moments(
            total_count,
            self.mean + delta * (other.row_count / total_count),
            self.comoment + other.comoment + correction,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def compute_grouped_moments(
    df: DataFrame, group_key: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Compute one row of moments per group. ``group_key`` must be a non-null string and ``columns`` must have no nulls.

    Each task pre-aggregates its own rows. The partial results are merged in two stages, so even when a group appears
    in every partition, each reducer receives only a small fraction of its partial results.
    """
    values_df = df.withColumn("group", as_column(group_key)).selectExpr(
        "group", *(f"double({name})" for name in columns)
    )
    partials_df = values_df.mapInArrow(
        _compute_partial_moments, MOMENTS_SCHEMA
    ).withColumn("part", F.spark_partition_id() % _MERGE_PARTITIONS)
    return _merge_within_partitions(
        _merge_within_partitions(partials_df.repartition("group", "part")).repartition(
            "group"
        )
    )


def collect_moments_by_group(
    df: DataFrame, group_key: Column | str, columns: Sequence[str]
) -> dict[str, Moments]:
    """Collect per-group moments to the driver. Intended for low-cardinality keys such as calendar months."""
    return {
        row["group"]: Moments.from_row(row)
        for row in compute_grouped_moments(df, group_key, columns).collect()
    }


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of moments into slices small enough to convert to Python objects safely."""
    for batch in batches:
        yield from (
            batch.slice(offset, _GROUPS_PER_BATCH)
            for offset in range(0, batch.num_rows, _GROUPS_PER_BATCH)
        )


def _merge_within_partitions(moments_df: DataFrame) -> DataFrame:
    return moments_df.sortWithinPartitions("group").mapInArrow(
        _merge_sorted, MOMENTS_SCHEMA
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials: dict[str, Moments] = {}
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        codes = groups.indices.to_numpy()
        values = np.column_stack([column.to_numpy() for column in batch.columns[1:]])
        chunks = np.split(
            values[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes))[:-1]
        )
        for key, chunk in zip(groups.dictionary.to_pylist(), chunks):
            partials[key] = (
                partials[key] + Moments.of(chunk)
                if key in partials
                else Moments.of(chunk)
            )
        if len(partials) >= _GROUPS_PER_BATCH:
            yield from _to_batches(partials.items())
            partials = {}
    yield from _to_batches(partials.items())


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    merged = (
        (key, reduce(add, map(Moments.from_row, partials)))
        for key, partials in groupby(rows, itemgetter("group"))
    )
    return _to_batches(merged)


def _to_batches(
    grouped_moments: Iterable[tuple[str, Moments]],
) -> Iterator[pa.RecordBatch]:
    rows = ({"group": key} | moments.to_row() for key, moments in grouped_moments)
    while batch_rows := list(islice(rows, _GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _ARROW_SCHEMA)
