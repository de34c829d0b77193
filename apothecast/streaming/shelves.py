"""Bucketed lookup tables for streaming jobs, partitioned so that a micro-batch reads only the buckets it needs.

Consecutive ``row_id`` values share a bucket, which is a partition of the table. Rows that arrive together usually
have nearby IDs, so they touch few buckets. Bucket numbers wrap around, so even scattered IDs produce at most
``NUM_BUCKETS`` partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.sources.store import Table

BUCKET_COLUMN = "shelf"
NUM_BUCKETS = 1_024
BUCKET_ID_BITS = 16


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the bucket column, derived from ``row_id``."""
    return df.withColumn(
        BUCKET_COLUMN,
        F.expr(f"int(pmod(shiftright(row_id, {BUCKET_ID_BITS}), {NUM_BUCKETS}))"),
    )


def collect_buckets(df: DataFrame) -> list[int]:
    """Collect the distinct values of the bucket column to the driver."""
    return df.agg(F.collect_set(BUCKET_COLUMN)).first()[0]


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by ``row_id`` bucket. The ``row_id`` for a given ``key`` must never change."""

    table: Table
    key: Sequence[str]

    def read(self, buckets: Sequence[int], template_df: DataFrame) -> DataFrame:
        """Read the given buckets with the columns of ``template_df``. The result is empty before the first write."""
        if not self.table.exists():
            return template_df.limit(0)
        return (
            self.table.read()
            .filter(F.col(BUCKET_COLUMN).isin(*buckets))
            .select(*template_df.columns)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows into their bucket partitions."""
        self.table.upsert(
            with_bucket(updates_df),
            [BUCKET_COLUMN, *self.key],
            partition_by=[BUCKET_COLUMN],
        )
