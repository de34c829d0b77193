"""Join per-key statistics to fact tables, handling high key cardinality and data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from apothecast.schemas import row_key
from apothecast.session import BLOCK_ROWS, BROADCAST_BYTES, get_size_setting
from apothecast.sources.scratch import checkpointed, materialize_with_metrics

MAX_BLOCKS = 65_536

_NARROW_ROW_BYTES = 64


def rows_per_block(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per task for a single key, scaled up so that no table exceeds ``MAX_BLOCKS`` blocks."""
    return max(get_size_setting(spark, BLOCK_ROWS), math.ceil(total_rows / MAX_BLOCKS))


def compact_partitions(df: DataFrame, narrow_row_count: float) -> DataFrame:
    """Coalesce a materialised DataFrame to at most one partition per block. A single partition needs no shuffle."""
    return df.coalesce(
        max(
            1,
            math.ceil(narrow_row_count / get_size_setting(df.sparkSession, BLOCK_ROWS)),
        )
    )


def row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates a row's size in a hash table, in bytes."""
    return " + ".join(
        [
            "32L",
            *(
                _value_size_sql(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )


def _value_size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_sql(f"{expr}.`{field.name}`", field.dataType, depth)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql(
            f"_item{depth}", data_type.elementType, depth + 1
        )
        if element_size.isdigit():
            return f"16 + {element_size} * coalesce(array_size({expr}), 0)"
        return f"16 + coalesce(aggregate({expr}, 0L, (_sum{depth}, _item{depth}) -> _sum{depth} + {element_size}), 0)"
    if isinstance(data_type, MapType):
        element_types = {
            f"map_keys({expr})": data_type.keyType,
            f"map_values({expr})": data_type.valueType,
        }
        return " + ".join(
            _value_size_sql(array_expr, ArrayType(element_type), depth)
            for array_expr, element_type in element_types.items()
        )
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, and its estimated size.

    ``weight`` names a column holding the number of fact rows per key. If it is not set, hot keys are detected by
    counting the fact rows when needed.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    weight: str | None = None
    total_weight: int = 0
    max_weight: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        weight_col: str | None = None,
        keep: Callable[[DataFrame], DataFrame] = checkpointed,
    ) -> Lookup:
        """Materialise ``df`` with ``keep`` and collect its size and weight metrics."""
        weight_expr = weight_col or "0"
        materialized_df, metrics = materialize_with_metrics(
            df,
            keep,
            size=f"sum({row_size_sql(df)})",
            total=f"sum({weight_expr})",
            most=f"max({weight_expr})",
        )
        size_bytes, total_weight, max_weight = (
            metrics[name] or 0 for name in ("size", "total", "most")
        )
        return cls(
            compact_partitions(materialized_df, size_bytes / _NARROW_ROW_BYTES),
            tuple(keys),
            size_bytes,
            weight_col,
            total_weight,
            max_weight,
        )

    def renamed(self, **renames: str) -> Lookup:
        """Return a copy of the lookup with the given columns renamed."""
        renamed_df = self.rows.toDF(
            *(renames.get(column, column) for column in self.rows.columns)
        )
        keys = tuple(renames.get(key, key) for key in self.keys)
        return replace(
            self,
            rows=renamed_df,
            keys=keys,
            weight=renames.get(self.weight, self.weight),
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.size_bytes <= get_size_setting(
            self.rows.sparkSession, BROADCAST_BYTES
        )

    def attach(
        self,
        facts: DataFrame,
        how: str = "left",
        salt_by: Sequence[str] | None = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup to ``facts`` using null-safe equality.

        A small lookup is broadcast. A large one uses a sort-merge join, with hot keys salted by a hash of
        ``salt_by``, which defaults to the row key of ``facts``. ``counted`` is an optional DataFrame with the same
        keys as ``facts`` that is cheaper to count when detecting hot keys.
        """
        if self.fits_broadcast:
            return join_null_safe(facts, F.broadcast(self.rows), self.keys, how)
        hot_keys = F.broadcast(self._hot_keys(facts if counted is None else counted))
        salt = F.coalesce(
            F.pmod(F.xxhash64(*(salt_by or row_key(facts))), "_salts"), F.lit(0)
        )
        salted_facts = (
            join_null_safe(facts, hot_keys, self.keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        all_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        replicated_df = (
            join_null_safe(self.rows, hot_keys, self.keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return join_null_safe(
            salted_facts, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def attach_skewed(
        self, facts: DataFrame, salt_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Inner join the lookup to skewed facts that are expensive to shuffle. Requires a ``weight`` column.

        For a large lookup, as many of the most frequent keys as fit are broadcast. Only the rest are shuffled.
        """
        if self.fits_broadcast:
            return self.attach(facts, "inner", salt_by)
        weight_bucket = F.expr(f"int(8 * log2(1 + `{self.weight}`))")
        bucket_sizes_df = self.rows.groupBy(weight_bucket.alias("grade")).agg(
            F.expr(f"sum({row_size_sql(self.rows)})")
        )
        buckets, sizes = zip(*sorted(bucket_sizes_df.collect(), reverse=True))
        broadcast_threshold = get_size_setting(facts.sparkSession, BROADCAST_BYTES)
        broadcast_buckets = [
            bucket
            for bucket, cumulative_size in zip(buckets, accumulate(sizes))
            if cumulative_size <= broadcast_threshold
        ]
        if not broadcast_buckets:
            return self.attach(facts, "inner", salt_by)
        broadcast_df = self.rows.filter(weight_bucket >= broadcast_buckets[-1])
        shuffle_lookup = replace(
            self, rows=self.rows.filter(weight_bucket < broadcast_buckets[-1])
        )
        remaining_facts = join_null_safe(
            facts, F.broadcast(broadcast_df.select(*self.keys)), self.keys, "left_anti"
        )
        shuffled_df = shuffle_lookup.attach(remaining_facts, "inner", salt_by)
        return join_null_safe(
            facts, F.broadcast(broadcast_df), self.keys, "inner"
        ).unionByName(shuffled_df)

    def attach_evenly(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like ``attach`` but without salting or counting ``df``, for evenly distributed keys such as IDs."""
        return join_null_safe(
            df,
            self.rows.hint("broadcast" if self.fits_broadcast else "merge"),
            self.keys,
            how,
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Left semi join ``df`` to the lookup. Assumes non-null, roughly evenly distributed keys."""
        keys_df = self.rows.select(*self.keys).hint(
            "broadcast" if self.fits_broadcast else "merge"
        )
        return df.join(keys_df, list(self.keys), "left_semi").select(*df.columns)

    def screened(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to drop most rows with no matching lookup key, reducing the shuffle in a later join.

        Broadcasts a bitmap of key hashes (a single-hash Bloom filter), so no matching row is lost. Skipped if the
        lookup itself can be broadcast, or if the key types differ and would therefore hash differently.
        """
        if (
            self.fits_broadcast
            or df.select(*self.keys).dtypes != self.rows.select(*self.keys).dtypes
        ):
            return df
        num_words = max(
            1, get_size_setting(df.sparkSession, BROADCAST_BYTES) // _NARROW_ROW_BYTES
        )
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {num_words})")
        bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
        bitmap = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(bitmap), is_set, "left_semi")

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the keys that span multiple blocks (at most ``MAX_BLOCKS`` keys) with their salt counts."""
        key_counts = (
            self
            if self.weight
            else Lookup.of(facts.groupBy(*self.keys).count(), self.keys, "count")
        )
        block_rows = rows_per_block(facts.sparkSession, key_counts.total_weight)
        salt_counts = key_counts.rows.select(
            *self.keys,
            F.expr(f"ceil(`{key_counts.weight}` / {block_rows})").alias("_salts"),
        )
        return salt_counts.filter("_salts > 1")
