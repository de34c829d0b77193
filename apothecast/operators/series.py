"""Window operations on groups that are too large for a single task.

A regular window sends an entire group to one task. Here, large groups are first range-partitioned into blocks of
similar size. Windows then run per block, with offsets or overlap rows carried over from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.joins import (
    Lookup,
    compact_partitions,
    join_null_safe,
    rows_per_block,
)
from apothecast.operators.ranking import top_per_group
from apothecast.sources.scratch import materialize_with_metrics

BLOCK = "_block"
IS_OVERLAP = "_lead_in"

_SAMPLES_PER_BLOCK = 32
_FAN_OUT = 16
_STRIDES = [_FAN_OUT**level for level in (4, 3, 2, 1, 0)]


@dataclass(frozen=True)
class Blocks:
    """Range partitioning of groups into blocks. ``order`` lists ascending sort columns, unique within a group.

    ``cuts`` holds boundaries only for split groups, and at most about ``MAX_BLOCKS`` of them, so it can always
    be broadcast. The boundaries affect load balancing only, never the result.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    widest_stride: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        total_rows: int,
        max_group_size: int | None = None,
        min_rows: int = 1,
    ) -> Blocks:
        """Choose boundaries from a random sample. Every block but a group's last has at least ``min_rows`` rows."""
        unsplit = cls(tuple(keys), tuple(order_by))
        block_size = rows_per_block(df.sparkSession, total_rows)
        if (total_rows if max_group_size is None else max_group_size) <= block_size:
            return unsplit
        samples_per_block = max(_SAMPLES_PER_BLOCK, min_rows)
        candidates = df.select(*keys, F.struct(*order_by).alias("_cut"))
        samples = candidates.sample(min(1.0, samples_per_block / block_size), seed=0)
        ranked = samples.withColumn(
            "_probe", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        boundaries = ranked.filter(f"_probe % {samples_per_block} = 0")
        numbered = boundaries.withColumn(
            "_number", F.expr(f"int(_probe DIV {samples_per_block})")
        )
        tree, metrics = materialize_with_metrics(
            _build_search_tree(numbered, keys), widest="max(_stride)"
        )
        return (
            cls(unsplit.keys, unsplit.order, tree, metrics["widest"])
            if metrics["widest"]
            else unsplit
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition columns that identify a block after assignment."""
        return self.keys if self.cuts is None else (*self.keys, BLOCK)

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by block and sorted by ``order``."""
        return Window.partitionBy(*self.columns).orderBy(*self.order)

    def assign(self, df: DataFrame, only_cut_groups: bool = False) -> DataFrame:
        """Assign each row a 0-based block index by searching its group's boundary tree, without a shuffle."""
        if self.cuts is None:
            return df
        if only_cut_groups:
            df = join_null_safe(
                df, F.broadcast(self.cuts.select(*self.keys)), self.keys, "left_semi"
            )
        df = df.withColumns({"_place": F.struct(*self.order), BLOCK: F.lit(0)})
        child_index = "coalesce(array_size(filter(_cuts, cut -> cut < _place)), 0)"
        for stride in (stride for stride in _STRIDES if stride <= self.widest_stride):
            tree_level = self.cuts.filter(f"_stride = {stride}").drop("_stride")
            df = join_null_safe(df, F.broadcast(tree_level), self.columns, "left")
            df = df.withColumn(
                BLOCK, F.expr(f"{BLOCK} + {stride} * {child_index}")
            ).drop("_cuts")
        return df.drop("_place")

    def assign_with_lead_in(
        self, df: DataFrame, value_columns: Sequence[str], overlap_size: int
    ) -> DataFrame:
        """Assign blocks and prepend copies of the previous ``overlap_size`` rows to each, flagged in ``_lead_in``.

        Overlap rows carry only the keys, sort columns and ``value_columns``. ``overlap_size`` must not exceed the
        ``min_rows`` passed to ``fit``.
        """
        assigned = self.assign(df).withColumn(IS_OVERLAP, F.lit(False))
        if self.cuts is None:
            return assigned
        projected = self.assign(
            df.select(*self.keys, *self.order, *value_columns), only_cut_groups=True
        )
        tails = top_per_group(
            projected,
            self.columns,
            [F.desc(column) for column in self.order],
            overlap_size,
        ).drop("_rank")
        overlap = tails.withColumns(
            {BLOCK: F.expr(f"{BLOCK} + 1"), IS_OVERLAP: F.lit(True)}
        )
        return assigned.unionByName(overlap, allowMissingColumns=True)

    def attach(self, assigned: DataFrame, lookup: Lookup) -> DataFrame:
        """Join a per-group lookup table to rows with assigned blocks. If the join shuffles, ``window`` reuses it.

        Any lookup row with a null join key must contain only nulls.
        """
        if lookup.fits_broadcast:
            return lookup.attach(assigned)
        lookup_df = lookup.rows
        if self.cuts is not None:
            counts = (
                self.cuts.filter("_stride = 1")
                .groupBy(*self.keys)
                .agg(*alias_columns(_last="int(sum(size(_cuts)))"))
            )
            lookup_df = join_null_safe(
                lookup_df, F.broadcast(counts), self.keys, "left"
            )
            lookup_df = lookup_df.withColumn(
                BLOCK, F.expr("explode(sequence(0, coalesce(_last, 0)))")
            ).drop("_last")
        return assigned.join(lookup_df.hint("merge"), list(self.columns), "left")


def _build_search_tree(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Arrange numbered boundaries into a search tree, so no row is joined to a large array.

    Each node holds up to 16 boundaries, ``_stride`` blocks apart, starting from ``_block``.
    """
    levels = boundaries.withColumn("_stride", F.explode(F.lit(_STRIDES))).filter(
        "_number % _stride = 0"
    )
    first_block = F.expr(f"_number - 1 - (_number - 1) % (_stride * {_FAN_OUT})").alias(
        BLOCK
    )
    return levels.groupBy(*keys, "_stride", first_block).agg(
        *alias_columns(_cuts="collect_list(_cut)")
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>`` per value column.

    ``df`` is scanned more than once. Pass ``row_count`` if it is already materialised; otherwise that is done here.
    """
    if row_count is None:
        df, metrics = materialize_with_metrics(df, count="count(*)")
        row_count = metrics["count"]
    df = compact_partitions(df, row_count)
    blocks = Blocks.fit(df, keys, order_by, row_count)
    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summed = blocks.assign(df).withColumns(
        {
            f"running_{column}": F.sum(column).over(running_window)
            for column in value_columns
        }
        | {
            f"total_{column}": F.sum(column).over(full_window)
            for column in value_columns
        }
    )
    if blocks.cuts is None:
        return summed
    offsets = _block_offsets(df, blocks, value_columns)
    joined = join_null_safe(summed, F.broadcast(offsets), blocks.columns, "left")
    return joined.withColumns(
        {
            f"running_{column}": F.expr(
                f"running_{column} + coalesce(_before_{column}, 0)"
            )
            for column in value_columns
        }
        | {
            f"total_{column}": F.coalesce(f"_all_{column}", f"total_{column}")
            for column in value_columns
        }
    ).drop(*(column for column in offsets.columns if column not in keys))


def _block_offsets(
    df: DataFrame, blocks: Blocks, value_columns: Sequence[str]
) -> DataFrame:
    """Compute the sum of preceding blocks and the group total for each block of a split group."""
    by_block = blocks.assign(df, only_cut_groups=True).groupBy(*blocks.columns)
    subtotals = by_block.agg(*(F.sum(column).alias(column) for column in value_columns))
    group_window = Window.partitionBy(*blocks.keys)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        *blocks.columns,
        *(
            F.sum(column).over(preceding_window).alias(f"_before_{column}")
            for column in value_columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"_all_{column}")
            for column in value_columns
        ),
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_column``."""
    numbered = add_running_totals(
        df.withColumn("_one", F.lit(1)), keys, order_by, ["_one"]
    )
    return numbered.withColumnRenamed("running__one", output_column).drop(
        "_one", "total__one"
    )
