"""Distributed tree training: each partition aggregates its own rows, and only histograms are shuffled or collected."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import chain, groupby
from operator import itemgetter
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from apothecast.models.ensemble import Ensemble, Tree, feature_columns
from apothecast.models.histograms import (
    BLOCK_SCHEMA,
    CELLS_SCHEMA,
    Block,
    BinGrid,
    TreeBuilder,
    add_cells,
    leaf_labels,
    pack_cells,
    residuals,
)
from apothecast.models.passes import PassRunner, advance_with_cache, passes_over
from apothecast.operators.features import FEATURES, TARGET, TRAIN_FILTER
from apothecast.schemas import row_key
from apothecast.session import TREE_PARTITION_ROWS, get_size_setting
from apothecast.settings import ForestSettings
from apothecast.sources.scratch import (
    checkpointed,
    materialize_with_metrics,
    scratch_scope,
    staged,
)

_MAX_PARTITION_ROWS = 2_000_000
_PACKED_ROWS = 100_000
_CHUNK_ROWS = 30_000
_THRESHOLD_ROWS = 20_000
_FEW_PARTITIONS = 3
_PILOT_DEPTH = 8
_TREES_PER_TASK = 8
_PARTITIONED_BLOCK_SCHEMA = StructType(
    [*BLOCK_SCHEMA, StructField("part", IntegerType())]
)
_TREE_HISTOGRAM_SCHEMA = StructType(
    [
        StructField("tree", LongType()),
        StructField("sapling", BinaryType()),
        *CELLS_SCHEMA,
    ]
)


@dataclass(frozen=True)
class TrainingSet:
    """Materialised, evenly partitioned training rows, with a hash of the row key in the ``draw`` column."""

    rows: DataFrame
    row_count: int
    features: tuple[str, ...]
    max_target: float
    mean_target: float
    absolute_total: float
    partitions: int
    _binned: dict[int, tuple[BinGrid, DataFrame]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls, matrix: DataFrame, features: Sequence[str] = FEATURES
    ) -> TrainingSet | None:
        """Build a training set from a feature matrix, or return None if it has no training rows."""
        columns = (
            F.xxhash64(*row_key(matrix)).alias("draw"),
            *features,
            F.col(TARGET).cast("double"),
        )
        metric_exprs = {
            "max_target": F.max(TARGET),
            "mean_target": F.avg(TARGET),
            "absolute_total": F.sum(F.abs(TARGET)),
        }
        train_df, metrics = materialize_with_metrics(
            matrix.filter(TRAIN_FILTER).select(*columns),
            staged,
            row_count="count(*)",
            **metric_exprs,
        )
        if not metrics["row_count"]:
            return None
        num_partitions = _partition_count(matrix.sparkSession, metrics["row_count"])
        return cls(
            train_df.repartition(num_partitions, "draw"),
            features=tuple(features),
            partitions=num_partitions,
            **metrics,
        )

    @property
    def is_small(self) -> bool:
        """Whether the data fits in a few small partitions, so that job startup takes longer than a pass."""
        return self.partitions <= _FEW_PARTITIONS

    def grid(self, max_bins: int) -> BinGrid:
        """Compute the bin grid. As in MLlib, the bin edges are quantiles of a bounded-size sample."""
        stride = max(1, self.row_count // max(_THRESHOLD_ROWS, max_bins**2))
        sample_df = self.rows.filter(
            F.pmod(F.shiftright("draw", 32), F.lit(stride)) == 0
        )
        return BinGrid.of(
            feature_columns(sample_df.toArrow(), self.features),
            max_bins,
            self.absolute_total,
        )

    def binned(self, max_bins: int) -> tuple[BinGrid, DataFrame]:
        """Return the grid and checkpointed blocks of binned rows, cached per ``max_bins`` for reuse across models.

        Each pass then transfers one byte per feature value and avoids per-row deserialisation.
        """
        with self._binning:
            if max_bins not in self._binned:
                grid = self.grid(max_bins)
                blocks = checkpointed(
                    self.rows.mapInArrow(
                        partial(_pack_blocks, grid, self.features), BLOCK_SCHEMA
                    )
                )
                self._binned[max_bins] = grid, blocks
            return self._binned[max_bins]


def repartition_by_prediction(
    blocks: DataFrame, grid: BinGrid, num_partitions: int
) -> DataFrame:
    """Range-partition the binned rows evenly by the predictions of a shallow pilot tree.

    Each partition then reaches only a few nodes of a deep tree, so it has fewer histogram cells to shuffle.
    """
    with passes_over(block_arrays(blocks, grid)) as run_pass:
        pilot_tree = grow_tree(
            TreeBuilder.root(0, 0, 1.0, _PILOT_DEPTH),
            partial(summed_histogram, run_pass, grid, []),
        ).tree
        get_leaf_ranks = partial(
            leaf_labels, pilot_tree, pilot_tree.value.argsort().argsort()
        )
        count_by_rank = partial(np.bincount, minlength=len(pilot_tree.left))
        rank_counts = sum(
            run_pass(
                lambda partition, _: sum(
                    count_by_rank(get_leaf_ranks(Block(*arrays).bins))
                    for arrays in partition
                )
            )
        )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in grid.blocks(batches):
            ranks = get_leaf_ranks(block.bins)
            positions = (rank_counts.cumsum() - rank_counts).take(ranks) + (
                block.draws / 2**32 * rank_counts.take(ranks)
            ).astype(np.int64)
            partition_ids = positions * num_partitions // rank_counts.sum()
            order = partition_ids.argsort()
            unique_ids, offsets = np.unique(
                partition_ids.take(order), return_index=True
            )
            for partition_id, row_indices in zip(
                unique_ids, np.split(order, offsets[1:])
            ):
                yield block.take(row_indices).packed().append_column(
                    "part", pa.array([partition_id], pa.int32())
                )

    def merge_and_sort_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_arrays := [block.arrays for block in grid.blocks(batches)]:
            merged = Block(
                *(np.concatenate(values, axis=-1) for values in zip(*partition_arrays))
            )
            yield from (
                block.packed()
                for block in merged.take(get_leaf_ranks(merged.bins).argsort()).pieces(
                    _PACKED_ROWS
                )
            )

    return checkpointed(
        blocks.mapInArrow(assign_partitions, _PARTITIONED_BLOCK_SCHEMA)
        .repartitionById(num_partitions, "part")
        .mapInArrow(merge_and_sort_blocks, BLOCK_SCHEMA)
    )


def _partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose the partition count, given that every partition emits histograms regardless of its size.

    Partition count and size both scale with the square root of the row count, up to the partition size limit. Counts
    above the number of cores are rounded to a multiple of it, so that tasks run in full waves.
    """
    cores = spark.sparkContext.defaultParallelism
    balanced_count = math.sqrt(row_count / get_size_setting(spark, TREE_PARTITION_ROWS))
    count = math.ceil(max(balanced_count, row_count / _MAX_PARTITION_ROWS))
    return (
        count
        if count <= max(cores, 2 * _FEW_PARTITIONS)
        else cores * round(count / cores)
    )


def _pack_blocks(
    grid: BinGrid, features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return grid.block(
            feature_columns(table, features),
            table["draw"].to_numpy(),
            table[TARGET].to_numpy(),
        ).packed()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _PACKED_ROWS:
            yield pack_buffer(buffer)
            buffer = []
    if buffer:
        yield pack_buffer(buffer)


def grow_tree(
    sapling: TreeBuilder, histogram_fn: Callable[[TreeBuilder], np.ndarray]
) -> TreeBuilder:
    """Grow one tree to completion, calling ``histogram_fn`` for the global histogram at each level."""
    parent_hist = None
    while sapling.is_growing:
        sapling, parent_hist = sapling.grown(histogram_fn(sapling), parent_hist)
    return sapling


def block_arrays(blocks: DataFrame, grid: BinGrid) -> RDD:
    """Unpack blocks into an RDD of ``Block.arrays`` chunks, each under a megabyte.

    Workers read the arrays directly, so a pass needs no query planning or data conversion.
    """
    return blocks.rdd.flatMap(
        lambda row: (chunk.arrays for chunk in grid.unpacked(*row).pieces(_CHUNK_ROWS))
    )


def summed_histogram(
    run_pass: PassRunner,
    grid: BinGrid,
    fitted: Sequence[tuple[Tree, float]],
    sapling: TreeBuilder,
) -> np.ndarray:
    """Compute a shallow tree's global histogram in one pass over the residuals of the weighted trees in ``fitted``.

    ``fitted`` must be append-only between passes over the same blocks.
    """
    pickled_fn = _pickled_histogram_fn()
    task_args = (
        vars(grid),
        [(vars(tree), weight) for tree, weight in fitted],
        sapling.packed(),
    )
    total = sapling.histogram([], grid)
    for cells in run_pass(
        lambda arrays, memo: pickle.loads(pickled_fn)(*task_args, arrays, memo)
    ):
        add_cells(total, *chain(*cells.values()))
    return total


@cache
def _pickled_histogram_fn() -> bytes:
    """Pickle the histogram function once. It ships with the tasks, and re-pickling it would slow every short pass."""
    return cloudpickle.dumps(_compute_histogram)


def _compute_histogram(
    edges: dict,
    fitted: Sequence[tuple],
    sapling: bytes,
    arrays: Iterator[tuple],
    memo: str | None,
) -> dict:
    grid = BinGrid(**edges)
    trees = [(Tree(**tree), weight) for tree, weight in fitted]
    blocks = map(partial(Block.from_bundled, grid.bundles()), arrays)
    blocks = (
        _cached_residuals(list(blocks), trees, memo)
        if memo
        else residuals(blocks, trees)
    )
    return pack_cells(TreeBuilder.unpacked(sapling).histogram(blocks, grid))


def _cached_residuals(
    blocks: Sequence[Block], trees: Sequence[tuple[Tree, float]], memo: str
) -> list[Block]:
    """Compute ``residuals`` incrementally, applying only the trees added since the last cached pass."""

    def with_targets(targets: Sequence[np.ndarray]) -> list[Block]:
        return [
            replace(block, targets=values) for block, values in zip(blocks, targets)
        ]

    def apply_new_trees(
        targets: Sequence[np.ndarray], num_applied: int
    ) -> Iterator[np.ndarray]:
        return (
            block.targets
            for block in residuals(with_targets(targets), trees[num_applied:])
        )

    return with_targets(
        advance_with_cache(
            memo, [block.targets for block in blocks], len(trees), apply_new_trees
        )
    )


def grow_forest(training: TrainingSet, settings: ForestSettings) -> Ensemble:
    """Train all trees together in one pass per level, each on its own bootstrap sample of the full training set.

    Partial histograms are shuffled by tree and combined with the parent level's histograms to select splits.
    """
    spark = training.rows.sparkSession
    grid, blocks = training.binned(settings.max_bins)
    if not training.is_small:
        blocks = repartition_by_prediction(blocks, grid, training.partitions)
    limits = settings.max_depth, settings.min_leaf_rows
    builders = {
        tree_id: TreeBuilder.root(settings.seed, tree_id, None, *limits)
        for tree_id in range(settings.trees)
    }
    num_tasks = min(
        math.ceil(settings.trees / _TREES_PER_TASK), 4 * training.partitions
    )
    with scratch_scope(spark):
        parent_level_df = None
        while active_builders := {
            tree_id: builder.packed()
            for tree_id, builder in builders.items()
            if builder.is_growing
        }:
            broadcast_builders = spark.sparkContext.broadcast(active_builders)
            histograms_df = blocks.mapInArrow(
                partial(_compute_level_histograms, broadcast_builders, grid),
                _TREE_HISTOGRAM_SCHEMA,
            )
            if parent_level_df is not None:
                histograms_df = histograms_df.union(
                    parent_level_df.filter(
                        f"tree IN ({', '.join(map(str, active_builders))})"
                    )
                )
            by_tree_df = histograms_df.repartitionById(num_tasks, F.expr("int(tree)"))
            parent_level_df = staged(
                by_tree_df.sortWithinPartitions("tree").mapInArrow(
                    partial(_split_level, broadcast_builders, grid),
                    _TREE_HISTOGRAM_SCHEMA,
                )
            )
            builders |= {
                row.tree: TreeBuilder.unpacked(row.sapling)
                for row in parent_level_df.select("tree", "sapling").collect()
            }
            broadcast_builders.destroy()
    trees = [
        grid.unbinned(builder.finished(training.mean_target))
        for builder in builders.values()
    ]
    return Ensemble(trees, [1.0] * len(trees))


def _compute_level_histograms(
    saplings: Broadcast, grid: BinGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partial histogram per tree, holding only the bounded-size partition and one histogram in memory."""
    blocks = list(grid.blocks(batches))
    for tree_id, packed_builder in saplings.value.items():
        yield _histogram_batch(
            tree_id, TreeBuilder.unpacked(packed_builder).histogram(blocks, grid)
        )


def _split_level(
    saplings: Broadcast, grid: BinGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, records in groupby(
        (record for batch in batches for record in batch.to_pylist()),
        itemgetter("tree"),
    ):
        builder = TreeBuilder.unpacked(saplings.value[tree_id])
        node_hist = builder.histogram([], grid)
        parent_hist = builder.histogram([], grid)
        for record in records:
            add_cells(
                parent_hist if record["sapling"] else node_hist,
                record["filled"],
                record["counts"],
                record["sums"],
            )
        builder, parent_hist = builder.grown(node_hist, parent_hist)
        yield _histogram_batch(tree_id, parent_hist, builder.packed())


def _histogram_batch(
    tree_id: int, histogram: np.ndarray, sapling: bytes | None = None
) -> pa.RecordBatch:
    """Build one row holding a tree's partial histogram, or its updated builder and the split nodes' histogram."""
    return pa.record_batch(
        {
            "tree": [tree_id],
            "sapling": pa.array([sapling], pa.binary()),
            **pack_cells(histogram),
        }
    )
