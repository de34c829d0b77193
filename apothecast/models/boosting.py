"""Gradient boosting as Spark jobs over cached blocks of binned rows, one job per level of each tree."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from apothecast.models.ensemble import Ensemble, Tree, weighted_trees
from apothecast.models.growth import (
    TrainingSet,
    block_arrays,
    grow_tree,
    summed_histogram,
)
from apothecast.models.histograms import Block, BinGrid, TreeBuilder, residuals
from apothecast.models.passes import passes_over
from apothecast.settings import BoostingSettings

Round = tuple[Tree, float]

_ROUNDS_PER_CACHE = 25
_ROUNDS_PER_CHECKPOINT = 50
_PARTITIONS_PER_TASK = 4


def boost(training: TrainingSet, settings: BoostingSettings) -> Ensemble:
    """Fit the first tree to the target and later trees to the residuals, drawing a new subsample for each."""
    grid, blocks = training.binned(settings.max_bins)
    fit_round = partial(_fit_round, settings, training.mean_target)
    if training.is_small:
        rounds = _fit_rounds_in_one_job(blocks, grid, fit_round, settings.trees)
    else:
        num_tasks = max(
            blocks.sparkSession.sparkContext.defaultParallelism,
            training.partitions // _PARTITIONS_PER_TASK,
        )
        rounds = _fit_rounds_by_level(
            block_arrays(blocks.coalesce(num_tasks), grid),
            grid,
            fit_round,
            settings.trees,
        )
    return Ensemble(
        [grid.unbinned(tree) for tree, _ in rounds], [weight for _, weight in rounds]
    )


def _fit_round(
    settings: BoostingSettings,
    mean: float,
    number: int,
    count: Callable[[TreeBuilder], np.ndarray],
) -> Round:
    builder = grow_tree(
        TreeBuilder.root(settings.seed, number, settings.subsample, settings.max_depth),
        count,
    )
    return (
        (builder.finished(0.0), settings.learning_rate)
        if number
        else (builder.finished(mean), 1.0)
    )


def _fit_rounds_by_level(
    blocks: RDD, grid: BinGrid, fit_round: Callable[..., Round], trees: int
) -> list[Round]:
    """Fit trees level by level, checkpointing the blocks periodically to bound the trees each pass must apply."""
    rounds = []
    last_checkpoint = 0
    bundles = grid.bundles()
    for start in range(0, trees, _ROUNDS_PER_CACHE):
        residual_rdd = _residual_blocks(blocks, rounds[last_checkpoint:])
        if start - last_checkpoint >= _ROUNDS_PER_CHECKPOINT:
            residual_rdd.checkpoint()
            blocks, last_checkpoint = residual_rdd, start
        with passes_over(
            residual_rdd.map(lambda arrays: Block(*arrays).bundled(bundles))
        ) as run_pass:
            for number in range(start, min(start + _ROUNDS_PER_CACHE, trees)):
                rounds.append(
                    fit_round(
                        number,
                        partial(summed_histogram, run_pass, grid, rounds[start:]),
                    )
                )
    return rounds


def _residual_blocks(blocks: RDD, rounds: Sequence[Round]) -> RDD:
    """Compute the residuals after ``rounds``. Deriving them from checkpointed, not cached, blocks keeps lineage short."""
    shared_ensemble = Ensemble(
        [tree for tree, _ in rounds], [weight for _, weight in rounds]
    ).shared(SparkSession.active())

    def compute_residuals(arrays: Iterator[tuple]) -> Iterator[tuple]:
        # Workers run garbage collection after every task, and scanning imported modules takes longer than a pass.
        gc.freeze()
        return (
            block.arrays
            for block in residuals(
                starmap(Block, arrays), weighted_trees(shared_ensemble)
            )
        )

    return blocks.mapPartitions(compute_residuals)


def _fit_rounds_in_one_job(
    blocks: DataFrame, grid: BinGrid, fit_round: Callable[..., Round], trees: int
) -> list[Round]:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_blocks = list(grid.blocks(batches))
        for number in range(trees):
            tree, weight = fit_round(
                number, partial(TreeBuilder.histogram, blocks=local_blocks, grid=grid)
            )
            local_blocks = list(residuals(local_blocks, [(tree, weight)]))
            yield pa.record_batch(
                {"tree": [pickle.dumps(vars(tree))], "weight": [float(weight)]}
            )

    rounds = (
        blocks.coalesce(1)
        .mapInArrow(fit_partition, "tree binary, weight double")
        .collect()
    )
    return [(Tree(**pickle.loads(tree)), weight) for tree, weight in rounds]
