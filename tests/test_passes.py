"""Test that passes over spilled blocks read every row regardless of task locality and clean up their files."""

from __future__ import annotations

import mmap
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from apothecast.models import histograms
from apothecast.models.growth import grow_tree
from apothecast.models.histograms import BinGrid, TreeBuilder
from apothecast.models.passes import advance_with_cache, passes_over


@pytest.fixture
def blocks(spark):
    """Return an RDD of three blocks in four partitions, so that one partition is empty."""
    arrays = [(np.full((2, n), n, np.uint8), np.arange(n) / 2) for n in (1, 2, 3)]
    return spark.sparkContext.parallelize(arrays, 4)


def seen(run_pass) -> list[tuple]:
    def describe_blocks(partition_blocks, _):
        return [
            (bins.tolist(), targets.tolist(), isinstance(bins.base, mmap.mmap))
            for bins, targets in partition_blocks
        ]

    return sorted(
        block for partition in run_pass(describe_blocks) for block in partition
    )


def collect_spill_files(run_pass) -> list[Path]:
    _, spills_rdd = run_pass.args
    return [Path(path) for _, path, _ in spills_rdd.collect()]


def test_blocks_are_computed_once_then_memory_mapped(spark, blocks):
    compute_count = spark.sparkContext.accumulator(0)
    expected = [
        (bins.tolist(), targets.tolist(), True) for bins, targets in blocks.collect()
    ]
    with passes_over(
        blocks.map(lambda arrays: compute_count.add(1) or arrays)
    ) as run_pass:
        assert seen(run_pass) == seen(run_pass) == expected
        spill_files = collect_spill_files(run_pass)
    assert compute_count.value == 3
    assert len(spill_files) == 4 and not any(file.exists() for file in spill_files)


def test_task_reads_all_rows_when_spill_file_is_missing(blocks):
    with passes_over(blocks) as run_pass:
        collect_spill_files(run_pass)[-1].unlink()
        actual = seen(run_pass)
    assert actual == [
        (bins.tolist(), targets.tolist(), len(targets) < 3)
        for bins, targets in blocks.collect()
    ]


def test_steps_are_recomputed_only_when_cache_is_missing_or_ahead(tmp_path):
    cache_path, executed_steps = tmp_path / "memo", []

    def advance_to(steps: int) -> list[list[float]]:
        def advance(vectors, completed_steps):
            executed_steps.extend(range(completed_steps, steps))
            return [vector + (steps - completed_steps) for vector in vectors]

        return [
            vector.tolist()
            for vector in advance_with_cache(
                str(cache_path), [np.zeros(2), np.ones(1)], steps, advance
            )
        ]

    assert [advance_to(steps) for steps in (0, 1, 1, 3, 3)] == [
        [[n, n], [n + 1]] for n in (0, 1, 1, 3, 3)
    ]
    assert executed_steps == [0, 1, 2] and list(tmp_path.iterdir()) == [cache_path]
    assert advance_to(2) == [[2, 2], [3]]
    cache_path.unlink()
    assert advance_to(4) == [[4, 4], [5]]


def test_shallow_tree_looks_up_leaves_only_for_counted_rows(monkeypatch):
    rng = np.random.default_rng(1)
    recorded_labels = []
    original_leaf_labels = histograms._TreeTraversal.leaf_labels

    def record_leaf_labels(traversal, labels, row):
        recorded_labels.append(original_leaf_labels(traversal, labels, row))
        return recorded_labels[-1]

    monkeypatch.setattr(histograms._TreeTraversal, "leaf_labels", record_leaf_labels)
    columns = rng.integers(0, 9, (2, 500)).astype(float)
    grid = BinGrid.of(columns, 32, columns.sum())
    block = grid.block(columns, rng.integers(0, 2**62, 500), columns.sum(axis=0))
    grow_tree(
        TreeBuilder.root(1, 0, 0.8, 3),
        partial(TreeBuilder.histogram, blocks=[block], grid=grid),
    )
    assert len(recorded_labels) == 3 and np.concatenate(recorded_labels).min() == 0
