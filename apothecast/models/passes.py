"""Run many short passes over the same arrays without resending them to the Python workers."""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import RDD

PartitionFunc = Callable[[Iterator[tuple], str | None], object]
PassRunner = Callable[[PartitionFunc], list]

_ALIGNMENT = 64


@contextmanager
def passes_over(blocks: RDD) -> Iterator[PassRunner]:
    """Yield a runner that applies a function to each partition of ``blocks`` (array tuples) and collects the results.

    Spark pipes a cached partition to its Python worker in every job, which takes longer than aggregating its rows.
    Each partition is therefore spilled once to its executor's local disk for workers to memory-map, and Spark caches
    only the file's path and layout. The partition function also receives a cache path for ``advance_with_cache``,
    or None if no spilled data is available.
    """
    spills = blocks.mapPartitionsWithIndex(_spill_partition).cache()
    spills.count()
    try:
        yield partial(_run_pass, blocks, spills)
    finally:
        spills.foreach(lambda spill: _remove_spill_files(spill[1]))
        spills.unpersist()


def advance_with_cache(
    cache_path: str,
    vectors: Sequence[np.ndarray],
    num_steps: int,
    advance: Callable[[Sequence[np.ndarray], int], Iterable],
) -> Sequence[np.ndarray]:
    """Return the float64 ``vectors`` after ``num_steps`` steps, resuming from a cached result when possible.

    ``advance(vectors, completed_steps)`` must apply the remaining steps. The result is cached at ``cache_path`` for
    later passes that repeat or extend the same steps. If the cache file is lost, the result is recomputed.
    """
    completed_steps = 0
    split_indices = np.cumsum([len(vector) for vector in vectors])[:-1]
    with suppress(FileNotFoundError):
        cached = np.frombuffer(_mmap_file(cache_path))
        if cached[-1] <= num_steps:
            completed_steps, vectors = int(cached[-1]), np.split(
                cached[:-1], split_indices
            )
    if completed_steps == num_steps:
        return vectors
    with tempfile.NamedTemporaryFile(
        prefix="memo-", dir=os.path.dirname(cache_path), delete=False
    ) as file:
        file.writelines(advance(vectors, completed_steps))
        file.write(np.float64(num_steps).tobytes())
    cached = np.frombuffer(_mmap_file(file.name))
    # Unlink first: some file systems flush a file to disk when it is renamed over an existing one.
    Path(cache_path).unlink(missing_ok=True)
    os.replace(file.name, cache_path)
    return np.split(cached[:-1], split_indices)


def _run_pass(blocks: RDD, spills: RDD, work: PartitionFunc) -> list:
    """Run ``work`` on each partition, falling back to ``blocks`` if a task runs on a host without its spill file."""
    results = dict(spills.flatMap(lambda spill: _process_spill(work, *spill)).collect())
    missing_partitions = [
        part for part in range(spills.getNumPartitions()) if part not in results
    ]
    fallback_results = (
        blocks.context.runJob(
            blocks, lambda partition: [work(partition, None)], missing_partitions
        )
        if missing_partitions
        else []
    )
    return [*results.values(), *fallback_results]


def _spill_partition(
    part: int, blocks: Iterator[tuple]
) -> Iterator[tuple[int, str, list]]:
    # Spark cleans up these directories on executor shutdown, so failed tasks don't leak files permanently.
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    with tempfile.NamedTemporaryFile(
        prefix="blocks-", dir=local_dirs[part % len(local_dirs)], delete=False
    ) as file:

        def write_array(values: np.ndarray) -> tuple:
            file.write(bytes(_ALIGNMENT - file.tell() % _ALIGNMENT))
            offset = file.tell()
            file.write(np.ascontiguousarray(values))
            return values.shape, values.dtype.str, offset

        layout = [tuple(map(write_array, arrays)) for arrays in blocks]
    yield part, file.name, layout


def _process_spill(
    work: PartitionFunc, part: int, path: str, layout: list
) -> list[tuple[int, object]]:
    try:
        buffer = _mmap_file(path) if layout else b""
    except (FileNotFoundError, PermissionError):
        return []
    blocks = (
        tuple(
            np.ndarray(shape, dtype, buffer, offset)
            for shape, dtype, offset in array_specs
        )
        for array_specs in layout
    )
    return [(part, work(blocks, f"{path}.memo" if layout else None))]


def _remove_spill_files(spill_path: str) -> None:
    for path in (spill_path, f"{spill_path}.memo"):
        Path(path).unlink(missing_ok=True)


def _mmap_file(path: str) -> mmap.mmap:
    with open(path, "rb") as file:
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
