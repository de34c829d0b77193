"""Duplicate candidate detection using a pair of blocked Bloom filters.

One filter tracks the bits set at least once, the other those set at least twice. Filter pairs merge in any order:
``twice = twice_a | twice_b | (once_a & once_b)``. Every duplicate value matches the second filter, with few false
positives. All bits for a value lie in one 64-bit word, so the filters can be split at any word boundary: they are built
in shards and probed in pages, and no machine has to hold an entire filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.llm.tasks import rebatch, list_array
from apothecast.operators.joins import Lookup

_NUM_HASHES = 4
_PAGE_WORDS = 256
_MAX_SHARDS = 8192
_MIN_SHARD_PAGES = 16
_ROWS_PER_MERGE = 1_000_000


def find_duplicate_candidates(
    df: DataFrame,
    column: str,
    row_count: int,
    salt_by: tuple[str, ...],
    bits_per_row: int = 8,
) -> DataFrame:
    """Return all rows with a duplicate ``column`` value, plus false positives (a rate of about 3% at 8 bits per row).

    ``df`` is scanned twice. If the measured size of the seen-twice filter is small, it is broadcast to avoid shuffling
    the rows. Otherwise the rows are shuffled by filter page, with hot pages salted by ``salt_by``.
    """
    num_pages = max(1, math.ceil(row_count * bits_per_row / 64 / _PAGE_WORDS))
    bits = (
        F.expr(f"shiftleft(1L, int(xxhash64(`{column}`, {seed}) & 63))")
        for seed in range(_NUM_HASHES)
    )
    hashed = df.withColumns(
        {
            "_word": F.pmod(F.xxhash64(column), F.lit(num_pages * _PAGE_WORDS)),
            "_mask": reduce(Column.bitwiseOR, bits),
        }
    )
    twice_filter = Lookup.of(
        _build_filter_pages(hashed.select("_word", "_mask"), num_pages), ["_page"]
    )
    probed = twice_filter.attach(
        hashed.withColumn("_page", F.expr(f"_word DIV {_PAGE_WORDS}")), "inner", salt_by
    )
    return probed.filter(f"(_bits[int(_word % {_PAGE_WORDS})] & _mask) = _mask").select(
        *df.columns
    )


def _build_filter_pages(hashed: DataFrame, num_pages: int) -> DataFrame:
    """Build the non-empty pages of the seen-twice filter, shuffling only the nonzero words of each partial filter."""
    pages_per_shard = max(_MIN_SHARD_PAGES, math.ceil(num_pages / _MAX_SHARDS))
    words_per_shard = pages_per_shard * _PAGE_WORDS

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, _ROWS_PER_MERGE):
            word_indices, once, twice = _merge_bit_masks(
                table["_word"].to_numpy(), table["_mask"].to_numpy()
            )
            shards, lengths = np.unique(
                word_indices // words_per_shard, return_counts=True
            )
            arrays = (
                list_array(lengths, values)
                for values in (
                    (word_indices % words_per_shard).astype(np.int32),
                    once,
                    twice,
                )
            )
            yield pa.record_batch(
                [shards, *arrays], ["shard", "words", "once", "twice"]
            )

    def merge_partial_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, words_per_shard), np.int64)
        for batch in batches:
            for partial_filter in zip(batch["words"], batch["once"], batch["twice"]):
                word_indices, partial_once, partial_twice = (
                    values.values.to_numpy() for values in partial_filter
                )
                twice[word_indices] |= partial_twice | (
                    once[word_indices] & partial_once
                )
                once[word_indices] |= partial_once
        by_page = twice.reshape(pages_per_shard, _PAGE_WORDS)
        nonempty_pages = np.flatnonzero(by_page.any(axis=1))
        bits = list_array(
            np.full(len(nonempty_pages), _PAGE_WORDS), by_page[nonempty_pages].ravel()
        )
        yield pa.record_batch(
            {"_page": key[0].as_py() * pages_per_shard + nonempty_pages, "_bits": bits}
        )

    partial_filters = hashed.mapInArrow(
        build_partial_filters,
        "shard bigint, words array<int>, once array<bigint>, twice array<bigint>",
    )
    return partial_filters.groupBy("shard").applyInArrow(
        merge_partial_filters, "_page bigint, _bits array<bigint>"
    )


def _merge_bit_masks(
    word_indices: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word indices and, for each, the bits set at least once and at least twice."""
    order = np.argsort(word_indices)
    distinct_indices, group_starts = np.unique(word_indices[order], return_index=True)
    masks = masks[order]
    twice = np.zeros(len(distinct_indices), np.int64)
    for bit in range(64):
        twice |= (np.add.reduceat((masks >> bit) & 1, group_starts) > 1).astype(
            np.int64
        ) << bit
    return distinct_indices, np.bitwise_or.reduceat(masks, group_starts), twice
