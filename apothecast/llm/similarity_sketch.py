"""Shingle sets and their signatures: a similarity sketch split into LSH bands, and a parity bitmap.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in each
coordinate with probability equal to the Jaccard similarity of their sets. The match count has the same concentration
bounds as independent MinHashes, at a cost of about ``n + t log t`` hashes instead of ``n * t``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Increment and multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_EMPTY = np.iinfo(np.uint64).max
_BAND_COLLISION_PROBABILITY = 0.15
_MAX_BAND_ROWS = 16
_BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    Only ASCII letters are lowercased. A shorter text forms a single shingle, and a text without words has none. The
    bands are sized for a false negative rate of ``miss_chance`` at the threshold; the rate is far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def band_rows(self) -> int:
        """The most rows per band for which a pair at the threshold still meets the target collision probability."""
        candidates = (
            rows
            for rows in range(1, _MAX_BAND_ROWS + 1)
            if (self.percent / 100) ** rows >= _BAND_COLLISION_PROBABILITY
        )
        return max(candidates, default=1)

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def allows(
        self, difference_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return difference_size * (100 + self.percent) <= total_size * (
            100 - self.percent
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for start in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _mix_bits(hashes[:-1]) + word_hashes[start:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def band_keys(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys for each non-empty set of hashes."""
        bands, rows = self.bands, self.band_rows
        sketches = np.array(
            [compute_sketch(hashes, bands * rows) for hashes in hash_sets], np.uint64
        ).reshape(-1, bands, rows)
        keys = np.arange(bands, dtype=np.uint64) * _STEP
        for row in range(rows):
            keys = _mix_bits(keys + sketches[:, :, row])
        return keys.view(np.int64)


def compute_sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch with ``size`` coordinates for a non-empty set of hashes.

    Each round assigns every element a bin and a random value. A bin keeps the minimum value from the earliest round
    that hit it. The first ``size`` rounds pick bins at random. Round ``size + b`` assigns all elements to bin ``b``,
    so no bin stays empty. Later rounds cannot change a filled bin, so the loop exits early once all are filled.
    """
    bins = np.full(size, _EMPTY)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(hashes))
    for start in range(0, size, rounds_per_batch):
        random_bits, values = _hash_rounds(
            hashes, np.arange(start, min(start + rounds_per_batch, size))
        )
        np.minimum.at(
            bins,
            (((random_bits & 0xFFFFFFFF) * size) >> 32).view(np.int64).ravel(),
            values.ravel(),
        )
        if bins.max() < _EMPTY:
            return bins
    empty_bins = np.flatnonzero(bins == _EMPTY)
    bins[empty_bins] = _hash_rounds(hashes, size + empty_bins)[1].min(axis=1)
    return bins


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each bit is the parity of the number of hashes mapped to it.

    A shingle in only one of two sets flips one bit, so the Hamming distance of their bitmaps, folded to the same width,
    is a lower bound on the size of their symmetric difference. This prunes most dissimilar pairs without reading their
    texts, with no false negatives.
    """
    num_bits = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(hashes)).bit_length())
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (num_bits - 1), minlength=num_bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def fold_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap to ``width`` bytes and return it as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
    )


def _hash_rounds(
    hashes: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64 pseudorandom bits and a value that sorts by round first, for each round and element."""
    rounds = rounds.astype(np.uint64)[:, None]
    random_bits = _mix_bits(hashes + rounds * _STEP)
    return random_bits, (rounds << 48) | (random_bits >> 16)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
