"""Word-level tokenizer caching, so each distinct word is encoded once rather than on every occurrence."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 * 1024 * 1024

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION_MARKS = ".,"


def separable_marks(tokens: Iterable[str]) -> str:
    """Return the common punctuation marks that never directly follow an ASCII letter in any token."""
    attached_marks = set(
        re.findall(f"[A-Za-z]([{_PUNCTUATION_MARKS}])", "\n".join(tokens))
    )
    return "".join(mark for mark in _PUNCTUATION_MARKS if mark not in attached_marks)


def split_into_segments(
    texts: pa.Array, marks: str = ""
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts before spaces that follow a visible character and ``marks`` that follow an ASCII letter.

    Returns the segments of all texts, and the ``bounds`` such that text i is ``segments[bounds[i]:bounds[i + 1]]``.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0]
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces - 1] > ord(" ")) & ~np.isin(
        data[spaces - 2], _WIDE_SPACE_BYTES
    )
    for mark in marks:
        mark_offsets = np.flatnonzero(data[1:] == ord(mark)) + 1
        is_boundary[mark_offsets] = _IS_LETTER[data[mark_offsets - 1]]
    is_boundary[starts] = True
    split_offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return segments, np.searchsorted(split_offsets, starts)


class SegmentCache:
    """Caches an encoder's output per segment. The encoder's tokens must never span a segment boundary.

    When the cache exceeds ``max_bytes``, the newer half is evicted. Frequent words appear early, so they stay cached.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
        marks: str = "",
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._marks = marks
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments, bounds = split_into_segments(texts, self._marks)
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._ids) + np.arange(len(miss_indices))
        new_segments = distinct_segments.take(miss_indices)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_segments)])
        self._segments = pa.concat_arrays([self._segments, new_segments])
        return self._ids.take(cache_indices)
