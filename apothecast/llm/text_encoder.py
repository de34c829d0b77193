"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from apothecast.llm.segments import SegmentCache, separable_marks
from apothecast.llm.tasks import list_array

_SEGMENTS_PER_CALL = 128


def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes non-null texts to token ids, given a tokenizer's JSON definition.

    Padding and truncation are disabled, and no special tokens are added.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: pa.array(
            [encode_text(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )
    token_lengths = _token_byte_lengths(tokenizer)

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        """Encode segments together and split the ids by byte offset, since call overhead costs as much as a word."""
        ids = np.fromiter(
            chain.from_iterable(map(encode_text, _join_segments(segments.to_pylist()))),
            np.int32,
        )
        end_offsets = np.searchsorted(
            np.cumsum(token_lengths[ids]),
            np.cumsum(pc.binary_length(segments)),
            "right",
        )
        return list_array(np.diff(end_offsets, prepend=0), ids)

    return SegmentCache(encode_segments, marks=separable_marks(tokenizer.get_vocab()))


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer preserves the input bytes exactly and splits at the space before each word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and "merges" in model
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _join_segments(segments: list[str]) -> Iterator[str]:
    """Concatenate consecutive segments wherever the tokenizer would split them at the same boundary."""
    chunk: list[str] = []
    for segment in segments:
        if chunk and (
            len(chunk) == _SEGMENTS_PER_CALL
            or segment[0] != " "
            or chunk[-1][-1].isspace()
        ):
            yield "".join(chunk)
            chunk = []
        chunk.append(segment)
    yield "".join(chunk)
