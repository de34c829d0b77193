"""Encode and decode text with a unigram or BPE SentencePiece model, without a shuffle."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from apothecast.llm.columns import null_to_empty, prefix_input_columns, with_results
from apothecast.llm.piece_lattice import Lattice
from apothecast.llm.segments import SegmentCache, separable_marks
from apothecast.llm.tasks import list_array, broadcast_per_worker, slice_by_size

_SPACE_MARK = "▁"


class PieceModel:
    """Exposes a SentencePiece model as column functions. The model file is read once and broadcast."""

    def __init__(self, spark: SparkSession, model_file: Path | str) -> None:
        get_codec = broadcast_per_worker(
            spark, PieceCodec, Path(model_file).read_bytes()
        )

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        @F.arrow_udf("string")
        def decode_pieces(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "round_trip"]
            )

        self._encode = encode_pieces
        self._decode = decode_pieces
        self._encode_and_verify = encode_and_verify

    def encode(self, text: Column | str) -> Column:
        """Encode text to the same IDs as SentencePiece. Null or empty text yields an empty array.

        One exception: SentencePiece treats U+2581 as a space. Here, unless the model normalises text, it is encoded
        like any out-of-vocabulary character so that it survives a round trip.
        """
        return self._encode(null_to_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of IDs to text. A null array yields null.

        Control IDs produce no output. Unknown, null and out-of-range IDs decode to the model's unknown-token
        placeholder, and invalid UTF-8 bytes decode to U+FFFD.
        """
        return self._decode(ids)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, ``n_pieces`` and ``round_trip`` (whether the IDs decode to the original text) to each document.

        Null text is encoded as an empty string. Duplicate rows get the same result.
        """
        df = prefix_input_columns(
            docs, coded=self._encode_and_verify(null_to_empty("text"))
        )
        return with_results(
            df,
            ids="coded.ids",
            n_pieces="bigint(size(coded.ids))",
            round_trip="coded.round_trip",
        )


class PieceCodec:
    """Encodes and decodes Arrow batches using a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = model_format.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        pieces = {}
        self._byte_ids = {}
        surfaces = [b""] * len(model.pieces)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                pieces[piece], surfaces[piece_id] = (
                    piece_id,
                    entry.score,
                ), piece.encode()
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self._byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
            elif entry.type == piece_types.UNKNOWN:
                self._unknown_id, surfaces[piece_id] = (
                    piece_id,
                    trainer.unk_surface.encode(),
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        self._lattice = Lattice(pieces, by_merges=trainer.model_type == trainer.BPE)
        self._prefix = " " if normaliser.add_dummy_prefix else ""
        needs_normalisation = (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        )
        self._normaliser = (
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normalisation
            else None
        )
        has_cross_word_pieces = any(" " in piece.lstrip(" ") for piece in pieces)
        cached_encoder = SegmentCache(self._encode_each, marks=separable_marks(pieces))
        self._encode_normalised = (
            self._encode_each if has_cross_word_pieces else cached_encoder
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts to lists of IDs."""
        slices = slice_by_size(pc.binary_length(texts).to_numpy())
        chunks = [
            self._encode_normalised(self._normalised(texts[rows])) for rows in slices
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of IDs to texts."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            self._decode_slice(ids[rows], lengths[rows])
            for rows in slice_by_size(4 * lengths.astype(np.int64))
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _decode_slice(self, ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        joined = pc.binary_join(
            list_array(lengths, self._surfaces.take(valid_ids)), b""
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normaliser:
            normalised = pa.array(
                [self._normaliser.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
            return pc.replace_substring(normalised, _SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._ids, texts.to_pylist()), pa.list_(pa.int32()), size=len(texts)
        )

    def _ids(self, text: str) -> list[int]:
        if self._alphabet.issuperset(text):
            return self._lattice.best_path(text)
        ids = []
        for in_vocabulary, characters in groupby(text, self._alphabet.__contains__):
            run = "".join(characters)
            if in_vocabulary:
                ids += self._lattice.best_path(run)
            else:
                ids += (
                    [self._byte_ids[byte] for byte in run.encode()]
                    if self._byte_ids
                    else [self._unknown_id]
                )
        return ids
