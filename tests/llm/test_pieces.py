"""Test SentencePiece tokenization against exhaustive segmentation and the reference library, and check round trips."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from apothecast.llm.piece_lattice import Lattice
from apothecast.llm.pieces import PieceCodec
from apothecast.llm.queries import recipe, sentence_pieces
from apothecast.llm.tasks import tokenizer_path
from apothecast.sources.inputs import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)

FRAGMENTS = [*"   \n\t=-.,a1é日😀𐍈", "the", "ing", "tion", "<s>", "<0x41>", " " * 17]
TEXTS_WITHOUT_SPACE_MARKER = st.text().filter(lambda text: "▁" not in text)
TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | TEXTS_WITHOUT_SPACE_MARKER
)


def load_pretrained_model() -> ModelProto:
    return ModelProto.FromString(tokenizer_path(recipe.PIECE_MODEL).read_bytes())


def as_unigram(model: ModelProto) -> ModelProto:
    """Convert ``model`` to unigram with synthetic log probabilities, in multiples of 1/64 so their sums are exact."""
    rng = Random(15)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(64, 900) / 64
    return model


def trimming_spaces(model: ModelProto) -> ModelProto:
    model.normalizer_spec.remove_extra_whitespaces = True
    return model


def without_byte_pieces(model: ModelProto) -> ModelProto:
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    return model


@given(st.text("ab", max_size=11))
def test_best_path_is_highest_scoring_segmentation(text):
    scores = {
        "a": -3.0,
        "b": -2.5,
        "ab": -4.0,
        "ba": -6.0,
        "aab": -5.5,
        "abab": -8.25,
        "bbb": -7.0,
    }

    def score_segmentations(suffix: str) -> Iterator[float]:
        if not suffix:
            yield 0.0
        for piece in filter(suffix.startswith, scores):
            yield from (
                scores[piece] + total
                for total in score_segmentations(suffix[len(piece) :])
            )

    lattice = Lattice(
        {
            piece: (piece_id, score)
            for piece_id, (piece, score) in enumerate(scores.items())
        },
        by_merges=False,
    )
    path = [list(scores)[piece_id] for piece_id in lattice.best_path(text)]
    assert "".join(path) == text and sum(map(scores.get, path)) == max(
        score_segmentations(text)
    )


@pytest.mark.parametrize(
    "variant", [lambda model: model, as_unigram, trimming_spaces, without_byte_pieces]
)
def test_encode_and_decode_match_sentencepiece(variant):
    model_bytes = variant(load_pretrained_model()).SerializeToString()
    codec = PieceCodec(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def test_rejects_unsupported_model_type():
    model = load_pretrained_model()
    model.trainer_spec.model_type = model.trainer_spec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(model.SerializeToString())


def test_edge_case_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a ▁ that is no space",
        random_text(Random(16), 50_000),
        "z" * 100_000,
    ]
    model = recipe.load_piece_model(spark)
    result_df = model.encode_documents(
        with_conflicting_columns(documents(spark, ((None, text) for text in texts)))
    )
    result_df = result_df.withColumn("decoded", model.decode(model.encode("text")))
    rows = result_df.collect()
    assert_columns_preserved(result_df, rows[0], ["ids"])
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in rows)


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids_df = create_local_dataframe(
        spark,
        zip([None, [], [1, 272, 2], [272, 0, None, -1, 32_000], [3 + 0xFF]]),
        "ids array<int>",
    )
    decoded = [
        text
        for (text,) in ids_df.select(
            recipe.load_piece_model(spark).decode("ids")
        ).collect()
    ]
    assert decoded == [None, "", "the", "the" + " ⁇ " * 4, "�"]


def test_token_ids_match_sentencepiece_on_sample(spark, sample):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_path(recipe.PIECE_MODEL))
    )
    docs_pdf = read_sample_table(sample, "documents")
    actual = {
        row.doc_id: row.ids
        for row in sentence_pieces(spark, sample).filter("round_trip").collect()
    }
    assert actual == dict(zip(docs_pdf.doc_id, reference.encode(list(docs_pdf.text))))
