"""Tests for token file round trips, random access, corruption handling and tokenizer parity."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from apothecast.llm.queries import recipe, stored_token_ids
from apothecast.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from apothecast.llm.segments import SegmentCache
from apothecast.llm.tasks import tokenizer_path
from apothecast.llm.text_encoder import text_encoder
from apothecast.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t\u00a0\u2003\u0085\x1f.,à😀7",
    "the",
    "it's",
    "'",
    "s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


def reference_token_ids(
    texts: list[str | None], name: str = recipe.BYTE_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_token_file(tokens_by_doc: dict) -> bytes:
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 2)
    for doc_id, ids in tokens_by_doc.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [recipe.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    encode = text_encoder(tokenizer_path(name).read_text(encoding="utf-8"))

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected

    check()


def test_cache_eviction_does_not_change_results():
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(text.encode()) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    rng = Random(6)
    cache = SegmentCache(encode, max_bytes=2_000)
    words = random_text(rng, 400).split()
    for _ in range(30):
        texts = pa.array(" ".join(rng.choices(words, k=30)) for _ in range(3))
        assert cache(texts).equals(encode(texts))


def test_standard_zstd_reader_returns_raw_token_ids():
    file_bytes = make_token_file({None: [1, 2], 7: [], 9: [65_535]})
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(file_bytes), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [1, 2, 65_535]
    reader = TokenFileReader(pa.BufferReader(file_bytes))
    assert (reader.doc_ids.to_pylist(), reader.starts.tolist()) == (
        [None, 7, 9],
        [0, 2, 2],
    )


def test_corrupt_file_never_returns_incorrect_documents():
    tokens_by_doc = {5: list(range(40)), 6: [3] * 40}
    file_bytes = make_token_file(tokens_by_doc)
    # Corrupt the file at every byte offset, by truncation or by a bit flip.
    corrupted = [file_bytes[:end] for end in range(len(file_bytes))]
    corrupted += [
        file_bytes[:i] + bytes([file_bytes[i] ^ 1]) + file_bytes[i + 1 :]
        for i in range(len(file_bytes))
    ]
    for variant in corrupted:
        try:
            reader = TokenFileReader(pa.BufferReader(variant))
            actual = {
                doc_id: reader.ids(frame).tolist()
                for frame, doc_id in enumerate(reader.doc_ids.to_pylist())
            }
        except CorruptFileError:
            continue
        assert actual == tokens_by_doc


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    rng = Random(7)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (9, "twice"),
        (9, "twice"),
        (2**40, random_text(rng, 60_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    output_dir = str(tmp_path / "token files")
    write_token_files(
        docs, output_dir, tokenizer_path(recipe.BYTE_TOKENIZER), end_id, shards=4
    )
    ids = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids([text for _, text in rows])
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids
    )
    assert_same_rows(read_token_files(spark, output_dir), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            docs, output_dir, tokenizer_path(recipe.BYTE_TOKENIZER), end_id
        )


def test_reads_only_requested_frames_from_indexed_files(spark, tmp_path):
    texts = [f"document number {n}" for n in range(40)]
    docs = documents(spark, enumerate(texts))
    write_token_files(
        docs, str(tmp_path), tokenizer_path(recipe.BYTE_TOKENIZER), 2, shards=3
    )
    all_rows = read_token_files(spark, str(tmp_path)).collect()
    # Corrupt the frame of document 0 and add an orphan file to simulate a failed task.
    first_shard = min(tmp_path.glob("shard-*"))
    first_shard.write_bytes(bytes(12) + first_shard.read_bytes()[12:])
    (tmp_path / "shard-000001-lost.zst").write_bytes(b"half written")
    requested = documents(spark, [(doc_id, None) for doc_id in (1, 1, 39, 77, None)])
    assert_same_rows(
        read_token_files(spark, str(tmp_path), requested),
        [row for row in all_rows if row[0] in (1, 39)],
    )
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_stored_sample_matches_reference_tokenizer(spark, sample):
    docs = read_sample_table(sample, "documents").sort_values("doc_id")
    ids = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(list(docs.text))
    ]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(stored_token_ids(spark, sample), expected)
