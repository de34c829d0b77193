"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and legal notices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import let, alias_columns
from apothecast.llm.bloom import find_duplicate_candidates
from apothecast.llm.columns import (
    DOCUMENT_KEY,
    WORD,
    indices,
    with_document_key,
    null_to_empty,
    own,
    with_results,
)
from apothecast.llm.tasks import slice_text_batches
from apothecast.operators.joins import Lookup
from apothecast.sources.scratch import materialize_with_metrics, staged


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. If a key has at least ``min_chars`` characters and appears in at least ``min_documents``
    documents, all its occurrences are removed. With ``keep_first``, the first occurrence in the document with the
    smallest id is kept.

    Bloom filters select candidate duplicates, and only those are counted, by the SHA-256 of their key. Texts are not
    shuffled unless the list of lines to drop is too large to broadcast, in which case they are shuffled once.

    Every row is returned. A null text stays null and, like an empty one, counts as one empty line. Rows that share an
    id, including null, count as one document, and duplicate rows get the same result. Null ids sort last when choosing
    the first occurrence.
    """
    df = _with_dropped_lines(docs, min_documents, keep_first, min_chars)
    n_lines = F.size(F.split(null_to_empty(own("text")), "\n")).cast("bigint")
    return with_results(
        df,
        text=_remaining_text(),
        n_lines=n_lines,
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Like ``dedup_lines``, but return only the input columns and drop documents whose words were all removed."""
    df = _with_dropped_lines(docs, min_documents, keep_first, min_chars)
    return with_results(
        df.filter(F.col("dropped").isNull() | _remaining_text().rlike(WORD)),
        text=_remaining_text(),
    )


def _with_dropped_lines(
    docs: DataFrame, min_documents: int, keep_first: bool, min_chars: int
) -> DataFrame:
    """Prefix the input columns and add ``dropped``: the line numbers to remove, or null if there are none."""
    if min_documents < 2:
        raise ValueError("a line repeats only if at least 2 documents hold it")
    keyed_docs = with_document_key(docs)
    line_keys, metrics = materialize_with_metrics(
        _line_keys(keyed_docs, min_chars), staged, count="count(*)"
    )
    candidates = staged(
        find_duplicate_candidates(line_keys, "digest", metrics["count"], DOCUMENT_KEY)
    )
    duplicates = _find_duplicate_keys(candidates, min_documents).attach(
        candidates, "inner", DOCUMENT_KEY
    )
    lines_to_drop = duplicates.select(
        "*", F.posexplode("numbers").alias("occurrence", "number")
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            "NOT (doc_id <=> first.doc_id AND text_hash = first.text_hash AND occurrence = 0)"
        )
    drop_lookup = Lookup.of(
        lines_to_drop.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("number").alias("dropped")
        ),
        DOCUMENT_KEY,
    )
    return drop_lookup.attach_evenly(keyed_docs)


def _line_keys(keyed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and line key, with the key's digest and the line numbers where it occurs."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_indices, digests, line_numbers = [], [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                occurrences_by_key = defaultdict(list)
                for line_number, line in enumerate(text.lower().split(b"\n")):
                    occurrences_by_key[line.strip()].append(line_number)
                for key, occurrences in occurrences_by_key.items():
                    if len(key.decode(errors="replace")) >= min_chars:
                        row_indices.append(row_index)
                        digests.append(sha256(key).digest())
                        line_numbers.append(occurrences)
            result = batch.select(DOCUMENT_KEY).take(pa.array(row_indices, pa.int64()))
            result = result.append_column("digest", pa.array(digests, pa.binary()))
            yield result.append_column(
                "numbers", pa.array(line_numbers, pa.list_(pa.int32()))
            )

    # Cast to binary so that Python's lower() and strip() only affect ASCII characters.
    texts = keyed_docs.select(
        *DOCUMENT_KEY, null_to_empty(own("text")).cast("binary").alias("text")
    )
    return texts.mapInArrow(
        hash_lines, "doc_id bigint, text_hash bigint, digest binary, numbers array<int>"
    )


def _find_duplicate_keys(candidates: DataFrame, min_documents: int) -> Lookup:
    """Return the keys found in at least ``min_documents`` documents, each with the first document that contains it.

    Both aggregations are combined map-side before the shuffle.
    """
    per_document = candidates.groupBy("digest", "doc_id").agg(
        *alias_columns(text_hash="min(text_hash)", rows="count(*)")
    )
    key_stats = per_document.groupBy("digest").agg(
        *alias_columns(
            documents="count(*)",
            rows="sum(rows)",
            first="min(struct(doc_id IS NULL, doc_id, text_hash))",
        )
    )
    return Lookup.of(
        key_stats.filter(F.col("documents") >= min_documents).drop("documents"),
        ["digest"],
        "rows",
    )


def _remaining_text() -> Column:
    text, dropped = own("text"), F.col("dropped")
    remaining_lines = let(
        F.split(text, "\n"),
        lambda lines: F.transform(
            F.array_except(indices(F.size(lines)), dropped), lambda index: lines[index]
        ),
    )
    return F.when(dropped.isNull(), text).otherwise(F.array_join(remaining_lines, "\n"))
