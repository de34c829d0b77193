"""Test line deduplication against exact line counts, and the Bloom filters against known duplicates."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import duckdb
import pytest

from apothecast.llm.bloom import find_duplicate_candidates
from apothecast.llm.line_dedup import dedup_lines, drop_repeated_lines
from apothecast.llm.queries import line_dedup
from apothecast.llm.queries.sql import read_corpus_sql
from apothecast.sources.inputs import table_path
from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> Counter:
    def normalize(line: str) -> bytes:
        return line.encode().lower().strip()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            doc_ids = doc_ids_by_line[normalize(line)]
            is_first = doc_id == min(doc_ids - {None}, default=None) and normalize(
                line
            ) not in map(normalize, retained_lines)
            if (
                not normalize(line)
                or len(doc_ids) < min_documents
                or keep_first
                and is_first
            ):
                retained_lines.append(line)
        expected[
            doc_id,
            None if text is None else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def test_bloom_filters_find_all_duplicates_with_few_false_positives(
    spark, either_scale
):
    df = spark.range(0, 90_000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 87000) AS value"
    )
    duplicate_ids = {n for n in range(90_000) if n % 3 == 0 or n % 87_000 < 3_000}
    candidate_ids = {
        row.id
        for row in find_duplicate_candidates(df, "value", 90_000, ("id",)).collect()
    }
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 0.05 * (90_000 - len(duplicate_ids))


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (4, False)])
def test_dedup_lines_matches_reference(spark, either_scale, min_documents, keep_first):
    rng = Random(5)
    shared_lines = [
        "Menu",
        " menu\t",
        "MENU\r",
        "École",
        "école",
        "menu\u00a0",
        "",
        " ",
    ]
    shared_lines += [random_text(rng, 3) for _ in range(90)]
    rows = [
        (
            n,
            "\n".join(
                [*rng.choices(shared_lines, k=rng.randrange(6)), random_text(rng, 4)]
            ),
        )
        for n in range(-5, 120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        *rows[:8],
        (None, "menu\nlone"),
        (3, "menu\nother text"),
    ]
    rows += [(300, "menu\n" * 50_000)]
    result_df = dedup_lines(
        with_conflicting_columns(documents(spark, rows)), min_documents, keep_first
    )
    result_rows = result_df.collect()
    assert_columns_preserved(result_df, result_rows[0])
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result_rows
    )
    assert actual == reference_line_dedup(rows, min_documents, keep_first)


def test_drops_only_documents_emptied_by_dedup(spark):
    docs_df = documents(
        spark, [(1, "a\nb"), (2, "a\n \nb"), (3, "b\nc"), (4, ""), (5, None)]
    )
    assert_same_rows(
        drop_repeated_lines(docs_df), [(1, "a\nb"), (3, "c"), (4, ""), (5, None)]
    )


def test_line_dedup_matches_reference_sql_on_sample(spark):
    data_dir = get_sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    assert_same_rows(
        line_dedup(spark, data_dir),
        connection.sql(read_corpus_sql("line_dedup")).fetchall(),
    )
