"""Test the pipeline on a corpus with injected data quality issues, and every query on empty tables."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from apothecast.llm import queries
from apothecast.llm.__main__ import main
from apothecast.llm.queries import recipe
from apothecast.sources.inputs import create_local_dataframe, table_path
from apothecast.sources.scratch import staged
from tests.helpers import assert_no_cross_join, executed_plans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    words_of,
)

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", None) == queries.__name__
]


def write_tables(spark, data_dir, **rows_by_table: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        create_local_dataframe(spark, rows_by_table.get(name, []), schema).coalesce(
            1
        ).write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(18)
    clean_texts = [random_text(rng, 120) for _ in range(30)] + [
        random_text(rng, 20_000)
    ]
    texts = [f"{text}\nVisit our shop." for text in clean_texts]
    # Add a synthetic toxic document, an exact duplicate, a near duplicate and a boilerplate-only document.
    texts += [
        f"{random_text(rng, 40)} you 1diot and m0ron",
        clean_texts[4],
        f"{clean_texts[5]} indeed",
        "visit our shop.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text))
        for n, text in enumerate(texts)
        if text != ""
    ]
    rows += [rows[7], (None, clean_texts[8], None, None, None), (99, "", "en", "a", 0)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=[(1, 1, 0), (2, None, None)]
    )

    docs_df = with_conflicting_columns(recipe.table(spark, data_dir, "documents"))
    outputs = {}
    input_dtypes = docs_df.dtypes
    with executed_plans(spark) as plans:
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = staged(stage(spark, docs_df, data_dir))
            outputs[name] = docs_df.collect()
    assert_no_cross_join(plans)

    id_counts = [
        Counter(row[0] for row in stage_rows)
        for stage_rows in (rows, *outputs.values())
    ]
    dropped_ids = [
        before - after for before, after in zip(id_counts[:3], id_counts[1:])
    ]
    assert dropped_ids == [{31: 1}, {34: 1}, {32: 1, 33: 1, 7: 1, None: 1}]
    assert [
        row.doc_id for row in outputs["line_dedup"] if "our shop" in (row.text or "")
    ] == [0]
    sizes_before, sizes_after = (Counter() for _ in range(2))
    for sizes, name in ((sizes_before, "near_dedup"), (sizes_after, "source_mix")):
        for row in outputs[name]:
            assert row.n_chars == (None if row.text is None else len(row.text))
            sizes[row.source] += len(words_of(row.text))
    assert sizes_after.total() == pytest.approx(1.5 * sizes_before.total(), rel=0.002)
    # Source "a" contains the long document, so the other two sources hit their epoch cap.
    assert (sizes_after["b"], sizes_after[None]) == pytest.approx(
        (2 * sizes_before["b"], 2 * sizes_before[None]), rel=0.002
    )
    assert id_counts[-1] == id_counts[-2] and all(
        row.round_trip and row.ids for row in outputs["sentence_pieces"]
    )


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[(1, "one\ntwo", "en", "a", 7)])
    main(["line_dedup", data_dir, f"{data_dir}/result"])
    assert spark.read.parquet(f"{data_dir}/result").first()[:3] == (1, 2, 0)


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_returns_no_rows_for_empty_tables(spark, empty, query):
    with executed_plans(spark) as plans:
        assert query(spark, empty).collect() == []
    assert_no_cross_join(plans)
