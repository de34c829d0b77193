"""Test that key phrase optimisations for large corpora match the unoptimised results."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from apothecast.functions import MAX_UNROLLED_LENGTH
from apothecast.functions.text import count_keyword_hits, matched_keyword_indices
from apothecast.operators import phrases
from apothecast.operators.joins import Lookup
from apothecast.session import BROADCAST_BYTES
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture
def documents(spark):
    # Synthetic corpora: one with long-tailed phrase frequencies, one where all frequencies tie, and one with no phrases.
    rng = Random(4)
    rows = [
        (n, "steep", [f"p{int(rng.paretovariate(0.4))}" for _ in range(n)])
        for n in range(60)
    ]
    rows += [
        (100 + n, "flat", [f"q{n} {position}" for position in range(40)])
        for n in range(10)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (200, "empty", [])],
        "id int, corpus string, phrases array<string>",
    )


@pytest.mark.parametrize("size", [3, 200])
def test_sieved_vocabulary_matches_fit_vocabulary_including_ties(
    documents, either_scale, size
):
    expected = phrases.fit_vocabulary(documents, ["corpus"], size).collect()
    assert_same_rows(
        phrases.sieved_vocabulary(documents, ["id"], ["corpus"], size), expected
    )


def test_texts_are_tokenised_once_for_multiple_ngram_sizes(spark):
    texts_df = spark.range(1).selectExpr("concat('One and two, three ', id) AS text")
    ngrams_df = phrases.ngram_documents(texts_df, [], "text", ["and"], [1, 3, 4])
    assert ngrams_df.inputFiles()
    assert ngrams_df.collect() == [
        (1, ["one", "two", "three"]),
        (3, ["one two three"]),
        (4, []),
    ]


def test_grouped_tfidf_uses_hash_lookup_and_matches_single_group_result(documents):
    grouped_df = phrases.top_phrases_per_group(documents, ["id"], ["corpus"], 100, 100)
    assert "array_position" not in get_physical_plan(grouped_df)
    expected = phrases.top_phrases(
        documents.filter("corpus = 'steep'"), 100, 100
    ).collect()
    assert_same_rows(grouped_df.filter("corpus = 'steep'").drop("corpus"), expected)


def test_staged_documents_of_any_length_round_trip_as_single_strings(spark):
    # Synthetic words, separated by short tokens and a stop word.
    words = [f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    lengths = [
        0,
        1,
        2,
        MAX_UNROLLED_LENGTH,
        MAX_UNROLLED_LENGTH + 1,
        MAX_UNROLLED_LENGTH + 2,
    ]
    texts_df = create_local_dataframe(
        spark,
        [(n, ", a the of ".join(words[:n]) or None) for n in lengths],
        "id int, text string",
    )
    staged_df = phrases.stage_documents(
        phrases.ngram_documents(texts_df, ["id"], "text", ["the"], [2])
    )
    assert (
        dict(spark.read.parquet(*staged_df.inputFiles()).dtypes)["phrases"] == "string"
    )
    assert_same_rows(
        staged_df,
        [(n, 2, [f"{a} {b}" for a, b in zip(words, words[1:n])]) for n in lengths],
    )


def test_tfidf_matches_reference_for_short_and_long_documents_with_repeated_phrases(
    documents,
):
    term_counts = [
        Counter(row.phrases) for row in documents.filter("corpus = 'steep'").collect()
    ]
    doc_frequencies = Counter(phrase for counts in term_counts for phrase in counts)
    mean_weights = Counter()
    for counts in term_counts:
        raw_weights = {
            phrase: n
            * (1 + math.log((1 + len(term_counts)) / (1 + doc_frequencies[phrase])))
            for phrase, n in counts.items()
        }
        mean_weights.update(
            {
                phrase: weight / math.hypot(*raw_weights.values()) / len(term_counts)
                for phrase, weight in raw_weights.items()
            }
        )
    actual_df = phrases.top_phrases_per_group(
        documents, ["id"], ["corpus"], 500, 500
    ).filter("corpus = 'steep'")
    assert_same_rows(
        actual_df.select("phrase", "score"),
        [(phrase, round(mean, 4)) for phrase, mean in mean_weights.items()],
    )


def test_skew_join_shuffles_only_infrequent_keys_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    key_counts = {"hot": 90, None: 50, "a": 2, "b": 1}
    shuffled_dfs = []
    original_attach = Lookup.attach
    keys = [*Counter(key_counts).elements(), "unlisted"]
    facts_df = create_local_dataframe(
        spark, enumerate(keys), "row_id bigint, key string"
    )
    lookup = Lookup.of(
        create_local_dataframe(spark, key_counts.items(), "key string, uses bigint"),
        ["key"],
        "uses",
    )
    monkeypatch.setattr(
        Lookup,
        "attach",
        lambda self, df, *args: shuffled_dfs.append(df)
        or original_attach(self, df, *args),
    )
    spark.conf.set(BROADCAST_BYTES, str(lookup.size_bytes * 2 // 3))
    try:
        joined_df = lookup.attach_skewed(facts_df)
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sorted(row.key for df in shuffled_dfs for row in df.collect()) == [
        "a",
        "a",
        "b",
        "unlisted",
    ]
    assert_same_rows(
        joined_df,
        [(row_id, key, key_counts[key]) for row_id, key in enumerate(keys[:-1])],
    )


def test_short_circuit_search_finds_exactly_the_matching_keywords(spark):
    keywords = [
        "approve",
        "approve",
        "new drug",
        "new",
        "risk",
        "trial",
        "k",
        "",
        "é'v\\w",
    ]
    # Synthetic texts, including near misses that contain a keyword's rare letters and suffix but not the keyword itself.
    texts = [
        "",
        "prove a plan",
        "disapproved",
        "renew drugs",
        "w drug new",
        "brisk trial",
        "ksir",
        "é'v\\w",
        "'v\\w",
    ]
    texts_df = create_local_dataframe(spark, zip(texts), "x string").selectExpr(
        "x", "'ve' AS y"
    )
    expected_indices = {
        text: [index for index, keyword in enumerate(keywords) if keyword in text]
        for text in texts
    }
    actual_df = texts_df.select(
        "x",
        count_keyword_hits("x", keywords),
        matched_keyword_indices(["x", "y"], keywords),
    )
    assert_same_rows(
        actual_df,
        [(text, len(indices), indices) for text, indices in expected_indices.items()],
    )
