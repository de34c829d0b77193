"""Test sketches against exact Jaccard similarity, and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apothecast.llm import near_dedup
from apothecast.llm.components import connected_components
from apothecast.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from apothecast.llm.queries import near_duplicates
from apothecast.llm.similarity_sketch import (
    SimilarityConfig,
    fold_bitmap,
    parity_bitmap,
    compute_sketch,
)
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
    words_of,
)


def random_hashes(count: int, seed: int = 9) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows: Iterable[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    pairs = combinations(shingle_sets.items(), 2)
    component_ids = reference_connected_components(
        shingle_sets,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if x and 100 * len(x & y) >= 80 * len(x | y)
        ),
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("union", [5, 50, 5_000])
def test_sketches_estimate_jaccard_similarity(union):
    estimates = []
    for seed in range(60):
        hashes = random_hashes(union, seed)
        estimates.append(
            (
                compute_sketch(hashes[union // 5 :], 256)
                == compute_sketch(hashes[: -union // 5], 256)
            ).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.std(estimates) < 1.3 * (0.6 * 0.4 / 256) ** 0.5


@given(st.integers(1, 40), st.integers(1, 400))
def test_union_sketch_is_elementwise_minimum_with_no_empty_bins(left_size, right_size):
    hashes = random_hashes(left_size + right_size)
    sketches = compute_sketch(hashes[:left_size], 64), compute_sketch(
        hashes[left_size:], 64
    )
    assert (compute_sketch(hashes, 64) == np.minimum(*sketches)).all()
    assert sketches[0].max() < np.iinfo(np.uint64).max


@given(st.integers(1, 300), st.integers(0, 60), st.integers(0, 60))
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(
    shared, only_left, only_right
):
    hashes = random_hashes(only_left + shared + only_right)
    bitmaps = parity_bitmap(hashes[: only_left + shared]), parity_bitmap(
        hashes[only_left:]
    )
    left, right = (fold_bitmap(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps)
    assert np.bitwise_count(left ^ right).sum() <= only_left + only_right


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pairs_at_similarity_threshold_share_lsh_band(percent):
    config = SimilarityConfig(percent=percent)
    for seed in range(300):
        hashes = random_hashes(10 * (seed + 1), seed)
        left, right = config.band_keys([hashes, hashes[: len(hashes) * percent // 100]])
        assert (left == right).any()


def test_connected_components_of_chain_star_and_pairs(spark, either_scale):
    edges = [(n, n + 1) for n in range(120)] + [(n, 500) for n in range(400, 480)]
    edges += [(-n, -n - 50) for n in range(1, 9)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_dataframe(
        spark, Random(10).sample(edges, len(edges)), "a bigint, b bigint"
    )
    actual = dict(connected_components(edges_df).rows.collect())
    assert actual.keys() == expected.keys()
    assert all(
        actual[node] == actual[min_node] and expected[actual[node]] == min_node
        for node, min_node in expected.items()
    )


def test_near_duplicate_groups_match_brute_force(spark, either_scale):
    rng = Random(11)
    base_text = random_text(rng, 100)
    edit_chain = [random_text(rng, 60)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(2, 5)) for _ in range(40)]
        + edit_chain
        + [edit_chain[3].upper(), *EDGE_CASE_TEXTS * 2]
    )
    long_text = random_text(rng, 40_000)
    texts += [
        "a b c d e",
        "a b c d e f",
        "a b c d",
        "ÉA",
        "éa",
        long_text,
        f"{random_text(rng, 4_000)} {long_text}",
    ]
    rows = list(zip(rng.sample(range(-50, 999), len(texts)), texts))
    result_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)),
        SimilarityConfig(shingle_words=2),
        tile_side=4,
    )
    assert_same_rows(result_df, reference_near_dedup(rows, 2))


def test_large_group_needs_about_one_comparison_per_member(spark, monkeypatch):
    rng = Random(12)
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    base_text = random_text(rng, 150)
    texts = (
        [apply_random_edits(rng, base_text, 1) for _ in range(1_500)]
        + [base_text] * 1_500
        + [apply_random_edits(rng, base_text, 9) for _ in range(5)]
    )
    result_df = (
        near_duplicate_groups(documents(spark, enumerate(texts)))
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(result_df, zip([0, *range(3_000, 3_005)]))
    assert sum(pair_counts) < 1_700


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    rng = Random(13)
    text_a, text_b, text_c = (random_text(rng, 90) for _ in range(3))
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (None, text_a),
        (2, f"{text_a} more"),
        (3, text_b.upper()),
        (None, text_c),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    result_rows = result_df.collect()
    assert_columns_preserved(result_df, result_rows[0])
    assert_same_rows([row[:2] for row in result_rows], expected_rows)


def test_near_duplicates_match_brute_force_on_sample(spark, sample):
    docs_pdf = read_sample_table(sample, "documents")
    assert_same_rows(
        near_duplicates(spark, sample),
        reference_near_dedup(zip(docs_pdf.doc_id, docs_pdf.text), 2),
    )
