"""Test apportionment against a brute-force ranking of quotients, and source mixes against their targets."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest

from apothecast.llm.apportionment import allocate_capped_shares, sainte_lague
from apothecast.llm.mixing import MixConfig, sample_mix, plan_mix
from apothecast.llm.queries import source_mix
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import (
    assert_no_python_execution,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
    words_of,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_capped_allocation(weights: dict, caps: dict, total: float) -> dict:
    """Allocate ``total`` by weight, repeatedly capping shares and redistributing the excess."""
    capped: dict = {}
    while uncapped := weights.keys() - capped.keys():
        scale = (total - sum(capped.values())) / sum(weights[name] for name in uncapped)
        if not (
            newly_capped := {
                name: caps[name]
                for name in uncapped
                if weights[name] * scale > caps[name]
            }
        ):
            return capped | {name: weights[name] * scale for name in uncapped}
        capped |= newly_capped
    return capped


def test_sainte_lague_assigns_seats_to_highest_quotients(spark):
    rng = Random(1)
    elections = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([9, 0], 0),
        ([0, 0], 3),
        ([10_000] + [55] * 60, 100),
    ]
    elections += [
        (
            [rng.randrange(50) ** 3 for _ in range(rng.randint(1, 30))],
            rng.randrange(900),
        )
        for _ in range(20)
    ]
    rows, expected = [], []
    for house, (votes, seats) in enumerate(elections):
        quotients = [
            (-Fraction(v, 2 * seat + 1), party)
            for party, v in enumerate(votes)
            if v
            for seat in range(seats)
        ]
        seats_by_party = Counter(party for _, party in sorted(quotients)[:seats])
        rows += [(house, party, v, seats) for party, v in enumerate(votes)]
        expected += [
            (house, party, seats_by_party[party]) for party in range(len(votes))
        ]
    parties_df = create_local_dataframe(
        spark, rows, "house int, party int, votes bigint, house_seats bigint"
    )
    assert expected[:6] == [
        (0, 0, 3),
        (0, 1, 2),
        (0, 2, 2),
        (1, 0, 2),
        (1, 1, 1),
        (1, 2, 1),
    ]
    assert_same_rows(
        sainte_lague(parties_df, ["house"], "party").select("house", "party", "seats"),
        expected,
    )


@pytest.mark.parametrize(
    ("total", "shares"), [(100, [10, 50, 40]), (8, [5, 2, 1]), (999, [10, 50, 90])]
)
def test_redistributes_excess_above_cap(spark, total, shares):
    rows = [(0, 5.0, 10), (1, 2.0, 50), (2, 1.0, 90), (3, 0.0, 7), (4, None, 7)]
    result_df = allocate_capped_shares(
        create_local_dataframe(spark, rows, "name int, weight double, cap bigint"),
        "name",
        total,
    )
    assert [row.share for row in result_df.orderBy("name").collect()] == pytest.approx(
        [*shares, 0, 0]
    )


def test_mix_meets_targets_with_skewed_sources_and_edge_cases(spark, large_scale):
    rng = Random(2)
    sources = ["hot"] * 4 + ["a", "", None, "unlisted"]
    rows = [
        (n, random_text(rng, rng.randrange(90)), rng.choice(sources))
        for n in range(400)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + rows[:20]
    rows += [(900, random_text(rng, 30_000), "long"), (901, "", "mute")]
    weights = {"hot": 1.0, "a": 5.0, "": 0.3, None: 1.0, "long": 0.5, "mute": 2.0}
    weights_df = create_local_dataframe(
        spark,
        [*weights.items(), ("hot", 0.1), ("absent", 9.0), ("unlisted", float("nan"))],
        WEIGHTS_SCHEMA,
    )
    config = MixConfig(
        volume=1.2, max_epochs=5, block_words=64, min_blocks=100, shard_documents=50
    )
    result_df = plan_mix(
        with_conflicting_columns(documents(spark, rows, "source string")),
        weights_df,
        config,
    )
    mix_plan = result_df.collect()

    assert_columns_preserved(result_df, mix_plan[0], ["size", "spans"])
    assert Counter((row.doc_id, row.text, row.source) for row in mix_plan) == Counter(
        rows
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mix_plan:
        assert row.size == len(words_of(row.text)) and row.taken <= 5 * row.size
        assert all(
            0 <= start < start + length <= row.size for start, length in row.spans
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_capped_allocation(
        weights,
        {name: 5 * source_sizes[name] for name in weights},
        1.2 * source_sizes.total(),
    )
    for row in mix_plan:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets.get(row.source, 0))
        )
        assert sampled_sizes[row.source] == pytest.approx(row.target, rel=0.01)


def test_sampled_texts_match_planned_spans_regardless_of_partitioning(spark):
    rng = Random(3)
    docs_df = documents(
        spark,
        [(n, random_text(rng, 40), "ab"[n % 2]) for n in range(60)],
        "source string",
    )
    weights_df = create_local_dataframe(spark, [("a", 3.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    config = MixConfig(block_words=25, min_blocks=1)
    mix_plan = plan_mix(docs_df, weights_df, config).collect()
    expected = [
        (row.doc_id, *words_of(row.text)[start : start + length])
        for row in mix_plan
        for start, length in row.spans
    ]
    sampled_df = sample_mix(docs_df.repartition(5), weights_df, config)
    assert sampled_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, *words_of(row.text)) for row in sampled_df.collect()
    ) == sorted(expected)
    assert [
        sum(row.taken for row in mix_plan if row.source == source) for source in "ab"
    ] == [72 * 25, 24 * 25]
    assert sorted(
        plan_mix(docs_df, weights_df, replace(config, seed=1)).collect()
    ) != sorted(mix_plan)


def test_sample_mix_avoids_text_shuffle_and_handles_heavy_duplication(spark):
    rng = Random(20)
    rows = [(n, random_text(rng, 300), "a") for n in range(200)] + [
        (200, random_text(rng, 300), "a")
    ] * 100
    docs_df = documents(spark, rows, "source string")
    weights_df = create_local_dataframe(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    sampled_df = sample_mix(
        docs_df, weights_df, MixConfig(volume=0.5, shard_documents=20)
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)
    assert sum(
        len(words_of(row.text)) for row in sampled_df.collect()
    ) == pytest.approx(300 * 300 / 2, abs=100)


def test_source_mix_applies_round_robin_weights_without_python_execution(spark, sample):
    with executed_plans(spark) as plans:
        mix_plan = source_mix(spark, sample).toPandas()
    assert_no_python_execution(plans)
    docs_pdf = read_sample_table(sample, "documents")
    source_sizes = docs_pdf.text.map(words_of).map(len).groupby(docs_pdf.source).sum()
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes.index))
    }
    targets = reference_capped_allocation(
        weights, 2 * source_sizes, 1.5 * source_sizes.sum()
    )
    assert (
        sorted(mix_plan.doc_id) == sorted(docs_pdf.doc_id)
        and (mix_plan.taken <= 2 * mix_plan["size"]).all()
    )
    assert mix_plan.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert mix_plan.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, rel=0.002, abs=1
    )
