"""Tests for word normalisation, lexicon matching, and lexicon fitting with held-out evaluation."""

from __future__ import annotations

import zlib
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from apothecast.llm.folding import normalise_words
from apothecast.llm.queries import recipe, toxicity_scores
from apothecast.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    Matcher,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import get_sample_dir
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


# Synthetic obfuscations: leetspeak, Cyrillic and Greek homoglyphs, full-width letters, accents and zero-width spaces.
@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t $tup!d l0s3r", "idiot stupid loser"),
        ("mоrοn ТRASH", "moron trash"),
        ("ｓｃｕｍ clo\u200bwn dümb", "scum clown dumb"),
        ("worthle$$, IDIOT!! fool$$$", "worthless idiot fool"),
    ],
)
def test_normalises_obfuscated_words(disguised, plain):
    assert normalise_words(disguised) == normalise_words(plain)


def test_normalisation_preserves_numbers():
    assert normalise_words("room 455, $50!") == ["room", "455", "50"]


@given(st.lists(st.sampled_from(["a", "b", "ab", "abc", "c"]), max_size=14))
def test_matcher_agrees_with_brute_force_search(words):
    terms = {"a": 1.0, "a b": 4.0, "ab*": 16.0, "b c": 64.0}
    exceptions = ["c a", "a b c"]

    def find_spans(phrase: str) -> list[range]:
        size = len(phrase.split())
        matches = str.startswith if "*" in phrase else str.__eq__
        starts = range(len(words) - size + 1)
        return [
            range(i, i + size)
            for i in starts
            if matches(" ".join(words[i : i + size]), phrase.rstrip("*"))
        ]

    exception_spans = [
        set(span) for phrase in exceptions for span in find_spans(phrase)
    ]
    weights_by_start = {
        span.start: weight
        for term, weight in terms.items()
        for span in find_spans(term)
        if not any(set(span) <= exception_span for exception_span in exception_spans)
    }
    assert Matcher(terms, exceptions).weight_in(words) == sum(weights_by_start.values())


def test_scores_use_length_normalised_weight_on_edge_cases(spark):
    lexicon = Lexicon(
        {"trash": 1.0, "": 5.0}, ["trash can"], threshold=0.25, smoothing_words=0
    )
    cases = {
        "you are TR4SH!": 4 / 7,
        "a trash-can": 0,
        "trashy": 0,
        "trash a b c": 0.5,
        "x " * 399_999 + "trash": 1e-5,
    }
    rows = [(None, text) for text in [*cases, *cases, *EDGE_CASE_TEXTS]]
    docs = with_conflicting_columns(documents(spark, rows))
    result = score_toxicity(docs, lexicon)
    scored = result.collect()
    assert_columns_preserved(result, scored[0], ["Score"])
    assert [row.score for row in scored] == pytest.approx(
        [cases.get(text, 0) for _, text in rows], rel=1e-4
    )
    assert drop_toxic(docs, lexicon).collect() == [
        row for row in docs.collect() if cases.get(row.text, 0) < 0.5
    ]


def test_learns_injected_terms_without_leaking_held_out_labels(spark):
    rng = Random(4)
    vocabulary = random_text(rng, 300).split()
    slurs = ["grobnak", "vuzzet", "snorq"]
    rows = [
        (
            n,
            " ".join(
                rng.choices(vocabulary, k=60) + rng.choices(slurs, k=2 * (n % 6 == 0))
            ),
        )
        for n in range(600)
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[:9] + [(None, None)]))
    # Invert the held-out labels so that any leakage into training would degrade the lexicon.
    labels = [
        (n, int((n % 6 == 0) != (zlib.crc32(str(n).encode()) % 5 == 0)))
        for n in range(600)
    ]
    lexicon = recipe.fit_toxicity_lexicon(
        docs,
        create_local_dataframe(
            spark, labels + labels[:9] + [(1, None), (None, 1)], LABELS_SCHEMA
        ),
    )
    assert lexicon.weights.keys() - STARTER_LEXICON.weights.keys() == {
        *slurs,
        "grobn*",
        "vuzze*",
        "snorq*",
    }
    assert min(lexicon.weights[word] for word in slurs) > 0.7
    assert {row.doc_id for row in drop_toxic(docs, lexicon).collect()} == {
        None,
        *(n for n in range(600) if n % 6),
    }


def test_stems_match_unseen_suffixes_and_duplicates_do_not_bias_lexicon(spark):
    rng = Random(19)
    # Synthetic insults that share a stem, each appearing in one distinct document.
    toxic = [f"{random_text(rng, 50)} grobn{random_text(rng, 1)}" for _ in range(20)]
    texts = toxic + [toxic[0]] * 100 + [random_text(rng, 50) for _ in range(180)]
    labels = create_local_dataframe(
        spark, [(n, int(n < 120)) for n in range(300)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(documents(spark, enumerate(texts)), labels)
    unseen = documents(
        spark,
        enumerate([toxic[0].rpartition(" ")[0], f"{random_text(rng, 50)} grobnish"]),
    )
    assert [row.doc_id for row in drop_toxic(unseen, lexicon).collect()] == [0]


def test_single_class_labels_return_starter_lexicon(spark):
    assert (
        fit_lexicon(
            documents(spark, [(1, "a")]),
            create_local_dataframe(spark, [(1, 0), (2, 1)], LABELS_SCHEMA),
        )
        == STARTER_LEXICON
    )


def test_held_out_accuracy_on_the_sample(spark):
    sample_dir = get_sample_dir("sf0.1")
    scored = toxicity_scores(spark, sample_dir).toPandas()
    assert (
        len(scored) == len(read_sample_table(sample_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    labelled = scored[scored.held_out].merge(read_sample_table(sample_dir, "labels"))
    assert labelled[labelled.toxic == 1].predicted.mean() > 0.85
    assert labelled[labelled.toxic == 0].predicted.mean() < 0.01
