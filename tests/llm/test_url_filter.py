"""Tests for hostname segmentation, the naive Bayes URL classifier and allow/block rules."""

from __future__ import annotations

import math
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from apothecast.llm.host_words import (
    count_words,
    viterbi_segment,
    segment_hosts,
    strip_html,
    word_cost,
)
from apothecast.llm.queries import url_filter_results
from apothecast.llm.url_filter import NaiveBayes, tokenise_urls
from apothecast.sources.inputs import create_local_dataframe, table_path
from tests.helpers import assert_same_rows
from tests.llm.samples import with_conflicting_columns

WORD_COUNTS_SCHEMA = "word string, count bigint"


@given(st.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(host):
    counts = {"a": 90, "ab": 30, "abc": 2, "bca": 11, "ca": 40}

    def cost(words: list[str]) -> float:
        return sum(word_cost(word, counts, 500) for word in words)

    split_masks = product([False, True], repeat=len(host) - 1)
    splits = (
        [0, *(i for i, is_boundary in enumerate(mask, 1) if is_boundary), len(host)]
        for mask in split_masks
    )
    actual = viterbi_segment(host, counts, 500)
    assert "".join(actual) == host
    assert cost(actual) == pytest.approx(
        min(cost([host[a:b] for a, b in pairwise(offsets)]) for offsets in splits)
    )


def test_segments_hosts_using_page_word_counts(spark, either_scale):
    html = "<p class='ro'>Cheap roads &amp; maps: best roads, best maps</p><script>ro('<b>')</script>"
    texts = create_local_dataframe(spark, [(html,), (None,)], "html string").select(
        strip_html("html").alias("text")
    )
    counts = count_words(texts)
    assert_same_rows(counts, [("cheap", 1), ("roads", 2), ("maps", 2), ("best", 2)])
    expected = {
        "bestcheappills24-maps.zzyx": ["best", "cheap", "pills", "maps", "zzyx"],
        "bestroads": ["best", "roads"],
        "maps." * 20_000: ["maps"] * 20_000,
        "127.0.0.1": [],
        "": [],
    }
    hosts = create_local_dataframe(
        spark, zip([*expected, *expected, None]), "host string"
    )
    assert_same_rows(segment_hosts(hosts, counts, ["ads", "pills"]), expected.items())


def test_scores_match_reference_naive_bayes(spark):
    rows = [
        ("a", "", ["x", "x", "z"], True),
        ("b", "", ["z"], False),
        ("c", "", ["y"], False),
    ]
    rows += [("d", "", ["new"], None)]
    examples = create_local_dataframe(
        spark, rows, "host string, path string, tokens array<string>, blocked boolean"
    )
    blocked = {"x": 2 + 0.6, "y": 0.6, "z": 1 + 0.6}
    allowed = {"x": 0.4, "y": 1 + 0.4, "z": 1 + 0.4}
    expected = []
    for host, path, tokens, _ in rows:
        odds = (
            1
            / 2
            * math.prod(
                (blocked[t] / 4.8) / (allowed[t] / 3.2) for t in tokens if t in blocked
            )
        )
        expected.append((host, path, odds / (1 + odds)))
    assert_same_rows(NaiveBayes.fit(examples).score(examples), expected)
    assert {
        row.block_score
        for row in NaiveBayes.fit(examples.filter("NOT blocked"))
        .score(examples)
        .collect()
    } == {0}


def test_classifies_unseen_hosts_by_segmented_words(spark):
    rng = Random(14)
    spam_words = "lucky slots bonus win cash".split()
    benign_words = "city garden book school museum".split()
    neutral_words = "my best online world top".split()
    labels = {}
    for n in range(500):
        words = rng.sample(spam_words if n % 4 == 0 else benign_words, 2) + rng.sample(
            neutral_words, 2
        )
        labels[f"{''.join(rng.sample(words, 4))}.test"] = n % 4 == 0
    pages = create_local_dataframe(
        spark,
        [(f"https://{host}/{rng.choice(neutral_words)}",) for host in labels],
        "url string",
    )
    tokenised = tokenise_urls(
        pages,
        create_local_dataframe(
            spark,
            [(word, 50) for word in spam_words + benign_words + neutral_words],
            WORD_COUNTS_SCHEMA,
        ),
    )
    train_labels = dict(list(labels.items())[:150])
    examples = tokenised.join(
        create_local_dataframe(
            spark, train_labels.items(), "host string, blocked boolean"
        ),
        "host",
    )
    held_out = [
        row
        for row in NaiveBayes.fit(examples).score(tokenised).collect()
        if row.host not in train_labels
    ]
    assert len(held_out) > 300 and all(
        (row.block_score > 0.5) == labels[row.host] for row in held_out
    )


def test_applies_longest_matching_rule_with_classifier_fallback(spark, tmp_path):
    # All URLs are synthetic.
    cases = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://casinonight.com/": ("casinonight.com", "/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://nightcasino.org": ("nightcasino.org", "", None, "block"),
        "http://a.org" + "/p" * 100_000: ("a.org", "/p" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (page_id, url, "<p>an example at night</p>")
        for url in cases
        for page_id in (1, 1, None)
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )
    pages.write.parquet(table_path(tmp_path, "pages"))
    actual = url_filter_results(spark, str(tmp_path)).drop("block_score")
    assert_same_rows(actual, [(page_id, *cases[url]) for page_id, url, _ in rows])
