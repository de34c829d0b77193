"""Tests for the quality filter's line rules, document metrics and accuracy on labelled data."""

from __future__ import annotations

from collections import Counter
from random import Random

from apothecast.llm.quality import LINE_RULES, check_quality
from apothecast.llm.queries import quality_filter_results
from tests.helpers import (
    assert_no_python_execution,
    executed_plans,
    get_physical_plan,
    get_sample_dir,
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

# Synthetic web page lines, mapped to the rule each one fails (None if it passes).
LINES = {
    "The river rose overnight, and the bridge was closed.": None,
    "A heading of more than a few words": None,
    "Yes.": None,
    "It costs $5 & tax | or so they say, but nobody here is really sure | about that at all.": None,
    " ": None,
    "© 2020 Somebody. All Rights Reserved.": "boilerplate",
    "The court held that the privacy policy "
    + "was not at all clear, and " * 6
    + "so on.": None,
    "News | Sport | Weather and travel | About us": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "posted in misc": "punctuation",
    "BUY!!! NOW!!! while stocks last$$$.": "punctuation",
}


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_each_line_fails_the_expected_rule(spark):
    *line_rows, combined_row = check_quality(
        documents(spark, enumerate([*LINES, "\n".join(LINES)]))
    ).collect()
    assert [
        next((rule for rule in LINE_RULES if row[f"n_{rule}_lines"]), None)
        for row in line_rows
    ] == [*LINES.values()]
    assert combined_row.text == "\n".join(
        line for line, rule in LINES.items() if rule is None
    )
    assert combined_row.lost_chars == sum(
        len(line.replace(" ", "")) for line, rule in LINES.items() if rule
    )


def test_keeps_document_exactly_at_character_loss_threshold(spark):
    clean_line = " ".join(f"word{n}." for n in range(10))
    result = check_quality(
        documents(
            spark, [(1, f"{clean_line}\n{'x' * 40}"), (2, f"{clean_line}\n{'x' * 41}")]
        )
    )
    assert [(row.doc_id, row.text) for row in result.where("kept").collect()] == [
        (1, clean_line)
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_metrics_match_reference_on_edge_cases(spark):
    rng = Random(17)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "A#\t", "\n"], k=rng.randrange(70)))
        for _ in range(150)
    ]
    passage = random_text(rng, 5)
    texts += [
        f"{passage} {random_text(rng, gap_length)}\n{passage}"
        for gap_length in (39, 40, 100_000)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "again\n" * 50_000]
    result = check_quality(
        with_conflicting_columns(documents(spark, ((None, text) for text in texts)))
    )
    rows = result.collect()
    assert_columns_preserved(result, rows[0], ["kept"])
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[name] for name in columns) for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert [row.text is None for row in rows] == [text is None for text in texts]
    assert not any(row.kept for row in rows if row.base_failed)


def test_filter_results_match_sample_labels(spark):
    sample_dir = get_sample_dir("sf0.01")
    with executed_plans(spark) as plans:
        labelled = (
            quality_filter_results(spark, sample_dir)
            .toPandas()
            .merge(read_sample_table(sample_dir, "labels"))
        )
    assert_no_python_execution(plans)
    assert labelled[(labelled.quality == 1) & ~labelled.base_failed].kept.mean() > 0.98
    assert labelled[labelled.quality == 0].kept.mean() < 0.05
