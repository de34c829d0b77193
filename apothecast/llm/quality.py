"""Remove low-quality lines and reject documents that lose too much text, using only built-in DataFrame functions.

Each row is evaluated independently, so no shuffle is needed and the rules also work on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import let, alias_columns
from apothecast.llm.columns import (
    WORD,
    array_sum,
    count_matches,
    indices,
    extract_matches,
    null_to_empty,
    own,
    prefix_input_columns,
    with_results,
)

SYMBOL = r"[#*$%&|<>]"
LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Phrases that identify a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
)

# Link and button labels. These must match the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_MENU_SEPARATOR = r"[|•·]| [>›/] "
_SENTENCE_END = r"[.!?…。！？؟।]"
_NOISE = r"[#*$%&<>=~^!?]{2,}|[#*<>{}]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A line of up to ``notice_words`` words is boilerplate if it contains a boilerplate phrase. A line is navigation if
    it matches a navigation label, or if two or more separators split it into items averaging at most
    ``menu_item_words`` words. It fails the punctuation rule if it has fewer than ``fragment_words`` words and no
    sentence terminator, or if its count of markup and symbol runs exceeds ``max_noise_percent`` of its word count.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    notice_words: int = 30
    menu_item_words: int = 4
    fragment_words: int = 5
    max_noise_percent: int = 30
    max_lost_percent: int = 40
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20


def check_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from ``text``, and add quality metrics and a ``kept`` flag to every document.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with words that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    n-grams). ``base_failed`` flags too few words or too much repetition. ``n_<rule>_lines`` counts lines by the first
    rule they failed, and ``lost_chars`` counts their word characters. A document is kept unless it fails the base
    checks or loses more than ``max_lost_percent`` of ``word_chars``. Values exactly at a threshold pass.

    Lines without words are retained. Null text stays null, has all metrics set to 0 and fails the base checks.
    Duplicate rows get the same result.
    """
    report = let(
        _evaluate_lines(F.col("text"), rules),
        lambda lines: _quality_metrics(lines, rules),
    )
    df = prefix_input_columns(docs, report=report)
    metrics = {
        name: F.col("report")[name] for name in df.schema["report"].dataType.names
    }
    metrics["text"] = F.when(own("text").isNotNull(), metrics["text"])
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    within_loss_limit = (
        100 * metrics["lost_chars"] <= rules.max_lost_percent * metrics["word_chars"]
    )
    n_symbols = count_matches(own("text"), SYMBOL)
    return with_results(
        df,
        **metrics,
        n_symbols=n_symbols,
        base_failed=base_failed,
        kept=~base_failed & within_loss_limit,
    )


def first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the first rule in ``LINE_RULES`` that a line of ``n_words`` words fails, or null if it passes all."""
    phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        F.lower(line),
        lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    label = F.array_join(extract_matches(F.lower(line), r"[\p{L}\p{N}]+"), " ")
    is_menu = let(
        count_matches(line, _MENU_SEPARATOR),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.menu_item_words * (n_seps + 1)),
    )
    is_short = n_words <= rules.notice_words
    is_fragment = (n_words < rules.fragment_words) & ~line.rlike(_SENTENCE_END)
    is_noisy = 100 * count_matches(
        line, _NOISE
    ) > rules.max_noise_percent * n_words.cast("bigint")
    return (
        F.when(n_words == 0, None)
        .when(is_short & has_phrase, "boilerplate")
        .when(is_menu | (is_short & label.isin(*rules.navigation_labels)), "navigation")
        .when(is_fragment | is_noisy, "punctuation")
    )


def count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once. ``words`` is an array bound with ``let``."""
    starts = indices(F.size(words) - n + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start + 1, n)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            *alias_columns(
                window=F.concat_ws(" ", F.slice(words, start + 1, n)), start=start
            )
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        span_lengths = F.transform(
            dup_starts,
            lambda start, i: F.least(F.get(dup_starts, i + 1) - start, F.lit(n)),
        )
        return array_sum(span_lengths)

    # Distinct hashes imply distinct n-grams, so most documents can skip the sort.
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        def build_result(words: Column) -> Column:
            n_chars = F.length(F.concat_ws("", words))
            failed_rule = first_failed_rule(line, F.size(words), rules)
            return F.struct(
                *alias_columns(
                    line=line, words=words, chars=n_chars, failed=failed_rule
                )
            )

        return let(extract_matches(line, WORD), build_result)

    return F.transform(F.split(null_to_empty(text), "\n"), evaluate_line)


def _quality_metrics(lines: Column, rules: QualityRules) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule)).cast(
            "bigint"
        )

    lines_with_words = F.filter(lines, lambda line: line["chars"] > 0)["line"]
    metrics = alias_columns(
        text=F.array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        ),
        n_words=array_sum(F.transform(lines, lambda line: F.size(line["words"]))),
        word_chars=array_sum(lines["chars"]),
        n_dup_lines=(
            F.size(lines_with_words) - F.size(F.array_distinct(lines_with_words))
        ).cast("bigint"),
        n_repeat_words=let(
            F.flatten(lines["words"]),
            lambda words: count_repeated_words(words, rules.window_words),
        ),
        lost_chars=array_sum(
            F.filter(lines, lambda line: line["failed"].isNotNull())["chars"]
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
    )
    return F.struct(*metrics)
