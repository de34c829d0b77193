"""Word segmentation of host names, such as ``cheappills``, using a unigram language model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.llm.columns import extract_matches
from apothecast.operators.joins import Lookup
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import materialize_with_metrics, staged

MAX_WORD_LENGTH = 20

# Runs of letters are split at 63 characters, the maximum length of a DNS label.
_HOST_PART_PATTERN = r"\p{L}{1,63}"
_LETTERS = r"\p{L}+"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
_KNOWN_WORD_SHARE = 1e-4
_UNKNOWN_LETTER_COST = math.log(26)


def strip_html(html: Column | str) -> Column:
    """Replace HTML tags, scripts, styles and entities with spaces."""
    return F.regexp_replace(html, _MARKUP, " ")


def letter_runs(text: Column | str) -> Column:
    """Lowercase the text and extract its runs of consecutive letters."""
    return extract_matches(F.lower(text), _LETTERS)


def count_words(texts: DataFrame) -> DataFrame:
    """Count word occurrences in the ``text`` column across all rows, returning ``word`` and ``count``."""
    words = texts.select(F.explode(letter_runs("text")).alias("word"))
    return words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct non-null ``host`` into ``host_words``. Digits and symbols only act as delimiters.

    ``known_words`` get a minimum frequency, so they count as fairly common even if missing from ``word_counts``.
    """
    indexed_hosts = staged(
        hosts.select("host")
        .dropna()
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    host_parts = indexed_hosts.select(
        "number",
        F.posexplode(extract_matches(F.lower("host"), _HOST_PART_PATTERN)).alias(
            "place", "name"
        ),
    )
    segmentations = Lookup.of(
        _segment_names(host_parts.groupBy("name").count(), word_counts, known_words),
        ["name"],
        "count",
    )
    ordered_words = F.expr(
        "flatten(sort_array(collect_list(struct(place, words))).words)"
    ).alias("words")
    words_by_host = (
        segmentations.attach(host_parts, salt_by=["number"])
        .groupBy("number")
        .agg(ordered_words)
    )
    return indexed_hosts.join(words_by_host, "number", "left").selectExpr(
        "host", "nvl(words, array()) AS host_words"
    )


def _segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Segment each ``name`` into ``words``. The vocabulary is not capped: a name is joined only to words it contains."""
    vocabulary, metrics = materialize_with_metrics(
        word_counts, staged, total="sum(count)"
    )
    total_count = (metrics["total"] or 0) + 1 / _KNOWN_WORD_SHARE
    min_count = math.ceil(total_count * _KNOWN_WORD_SHARE)
    known_counts = create_local_dataframe(
        names.sparkSession,
        ((word, min_count) for word in known_words),
        "word string, count bigint",
    )

    substrings = f"""array_distinct(flatten(transform(sequence(1, length(name)), start -> transform(
        sequence(1, least({MAX_WORD_LENGTH}, length(name) - start + 1)), size -> substr(name, start, size)))))"""
    candidates = names.selectExpr("name", f"explode({substrings}) AS word")
    candidate_lookup = Lookup.of(
        candidates.groupBy("word").agg(F.count("*").alias("uses")), ["word"]
    )
    matches_by_word = candidate_lookup.attach_evenly(
        vocabulary.unionByName(known_counts), "inner"
    ).groupBy("word", "uses")
    matched_candidates = Lookup.of(
        matches_by_word.agg(F.max("count").alias("count")), ["word"], "uses"
    ).attach(candidates, "inner", ["name"])
    models = matched_candidates.groupBy("name").agg(
        F.expr("map_from_entries(collect_list(struct(word, count)))").alias("model")
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["name"].to_pylist(), batch["model"].to_pylist())
            words = [
                viterbi_segment(name, dict(model or ()), total_count)
                for name, model in pairs
            ]
            yield batch.drop_columns("model").append_column(
                "words", pa.array(words, pa.list_(pa.string()))
            )

    return names.join(models, "name", "left").mapInArrow(
        segment_partition, "name string, count bigint, words array<string>"
    )


def viterbi_segment(
    name: str, word_counts: Mapping[str, int], total_count: float
) -> list[str]:
    """Return the most likely segmentation of ``name`` (Viterbi), breaking ties in favour of the longer last word."""
    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        cost, start = min(
            (
                best[start][0] + word_cost(name[start:end], word_counts, total_count),
                start,
            )
            for start in range(end)
        )
        best.append((cost, [*best[start][1], name[start:end]]))
    return best[-1][1]


def word_cost(word: str, word_counts: Mapping[str, int], total_count: float) -> float:
    """Return a word's negative log probability. Out-of-vocabulary words get a count of 1 and a per-letter penalty."""
    return (
        math.log(total_count / word_counts[word])
        if word_counts.get(word)
        else math.log(total_count) + _UNKNOWN_LETTER_COST * len(word)
    )
