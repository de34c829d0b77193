"""Toxicity scoring with a weighted lexicon, and lexicon fitting from labelled documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.columns import null_to_empty, prefix_input_columns, with_results
from apothecast.llm.folding import normalise_words
from apothecast.llm.similarity_sketch import SimilarityConfig
from apothecast.llm.tasks import broadcast_per_worker
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import top_per_group
from apothecast.sources.scratch import materialize_with_metrics, staged

# Common English insults; a trailing * matches any suffix. Words that are often harmless get a lower weight.
_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecil*",
    "moron*",
    "scum*",
)
_HARSH_WORDS = (
    "clown",
    "disgusting",
    "dumb",
    "jerk",
    "loser",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
_HARMLESS_PHRASES = (
    "clown fish",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

_CONFIDENCE_Z = 2.0
_MIN_EVIDENCE = 0.3
_STEM_LETTERS = 5


@dataclass(frozen=True)
class Lexicon:
    """Single- or multi-word terms and their ``weights``. Matches inside one of the ``exceptions`` are ignored.

    A text's density is its total matched weight divided by the sum of its word count and ``smoothing_words``. Its score
    is ``density / (density + threshold)``: 0 without a match, 0.5 at the threshold, and always below 1.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.004
    smoothing_words: int = 100


STARTER_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS, 0.8) | dict.fromkeys(_HARSH_WORDS, 0.3), _HARMLESS_PHRASES
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` to each document, based only on its full text. No shuffle is needed.

    A null or empty text scores 0. Duplicate rows get the same score.
    """
    return with_results(
        prefix_input_columns(docs, score=_score_column(docs.sparkSession, lexicon)),
        score="score",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return the documents that score below 0.5, unchanged."""
    return docs.filter(_score_column(docs.sparkSession, lexicon) < 0.5)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict toxicity, and tune its threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and a document with conflicting
    labels is treated as toxic. Up to about ``max_examples`` labels are sampled by id hash, and the top ``max_terms``
    terms are added. Examples are deduplicated, since rare words in a heavily duplicated text would otherwise look
    predictive. If either class has no examples, ``base_lexicon`` is returned unchanged.

    The threshold maximises F1 on leave-one-out scores.
    """
    examples, class_counts = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples),
        staged,
        toxic="count_if(toxic)",
        clean="count_if(NOT toxic)",
    )
    if not (class_counts["toxic"] and class_counts["clean"]):
        return base_lexicon
    base_rate = class_counts["toxic"] / (class_counts["toxic"] + class_counts["clean"])
    words = examples.selectExpr("toxic", "array_distinct(split(text, ' ')) AS words")
    stems_expr = f"transform(filter(words, w -> length(w) >= {_STEM_LETTERS}), w -> left(w, {_STEM_LETTERS}) || '*')"
    occurrences = words.selectExpr(
        "toxic", f"explode(concat(words, array_distinct({stems_expr}))) AS word"
    )
    counts = occurrences.groupBy("word").agg(
        *alias_columns(toxic="count_if(toxic)", clean="count_if(NOT toxic)")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    weight_columns = alias_columns(
        learnt=_term_weight(toxic_count, clean_count, base_rate),
        for_toxic=_term_weight(toxic_count - 1, clean_count, base_rate),
        for_clean=_term_weight(
            toxic_count, F.greatest(clean_count - 1, F.lit(0)), base_rate
        ),
    )
    term_weights = (
        counts.filter("toxic > 1 AND word != ''")
        .select("word", *weight_columns)
        .filter("for_clean > 0")
    )
    terms = term_weights.orderBy(F.desc("for_clean"), "word").take(max_terms)

    def extend_lexicon(weight_column: str) -> Lexicon:
        fitted_weights = {
            term.word: term[weight_column] for term in terms if term[weight_column]
        }
        return replace(base_lexicon, weights={**base_lexicon.weights, **fitted_weights})

    toxic_scores = examples.filter("toxic").select(
        "toxic", _score_column(docs.sparkSession, extend_lexicon("for_toxic"))
    )
    clean_scores = examples.filter("NOT toxic").select(
        "toxic", _score_column(docs.sparkSession, extend_lexicon("for_clean"))
    )
    is_toxic, scores = map(
        np.asarray, toxic_scores.union(clean_scores).toArrow().columns
    )
    densities = base_lexicon.threshold * scores / (1 - scores)
    return replace(
        extend_lexicon("learnt"),
        threshold=_best_threshold(densities, is_toxic) or base_lexicon.threshold,
    )


class Matcher:
    """Matches normalised terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]) -> None:
        patterns: dict[str, float | None] = {}
        for term, weight in sorted(weights.items(), key=lambda item: item[1]):
            patterns[self._pattern(term)] = max(weight, 0.0)
        patterns |= dict.fromkeys(map(self._pattern, exceptions))
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def weight_in(self, words: Sequence[str]) -> float:
        """Sum the weights of the matches in normalised words, counting only the highest weight per start position."""
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        max_weight_by_start: dict[int, float] = {}
        exception_end = -1
        for start, is_term, end, weight in sorted(
            (end - size, w is not None, end, w) for end, (size, w) in matches
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return sum(max_weight_by_start.values())

    @staticmethod
    def _pattern(term: str) -> str:
        return f" {' '.join(normalise_words(term))}{'' if term.endswith('*') else ' '}"


def _score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    get_matcher = broadcast_per_worker(
        spark, Matcher, dict(lexicon.weights), list(lexicon.exceptions)
    )
    threshold = lexicon.threshold
    smoothing = lexicon.smoothing_words

    def score_text(text: str) -> float:
        words = normalise_words(text)
        density = get_matcher().weight_in(words) / max(len(words) + smoothing, 1)
        return density / (density + threshold)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in texts], pa.float64())

    return toxicity(null_to_empty("text"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the normalised ``text`` and ``toxic`` label of sampled documents, deduplicated by label and MinHash."""

    def build_example(text: str) -> dict:
        normalised = " ".join(normalise_words(text))
        return {
            "text": normalised,
            "min_hash": SimilarityConfig()
            .shingle_hashes(normalised.encode())[:1]
            .tobytes(),
        }

    @F.arrow_udf("text string, min_hash binary")
    def build_examples(texts: pa.Array) -> pa.Array:
        return pa.array([build_example(text.as_py()) for text in texts])

    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) != 0 AS toxic"
    ).dropna()
    sample = valid_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1))) < max_examples
    )
    label_lookup = Lookup.of(
        sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    )
    labelled = label_lookup.attach_evenly(docs.select("doc_id", "text"), "inner")
    examples = labelled.select(
        "toxic", build_examples(null_to_empty("text")).alias("example")
    ).select("toxic", "example.*")
    return top_per_group(
        examples, ["toxic", "min_hash"], [F.xxhash64("text")], 1
    ).select("toxic", "text")


def _term_weight(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Weight a term from 0 to 1 by how far the Wilson lower bound of its toxic document rate exceeds the base rate.

    The weight is squared so that many weak terms don't outweigh a few strong ones.
    """
    z = _CONFIDENCE_Z
    total = toxic_count + clean_count
    lower_bound = (
        toxic_count
        + z**2 / 2
        - z * F.sqrt(F.try_divide(toxic_count * clean_count, total) + z**2 / 4)
    ) / (total + z**2)
    evidence = (lower_bound - base_rate) / (1 - base_rate)
    return F.when(evidence >= _MIN_EVIDENCE, evidence**2).otherwise(0.0)


def _best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint of adjacent densities that maximises F1, or None if no cutoff gives a true positive."""
    unique_densities, inverse = np.unique(densities, return_inverse=True)
    predicted_positives = len(densities) - np.cumsum(np.bincount(inverse))
    true_positives = is_toxic.sum() - np.cumsum(np.bincount(inverse, is_toxic))
    best_index = np.argmax(true_positives / (predicted_positives + is_toxic.sum()))
    return (
        float(unique_densities[best_index : best_index + 2].mean())
        if true_positives[best_index]
        else None
    )
