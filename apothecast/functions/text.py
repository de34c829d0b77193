"""Keyword matching, majority voting and tokenization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import as_column
from apothecast.functions.lexicons import NEUTRAL, Lexicon

MIN_TOKEN_LETTERS = 3
SHORT_RUNS = tuple(
    "".join(letters)
    for size in range(MIN_TOKEN_LETTERS)
    for letters in product(ascii_lowercase, repeat=size)
)

# Ordered by frequency in English, rarest first. These affect only search speed, never the results.
_RARE_LETTERS = "zqxjkvbywgfpmuh"


def combine_text(*columns: Column | str) -> Column:
    """Concatenate text columns with single spaces. Nulls become empty strings, so every separator is preserved."""
    return F.concat_ws(" ", *(F.coalesce(column, F.lit("")) for column in columns))


def lower_text(column: Column | str) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return F.coalesce(F.lower(column), F.lit(""))


def _contains(column: str, keyword: str) -> str:
    # Use hex literals so that user-supplied keywords need no SQL escaping.
    substrings = dict.fromkeys([*_prefilter_substrings(keyword), keyword])
    return " AND ".join(
        f"contains(`{column}`, string(X'{substring.encode().hex()}'))"
        for substring in substrings
    )


def _prefilter_substrings(keyword: str) -> list[str]:
    """Return substrings of ``keyword`` that reject most texts more cheaply than a full keyword search.

    Spark evaluates each rare-letter check once for all keywords containing that letter. A substring search also
    attempts a match at every occurrence of its first letter, so a suffix starting with a rare letter is faster to check.
    """
    rare_letters = [letter for letter in _RARE_LETTERS if letter in keyword]
    suffixes = [
        keyword[keyword.index(letter) :]
        for letter in rare_letters
        if letter in keyword[:-1]
    ]
    return [*rare_letters[:2], *suffixes[:1]]


def count_keyword_hits(lowercase_column: str, keywords: Sequence[str]) -> Column:
    """Count the entries of ``keywords`` that occur in a column produced by ``lower_text``."""
    return F.expr(
        " + ".join(
            f"int({_contains(lowercase_column, keyword)})" for keyword in keywords
        )
        or "0"
    )


def matched_keyword_indices(
    lowercase_columns: Sequence[str], keywords: Sequence[str]
) -> Column:
    """Return the zero-based indices of the ``keywords`` found in any of the columns produced by ``lower_text``."""
    conditions = (
        " OR ".join(_contains(column, keyword) for column in lowercase_columns)
        for keyword in keywords
    )
    positions = ", ".join(
        f"if({condition}, {position}, -1)"
        for position, condition in enumerate(conditions)
    )
    return F.expr(f"array_remove(array({positions}), -1)")


def polarity_score(up_hits: Column, down_hits: Column) -> Column:
    """Return the normalized difference between two hit counts, from -1 to 1, or 0 if there are no hits."""
    return (up_hits - down_hits) / F.greatest(up_hits + down_hits, F.lit(1))


def polarity_label(up_hits: Column, down_hits: Column, lexicon: Lexicon) -> Column:
    """Return the label of the polarity with more hits, or Neutral on a tie."""
    return (
        F.when(up_hits > down_hits, lexicon.up_label)
        .when(down_hits > up_hits, lexicon.down_label)
        .otherwise(NEUTRAL)
    )


def majority_vote(label_columns: Sequence[str], default_label: str = NEUTRAL) -> Column:
    """Return the label shared by more than half of ``label_columns``, or ``default_label`` if there is none."""
    min_votes = len(label_columns) // 2 + 1
    vote_counts = {
        column: " + ".join(f"int(`{column}` <=> `{other}`)" for other in label_columns)
        for column in label_columns[:min_votes]
    }
    cases = " ".join(
        f"WHEN {votes} >= {min_votes} THEN `{column}`"
        for column, votes in vote_counts.items()
    )
    return F.coalesce(F.expr(f"CASE {cases} END"), F.lit(default_label))


def row_mean(columns: Sequence[Column | str]) -> Column:
    """Return the row-wise mean of the given columns."""
    return reduce(add, map(as_column, columns)) / len(columns)


def letter_runs(column: Column | str) -> Column:
    """Split the lowercased text into runs of a-z, in order. Any run not in ``SHORT_RUNS`` is a token."""
    return F.split(lower_text(column), "[^a-z]+")


def tokenize(column: Column | str) -> Column:
    """Split the lowercased text into tokens of three or more letters a-z, in order. Null yields an empty array."""
    return F.filter(
        letter_runs(column), lambda token: F.octet_length(token) >= MIN_TOKEN_LETTERS
    )
