"""Score records against a table of user-defined keyword lists."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from apothecast.functions import alias_columns, explode_variants
from apothecast.functions.lexicons import Lexicon
from apothecast.functions.text import (
    combine_text,
    count_keyword_hits,
    lower_text,
    polarity_label,
    polarity_score,
)
from apothecast.operators.joins import Lookup
from apothecast.schemas import TEXT_COLUMNS, row_key

MAX_INLINED_ENTRIES = 200

_PREFIX_LENGTH = 3
_LABELS = Lexicon((), (), up_label="Up", down_label="Down")


def score_keyword_lists(
    records: DataFrame, keyword_lists: DataFrame, max_inlined: int = MAX_INLINED_ENTRIES
) -> DataFrame:
    """Return hit counts, a score and a label for each record and keyword list that matches its combined text.

    Keywords match as case-insensitive literal substrings. Up to ``max_inlined`` entries are inlined in the query
    plan to avoid a shuffle; a larger table is joined instead, with the same result.
    """
    valid_df = keyword_lists.filter("keyword != '' AND side IN ('up', 'down')")
    keywords_df = valid_df.selectExpr("list_name", "side", "lower(keyword) AS keyword")
    texts_df = records.select(
        *row_key(records), lower_text(combine_text(*TEXT_COLUMNS)).alias("text")
    )
    keyword_rows = keywords_df.take(max_inlined + 1)
    hits_df = (
        _count_hits_inline(texts_df, keyword_rows)
        if 0 < len(keyword_rows) <= max_inlined
        else _count_hits_by_join(texts_df, keywords_df)
    )
    up_hits = F.col("up_hits")
    down_hits = F.col("down_hits")
    polarity_cols = {
        "score": polarity_score(up_hits, down_hits),
        "label": polarity_label(up_hits, down_hits, _LABELS),
    }
    return hits_df.filter("up_hits + down_hits > 0").withColumns(polarity_cols)


def _count_hits_inline(texts_df: DataFrame, keyword_rows: list[Row]) -> DataFrame:
    keyword_lists: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: {"up": [], "down": []}
    )
    for row in keyword_rows:
        keyword_lists[row.list_name][row.side].append(row.keyword)
    count_exprs = (
        alias_columns(
            list_name=F.lit(name),
            **{
                f"{side}_hits": count_keyword_hits("text", keywords)
                for side, keywords in sides.items()
            },
        )
        for name, sides in keyword_lists.items()
    )
    return texts_df.select(*row_key(texts_df), explode_variants(count_exprs))


def _count_hits_by_join(texts_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
    """Count hits by joining character n-grams to keyword prefixes, then checking each candidate for a full match.

    Records enter the prefix join as row keys and n-grams only. Each text is joined back once for all its candidates.
    """
    key_cols = list(row_key(texts_df))
    prefix_lookup = Lookup.of(
        keywords_df.withColumn("anchor", F.substring("keyword", 1, _PREFIX_LENGTH)),
        ["anchor"],
    )
    char_ngrams = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in range(1, _PREFIX_LENGTH + 1)
    )
    ngrams_df = texts_df.select(
        *key_cols, F.explode(F.array_distinct(F.concat(*char_ngrams))).alias("anchor")
    )
    matched_df = (
        prefix_lookup.attach(ngrams_df, "inner")
        .join(texts_df, key_cols)
        .filter("contains(text, keyword)")
    )
    count_exprs = alias_columns(
        up_hits="int(count_if(side = 'up'))", down_hits="int(count_if(side = 'down'))"
    )
    return matched_df.groupBy(*key_cols, "list_name").agg(*count_exprs)
