"""Queries for TF-IDF key phrase extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.functions.text import combine_text, tokenize
from apothecast.operators.phrases import (
    ngram_documents,
    tfidf_weights,
    top_phrases,
    top_phrases_per_group,
)
from apothecast.plans.text_report import TOP_BIGRAMS, TOP_BIGRAMS_PER_DRUG
from apothecast.queries import data
from apothecast.schemas import TEXT_COLUMNS
from apothecast.sources.inputs import repartition_if_small


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each record's text columns into lowercase words, keeping stop words."""
    tokens_df = data.text_records(spark, data_dir).select(
        "row_id", tokenize(combine_text(*TEXT_COLUMNS)).alias("tokens")
    )
    return tokens_df.selectExpr("*", "size(tokens) AS token_count")


def bigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse TF-IDF matrix of records by the 200 most frequent bigrams."""
    return tfidf_weights(data.bigrams(spark, data_dir), ["row_id"]).drop(
        "document_count"
    )


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bigrams across all records."""
    return top_phrases(data.bigrams(spark, data_dir), TOP_BIGRAMS)


def top_bigrams_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bigrams per drug, treating each drug's records as a separate corpus."""
    return top_phrases_per_group(
        data.bigrams(spark, data_dir), ["row_id"], ["drug"], TOP_BIGRAMS_PER_DRUG
    )


def document_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 phrases per language and n-gram size (1 to 3) in a corpus of long documents."""
    documents_df = repartition_if_small(data.table(spark, data_dir, "documents"))
    ngrams = ngram_documents(
        documents_df,
        ["doc_id", "lang"],
        "text",
        data.stop_words(spark, data_dir),
        [1, 2, 3],
    )
    return top_phrases_per_group(
        ngrams, ["doc_id"], ["lang", "ngram_size"], 20, sieve=True
    )
