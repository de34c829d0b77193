"""Built-in corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.host_words import count_words, strip_html
from apothecast.llm.line_dedup import dedup_lines
from apothecast.llm.mixing import plan_mix
from apothecast.llm.near_dedup import near_duplicate_groups
from apothecast.llm.neighbours import nearest_neighbours
from apothecast.llm.pseudonyms import pseudonymise
from apothecast.llm.quality import LINE_RULES, check_quality
from apothecast.llm.queries import recipe
from apothecast.llm.queries.recipe import table
from apothecast.llm.similarity_sketch import SimilarityConfig
from apothecast.llm.tasks import tokenizer_path
from apothecast.llm.token_files import read_token_files, write_token_files
from apothecast.llm.toxicity import score_toxicity
from apothecast.llm.url_filter import (
    NaiveBayes,
    classify_urls,
    label_by_words,
    tokenise_urls,
)
from apothecast.sources.scratch import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = table(spark, data_dir, "documents")
    plan = plan_mix(docs, recipe.source_weights(docs), recipe.MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the 80% training split of the labels."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, recipe.fit_toxicity_lexicon(docs, table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=recipe.is_held_out(), score="score", predicted="int(score >= 0.5)"
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and return line counts and a hash of each remaining text."""
    deduped = dedup_lines(
        table(spark, data_dir, "documents"),
        recipe.BOILERPLATE_DOCUMENTS,
        keep_first=False,
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, token count and CRC32."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path(recipe.BYTE_TOKENIZER), recipe.END_OF_DOCUMENT
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with at least 80% word-bigram similarity, and select one to keep per group."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    pages = table(spark, data_dir, "pages")
    tokenised = tokenise_urls(
        pages, count_words(pages.select(strip_html("html").alias("text")))
    )
    classified = classify_urls(
        pages,
        NaiveBayes.fit(label_by_words(tokenised)).score(tokenised),
        recipe.URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    pseudonymised = pseudonymise(
        table(spark, data_dir, "documents"), recipe.get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", "n_replaced", F.array_join("kinds", ",").alias("kinds")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece IDs and report whether they decode to the original text."""
    encoded = recipe.load_piece_model(spark).encode_documents(
        table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "ids", "n_pieces", "round_trip")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after low-quality lines are removed."""
    checked = check_quality(table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failure_cols = (f"n_{rule}_lines" for rule in LINE_RULES)
    return checked.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_chars", *failure_cols
    )
