"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output and the directory of input tables. All stages except
the last return the columns of ``documents``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.llm.line_dedup import drop_repeated_lines
from apothecast.llm.mixing import sample_mix
from apothecast.llm.near_dedup import drop_near_duplicates
from apothecast.llm.queries import recipe
from apothecast.llm.toxicity import drop_toxic
from apothecast.session import create_session
from apothecast.sources.inputs import repartition_if_small
from apothecast.sources.scratch import scratch_scope, stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a lexicon on the training labels and drop the documents it flags as toxic."""
    return drop_toxic(
        docs, recipe.fit_toxicity_lexicon(docs, recipe.table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence; drop documents left empty."""
    return _recompute_char_counts(
        drop_repeated_lines(docs, recipe.BOILERPLATE_DOCUMENTS)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count."""
    return _recompute_char_counts(
        sample_mix(docs, recipe.source_weights(docs), recipe.MIX)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with SentencePiece token IDs and flag whether the encoding round-trips."""
    return recipe.load_piece_model(spark).encode_documents(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = recipe.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = stage_result(spark, partial(stage, spark, docs, sf_dir))
        docs = repartition_if_small(result_df)
    return result_df


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = create_session()
    with scratch_scope(spark):
        run(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
