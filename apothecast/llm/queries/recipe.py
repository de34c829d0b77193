"""Inputs and configuration shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.llm.mixing import MixConfig
from apothecast.llm.pieces import PieceModel
from apothecast.llm.tasks import tokenizer_path
from apothecast.llm.toxicity import Lexicon, fit_lexicon
from apothecast.llm.url_filter import Rule
from apothecast.operators.series import add_row_numbers
from apothecast.schemas import require_columns
from apothecast.session import apply_defaults
from apothecast.sources.inputs import repartition_if_small, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

MIX = MixConfig(volume=1.5, max_epochs=2)
SOURCE_WEIGHTS = (5, 2, 1)
BOILERPLATE_DOCUMENTS = 10
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"
PSEUDONYM_KEY_SETTING = "spark.apothecast.pseudonymSecret"
QUERY_EVERY = 50
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its required columns, and repartition it across all cores if it is small."""
    apply_defaults(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return repartition_if_small(df)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to the sources round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed", "0 AS corpus")
    )
    numbered = add_row_numbers(sources, ["corpus"], ["unnamed", "source"], "number")
    weight_index = (F.col("number") - 1) % len(SOURCE_WEIGHTS)
    return numbered.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are used for evaluation, never training."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")


def fit_toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit the toxicity lexicon on the labels outside the holdout set."""
    return fit_lexicon(docs, labels.filter(~is_held_out()))


def load_piece_model(spark: SparkSession) -> PieceModel:
    """Load the SentencePiece model from the tokenizer directory."""
    return PieceModel(spark, tokenizer_path(PIECE_MODEL))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the Spark config. If unset, warn and fall back to a public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key or "public trial key"
