"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.sources.inputs import create_local_dataframe, table_path

# Column names that collide with those used by the operators or that require quoting.
CONFLICTING_COLUMNS = (
    "a.b",
    "back`tick",
    "count",
    "digest",
    "dropped",
    "ids",
    "kept",
    "node",
    "own:text",
    "result",
    "rule",
    "Score",
    "shard",
    "size",
    "spans",
    "text_hash",
    "_salt",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\n\nends in line feeds\n\n",
    "No\u00a0break\u2003spaces\u0085stay\x1cinside words",
    "ÉCOLE İstanbul ẞ 😀𐍈 日本語 \x00 nul",
    "windows\r\nline\r\nends\r\n",
)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghkmnoprstuv", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_columns`` (DDL), coalesced to two partitions."""
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_columns])),
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``df``, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(
    result_df: DataFrame, row: Sequence, overwritten_columns: Sequence[str] = ()
) -> None:
    """Assert that the conflicting columns are unchanged in ``row``, except for ``overwritten_columns``."""
    values = dict(zip(result_df.columns, row, strict=True))
    assert len({name.lower() for name in values}) == len(result_df.columns)
    assert [name for name in CONFLICTING_COLUMNS if values.get(name) != name] == list(
        overwritten_columns
    )


def read_sample_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a sample table into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, table_name))
