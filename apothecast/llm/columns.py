"""Column expressions and DataFrame helpers shared by the corpus operators. All run entirely in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("doc_id", "text_hash")

_INPUT_PREFIX = "own:"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in the text, treating null as an empty string."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Return the number of regex matches as a bigint."""
    return F.size(extract_matches(text, pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_input_columns(rows: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Prefix the input columns to avoid name collisions, then add ``working_columns``."""
    return rows.select(
        *(_quoted_col(name).alias(_INPUT_PREFIX + name) for name in rows.columns),
        *alias_columns(**working_columns),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Prefix the input columns and add a join key that matches results to documents, even with null or duplicate IDs."""
    return prefix_input_columns(
        docs, doc_id="bigint(doc_id)", text_hash=F.xxhash64(null_to_empty("text"))
    )


def own(name: str) -> Column:
    """Return a prefixed input column by its original name."""
    return _quoted_col(_INPUT_PREFIX + name)


def with_results(rows: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the original input columns and add ``results``, replacing any input columns of the same name."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    inputs = {
        name: own(name)
        for name in names
        if name in results or name.lower() not in results
    }
    return rows.select(*alias_columns(**(inputs | results)))


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
