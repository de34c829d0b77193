"""Normalization of manually entered codes and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import as_column

UNKNOWN = "Unknown"

_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def repair_code(column: Column | str) -> Column:
    """Trim Unicode whitespace, replace ``!`` with ``1`` (a shift-key typo) and fill nulls with Unknown."""
    stripped = F.regexp_replace(column, _OUTER_WHITE_SPACE, "")
    return F.coalesce(F.replace(stripped, F.lit("!"), F.lit("1")), F.lit(UNKNOWN))


def binary_flag(
    column: Column | str, off: int | bool | str = 0, missing: int = 1
) -> Column:
    """Return 0 for ``off`` (0, False or an empty string, by column type), ``missing`` for null and 1 otherwise."""
    return F.coalesce((as_column(column) != F.lit(off)).cast("int"), F.lit(missing))
