"""Select the top N rows per group, limiting skewed groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit map-side, so a skewed group shuffles at most ``top_n`` rows per task.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(top_n)
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {top_n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values."""
    return top_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "_rank"
    )
