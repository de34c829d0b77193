"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module pre-aggregates value
counts, which distributes a skewed group across the cluster. Small histograms then use ``percentile``; large ones are
ranked using cumulative counts computed in blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import as_column, alias_columns
from apothecast.operators.joins import rows_per_block
from apothecast.operators.series import add_running_totals
from apothecast.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Histogram:
    """Value counts per group, including nulls, stored as at most ``size`` rows of keys, ``value`` and ``weight``."""

    rows: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: Column | str,
        weight_col: str | None = None,
    ) -> Histogram:
        """Count values grouped by one or more ``keys``. ``weight_col`` names a column of pre-aggregated counts."""
        grouped = df.groupBy(*keys, as_column(value_col).alias("value"))
        counts_df, metrics = materialize_with_metrics(
            grouped.agg(*alias_columns(weight=f"sum({weight_col or 1})")),
            size="count(*)",
        )
        return cls(counts_df, tuple(keys), metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the entire histogram fits in a single task."""
        return self.size <= rows_per_block(self.rows.sparkSession, self.size)

    def regrouped(self, transformed_df: DataFrame, keys: Sequence[str]) -> Histogram:
        """Build a histogram from this one's transformed rows, re-aggregating only if it is large enough to benefit."""
        if self.is_small:
            return Histogram(
                transformed_df.select(*keys, "value", "weight"), tuple(keys), self.size
            )
        return Histogram.of(transformed_df, keys, "value", "weight")

    def quantiles(
        self, probabilities: Mapping[str, float], **extra_aggs: Column | str
    ) -> DataFrame:
        """Return ``row_count``, non-null ``value_count``, the named quantiles and ``extra_aggs`` for each group.

        Quantiles use linear interpolation and are null for a group with no non-null values.
        ``extra_aggs`` are additional aggregates over ``value`` and ``weight``.
        """
        agg_exprs = {"row_count": "sum(weight)", "value_count": "sum(known)"}
        df = self.rows.withColumn("known", F.expr("if(value IS NULL, 0, weight)"))
        if self.is_small:
            # Partition by the first key only, so callers can roll up to it without another shuffle.
            df = df.repartition(self.keys[0])
            percentile_expr = f"percentile(value, array({', '.join(f'{p!r}D' for p in probabilities.values())}), weight)"
            agg_exprs |= {
                name: f"{percentile_expr}[{index}]"
                for index, name in enumerate(probabilities)
            }
        else:
            df = add_running_totals(df, self.keys, ["value"], ["known"], self.size)
            agg_exprs |= {
                name: _quantile_sql(probability)
                for name, probability in probabilities.items()
            }
        return df.groupBy(*self.keys).agg(*alias_columns(**agg_exprs, **extra_aggs))

    def only_median(self) -> float | None:
        """Return the median of a single-group histogram, or None if it has no non-null values."""
        rows = self.quantiles({"median": 0.5}).select("median").collect()
        return rows[0].median if rows else None


def exact_median(
    df: DataFrame, value_col: str, weight_col: str | None = None
) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    return Histogram.of(
        df.withColumn("_all", F.lit(0)), ["_all"], value_col, weight_col
    ).only_median()


def _quantile_sql(probability: float) -> str:
    rank = f"({float(probability)!r}D * (total_known - 1))"
    lower = f"min(if(running_known > floor({rank}), value, NULL))"
    upper = f"min(if(running_known > ceil({rank}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
