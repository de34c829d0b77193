"""Single-pass approximations using fixed-size, mergeable sketches, for when exact aggregates are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.codes import UNKNOWN
from apothecast.functions.text import combine_text
from apothecast.operators.cleaning import outlier_upper_bound
from apothecast.schemas import TEXT_COLUMNS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14

_MERGE_GROUPS = 64


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: Column | str,
    quantiles: Mapping[str, float],
    count_column: str,
) -> DataFrame:
    """Estimate the named quantiles per group, with the exact non-null count in ``count_column``."""
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    aggregated = df.groupBy(*keys).agg(
        F.count(column).alias(count_column), estimates.alias("estimates")
    )
    return aggregated.selectExpr(
        *keys,
        count_column,
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def approx_clip_bounds(parsed_records: DataFrame) -> DataFrame:
    """Estimate each drug's 5th, 50th and 95th demand percentiles and the resulting upper outlier bound."""
    non_null = parsed_records.filter("drug IS NOT NULL AND demand IS NOT NULL")
    quantiles = approx_quantiles(
        non_null,
        ["drug"],
        "demand",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        "value_count",
    )
    return quantiles.withColumn("upper_bound", outlier_upper_bound("p05", "p95"))


def approx_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of absolute error per model and region."""
    abs_error = F.expr("abs(predicted_demand - actual_demand)")
    quantiles = {"p50_error": 0.5, "p95_error": 0.95, "p99_error": 0.99}
    return approx_quantiles(
        predictions, ["model_name", "region"], abs_error, quantiles, "pair_count"
    )


def approx_distinct_profile(dated_records: DataFrame) -> DataFrame:
    """Estimate distinct drugs, drug-region pairs and texts per year, and overall by merging the yearly sketches."""
    has_drug = F.isnotnull("drug")
    hashes = {
        "drug_count": F.when(has_drug, F.xxhash64("drug")),
        "pair_count": F.when(
            has_drug, F.xxhash64("drug", F.coalesce("region", F.lit(UNKNOWN)))
        ),
        "text_count": F.xxhash64(combine_text(*TEXT_COLUMNS)),
    }
    hashed = dated_records.select(
        *alias_columns(year_num="year(demand_date)", **hashes)
    )
    sketches = {name: F.hll_sketch_agg(name, DISTINCT_REGISTER_BITS) for name in hashes}
    yearly = hashed.groupBy("year_num").agg(
        *alias_columns(row_count="count(*)", **sketches)
    )
    periods = yearly.withColumn(
        "period_name", F.expr("explode(array(string(year_num), 'all'))")
    )
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in hashes}
    return periods.groupBy("period_name").agg(
        *alias_columns(row_count="sum(row_count)", **estimates)
    )


def frequent_phrases(documents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all ``phrases`` with a relative frequency of at least ``min_share``, and none below half of that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the total count. It is sized
    to keep the error below a quarter of ``min_share``, and the threshold is three quarters of ``min_share``.
    Only sketches are shuffled, in a two-stage aggregation.
    """
    num_counters = math.ceil(12 / min_share)
    merge_group = f"pmod(spark_partition_id(), {_MERGE_GROUPS})"
    phrases = documents.select(
        *alias_columns(share=merge_group, phrase=F.explode_outer("phrases"))
    )
    partial_sketches = phrases.groupBy("share").agg(
        *alias_columns(
            sketch=f"approx_top_k_accumulate(phrase, {num_counters})",
            occurrences="count(phrase)",
        )
    )
    # Spark cannot serialise the result of combining zero sketches. Group by a constant so empty tasks emit no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        *alias_columns(
            sketch=f"approx_top_k_combine(sketch, {num_counters})",
            total_count="sum(occurrences)",
        )
    )
    estimates = merged.filter("total_count > 0").selectExpr(
        "total_count",
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (phrase, estimated_count)",
    )
    frequent = estimates.filter(
        f"phrase IS NOT NULL AND estimated_count >= {0.75 * min_share!r}D * total_count"
    )
    return frequent.select("phrase", "estimated_count", "total_count")
