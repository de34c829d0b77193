"""Summary statistics for cleaned demand. Per-drug summaries exclude rows with a null drug."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import year_month
from apothecast.functions.numbers import round_half_even
from apothecast.operators.history import series_order
from apothecast.operators.joins import Lookup
from apothecast.operators.quantiles import Histogram
from apothecast.operators.ranking import top_per_group
from apothecast.operators.series import add_row_numbers
from apothecast.schemas import row_key
from apothecast.sources.scratch import checkpointed

MONTH_KEY = ("drug", "year_num", "month_num")
QUARTILES = {"q1": 0.25, "median_demand": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Prevents floating-point error from turning a value exactly on an IQR fence into an outlier.
_FENCE_TOLERANCE = 1e-10
_COVERAGE_AGGREGATES = {
    "drug_count": "count(DISTINCT drug)",
    "first_date": "min(demand_date)",
    "last_date": "max(demand_date)",
}


def demand_aggregates() -> list[Column]:
    """Return aggregates for the sum, mean, maximum and sample standard deviation of demand. An empty sum is 0."""
    return alias_columns(
        total_demand="coalesce(sum(demand), 0D)",
        avg_demand="avg(demand)",
        max_demand="max(demand)",
        std_demand="stddev_samp(demand)",
    )


def monthly_summary(facts: DataFrame, prescriptions: bool = True) -> DataFrame:
    """Compute demand statistics, and optionally mean prescription volume, per drug and month."""
    extra_aggregates = (
        alias_columns(avg_prescription="avg(prescription_volume)")
        if prescriptions
        else []
    )
    return (
        facts.filter("drug IS NOT NULL")
        .groupBy(*MONTH_KEY)
        .agg(*demand_aggregates(), *extra_aggregates)
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute mean demand for every combination of drug and observed month, with null where there is no data."""
    grouped = facts.filter("drug IS NOT NULL").groupBy(
        "drug", year_month("demand_date").alias("year_month")
    )
    monthly_means = checkpointed(grouped.agg(*alias_columns(avg_demand="avg(demand)")))
    # The number of distinct months is bounded, so the array can safely be exploded for each drug.
    months = monthly_means.agg(F.collect_set("year_month")).scalar()
    date_spine = (
        monthly_means.select("drug")
        .distinct()
        .select("drug", F.explode(months).alias("year_month"))
    )
    densified = monthly_means.unionByName(date_spine, allowMissingColumns=True)
    return densified.groupBy("year_month", "drug").agg(
        *alias_columns(avg_demand="max(avg_demand)")
    )


def pivot_trend_by_drug(trend: DataFrame, drugs: Sequence[str]) -> DataFrame:
    """Pivot the monthly trend for a small set of drugs into one column per drug, for plotting."""
    return trend.groupBy("year_month").pivot("drug", list(drugs)).max("avg_demand")


def seasonal_profile(facts: DataFrame) -> DataFrame:
    """Compute each drug's mean demand by calendar month across all years, as ``month_01`` to ``month_12``."""
    means = {
        f"month_{month:02d}": f"avg(demand) FILTER (WHERE month_num = {month})"
        for month in range(1, 13)
    }
    return facts.filter("drug IS NOT NULL").groupBy("drug").agg(*alias_columns(**means))


def mean_demand_by_region(facts: DataFrame) -> DataFrame:
    """Compute the row count and mean demand per non-null region."""
    by_region = facts.filter("region IS NOT NULL").groupBy("region")
    return by_region.agg(*alias_columns(row_count="count(*)", avg_demand="avg(demand)"))


def uplift_by_drug(df: DataFrame, label_column: str) -> DataFrame:
    """Compare mean demand per drug and label with the same drug's mean demand across all other labels."""
    non_null = df.filter("drug IS NOT NULL AND demand IS NOT NULL")
    totals = non_null.groupBy("drug", label_column).agg(
        *alias_columns(row_count="count(*)", total="sum(demand)")
    )
    window = Window.partitionBy("drug").orderBy(label_column)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    other_total, other_count = (
        F.zeroifnull(F.sum(column).over(preceding))
        + F.zeroifnull(F.sum(column).over(following))
        for column in ("total", "row_count")
    )
    means = alias_columns(
        avg_demand="total / row_count",
        other_avg_demand=F.try_divide(other_total, other_count),
    )
    comparison = totals.select("drug", label_column, "row_count", *means)
    return comparison.withColumn(
        "demand_ratio", F.try_divide("avg_demand", "other_avg_demand")
    )


def describe_demand(histogram: Histogram) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per demand histogram group, to 2 decimals."""
    group_stats = histogram.quantiles(
        QUARTILES,
        mean_demand="try_divide(sum(value * weight), sum(if(value IS NULL, 0, weight)))",
        min_demand="min(value)",
        max_demand="max(value)",
    )
    joined = Lookup.of(group_stats, histogram.keys, "row_count").attach(
        histogram.rows, salt_by=["value"]
    )
    sum_squares = "sum(weight * pow(value - mean_demand, 2))"
    summary = joined.groupBy(*group_stats.columns).agg(
        *alias_columns(std_demand=f"sqrt(try_divide({sum_squares}, value_count - 1))")
    )
    stat_columns = ["mean_demand", "std_demand", "min_demand", *QUARTILES, "max_demand"]
    return summary.select(
        *histogram.keys,
        "value_count",
        *(round_half_even(name, 2).alias(name) for name in stat_columns),
    )


def box_stats(histogram: Histogram) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each demand histogram group with a non-null value."""
    quartiles = Lookup.of(
        histogram.quantiles(QUARTILES).filter("value_count > 0"),
        histogram.keys,
        "value_count",
    )
    joined = quartiles.attach(histogram.rows, "inner", salt_by=["value"])
    fence_offset = f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {_FENCE_TOLERANCE}D)"
    low_fence = f"q1 - {fence_offset}"
    high_fence = f"q3 + {fence_offset}"
    return joined.groupBy(*histogram.keys, "value_count", *QUARTILES).agg(
        *alias_columns(
            low_whisker=f"least(min(value) FILTER (WHERE value >= {low_fence}), q1)",
            high_whisker=f"greatest(max(value) FILTER (WHERE value <= {high_fence}), q3)",
            outlier_count=f"sum(if(value < {low_fence} OR value > {high_fence}, weight, 0))",
        )
    )


def filter_by_values(
    df: DataFrame,
    column: str,
    values: Sequence[str],
    non_null_column: str | None = None,
) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values`` and ``non_null_column``, if given, is not null."""
    filtered = df.filter(F.col(column).isin(*values))
    return (
        filtered.filter(F.isnotnull(non_null_column)) if non_null_column else filtered
    )


def season_box_stats(facts: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of demand for each of ``seasons``, with its 1-based position in that list."""
    stats = box_stats(
        Histogram.of(
            filter_by_values(facts, "season", seasons, "demand"), ["season"], "demand"
        )
    )
    season_order = F.array_position(F.lit(list(seasons)), F.col("season")).cast("int")
    return stats.select(
        "season", season_order.alias("season_order"), *stats.columns[1:]
    )


def count_null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns of ``df``."""
    nulls_per_row = " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
    return F.expr(f"coalesce(sum({nulls_per_row}), 0)")


def profile_facts(facts: DataFrame) -> DataFrame:
    """Return a single-row profile with the table's row, column, null and distinct drug counts and its date range."""
    counts = alias_columns(
        row_count="count(*)",
        column_count=F.lit(len(facts.columns)),
        null_cells=count_null_cells(facts),
    )
    return facts.agg(*counts, *alias_columns(**_COVERAGE_AGGREGATES))


def summarize_coverage_by(
    facts: DataFrame, column: str, **extra_aggregates: Column | str
) -> DataFrame:
    """Compute the row count, distinct drug count, date range and ``extra_aggregates`` grouped by ``column``."""
    return facts.groupBy(column).agg(
        *alias_columns(row_count="count(*)", **_COVERAGE_AGGREGATES, **extra_aggregates)
    )


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each column, ranked in code point order."""
    members = (
        df.unpivot([], list(columns), "column_name", "member")
        .filter("member IS NOT NULL")
        .distinct()
    )
    return add_row_numbers(members, ["column_name"], ["member"], "member_rank")


def preview(facts: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` rows for each of two sort orders: by date and by drug."""
    by_date = list(series_order(facts))
    orderings = {"by_date": by_date, "by_drug": [F.asc_nulls_last("drug"), *by_date]}
    projected = facts.select(*row_key(facts), "drug", "demand_date", "region", "demand")
    previews = (
        top_per_group(projected, [], order_by, num_rows, "row_rank").withColumn(
            "ordering", F.lit(name)
        )
        for name, order_by in orderings.items()
    )
    return reduce(DataFrame.unionByName, previews).select(
        "ordering", "row_rank", *projected.columns
    )


def take_first_series(df: DataFrame, num_drugs: int) -> DataFrame:
    """Return the rows of the first ``num_drugs`` drugs by name, with a 1-based chronological ``series_position``."""
    first_drugs = (
        df.select("drug")
        .filter("drug IS NOT NULL")
        .distinct()
        .orderBy("drug")
        .limit(num_drugs)
    )
    filtered = df.join(F.broadcast(first_drugs), "drug", "left_semi")
    return add_row_numbers(filtered, ["drug"], series_order(df), "series_position")
