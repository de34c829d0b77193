"""Clean manually entered records: parse types, repair codes and clip outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import as_column, alias_columns
from apothecast.functions.codes import UNKNOWN, binary_flag, repair_code
from apothecast.functions.dates import calendar_parts, is_valid_date, to_iso_date
from apothecast.functions.numbers import clip_to_bound, floor_at_zero, parse_number
from apothecast.operators.joins import Lookup
from apothecast.operators.quantiles import Histogram

MEASURES = ("demand", "prescription_volume", "age")
FILLED_CATEGORIES = ("region", "season", "drug_type", "category")

# The outlier upper bound is p95 + OUTLIER_RANGE_MULTIPLIER * (p95 - p05).
OUTLIER_PERCENTILES = {"p05": 0.05, "p95": 0.95}
OUTLIER_RANGE_MULTIPLIER = 3


def normalize_date_formats(df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert dates matching one of ``formats`` to ISO strings so they pass validation. Formats are never inferred."""
    return (
        df.withColumn("demand_date", to_iso_date("demand_date", formats))
        if formats
        else df
    )


def parse_dates(df: DataFrame, column: str = "demand_date") -> DataFrame:
    """Drop records without a valid date and cast the date column to ``timestamp_ntz``."""
    return df.filter(is_valid_date(column)).withColumn(
        column, F.col(column).try_cast("timestamp_ntz")
    )


def add_calendar_columns(df: DataFrame, column: str = "demand_date") -> DataFrame:
    """Add year, month, day of year, quarter and ISO week."""
    return df.withColumns(calendar_parts(column))


def coerce_numbers(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse string columns as numbers. Invalid values become null."""
    return df.withColumns({column: parse_number(column) for column in columns})


def parse_records(df: DataFrame) -> DataFrame:
    """Parse dates and measures. Records without a valid date are dropped, so they never affect any statistics."""
    return coerce_numbers(parse_dates(df))


def clean_coded_columns(df: DataFrame, fill_categories: bool = True) -> DataFrame:
    """Repair age codes, normalize the promotion flag to 0 or 1 and optionally fill null categories with Unknown."""
    repaired_df = df.withColumns(
        {"age_group": repair_code("age_group"), "promotion": binary_flag("promotion")}
    )
    return (
        repaired_df.fillna(UNKNOWN, list(FILLED_CATEGORIES))
        if fill_categories
        else repaired_df
    )


def outlier_upper_bound(p05: Column | str, p95: Column | str) -> Column:
    """Compute the upper outlier bound for demand from a drug's 5th and 95th percentiles."""
    return as_column(p95) + OUTLIER_RANGE_MULTIPLIER * (as_column(p95) - as_column(p05))


@dataclass(frozen=True)
class DrugStatistics:
    """Per-drug demand ``upper_bound`` and ``prescription_median``, computed in a single scan of parsed records."""

    histogram: Histogram
    lookup: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, measures: Sequence[str] = ("demand", "prescription_volume")
    ) -> DrugStatistics:
        """Compute the statistics from ``df``. They are null for omitted measures and for a null drug."""
        unpivoted_df = df.unpivot("drug", list(measures), "measure", "value")
        histogram = Histogram.of(unpivoted_df, ["drug", "measure"], "value")
        quantiles_df = histogram.quantiles({**OUTLIER_PERCENTILES, "p50": 0.5})
        bounds_df = quantiles_df.withColumn("fence", outlier_upper_bound("p05", "p95"))
        statistics_df = bounds_df.groupBy("drug").agg(
            *alias_columns(
                drug_rows="max(row_count)",
                upper_bound="max(fence) FILTER (WHERE measure = 'demand' AND drug IS NOT NULL)",
                prescription_median="max(p50) FILTER (WHERE measure = 'prescription_volume' AND drug IS NOT NULL)",
            )
        )
        return cls(histogram, Lookup.of(statistics_df, ["drug"], "drug_rows"))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the per-drug statistics onto ``df``."""
        return self.lookup.attach(df)

    def clipped_histogram(self, keys: Sequence[str]) -> Histogram:
        """Return the histogram of clipped demand by ``drug`` or ``measure``, without rescanning the input."""
        demand_df = self.lookup.attach(
            self.histogram.rows.filter("measure = 'demand'"), salt_by=["value"]
        )
        return self.histogram.regrouped(
            demand_df.withColumn("value", clip_to_bound("value", "upper_bound")), keys
        )

    def overall_median(self) -> float | None:
        """Return the median of clipped demand across all drugs."""
        return self.clipped_histogram(["measure"]).only_median()


def clipped_demand() -> Column:
    """Clip demand to between 0 and the joined ``upper_bound``. A null bound, as for a null drug, yields null."""
    return clip_to_bound("demand", "upper_bound")


def clipped_live_demand() -> Column:
    """Clip demand to previously fitted bounds. For drugs without a bound, demand is only floored at 0."""
    return F.coalesce(clipped_demand(), floor_at_zero("demand"))


def imputed_prescriptions() -> Column:
    """Impute null prescription volumes with the joined per-drug median."""
    return F.coalesce("prescription_volume", "prescription_median")


def apply_statistics(joined_df: DataFrame) -> DataFrame:
    """Clip demand and impute prescription volumes in rows already joined with their drug statistics."""
    return joined_df.withColumns(
        {"demand": clipped_demand(), "prescription_volume": imputed_prescriptions()}
    )


def clean_records(df: DataFrame, statistics: DrugStatistics | None = None) -> DataFrame:
    """Prepare records for demand summaries: parse types, clip demand, repair codes and add calendar columns.

    If ``statistics`` is omitted, only demand statistics are fitted, so null prescription volumes are not imputed.
    """
    parsed_df = parse_records(df)
    joined_df = (statistics or DrugStatistics.fit(parsed_df, ["demand"])).attach(
        parsed_df
    )
    return add_calendar_columns(
        clean_coded_columns(apply_statistics(joined_df).select(*parsed_df.columns))
    )
