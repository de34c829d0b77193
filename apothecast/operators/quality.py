"""Data quality checks on raw records, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import is_valid_date
from apothecast.functions.numbers import parse_number
from apothecast.operators.cleaning import DrugStatistics, parse_records
from apothecast.schemas import SHEET_SCHEMA, row_key
from apothecast.sources.inputs import repartition_if_small

SPIKE_TOLERANCE = 1e-6

_QUALITY_CHECKS = {
    "null_demand": "NOT has_demand",
    "junk_demand": "has_demand AND demand IS NULL",
    "negative_demand": "demand < 0",
    "spikes": f"demand - upper_bound > {SPIKE_TOLERANCE}",
    "missing_prescriptions": "prescription_volume IS NULL",
    "mistyped_age_groups": "contains(age_group, '!')",
}


def get_invalid_date_records(records: DataFrame) -> DataFrame:
    """Return the unmodified records that cleaning drops because of a missing or invalid date."""
    return records.filter(~is_valid_date("demand_date"))


def quality_report(records: DataFrame) -> DataFrame:
    """Count rows and invalid dates per drug (including null), plus failed checks and duplicates among valid-date rows."""
    # Detect duplicates by a SHA-256 row hash to avoid shuffling the text columns.
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*SHEET_SCHEMA)), 256))
    parsed_df = repartition_if_small(records).select(
        *row_key(records),
        "drug",
        "age_group",
        *alias_columns(
            dated=is_valid_date("demand_date"),
            has_demand="demand IS NOT NULL",
            demand=parse_number("demand"),
            prescription_volume=parse_number("prescription_volume"),
            digest=row_hash,
        ),
    )
    with_bounds_df = DrugStatistics.fit(parse_records(records), ["demand"]).attach(
        parsed_df
    )
    count_exprs = {
        "row_count": "count(*)",
        "bad_dates": "count_if(NOT dated)",
        **{
            name: f"count_if(dated AND {condition})"
            for name, condition in _QUALITY_CHECKS.items()
        },
        "repeated_rows": "greatest(count_if(dated) - 1, 0)",
    }
    counts_by_hash = with_bounds_df.groupBy("drug", "digest").agg(
        *alias_columns(**count_exprs)
    )
    return counts_by_hash.groupBy("drug").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
