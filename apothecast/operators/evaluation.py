"""Forecast accuracy metrics, computed from ``predicted_demand`` and ``actual_demand`` per ``model_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.dates import year_month
from apothecast.functions.numbers import round_half_even
from apothecast.sources.scratch import checkpointed

BASELINE = "baseline"
SEGMENT_KINDS = ("age_group", "promotion", "region")
METRIC_DECIMALS = {"mae": 2, "rmse": 2, "r2": 4, "mape_pct": 2}

_ERROR = "(predicted_demand - actual_demand)"
_MSE = f"avg({_ERROR} * {_ERROR})"
_ACTUALS_VARY = "min(actual_demand) < max(actual_demand)"
_METRICS = {
    "pair_count": "count(*)",
    "mean_error": f"avg({_ERROR})",
    "mae": f"avg(abs({_ERROR}))",
    "rmse": f"sqrt({_MSE})",
    "r2": f"if({_ACTUALS_VARY}, 1 - try_divide({_MSE}, var_pop(actual_demand)), double({_MSE} = 0))",
    "mape_pct": f"100 * avg(abs(try_divide({_ERROR}, actual_demand)))",
}


def error_metrics(*names: str) -> list[Column]:
    """Return unrounded aggregate expressions for the named metrics.

    ``mape_pct`` ignores zero actuals. For constant actuals, ``r2`` is 1 for a perfect fit and 0 otherwise.
    """
    return alias_columns(**{name: _METRICS[name] for name in names})


def model_metrics(
    predictions_df: DataFrame, baseline: str = BASELINE, preference: Sequence[str] = ()
) -> DataFrame:
    """Compute each model's metrics, rounded for reporting.

    ``is_best`` flags the non-baseline model with the lowest rounded RMSE. Ties are broken by order in
    ``preference``, then by name.
    """
    unrounded_df = predictions_df.groupBy("model_name").agg(
        *error_metrics("pair_count", *METRIC_DECIMALS)
    )
    rounded_columns = {
        metric: round_half_even(metric, decimals)
        for metric, decimals in METRIC_DECIMALS.items()
    }
    metrics_df = checkpointed(unrounded_df.withColumns(rounded_columns))
    model_name = F.col("model_name")
    priority = F.array_position(
        F.lit(list(preference)[::-1]).cast("array<string>"), model_name
    )
    best_name = (
        metrics_df.filter(model_name != baseline)
        .agg(F.min_by(model_name, F.struct("rmse", -priority, model_name)))
        .scalar()
    )
    return metrics_df.withColumn("is_best", model_name.eqNullSafe(best_name))


def best_model_name(metrics_df: DataFrame) -> str | None:
    """Return the name of the model flagged ``is_best``, or None if there is none."""
    best_row = metrics_df.filter("is_best").first()
    return None if best_row is None else best_row.model_name


def best_model_per_drug(
    predictions_df: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return the non-baseline model with the lowest RMSE for each drug, along with the baseline RMSE."""
    unrounded_df = predictions_df.groupBy("drug", "model_name").agg(
        *error_metrics("pair_count", "rmse")
    )
    metrics_df = unrounded_df.withColumn(
        "rmse", round_half_even("rmse", METRIC_DECIMALS["rmse"])
    )
    is_baseline = F.col("model_name") == baseline
    per_drug_df = metrics_df.groupBy("drug").agg(
        F.min(F.when(~is_baseline, F.struct("rmse", "model_name", "pair_count"))).alias(
            "best"
        ),
        F.max(F.when(is_baseline, F.col("rmse"))).alias("baseline_rmse"),
    )
    best_models_df = per_drug_df.filter("best IS NOT NULL")
    return best_models_df.select(
        "drug", "best.model_name", "best.pair_count", "best.rmse", "baseline_rmse"
    )


def segment_errors(
    predictions_df: DataFrame, segment_columns: Sequence[str] = SEGMENT_KINDS
) -> DataFrame:
    """Compute bias and error metrics per model for every value of each column in ``segment_columns``."""
    stringified_df = predictions_df.withColumns(
        {column: F.expr(f"string({column})") for column in segment_columns}
    )
    id_columns = ["model_name", "predicted_demand", "actual_demand"]
    segments_df = stringified_df.unpivot(
        id_columns, list(segment_columns), "segment_kind", "segment"
    )
    metrics = error_metrics("pair_count", "mean_error", "mae", "rmse", "mape_pct")
    return segments_df.groupBy("model_name", "segment_kind", "segment").agg(*metrics)


def forecast_hierarchy(predictions_df: DataFrame) -> DataFrame:
    """Aggregate monthly predicted and actual totals by drug and region, with regional and national rollups."""
    base_keys = ["model_name", "year_month"]
    grouping_sets = [base_keys, [*base_keys, "region"], [*base_keys, "region", "drug"]]
    total_exprs = {
        "pair_count": "count(*)",
        "predicted_total": "sum(predicted_demand)",
        "actual_total": "sum(actual_demand)",
    }
    drug_totals_df = (
        predictions_df.withColumn("year_month", year_month("demand_date"))
        .groupBy(*grouping_sets[-1])
        .agg(*alias_columns(**total_exprs))
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'drug' WHEN 1 THEN 'regional' ELSE 'national' END"
    rollup_exprs = alias_columns(
        level_name=level_sql, **{name: f"sum({name})" for name in total_exprs}
    )
    return (
        drug_totals_df.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*rollup_exprs)
        .select(*base_keys, "level_name", "region", "drug", *total_exprs)
    )


def challenger_evaluation(
    predictions_df: DataFrame, critical_z: float = 1.96
) -> DataFrame:
    """Run a paired z-test for each model pair on the records both scored, per region and overall (null region).

    A record's gain is the incumbent's squared error minus the challenger's. The ``verdict`` is ``better`` or ``worse``
    if the mean gain is more than ``critical_z`` standard errors from 0. ``z_score`` is null if the gains are constant.
    """
    squared_errors = F.collect_list(
        F.struct("model_name", F.expr(f"{_ERROR} * {_ERROR}"))
    ).alias("errors")
    record_errors_df = predictions_df.groupBy("row_id", "region").agg(squared_errors)
    incumbents_df = record_errors_df.select(
        "region", "errors", F.inline("errors").alias("incumbent", "old")
    )
    model_pairs_df = incumbents_df.select(
        "*", F.inline("errors").alias("challenger", "new")
    ).filter("incumbent != challenger")
    pair_keys = ["incumbent", "challenger"]
    comparison_df = model_pairs_df.groupingSets(
        [[*pair_keys, "region"], pair_keys], *pair_keys, "region"
    ).agg(
        *alias_columns(
            shared_count="count(*)",
            incumbent_rmse="sqrt(avg(old))",
            challenger_rmse="sqrt(avg(new))",
            mean_gain="avg(old - new)",
            z_score="if(stddev(old - new) >= 1e-6, avg(old - new) * sqrt(count(*)) / stddev(old - new), NULL)",
        )
    )
    z = F.col("z_score")
    verdict = (
        F.when(z > critical_z, "better")
        .when(z < -critical_z, "worse")
        .otherwise("undecided")
    )
    return comparison_df.withColumn("verdict", verdict)
