"""Safety stock, reorder points and order quantities from demand forecasts.

Safety stock uses the standard deviation of the forecasts, not of their errors. Forecasts are not summed per day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns, explode_variants
from apothecast.functions.numbers import round_half_even
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import top_per_group
from apothecast.settings import InventoryPolicy

POSITION_KEY = ("drug", "region")
MODEL_POSITION_KEY = ("model_name", *POSITION_KEY)
POLICY_COLUMNS = (
    "avg_daily_demand",
    "std_daily_demand",
    "safety_stock",
    "reorder_point",
    "optimal_order_qty",
)

# Z-score for each service level, keyed by percentage.
SERVICE_LEVELS = {90: 1.28, 95: 1.65, 99: 2.33}
LEAD_TIMES = (3, 7, 14)
MIN_CONFIDENT_FORECASTS = 7


def compute_forecast_stats(
    forecasts: DataFrame, keys: Sequence[str], column: str = "predicted_demand"
) -> DataFrame:
    """Compute the count, mean and sample standard deviation (0 for one forecast) per group, excluding null keys."""
    agg_exprs = alias_columns(
        forecast_count="count(*)",
        mean=f"avg({column})",
        deviation=f"coalesce(stddev_samp({column}), 0D)",
    )
    return (
        forecasts.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _stock_levels(service_z: Column, lead_days: Column) -> dict[str, Column]:
    safety_stock = service_z * F.col("deviation") * F.sqrt(lead_days)
    lead_time_demand = lead_days * F.col("mean")
    return {
        "safety_stock": round_half_even(safety_stock),
        "reorder_point": round_half_even(lead_time_demand + safety_stock),
    }


def recommend(
    stats_df: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Replace ``mean`` and ``deviation`` with the ``POLICY_COLUMNS``, each computed from unrounded inputs."""
    policy_cols = {
        "avg_daily_demand": round_half_even("mean", 2),
        "std_daily_demand": round_half_even("deviation", 2),
        **_stock_levels(F.lit(policy.service_z), F.lit(policy.lead_days)),
        "optimal_order_qty": round_half_even(F.col("mean") * policy.cover_days),
    }
    return stats_df.withColumns(policy_cols).drop("mean", "deviation")


def inventory_policy(
    forecasts: DataFrame,
    keys: Sequence[str] = POSITION_KEY,
    column: str = "predicted_demand",
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Compute one inventory recommendation per group of forecasts."""
    return recommend(compute_forecast_stats(forecasts, keys, column), policy)


def smoothed_policy(
    forecasts: DataFrame,
    keys: Sequence[str] = MODEL_POSITION_KEY,
    min_forecasts: int = MIN_CONFIDENT_FORECASTS,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Compute recommendations. Positions below ``min_forecasts`` are flagged and use the drug's all-region statistics."""
    pool_keys = [key for key in keys if key != "region"]
    pooled_stats = compute_forecast_stats(
        forecasts.filter("region IS NOT NULL"), pool_keys
    )
    lookup = Lookup.of(
        pooled_stats.selectExpr(
            *pool_keys, "mean AS pooled_mean", "deviation AS pooled_deviation"
        ),
        pool_keys,
    )
    position_stats = compute_forecast_stats(forecasts, keys).withColumn(
        "low_confidence", F.col("forecast_count") < min_forecasts
    )
    stat_exprs = (
        f"if(low_confidence, pooled_{name}, {name}) AS {name}"
        for name in ("mean", "deviation")
    )
    stats_df = lookup.attach(position_stats, salt_by=["region"]).selectExpr(
        *keys, "forecast_count", "low_confidence", *stat_exprs
    )
    return recommend(stats_df, policy)


def compute_stock_scenarios(
    forecasts: DataFrame,
    keys: Sequence[str] = MODEL_POSITION_KEY,
    service_levels: Mapping[int, float] = SERVICE_LEVELS,
    lead_times: Sequence[int] = LEAD_TIMES,
) -> DataFrame:
    """Sum stock levels across the drugs in each region, for every combination of service level and lead time."""
    scenarios = (
        alias_columns(
            service_pct=F.lit(percent), lead_days=F.lit(days), service_z=F.lit(z)
        )
        for (percent, z), days in product(service_levels.items(), lead_times)
    )
    scenario_stats = compute_forecast_stats(forecasts, keys).select(
        "*", explode_variants(scenarios)
    )
    stock_levels = _stock_levels(F.col("service_z"), F.col("lead_days"))
    by_region = scenario_stats.groupBy(
        *(key for key in keys if key != "drug"), "service_pct", "lead_days", "service_z"
    )
    totals = {f"total_{name}": F.sum(level) for name, level in stock_levels.items()}
    return by_region.agg(*alias_columns(drug_count="count(*)", **totals))


def top_positions(
    recommendations: DataFrame, per: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the top positions by average daily demand with a ``demand_rank``, breaking ties by drug and region."""
    ranked_df = top_per_group(
        recommendations,
        per,
        [F.desc("avg_daily_demand"), *POSITION_KEY],
        top_n,
        "demand_rank",
    )
    return ranked_df.select(*per, "demand_rank", *POSITION_KEY, *POLICY_COLUMNS)


def highest_priority(recommendations: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each group's top position by reorder point and its ``policy_count``, breaking ties by drug and region."""
    agg_exprs = alias_columns(
        top="min(struct(-reorder_point AS place, drug, region, reorder_point))",
        policy_count="count(*)",
    )
    top_df = recommendations.groupBy(*per).agg(*agg_exprs)
    return top_df.select(
        *per, "top.drug", "top.region", "top.reorder_point", "policy_count"
    )
