"""Backtests of stock recommendations against actual daily demand."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import let, alias_columns
from apothecast.operators.inventory import MODEL_POSITION_KEY, POSITION_KEY
from apothecast.settings import CUTOFF, InventoryPolicy
from apothecast.sources.scratch import materialize_with_metrics, staged

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DailyDemand:
    """Total ``demand`` per drug, region and ``day`` over a period of ``days`` days, where ``first_day`` is day 0.

    Days without demand are omitted.
    """

    rows: DataFrame
    first_day: date
    days: int

    @classmethod
    def of(cls, facts: DataFrame, first_day: date = CUTOFF) -> DailyDemand:
        """Aggregate all cleaned demand by day, with or without a forecast, up to the latest record date.

        Negative daily totals are treated as 0.
        """
        with_day = facts.withColumn(
            "day", F.date_diff(F.col("demand_date").cast("date"), F.lit(first_day))
        )
        totals = (
            with_day.filter("day >= 0")
            .groupBy(*POSITION_KEY, "day")
            .agg(*alias_columns(demand="sum(demand)"))
        )
        df, metrics = materialize_with_metrics(
            totals, staged, days="coalesce(max(day) + 1, 0)"
        )
        return cls(df.filter("demand > 0"), first_day, metrics["days"])


def achieved_service_levels(
    recommendations: DataFrame,
    demand: DailyDemand,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Compute the fraction of lead-time windows in which each position's reorder point covers demand.

    Each sliding window of ``lead_days`` calendar days within the period counts as a stock-out if its demand
    exceeds the reorder point. The service level is null if the period is shorter than the lead time.
    """
    num_windows = max(demand.days - policy.lead_days + 1, 0)
    windowed = demand.rows.withColumn(
        "start", F.expr(f"explode(sequence(day - {policy.lead_days} + 1, day))")
    )
    in_period = windowed.filter(F.col("start").between(0, num_windows - 1))
    window_demand = in_period.groupBy(*POSITION_KEY, "start").agg(
        *alias_columns(needed="sum(demand)")
    )
    # With a negative reorder point, windows without demand also count as stock-outs.
    zero_demand_stockouts = (
        f"if(reorder_point < -{_TOLERANCE}, {num_windows} - count(needed), 0)"
    )
    demand_stockouts = f"count_if(needed > reorder_point + {_TOLERANCE})"
    aggregates = alias_columns(
        lead_times=f"{num_windows}L",
        stock_outs=f"{demand_stockouts} + {zero_demand_stockouts}",
    )
    grouped = recommendations.join(window_demand, list(POSITION_KEY), "left").groupBy(
        *MODEL_POSITION_KEY, "reorder_point"
    )
    return grouped.agg(*aggregates).withColumn(
        "service_level", F.expr("1 - try_divide(stock_outs, lead_times)")
    )


def simulate_replenishment(
    recommendations: DataFrame,
    demand: DailyDemand,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Simulate orders, lost demand and stock levels for each recommendation with a positive order quantity.

    Stock starts at the reorder point. Each day, demand is served from stock and unmet demand is lost. The order placed
    ``lead_days`` earlier then arrives. Finally, if stock plus open orders is at or below the reorder point, the
    smallest multiple of the order quantity that raises it above that point is ordered. ``orders`` lists the ``day``
    and ``units`` of each order.

    Each position is simulated within a single row, which holds at most one entry per day regardless of record count.
    """
    by_position = demand.rows.groupBy(*POSITION_KEY).agg(
        *alias_columns(demands="sort_array(collect_list(struct(day, demand)))")
    )
    joined = recommendations.filter("optimal_order_qty > 0").join(
        by_position, list(POSITION_KEY), "left"
    )
    # Day 0 is the only day that can trigger an order without demand, so add it if it is missing.
    missing_day_zero = f"{demand.days} > 0 AND NOT get(demands, 0).day <=> 0"
    entries = F.expr(
        f"concat(if({missing_day_zero}, array(struct(0 AS day, 0D AS demand)), array()), nvl(demands, array()))"
    )
    initial_state = F.struct(
        F.array().cast("array<struct<day: int, units: double>>").alias("orders"),
        *alias_columns(
            ordered="0D",
            served="0D",
            lost="0D",
            stockout_days="0L",
            stock_days=f"reorder_point * {demand.days}",
        ),
    )
    simulation = F.aggregate(
        entries,
        initial_state,
        lambda state, entry: _next_state(state, entry, demand.days, policy.lead_days),
    )
    final_state = F.col("end")
    open_units = _units_on_order(
        final_state["orders"], F.lit(demand.days), policy.lead_days
    )
    return joined.withColumn("end", simulation).select(
        *MODEL_POSITION_KEY,
        "reorder_point",
        "optimal_order_qty",
        *alias_columns(
            order_count="bigint(size(end.orders))",
            ordered_units="end.ordered",
            total_demand="end.served + end.lost",
            lost_demand="end.lost",
            stockout_days="end.stockout_days",
            avg_stock=f"try_divide(end.stock_days, {demand.days})",
            closing_stock=F.expr("reorder_point + end.ordered - end.served")
            - open_units,
            open_units=open_units,
            orders="end.orders",
        ),
    )


def explode_orders(
    simulation: DataFrame,
    first_day: date = CUTOFF,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Return one row per simulated order, with its order date and due date."""
    order_date = F.date_add(F.lit(first_day), "day")
    orders = simulation.select(*MODEL_POSITION_KEY, F.inline("orders"))
    return orders.select(
        *MODEL_POSITION_KEY,
        *alias_columns(order_day=order_date, due_day=order_date + policy.lead_days),
        "units",
    )


def _units_on_order(orders: Column, day: Column, lead_days: int) -> Column:
    """Sum the units ordered but not yet received at the start of ``day``."""
    pending = F.filter(orders, lambda order: order["day"] + lead_days >= day)
    return F.aggregate(pending["units"], F.lit(0.0), lambda total, units: total + units)


def _next_state(state: Column, entry: Column, num_days: int, lead_days: int) -> Column:
    """Apply one day's demand to the simulation state.

    ``stock_days`` is the sum of end-of-day stock over the whole period, assuming no further demand or orders.
    """
    reorder_point = F.col("reorder_point")
    order_qty = F.col("optimal_order_qty")
    day = entry["day"]
    inventory_position = reorder_point + state["ordered"] - state["served"]
    on_hand = F.greatest(
        inventory_position - _units_on_order(state["orders"], day, lead_days),
        F.lit(0.0),
    )

    def update_state(served: Column) -> Column:
        lost = entry["demand"] - served
        units = order_qty * F.greatest(
            F.floor(
                (reorder_point + _TOLERANCE - inventory_position + served) / order_qty
            )
            + 1,
            F.lit(0),
        )
        updated_orders = F.array_append(
            state["orders"], F.struct(*alias_columns(day=day, units=units))
        )
        days_held = F.greatest(num_days - day - lead_days, F.lit(0))
        updated_fields = alias_columns(
            orders=F.when(units > 0, updated_orders).otherwise(state["orders"]),
            ordered=state["ordered"] + units,
            served=state["served"] + served,
            lost=state["lost"] + lost,
            stockout_days=state["stockout_days"] + (lost > _TOLERANCE).cast("bigint"),
            stock_days=state["stock_days"]
            + units * days_held
            - served * (num_days - day),
        )
        return F.struct(*updated_fields)

    return let(F.least(entry["demand"], on_hand), update_state)
