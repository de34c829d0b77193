"""Backtest inventory recommendations over the test period and write the simulated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apothecast.operators.stock_backtest import (
    DailyDemand,
    explode_orders,
    simulate_replenishment,
)
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.scratch import staged
from apothecast.sources.store import Store

BACKTEST_TABLE = "replenishment_backtest"
ORDERS_TABLE = "backtest_orders"


def run_backtest(
    recommendations: DataFrame,
    facts: DataFrame,
    store: Store,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Simulate replenishment, overwrite the orders and backtest tables, and return results per inventory position."""
    simulation = staged(
        simulate_replenishment(
            recommendations, DailyDemand.of(facts, settings.cutoff), settings.policy
        )
    )
    store[ORDERS_TABLE].replace(
        explode_orders(simulation, settings.cutoff, settings.policy)
    )
    return store[BACKTEST_TABLE].replace(simulation.drop("orders"))
