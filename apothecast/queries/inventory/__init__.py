"""Inventory recommendation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecast.operators import inventory, stock_backtest, stock_review
from apothecast.operators.facts import build_demand_history
from apothecast.operators.features import TEST_FILTER, add_split
from apothecast.plans.replenishment import run_backtest
from apothecast.plans.training import RECOMMENDATIONS_TABLE
from apothecast.queries import data
from apothecast.sources.store import Store


def rolling_inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations from raw records, using the seven-row rolling mean as the test period's forecast."""
    history, _ = build_demand_history(data.records(spark, data_dir))
    return inventory.inventory_policy(
        add_split(history).filter(TEST_FILTER), column="demand_rolling_7d"
    )


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations from each external model's forecasts, export them as CSV and read them back."""
    return Store.scratch(spark)[RECOMMENDATIONS_TABLE].export(
        _recommendations(spark, data_dir), "csv"
    )


def top_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten inventory positions by average daily demand."""
    return inventory.top_positions(
        _recommendations(spark, data_dir), per=["model_name"]
    )


def highest_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory position with the highest reorder point for each model."""
    return inventory.highest_priority(
        _recommendations(spark, data_dir), per=["model_name"]
    )


def inventory_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's inventory requirements for three service levels and three lead times."""
    return inventory.compute_stock_scenarios(data.forecasts(spark, data_dir))


def sparse_region_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations, flagging positions with few forecasts and smoothing them with the drug's other regions."""
    return inventory.smoothed_policy(data.forecasts(spark, data_dir))


def error_based_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations with safety stock based on each external model's historical forecast error."""
    return stock_review.error_based_policy(data.forecast_pairs(spark, data_dir))


def achieved_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of lead-time windows in which each external model's reorder points cover actual demand."""
    demand = stock_backtest.DailyDemand.of(data.cleaned_records(spark, data_dir))
    return stock_backtest.achieved_service_levels(
        _recommendations(spark, data_dir), demand
    )


def replenishment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate lost sales and on-hand inventory under each external model's reorder points, and write the orders."""
    return run_backtest(
        _recommendations(spark, data_dir),
        data.cleaned_records(spark, data_dir),
        Store.scratch(spark),
    )


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each drug by demand volume (ABC) and variability (XYZ)."""
    return stock_review.demand_classes(data.cleaned_records(spark, data_dir))


def _recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_policy(
        data.forecasts(spark, data_dir), inventory.MODEL_POSITION_KEY
    )
