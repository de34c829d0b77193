"""Demand lags and rolling means per drug. Windows are measured in rows, not days, and include null-demand rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import as_column
from apothecast.operators.ranking import top_per_group
from apothecast.operators.series import BLOCK, IS_OVERLAP, Blocks
from apothecast.schemas import row_key

LAGS = {f"demand_lag_{offset}": offset for offset in (1, 7, 14, 30)}
ROLLING_MEANS = {
    f"demand_rolling_{window_size}d": window_size for window_size in (7, 30)
}
HISTORY_COLUMNS = (*LAGS, *ROLLING_MEANS)
LOOKBACK_ROWS = max(*LAGS.values(), *ROLLING_MEANS.values())


def series_order(df: DataFrame) -> tuple[str, ...]:
    """Return the sort columns for a drug's time series."""
    return ("demand_date", *row_key(df))


def plan_series_blocks(
    df: DataFrame, total_rows: int, max_series_rows: int | None = None
) -> Blocks:
    """Plan how to split long series into blocks that each hold a full lookback window."""
    return Blocks.fit(
        df,
        ["drug"],
        series_order(df),
        total_rows,
        max_series_rows,
        min_rows=LOOKBACK_ROWS,
    )


def add_history_features(
    df: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Add ``demand`` lags and rolling means per drug, ordered by ``order_by`` if given. Missing history stays null."""
    blocks = Blocks.fit(
        df, ["drug"], order_by or series_order(df), df.count(), min_rows=LOOKBACK_ROWS
    )
    return add_history_by_block(
        blocks.assign_with_lead_in(df, ["demand"], LOOKBACK_ROWS), blocks
    )


def add_history_by_block(blocked_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Compute history features within each block, then drop the overlap rows."""
    demand, window = F.col("_known"), blocks.window
    features = {
        name: F.lag(demand, offset).over(window) for name, offset in LAGS.items()
    }
    features |= {
        name: F.avg(demand).over(window.rowsBetween(-window_size, -1))
        for name, window_size in ROLLING_MEANS.items()
    }
    masked_df = blocked_df.withColumn(
        "_known", F.expr("if(drug IS NULL, NULL, demand)")
    )
    return (
        masked_df.withColumns(features)
        .filter(f"NOT {IS_OVERLAP}")
        .drop(BLOCK, IS_OVERLAP, "_known")
    )


def fill_history_nulls(df: DataFrame, fill_value: float | None) -> DataFrame:
    """Replace nulls in the history columns with ``fill_value``, unless it is None."""
    return df if fill_value is None else df.fillna(fill_value, list(HISTORY_COLUMNS))


def get_series_tails(df: DataFrame) -> DataFrame:
    """Collect each drug's last ``LOOKBACK_ROWS`` rows into ``recent`` as (sort columns, demand) structs, newest first."""
    order_by = series_order(df)
    demand_df = df.filter("drug IS NOT NULL").select("drug", *order_by, "demand")
    latest_df = top_per_group(
        demand_df, ["drug"], [F.desc(column) for column in order_by], LOOKBACK_ROWS
    )
    return latest_df.groupBy("drug").agg(
        F.sort_array(F.collect_list(F.struct(*order_by, "demand")), asc=False).alias(
            "recent"
        )
    )


def next_history_features(recent_demand: Column | str) -> dict[str, Column]:
    """Build the next row's history features from an array of demand values ordered newest first."""
    demand_array = as_column(recent_demand)
    features = {name: F.get(demand_array, offset - 1) for name, offset in LAGS.items()}
    for name, window_size in ROLLING_MEANS.items():
        non_null = F.array_compact(F.slice(demand_array, 1, window_size))
        features[name] = F.try_divide(
            F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
        )
    return features
