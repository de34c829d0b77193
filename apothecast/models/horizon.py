"""Multi-step demand forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.numbers import floor_at_zero
from apothecast.models.ridge import predict_from_parameters, fit_per_drug, fit_ridge
from apothecast.operators.history import (
    HISTORY_COLUMNS,
    LOOKBACK_ROWS,
    next_history_features,
    get_series_tails,
    series_order,
)
from apothecast.settings import CUTOFF
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import checkpointed, staged


def recursive_forecast(
    history_df: DataFrame, fill_value: float | None, steps: int = 14
) -> DataFrame:
    """Forecast each drug's next ``steps`` observations, feeding each prediction back as input to later steps.

    A single autoregressive ridge model is fitted on all rows. The recursion runs within one row per drug, starting
    from the tail of its series, so it needs no extra shuffle. Missing history is imputed with ``fill_value``.
    """
    history_df = staged(
        history_df.select("drug", *series_order(history_df), "demand", *HISTORY_COLUMNS)
    )
    model = fit_ridge(
        history_df.filter("demand IS NOT NULL"), HISTORY_COLUMNS, "demand"
    )
    if model is None:
        return create_local_dataframe(
            history_df.sparkSession,
            [],
            "drug string, step_num int, predicted_demand double",
        )

    def prepend_prediction(recent_demand: Column, _: Column) -> Column:
        features = next_history_features(F.slice(recent_demand, 1, LOOKBACK_ROWS))
        terms = zip(model.features, model.means, model.scales, model.coefficients)
        contributions = (
            (F.coalesce(features[name], F.lit(fill_value)) - mean) * (coef / scale)
            for name, mean, scale, coef in terms
        )
        return F.concat(
            F.array(F.greatest(sum(contributions, F.lit(model.intercept)), F.lit(0.0))),
            recent_demand,
        )

    extended_series = F.aggregate(
        F.expr(f"sequence(1, {steps})"), F.col("recent.demand"), prepend_prediction
    )
    predictions = F.posexplode(F.reverse(F.slice(extended_series, 1, steps))).alias(
        "place", "predicted_demand"
    )
    forecasts_df = get_series_tails(history_df).select("drug", predictions)
    return forecasts_df.selectExpr("drug", "place + 1 AS step_num", "predicted_demand")


def seasonal_benchmark(
    monthly_df: DataFrame,
    cutoff: date = CUTOFF,
    months_ahead: int = 8,
    min_months: int = 24,
    harmonics: int = 1,
) -> DataFrame:
    """Forecast mean monthly demand from the cutoff month onward for drugs with at least ``min_months`` prior months.

    Fits a harmonic regression per drug: an intercept plus ``harmonics`` pairs of annual Fourier terms, regularised
    towards zero. Missing months need no imputation, and the small parameter count limits overfitting on noisy series.
    """
    cutoff_index = 12 * cutoff.year + cutoff.month - 1
    fourier_terms = {
        f"{trig_fn}_{n}": F.expr(
            f"{trig_fn}(2 * pi() * {n} * pmod(month_index, 12) / 12)"
        )
        for n in range(1, harmonics + 1)
        for trig_fn in ("sin", "cos")
    }
    observed_df = monthly_df.filter("avg_demand IS NOT NULL")
    series_df = checkpointed(
        observed_df.selectExpr(
            "drug", "12 * year_num + month_num - 1 AS month_index", "avg_demand"
        )
    )
    train_df = series_df.filter(f"month_index < {cutoff_index}").withColumns(
        fourier_terms
    )
    models_df = fit_per_drug(train_df, list(fourier_terms), "avg_demand", min_months)
    horizon_df = models_df.withColumn(
        "month_index",
        F.expr(f"explode(sequence({cutoff_index}, {cutoff_index + months_ahead - 1}))"),
    )
    output_cols = alias_columns(
        year_month="format_string('%04d-%02d', month_index DIV 12, pmod(month_index, 12) + 1)",
        train_months="int(train_rows)",
        actual_demand="avg_demand",
        predicted_demand=floor_at_zero(predict_from_parameters(list(fourier_terms))),
    )
    return (
        horizon_df.join(series_df, ["drug", "month_index"], "left")
        .withColumns(fourier_terms)
        .select("drug", *output_cols)
    )
