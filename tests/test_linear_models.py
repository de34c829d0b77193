"""Test each use of ridge regression against a least-squares reference fitted on the collected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pytest

from apothecast.models import experiments, horizon, ridge
from apothecast.models.moments import Moments
from apothecast.operators.features import FEATURES, TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.operators.history import HISTORY_COLUMNS
from apothecast.queries import models, streams
from apothecast.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows, run_sql, get_sample_dir

TOLERANCE = 1e-7


def fit_reference_ridge(
    train_pdf: pd.DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> Callable:
    """Fit ridge as ordinary least squares with one L2 penalty row per feature and return a predict function."""
    varying_features = [name for name in features if train_pdf[name].nunique() > 1]
    mean = train_pdf[varying_features].mean()
    scale = train_pdf[varying_features].std(ddof=0)

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(pdf)), (pdf[varying_features] - mean) / scale]
        )

    penalty = np.sqrt(10) * np.eye(len(varying_features) + 1)[1:]
    weights = np.linalg.lstsq(
        np.vstack([build_design_matrix(train_pdf), penalty]),
        [*train_pdf[target], *[0] * len(varying_features)],
    )[0]
    return lambda pdf: build_design_matrix(pdf) @ weights


def errors(predict: Callable, pdf: pd.DataFrame) -> tuple[float, float]:
    residuals = predict(pdf) - pdf[TARGET]
    return float(residuals.abs().mean()), float(np.sqrt((residuals**2).mean()))


def split(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.split_name == "train"], pdf[pdf.split_name == "test"]


def test_merging_moments_preserves_precision():
    values = np.random.default_rng(1).normal(1e9, 1, (300, 3))
    merged = (
        Moments.of(values[:1]) + Moments.of(values[1:120]) + Moments.of(values[120:])
    )
    np.testing.assert_allclose(
        merged.comoment / 300, np.cov(values.T, ddof=0), atol=1e-6
    )


def test_batch_and_streaming_ridge_predictions_match_reference(spark, awkward):
    train_pdf, test_pdf = split(run_sql("feature_matrix", awkward).df())
    expected = list(zip(test_pdf.row_id, fit_reference_ridge(train_pdf)(test_pdf)))
    for query in (models.ridge_forecast, streams.stream_model_scoring):
        assert_same_rows(
            query(spark, awkward).select("row_id", "predicted_demand"),
            expected,
            TOLERANCE,
        )


def test_ridge_model_save_load_round_trip(matrix, store):
    model = ridge.fit_ridge(matrix)
    model.save(store["model"])
    assert ridge.RidgeModel.load(store["model"]) == model


def test_drugs_with_enough_rows_get_their_own_model(matrix, either_scale):
    train_pdf, test_pdf = split(matrix.toPandas())
    drug_models = {
        drug: fit_reference_ridge(drug_pdf)
        for drug, drug_pdf in train_pdf.groupby("drug")
        if len(drug_pdf) >= 30
    }
    pooled_model = fit_reference_ridge(train_pdf)
    expected = [
        (row_id, "drug" if drug in drug_models else "pooled", prediction)
        for drug, drug_pdf in test_pdf.groupby("drug", dropna=False)
        for row_id, prediction in zip(
            drug_pdf.row_id, drug_models.get(drug, pooled_model)(drug_pdf)
        )
    ]
    assert {scope for _, scope, _ in expected} == {"drug", "pooled"}
    assert_same_rows(
        ridge.forecast_per_drug(matrix).select(
            "row_id", "model_scope", "predicted_demand"
        ),
        expected,
        TOLERANCE,
    )


def test_ablation_refits_without_each_feature_group(matrix):
    train_pdf, test_pdf = split(matrix.toPandas())
    feature_sets = {
        name: [f for f in FEATURES if f not in dropped]
        for name, dropped in experiments.FEATURE_GROUPS.items()
    }
    assert [len(features) for features in feature_sets.values()] == [
        21,
        15,
        17,
        19,
        20,
        16,
    ]
    expected = [
        (
            name,
            len(features),
            *errors(fit_reference_ridge(train_pdf, features), test_pdf),
        )
        for name, features in feature_sets.items()
    ]
    assert_same_rows(experiments.ablation(matrix), expected, TOLERANCE)


def test_backtest_refits_on_all_earlier_months(matrix):
    pdf = matrix.toPandas().assign(
        month=lambda frame: frame.demand_date.dt.strftime("%Y-%m")
    )
    train_pdf, test_pdf = split(pdf)
    frozen_model = fit_reference_ridge(train_pdf)
    expected = [
        (
            month,
            len(history_pdf),
            len(month_pdf),
            *errors(fit_reference_ridge(history_pdf), month_pdf),
            errors(frozen_model, month_pdf)[1],
        )
        for month, month_pdf in test_pdf.groupby("month")
        for history_pdf in [pdf[pdf.month < month]]
    ]
    assert_same_rows(experiments.retraining_backtest(matrix), expected, TOLERANCE)


@pytest.mark.parametrize(
    "study",
    [experiments.ablation, experiments.retraining_backtest, ridge.forecast_per_drug],
)
@pytest.mark.parametrize("only", [TRAIN_FILTER, TEST_FILTER])
def test_missing_split_returns_no_rows(matrix, study, only):
    assert study(matrix.where(only)).collect() == []


def test_recursive_forecast_uses_previous_predictions_as_inputs(spark, awkward):
    history_pdf = (
        run_sql("history_features", awkward).df().sort_values(["demand_date", "row_id"])
    )
    predict = fit_reference_ridge(
        history_pdf.dropna(subset="demand"), HISTORY_COLUMNS, "demand"
    )
    median = history_pdf.demand.median()
    expected = []
    for drug, drug_pdf in history_pdf.groupby("drug"):
        series = [np.nan] * 30 + list(drug_pdf.demand)
        for step in range(1, 15):
            inputs = [
                *(series[-n] for n in (1, 7, 14, 30)),
                *(pd.Series(series[-n:]).mean() for n in (7, 30)),
            ]
            series.append(
                max(
                    0.0,
                    predict(
                        pd.DataFrame([inputs], columns=HISTORY_COLUMNS).fillna(median)
                    )[0],
                )
            )
            expected.append((drug, step, series[-1]))
    assert_same_rows(
        models.recursive_demand_forecast(spark, awkward), expected, TOLERANCE
    )


def test_seasonal_model_fits_sinusoid_with_missing_months_without_leakage(spark):
    seasonal_demand = {
        month: 100 + 50 * float(np.sin(month * np.pi / 6)) for month in range(1, 13)
    }
    train_months = [
        (year, month)
        for year in range(2010, 2024)
        for month in seasonal_demand
        if (year + month) % 5
    ]
    rows = [
        ("long", year, month, seasonal_demand[month]) for year, month in train_months
    ]
    rows += [("short", year, month, 1.0) for year, month in train_months[:23]]
    rows += [("short", 2023, 1, None), ("short", 2024, 6, 1.0), ("long", 2024, 7, 1e6)]
    monthly_df = create_local_dataframe(
        spark, rows, "drug string, year_num int, month_num int, avg_demand double"
    )
    forecast = sorted(horizon.seasonal_benchmark(monthly_df).collect())
    assert [row.year_month for row in forecast] == [
        *(f"2024-{month:02d}" for month in range(6, 13)),
        "2025-01",
    ]
    assert {(row.drug, row.train_months) for row in forecast} == {
        ("long", len(train_months))
    }
    assert [row.actual_demand for row in forecast] == [None, 1e6, *[None] * 6]
    assert all(
        abs(row.predicted_demand - seasonal_demand[int(row.year_month[5:])]) < 5
        for row in forecast
    )


def test_seasonal_model_beats_per_drug_mean_baseline(spark):
    sample_dir = get_sample_dir("sf0.01")
    monthly_pdf = run_sql("monthly_demand_summary", sample_dir).df()
    drug_means = (
        monthly_pdf[100 * monthly_pdf.year_num + monthly_pdf.month_num < 202406]
        .groupby("drug")
        .avg_demand.mean()
    )
    holdout_pdf = (
        models.series_benchmark_forecast(spark, sample_dir).toPandas().dropna()
    )
    seasonal_mae = (
        (holdout_pdf.predicted_demand - holdout_pdf.actual_demand).abs().mean()
    )
    baseline_mae = (
        (holdout_pdf.drug.map(drug_means) - holdout_pdf.actual_demand).abs().mean()
    )
    assert seasonal_mae < baseline_mae
