"""Ridge model experiments. Each uses one scan to fit all its models and one to score them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns, explode_variants
from apothecast.functions.dates import CALENDAR_PARTS, year_month
from apothecast.models.moments import collect_moments_by_group
from apothecast.models.ridge import (
    PARAMETERS_SCHEMA,
    RidgeModel,
    predict_from_parameters,
    compute_pooled_moments,
)
from apothecast.operators.evaluation import error_metrics
from apothecast.operators.features import (
    CODE_COLUMNS,
    FEATURES,
    TARGET,
    TEST_FILTER,
    TRAIN_FILTER,
)
from apothecast.operators.history import LAGS, ROLLING_MEANS
from apothecast.settings import RIDGE_PENALTY
from apothecast.sources.inputs import create_local_dataframe

FEATURE_GROUPS: Mapping[str, Sequence[str]] = {
    "none": (),
    "temporal": (*CALENDAR_PARTS, "weekday_num"),
    "lag": tuple(LAGS),
    "rolling": tuple(ROLLING_MEANS),
    "sentiment": ("overall_sentiment_code",),
    "categorical": tuple(
        code for code in CODE_COLUMNS if code != "overall_sentiment_code"
    ),
}

_COLUMNS = (*FEATURES, TARGET)


def ablation(
    matrix: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Refit the model with each feature group dropped in turn and return the test errors."""
    moments = compute_pooled_moments(matrix.filter(TRAIN_FILTER), _COLUMNS)
    if moments is None:
        return create_local_dataframe(
            matrix.sparkSession,
            [],
            "dropped_group string, feature_count int, mae double, rmse double",
        )
    models = {
        name: RidgeModel.solve(moments, _COLUMNS, penalty, without=dropped)
        for name, dropped in groups.items()
    }
    variants = (
        alias_columns(
            dropped_group=F.lit(name),
            feature_count=F.lit(len(model.features)),
            predicted_demand=model.prediction(),
        )
        for name, model in models.items()
    )
    predictions_df = matrix.filter(TEST_FILTER).select(
        *alias_columns(actual_demand=TARGET), explode_variants(variants)
    )
    return predictions_df.groupBy("dropped_group", "feature_count").agg(
        *error_metrics("mae", "rmse")
    )


def retraining_backtest(matrix: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Compare monthly test errors of a model retrained on an expanding window and one frozen at the cutoff."""
    dated_df = matrix.withColumn("year_month", year_month("demand_date"))
    moments_by_period = collect_moments_by_group(
        dated_df, F.expr(f"if({TRAIN_FILTER}, 'train', year_month)"), _COLUMNS
    )
    train_moments = moments_by_period.pop("train", None)
    months = sorted(moments_by_period) if train_moments else []
    cumulative_moments = accumulate(
        (moments_by_period[month] for month in months), initial=train_moments
    )
    monthly_models = [
        (month, moments.row_count, RidgeModel.solve(moments, _COLUMNS, penalty))
        for month, moments in zip(months, cumulative_moments)
    ]
    frozen_prediction = (
        monthly_models[0][2].prediction() if monthly_models else F.lit(0.0)
    )
    # There is only one model per month, so the parameter table stays small.
    rows = [
        (month, count, *model.parameters()) for month, count, model in monthly_models
    ]
    models_df = create_local_dataframe(
        matrix.sparkSession,
        rows,
        f"year_month string, train_rows bigint, {PARAMETERS_SCHEMA}",
    )
    scoring_cols = alias_columns(
        actual_demand=TARGET,
        predicted_demand=predict_from_parameters(FEATURES),
        frozen=frozen_prediction,
    )
    predictions_df = (
        dated_df.filter(TEST_FILTER)
        .join(F.broadcast(models_df), "year_month")
        .select("year_month", "train_rows", *scoring_cols)
    )
    return predictions_df.groupBy("year_month", "train_rows").agg(
        *alias_columns(test_rows="count(*)"),
        *error_metrics("mae", "rmse"),
        *alias_columns(frozen_rmse="sqrt(avg(pow(frozen - actual_demand, 2)))"),
    )
