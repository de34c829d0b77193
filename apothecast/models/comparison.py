"""Concurrent training of the three regressors and model selection on the test period."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.models.ridge import RidgeModel, fit_ridge
from apothecast.models.trees import (
    BoostedTrees,
    Forest,
    TrainingSet,
    TreeModel,
    top_feature_importances,
)
from apothecast.operators.evaluation import best_model_name, model_metrics
from apothecast.operators.features import TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.schemas import row_key
from apothecast.session import run_concurrently
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import staged

FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
RIDGE = "Ridge (baseline)"

Model = TreeModel | RidgeModel


def predict_test_rows(model: Model | None, feature_df: DataFrame) -> DataFrame:
    """Return the test rows with their identifiers, ``target`` and ``predicted_demand``; empty if ``model`` is None."""
    test_df = feature_df.filter(TEST_FILTER)
    scored = (
        model.predict(test_df)
        if model
        else test_df.withColumn("predicted_demand", F.lit(0.0)).limit(0)
    )
    return scored.select(
        *row_key(feature_df),
        "drug",
        "region",
        "demand_date",
        "demand",
        TARGET,
        "predicted_demand",
    )


@dataclass(frozen=True)
class Comparison:
    """The fitted models, their test predictions and metrics, and the name of the best tree model."""

    models: dict[str, Model | None]
    predictions: DataFrame
    metrics: DataFrame
    best: str | None

    def predictions_of(self, name: str | None) -> DataFrame:
        """Return the named model's test predictions."""
        return self.predictions.filter(F.col("model_name") == F.lit(name))

    def importances_of(self, name: str | None) -> DataFrame:
        """Return the named tree model's 15 most important features."""
        spark = self.metrics.sparkSession
        model = self.models.get(name)
        if model is None:
            return create_local_dataframe(
                spark,
                [],
                "importance_rank int, model_name string, feature string, importance double",
            )
        ranked = top_feature_importances(spark, model)
        return ranked.select(
            "importance_rank", F.lit(name).alias("model_name"), "feature", "importance"
        )


def fit_models(
    feature_df: DataFrame, settings: Settings = STANDARD_SETTINGS
) -> dict[str, Model | None]:
    """Fit the forest, boosting and ridge models concurrently. Each is None if there are no training rows."""
    fit_functions = _build_fit_functions(feature_df, settings)
    return dict(
        zip(
            fit_functions,
            run_concurrently(feature_df.sparkSession, list(fit_functions.values())),
        )
    )


def compare_models(
    feature_df: DataFrame, settings: Settings = STANDARD_SETTINGS
) -> Comparison:
    """Fit the three models and evaluate them on the test rows.

    The tree model with the lower reported RMSE is selected, with ties going to the forest. Ridge is only a baseline.
    """
    fit_functions = _build_fit_functions(feature_df, settings)

    def fit_and_predict(name: str) -> tuple[Model | None, DataFrame]:
        model = fit_functions[name]()
        return model, staged(predict_test_rows(model, feature_df)).withColumn(
            "model_name", F.lit(name)
        )

    fitted, scored = zip(
        *run_concurrently(
            feature_df.sparkSession,
            [partial(fit_and_predict, name) for name in fit_functions],
        )
    )
    models = dict(zip(fit_functions, fitted))
    predictions = reduce(DataFrame.unionByName, scored)
    eval_df = predictions.withColumnRenamed(TARGET, "actual_demand")
    metrics = model_metrics(eval_df, RIDGE, list(models)).withColumnRenamed(
        "pair_count", "test_rows"
    )
    return Comparison(models, predictions, metrics, best_model_name(metrics))


def _build_fit_functions(
    feature_df: DataFrame, settings: Settings
) -> dict[str, Callable[[], Model | None]]:
    training = TrainingSet.of(feature_df)
    fit_functions = {
        FOREST: partial(Forest.fit, training, settings.forest),
        BOOSTING: partial(BoostedTrees.fit, training, settings.boosting),
        RIDGE: partial(
            fit_ridge, feature_df.filter(TRAIN_FILTER), penalty=settings.ridge_penalty
        ),
    }
    return fit_functions if training else dict.fromkeys(fit_functions, lambda: None)
