"""Random forests and gradient-boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.functions.numbers import floor_at_zero
from apothecast.models.boosting import boost
from apothecast.models.ensemble import Ensemble
from apothecast.models.growth import TrainingSet, grow_forest
from apothecast.operators.features import FEATURES
from apothecast.operators.ranking import top_per_group
from apothecast.settings import BoostingSettings, ForestSettings
from apothecast.sources.inputs import create_local_dataframe


@dataclass(frozen=True)
class Forest:
    """Bagged regression trees that consider all features at each split."""

    model: Ensemble
    features: tuple[str, ...]
    max_target: float = math.inf

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> Forest:
        """Bin the training rows once and grow all trees together, each on its own bootstrap sample."""
        return cls(
            grow_forest(training_set, settings),
            training_set.features,
            training_set.max_target,
        )

    @classmethod
    def load(cls, path: str, features: Sequence[str] = FEATURES) -> Forest:
        """Load a forest from the ensemble saved at ``path``."""
        return cls(Ensemble.load(path), tuple(features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_demand``: the mean prediction across trees, floored at 0."""
        scored_df = self.model.add_total(df, self.features, "_total")
        # A mean of training targets can exceed their maximum only by rounding error.
        mean = F.least(F.col("_total") / self.model.getNumTrees, F.lit(self.max_target))
        return scored_df.select(
            *df.columns, floor_at_zero(mean).alias("predicted_demand")
        )

    @property
    def weighted(self) -> Ensemble:
        """The ensemble with each tree's prediction weight."""
        return Ensemble(
            self.model.trees, [1 / self.model.getNumTrees] * self.model.getNumTrees
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, including its tree's prediction ``weight``."""
        return self.weighted.nodes(spark)

    def error_removed(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature_index`` and squared error reduction (``amount``) of each split."""
        return (
            self.nodes(spark)
            .filter("feature_index >= 0")
            .selectExpr("feature_index", "error_removed AS amount")
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees with squared loss. All but the first are scaled by the learning rate."""

    model: Ensemble
    features: tuple[str, ...]

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: BoostingSettings = BoostingSettings()
    ) -> BoostedTrees:
        """Grow the trees sequentially, each on a new sample of the full training set."""
        return cls(boost(training_set, settings), training_set.features)

    @classmethod
    def load(cls, path: str, features: Sequence[str] = FEATURES) -> BoostedTrees:
        """Load boosted trees from the ensemble saved at ``path``."""
        return cls(Ensemble.load(path), tuple(features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_demand``, floored at 0."""
        scored_df = self.model.add_total(df, self.features, "_boosted")
        return scored_df.select(
            *df.columns, floor_at_zero("_boosted").alias("predicted_demand")
        )

    @property
    def weighted(self) -> Ensemble:
        """The ensemble with each tree's prediction weight."""
        return self.model

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, including its tree's prediction ``weight``."""
        return self.model.nodes(spark)

    def error_removed(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature_index`` and squared error reduction (``amount``) of each split.

        With shrinkage, a tree reduces the error by only ``weight * (2 - weight)`` times its gain. Without this
        correction, the many later trees would be overweighted relative to the first.
        """
        splits_df = self.nodes(spark).filter("feature_index >= 0")
        return splits_df.selectExpr(
            "feature_index", "error_removed * weight * (2 - weight) AS amount"
        )


TreeModel = Forest | BoostedTrees


def top_feature_importances(
    spark: SparkSession, model: TreeModel, top_n: int = 15
) -> DataFrame:
    """Return the top features by share of squared error reduction. All importances are 0 if there are no splits."""
    features_df = create_local_dataframe(
        spark, enumerate(model.features), "feature_index int, feature string"
    )
    totals_df = (
        model.error_removed(spark)
        .groupBy("feature_index")
        .agg(*alias_columns(amount="sum(amount)"))
    )
    importance_sql = (
        "coalesce(try_divide(amount, sum(amount) OVER ()), 0D) AS importance"
    )
    importances_df = features_df.join(totals_df, "feature_index", "left").selectExpr(
        "feature", importance_sql
    )
    return top_per_group(
        importances_df, [], [F.desc("importance"), "feature"], top_n, "importance_rank"
    )
