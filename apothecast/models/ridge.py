"""Ridge regression on standardized features with an unpenalized intercept, pooled or per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apothecast.models.moments import (
    Moments,
    compute_grouped_moments,
    collect_moments_by_group,
    slice_batches,
)
from apothecast.operators.features import FEATURES, TARGET, TEST_FILTER, TRAIN_FILTER
from apothecast.operators.joins import Lookup
from apothecast.operators.series import Blocks
from apothecast.schemas import row_key
from apothecast.settings import RIDGE_PENALTY
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.store import Table

MIN_DRUG_ROWS = 30

PARAMETERS_SCHEMA = "means array<double>, scales array<double>, coefficients array<double>, intercept double"


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model and its feature scaling parameters."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    @classmethod
    def solve(
        cls,
        moments: Moments,
        columns: Sequence[str],
        penalty: float = RIDGE_PENALTY,
        without: Sequence[str] = (),
    ) -> RidgeModel:
        """Minimize the sum of squared errors plus ``penalty`` times the sum of squared coefficients.

        ``columns`` lists the columns of ``moments``, with the target last. Constant features get a zero coefficient.
        """
        indices = [i for i, name in enumerate(columns[:-1]) if name not in without]
        stddevs = np.sqrt(np.diag(moments.comoment)[indices] / moments.row_count)
        has_variance = (moments.low[indices] < moments.high[indices]) & (stddevs > 0)
        scales = np.where(has_variance, stddevs, 1.0)
        inv_scales = has_variance / scales
        gram = moments.comoment[np.ix_(indices, indices)] * np.outer(
            inv_scales, inv_scales
        )
        coefficients = np.linalg.solve(
            gram + penalty * np.eye(len(indices)),
            moments.comoment[indices, -1] * inv_scales,
        )
        features = [columns[i] for i in indices]
        intercept = float(moments.mean[-1])
        return cls(
            features,
            moments.mean[indices].tolist(),
            scales.tolist(),
            coefficients.tolist(),
            intercept,
        )

    def parameters(self) -> tuple:
        """Return the model parameters in ``PARAMETERS_SCHEMA`` order."""
        return self.means, self.scales, self.coefficients, self.intercept

    def prediction(self) -> Column:
        """Build the prediction expression over the feature columns. Predictions may be negative."""
        feature_params = zip(self.features, self.means, self.scales, self.coefficients)
        terms = (
            f"({name} - {mean!r}D) * {weight / scale!r}D"
            for name, mean, scale, weight in feature_params
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_demand`` to a batch or streaming DataFrame."""
        return rows.withColumn("predicted_demand", self.prediction())

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with this model."""
        row = (self.features, *self.parameters())
        table.replace(
            create_local_dataframe(
                table.spark, [row], f"features array<string>, {PARAMETERS_SCHEMA}"
            )
        )

    @classmethod
    def load(cls, table: Table) -> RidgeModel:
        """Load the model stored in ``table``."""
        return cls(**table.read().first().asDict())


def compute_pooled_moments(rows: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return None if the input is empty."""
    return collect_moments_by_group(rows, F.lit("all"), columns).get("all")


def fit_ridge(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    penalty: float = RIDGE_PENALTY,
) -> RidgeModel | None:
    """Fit one model on all ``rows`` in a single scan, or return None if the input is empty."""
    moments = compute_pooled_moments(rows, [*features, target])
    return (
        None
        if moments is None
        else RidgeModel.solve(moments, [*features, target], penalty)
    )


def fit_per_drug(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    min_rows: int,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Return ``train_rows`` and model parameters for each drug with at least ``min_rows`` rows, fitted on executors."""
    columns = [*features, target]
    schema = StructType.fromDDL(f"drug string, train_rows bigint, {PARAMETERS_SCHEMA}")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            params = [
                RidgeModel.solve(Moments.from_row(row), columns, penalty).parameters()
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                [batch["group"], batch["row_count"], *map(pa.array, zip(*params))],
                names=schema.names,
            )

    moments_df = compute_grouped_moments(
        rows.filter("drug IS NOT NULL"), "drug", columns
    ).filter(f"row_count >= {min_rows}")
    return moments_df.mapInArrow(fit_partition, schema)


def predict_from_parameters(features: Sequence[str]) -> Column:
    """Build a prediction expression from joined ``fit_per_drug`` parameters. It is null for rows without them."""
    terms = (
        f"({name} - means[{i}]) / scales[{i}] * coefficients[{i}]"
        for i, name in enumerate(features)
    )
    return F.expr(" + ".join(["intercept", *terms]))


def forecast_per_drug(
    matrix: DataFrame, min_rows: int = MIN_DRUG_ROWS, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Score test rows with per-drug models, falling back to the pooled model for drugs with too few training rows."""
    train_df = matrix.filter(TRAIN_FILTER)
    pooled_model = fit_ridge(train_df, penalty=penalty)
    # Partial moments are larger than a few raw rows, so first co-locate the rows of each of the many small drug groups.
    # Partitioning by block keeps large groups distributed to avoid skew.
    blocks = Blocks.fit(train_df, ["drug"], row_key(matrix), train_df.count())
    partitioned_df = (
        blocks.assign(train_df)
        .repartition(*blocks.columns)
        .sortWithinPartitions("drug")
    )
    model_lookup = Lookup.of(
        fit_per_drug(partitioned_df, FEATURES, TARGET, min_rows, penalty), ["drug"]
    )
    drug_prediction = predict_from_parameters(FEATURES)
    scored_df = model_lookup.attach(matrix.filter(TEST_FILTER)).select(
        *matrix.columns,
        F.expr("if(intercept IS NULL, 'pooled', 'drug')").alias("model_scope"),
        (
            F.coalesce(drug_prediction, pooled_model.prediction())
            if pooled_model
            else drug_prediction
        ).alias("predicted_demand"),
    )
    return scored_df if pooled_model else scored_df.limit(0)
