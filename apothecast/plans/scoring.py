"""Save fitted models and preprocessing state, and use them to score new raw records without refitting."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.models.comparison import BOOSTING, FOREST, RIDGE, Model, fit_models
from apothecast.models.ridge import RidgeModel
from apothecast.models.trees import BoostedTrees, Forest
from apothecast.operators import cleaning
from apothecast.operators.facts import finalize_facts
from apothecast.operators.features import (
    NUMERIC_FEATURES,
    TRAIN_FILTER,
    add_split,
    apply_category_codes,
    category_codes,
    feature_matrix,
    split_medians,
)
from apothecast.operators.history import (
    HISTORY_COLUMNS,
    add_history_features,
    fill_history_nulls,
)
from apothecast.operators.joins import Lookup
from apothecast.operators.quantiles import exact_median
from apothecast.operators.signals import add_signals
from apothecast.plans.etl import FACTS_TABLE, RAW_MEASURES_TABLE
from apothecast.schemas import RECORD_KEY, SHEET_SCHEMA, require_columns, row_key
from apothecast.session import run_concurrently
from apothecast.settings import STANDARD_SETTINGS, Settings
from apothecast.sources.inputs import create_local_dataframe, repartition_if_small
from apothecast.sources.scratch import staged
from apothecast.sources.store import Store

SAVED_STATE_TABLE = "saved_state"
PREDICTION_COLUMNS = {
    RIDGE: "ridge_prediction",
    FOREST: "forest_prediction",
    BOOSTING: "boosting_prediction",
}

_SUMMARY_SCHEMA = "folder string, facts_write string, overall_median double, fills map<string, double>"


class NoTrainingDataError(ValueError):
    """Raised when there are no records before the training cutoff."""


@dataclass(frozen=True)
class FittedState:
    """Artifacts needed for scoring: cleaning statistics, label encodings, imputation medians and the three models."""

    drug_statistics: DataFrame
    overall_median: float | None
    codes: DataFrame
    fills: Mapping[str, float]
    models: Mapping[str, Model]

    @classmethod
    def fit(cls, store: Store, settings: Settings = STANDARD_SETTINGS) -> FittedState:
        """Fit the models and preprocessing state on the ETL output in ``store``.

        Statistics are computed concurrently to use the cores that gradient boosting leaves idle.
        """
        facts = store[FACTS_TABLE].read()
        train_df = add_split(facts, settings.cutoff).filter(TRAIN_FILTER)
        fit_jobs = [
            lambda: fit_models(feature_matrix(facts, settings.cutoff), settings),
            lambda: cleaning.DrugStatistics.fit(
                store[RAW_MEASURES_TABLE].read()
            ).lookup.rows,
            lambda: exact_median(facts, "demand"),
            lambda: category_codes(train_df).select("feature", "member", "code"),
            lambda: split_medians(train_df, NUMERIC_FEATURES),
        ]
        models, statistics, overall_median, codes, medians = run_concurrently(
            store.spark, fit_jobs
        )
        if models[RIDGE] is None:
            raise NoTrainingDataError(
                f"no records before {settings.cutoff} to train on"
            )
        return cls(
            statistics,
            overall_median,
            codes,
            {name: medians["train", name] for name in NUMERIC_FEATURES},
            models,
        )

    def save(self, store: Store) -> None:
        """Write all artifacts to a new directory in ``store``, then commit them by writing the manifest last."""
        artifact_dir = f"fitted/{uuid.uuid4().hex}"
        artifacts = Store(store.spark, f"{store.location}/{artifact_dir}")
        write_jobs = [
            partial(artifacts["drug_statistics"].replace, self.drug_statistics),
            partial(artifacts["codes"].replace, self.codes),
            partial(self.models[RIDGE].save, artifacts["ridge"]),
            partial(self.models[FOREST].model.save, f"{artifacts.location}/forest"),
            partial(self.models[BOOSTING].model.save, f"{artifacts.location}/boosting"),
        ]
        run_concurrently(store.spark, write_jobs)
        manifest = (
            artifact_dir,
            _get_facts_version(store),
            self.overall_median,
            self.fills,
        )
        store[SAVED_STATE_TABLE].replace(
            create_local_dataframe(store.spark, [manifest], _SUMMARY_SCHEMA), "json"
        )

    @classmethod
    def load(cls, store: Store) -> FittedState:
        """Load the last committed state. Raise ``FileNotFoundError`` if the fact table has since been fully reloaded."""
        manifest = store[SAVED_STATE_TABLE].read().first()
        if manifest.facts_write != _get_facts_version(store):
            raise FileNotFoundError(
                f"no state was saved for the fact table that {store.location} holds now"
            )
        artifacts = Store(store.spark, f"{store.location}/{manifest.folder}")
        models = {
            RIDGE: RidgeModel.load(artifacts["ridge"]),
            FOREST: Forest.load(f"{artifacts.location}/forest"),
            BOOSTING: BoostedTrees.load(f"{artifacts.location}/boosting"),
        }
        statistics = artifacts["drug_statistics"].read()
        codes = artifacts["codes"].read()
        return cls(statistics, manifest.overall_median, codes, manifest.fills, models)

    def prepare(
        self,
        records: DataFrame,
        existing_facts: DataFrame,
        settings: Settings = STANDARD_SETTINGS,
    ) -> DataFrame:
        """Build fact columns and model features for raw records with a valid date.

        History features also draw on ``existing_facts``. For drugs without an upper bound, only negative demand is clipped.
        """
        require_columns(records, [*RECORD_KEY, *SHEET_SCHEMA], "demand records")
        raw = cleaning.normalize_date_formats(
            repartition_if_small(records.select(*RECORD_KEY, *SHEET_SCHEMA)),
            settings.date_formats,
        )
        enriched = add_signals(cleaning.parse_records(raw), settings.sentiment)
        with_statistics = Lookup.of(self.drug_statistics, ["drug"]).attach(enriched)
        measures = {
            "demand": cleaning.clipped_live_demand(),
            "prescription_volume": cleaning.imputed_prescriptions(),
        }
        cleaned = staged(
            with_statistics.withColumns(measures).select(*enriched.columns)
        )
        facts = finalize_facts(
            fill_history_nulls(
                _with_history(cleaned, existing_facts), self.overall_median
            ),
            settings,
        )
        imputed_columns = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(median))
            for name, median in self.fills.items()
        }
        return apply_category_codes(facts, self.codes).withColumns(imputed_columns)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column for each model to the output of ``prepare``."""
        for name, column in PREDICTION_COLUMNS.items():
            df = (
                self.models[name]
                .predict(df)
                .withColumnRenamed("predicted_demand", column)
            )
        return df


def score_records(
    records: DataFrame, store: Store, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Return features and predictions for new raw records, using only the saved state and the stored fact table."""
    state = FittedState.load(store)
    return state.predict(state.prepare(records, store[FACTS_TABLE].read(), settings))


def _get_facts_version(store: Store) -> str:
    return store[FACTS_TABLE].folders()[0].removeprefix(store.location)


def _with_history(new: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Add history features to ``new``, reading existing facts only for the drugs it contains.

    Workbook rows sort before records with the same date.
    """
    key = row_key(existing_facts)
    drug_lookup = Lookup.of(new.select("drug").dropna().distinct(), ["drug"])
    history = drug_lookup.attach(
        existing_facts.select(*key, "drug", "demand_date", "demand"), "left_semi"
    )
    if key == RECORD_KEY:
        history = history.join(new, "row_id", "left_anti")
    series = new.withColumn("is_new", F.lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    sort_columns = list(dict.fromkeys(["demand_date", *RECORD_KEY, *key]))
    return (
        add_history_features(series, sort_columns)
        .filter("is_new")
        .select(*new.columns, *HISTORY_COLUMNS)
    )
