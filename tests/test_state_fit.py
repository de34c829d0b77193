"""Test that the components of FittedState are fitted concurrently."""

from __future__ import annotations

from threading import Event

from apothecast.models.comparison import RIDGE
from apothecast.operators.features import NUMERIC_FEATURES, split_medians
from apothecast.plans import scoring
from apothecast.plans.etl import run_etl
from apothecast.queries import data


def test_imputation_medians_are_not_blocked_by_model_fitting(
    spark, awkward, store, monkeypatch
):
    medians_ready = Event()

    def compute_medians_and_signal(*args):
        medians = split_medians(*args)
        medians_ready.set()
        return medians

    def fit_models_stub(matrix, settings):
        assert medians_ready.wait(180)
        return {RIDGE: object()}

    monkeypatch.setattr(scoring, "split_medians", compute_medians_and_signal)
    monkeypatch.setattr(scoring, "fit_models", fit_models_stub)
    run_etl(data.records(spark, awkward), store)
    assert tuple(scoring.FittedState.fit(store).fills) == NUMERIC_FEATURES
