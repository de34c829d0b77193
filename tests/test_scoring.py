"""Test that saved state scores new raw records consistently with training and that incomplete state is rejected."""

from __future__ import annotations

from dataclasses import replace

import pytest

from apothecast.models.comparison import RIDGE
from apothecast.operators.features import FEATURES, TRAIN_FILTER, feature_matrix
from apothecast.plans.etl import FACTS_TABLE, run_etl, run_workbook_etl
from apothecast.plans.scoring import (
    PREDICTION_COLUMNS,
    SAVED_STATE_TABLE,
    FittedState,
    score_records,
)
from apothecast.queries import data
from apothecast.schemas import MissingColumnsError
from apothecast.settings import STANDARD_SETTINGS, BoostingSettings, ForestSettings
from tests.awkward import make_demand_workbook, make_upload
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_input_df,
    make_record,
    fail_before_commit,
)

SMALL_SETTINGS = replace(
    STANDARD_SETTINGS,
    forest=ForestSettings(trees=3, max_depth=3),
    boosting=BoostingSettings(trees=2, max_depth=2),
)


def test_loaded_state_reproduces_training_features_and_predictions(
    spark, awkward, store
):
    records_df = data.records(spark, awkward)
    run_etl(records_df, store)
    state = FittedState.fit(store, SMALL_SETTINGS)
    with fail_before_commit(SAVED_STATE_TABLE), pytest.raises(Stopped):
        state.save(store)
    with pytest.raises(FileNotFoundError):
        score_records(records_df, store)
    state.save(store)

    columns = ["row_id", *FEATURES, *PREDICTION_COLUMNS.values()]
    expected = (
        state.predict(feature_matrix(store[FACTS_TABLE].read()).filter(TRAIN_FILTER))
        .select(*columns)
        .collect()
    )
    assert_same_rows(
        score_records(records_df, store)
        .filter("demand_date < '2024-06-01'")
        .select(*columns),
        expected,
    )
    with pytest.raises(MissingColumnsError, match="season"):
        score_records(records_df.drop("season"), store)
    store[FACTS_TABLE].replace(store[FACTS_TABLE].read())
    with pytest.raises(FileNotFoundError, match="no state was saved"):
        score_records(records_df, store)


def test_new_records_are_cleaned_with_statistics_fitted_on_workbooks(spark, store):
    workbook_records = [
        make_record(
            0, demand_date=f"2024-01-0{day}", demand="10", prescription_volume=str(day)
        )
        for day in (1, 3, 5)
    ]
    run_workbook_etl(
        make_input_df(
            spark,
            "demand_workbooks",
            [make_upload(1, "a.xlsx", 1, make_demand_workbook(workbook_records))],
        ),
        store,
    )
    FittedState.fit(store, SMALL_SETTINGS).save(store)
    new_records = [
        make_record(1, demand_date="2024-01-02", demand="-4"),
        make_record(2, demand_date="2024-07-01", demand="999"),
        make_record(3, demand_date="2024-07-02", prescription_volume="8"),
        make_record(4, demand_date="2024-07-01", demand="999", drug="New"),
        make_record(5, demand_date="2024-07-02", drug="New"),
        make_record(6, demand_date="never"),
    ]
    scored_df = score_records(
        make_input_df(spark, "demand_records", new_records), store
    )
    columns = [
        "row_id",
        "drug_code",
        "prescription_volume",
        "demand_lag_1",
        "demand_rolling_30d",
    ]
    expected = [
        (1, 0, 3, 10, 10),
        (2, 0, 3, 10, 7.5),
        (3, 0, 8, 10, 8),
        (4, 1, 3, 10, 10),
        (5, 1, 3, 999, 999),
    ]
    assert sorted(scored_df.select(*columns).collect()) == expected
    assert {
        row[0] for row in scored_df.select(PREDICTION_COLUMNS[RIDGE]).collect()
    } == {10.0}
