"""Test the built-in queries against their reference SQL and on empty inputs."""

from __future__ import annotations

import pytest

from apothecast.schemas import INPUT_SCHEMAS
from apothecast.sources.inputs import table_path
from tests.helpers import (
    get_all_queries,
    assert_matches_sql,
    has_sql,
    write_input,
)

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
RIDGE_FITTING_QUERIES = ["staged_batch_run"]
SIZE_DEPENDENT_QUERIES = [
    "achieved_service_levels",
    "demand_classes",
    "describe_by_drug",
    "document_key_phrases",
    "feature_matrix",
    "incremental_demand_refresh",
    "news_sentiment_features",
    "sparse_region_policy",
    "stream_forecast_errors",
    "stream_inventory_policy",
    "top_bigrams_by_drug",
]
EMPTY_INPUT_ROW_COUNTS = {
    "dataset_profile": 1,
    "end_to_end_summary": 1,
    "feature_drift": 16,
    "keyword_demand_effect": 33,
    "sentiment_demand_correlation": 25,
    "staged_batch_run": 5,
    "text_report": 25,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_SCHEMAS:
        write_input(table_path(input_dir, name), name, [])
    return input_dir


@pytest.mark.parametrize(
    "name",
    ["demand_etl", "text_enrichment", "top_bigrams_by_drug", "document_key_phrases"],
)
def test_query_matches_reference_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), name, sample)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    assert len(QUERIES[name](spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
