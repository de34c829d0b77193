"""Test that an incremental refresh shuffles text columns only for changed rows, not for the whole table."""

from __future__ import annotations

import re

from apothecast.operators.joins import Lookup
from apothecast.plans.etl import FACTS_TABLE, run_etl
from apothecast.plans.refresh import refresh_facts
from apothecast.session import BROADCAST_BYTES
from tests.helpers import executed_plans, make_input_df, make_record


def test_large_lookup_prefilter_drops_most_unmatched_keys_without_false_negatives(
    spark,
):
    keys_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    lookup = Lookup.of(keys_df.filter("key IS NULL OR key % 50 = 0"), ["key"])
    spark.conf.set(BROADCAST_BYTES, "32000")
    filtered_df = lookup.screened(keys_df)
    spark.conf.unset(BROADCAST_BYTES)
    candidate_keys = {row.key for row in filtered_df.collect()}
    assert (
        candidate_keys >= {None, *range(50, 50_000, 50)} and len(candidate_keys) < 5000
    )


def test_new_record_detection_does_not_shuffle_text_columns(spark, store):
    rows = [make_record(n, demand=str(n), event_text=f"text {n}") for n in range(9)]
    records_df = make_input_df(spark, "demand_records", rows)
    run_etl(records_df, store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with executed_plans(spark) as plans:
            assert not refresh_facts(records_df, store).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "\n".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "event_text" in columns
    ]
    assert store[FACTS_TABLE].read().count() == 9
