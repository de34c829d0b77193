"""Test that operators for hot keys and long series match reference results and keep the work distributed."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apothecast.operators.history import (
    HISTORY_COLUMNS,
    LAGS,
    ROLLING_MEANS,
    add_history_features,
    fill_history_nulls,
)
from apothecast.operators.joins import MAX_BLOCKS, Lookup, rows_per_block
from apothecast.operators.phrases import ngram_documents
from apothecast.operators.quantiles import Histogram
from apothecast.operators.ranking import latest_per_key
from apothecast.operators.series import (
    BLOCK,
    Blocks,
    add_row_numbers,
    add_running_totals,
)
from apothecast.queries import cleaning, phrases, summaries
from apothecast.sources.inputs import create_local_dataframe, collect_stop_words
from tests.helpers import assert_same_rows, executed_plans, get_physical_plan


def make_skewed_keys(rng: Random, count: int) -> list[str | None]:
    return rng.choices(["hot", None, "a", "b", "c"], [60, 25, 10, 4, 1], k=count)


def test_blocks_are_ordered_and_balanced_with_skewed_sort_key(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 10 = 0, 'cold', 'hot') AS key", "if(id % 3 = 0, id, 7) AS moment", "id"
    )
    blocks = Blocks.fit(df, ["key"], ["moment", "id"], 600_000)
    sort_key = F.struct("moment", "id")
    block_stats_df = (
        blocks.assign(df)
        .where("key = 'hot'")
        .groupBy(BLOCK)
        .agg(F.count("*"), F.min(sort_key), F.max(sort_key))
    )
    block_ids, sizes, min_keys, max_keys = zip(*sorted(block_stats_df.collect()))
    assert list(block_ids) == list(range(len(block_ids)))
    assert max(sizes) < 2 * rows_per_block(spark, 600_000)
    assert all(
        previous_max < next_min
        for previous_max, next_min in zip(max_keys, min_keys[1:])
    )


def test_block_size_grows_to_cap_block_count(spark):
    assert 10**12 / rows_per_block(spark, 10**12) <= MAX_BLOCKS


def test_history_features_match_pandas_lags_and_rolling_means(spark, either_scale):
    rng = Random(3)
    rows = [
        (
            row_id,
            drug,
            datetime(2024, 1, 1) + timedelta(days=rng.choice([5, rng.randrange(99)])),
            demand,
        )
        for row_id, drug in enumerate(make_skewed_keys(rng, 2500))
        for demand in [None if rng.random() < 0.3 else rng.uniform(0, 100)]
    ]
    expected_pdf = pd.DataFrame(
        rows, columns=["row_id", "drug", "demand_date", "demand"]
    ).sort_values(["demand_date", "row_id"])
    demand_by_drug = expected_pdf.groupby("drug")["demand"]
    for name, lag in LAGS.items():
        expected_pdf[name] = demand_by_drug.shift(lag)
    for name, window_size in ROLLING_MEANS.items():
        expected_pdf[name] = pd.concat(
            [demand_by_drug.shift(offset) for offset in range(1, window_size + 1)],
            axis=1,
        ).mean(axis=1)
    df = create_local_dataframe(
        spark,
        rows,
        "row_id bigint, drug string, demand_date timestamp_ntz, demand double",
    )
    actual_df = fill_history_nulls(
        add_history_features(df.repartition(5)), -1.0
    ).select("row_id", *HISTORY_COLUMNS)
    assert_same_rows(
        actual_df,
        expected_pdf[["row_id", *HISTORY_COLUMNS]].fillna(-1.0).itertuples(index=False),
    )


def test_quantiles_match_numpy(spark, either_scale):
    rng = Random(4)
    rows = [
        (key, rng.choice([None, 5.0, rng.gauss(0, 1e3), rng.gauss(1e9, 1)]))
        for key in make_skewed_keys(rng, 2500)
    ]
    rows += [("single", 3.0), ("unknown", None)]
    probabilities = {"least": 0.0, "p05": 0.05, "middle": 0.5, "most": 1.0}
    expected = []
    for key in {key for key, _ in rows}:
        values = [value for row_key, value in rows if row_key == key]
        non_null_values = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null_values, list(probabilities.values())).tolist()
            if non_null_values
            else [None] * 4
        )
        expected.append((key, len(values), len(non_null_values), *quantiles))
    histogram = Histogram.of(
        create_local_dataframe(spark, rows, "key string, x double"), ["key"], "x"
    )
    assert_same_rows(histogram.quantiles(probabilities), expected, 1e-12)


def test_running_totals_and_row_numbers_span_blocks(spark, either_scale):
    rng = Random(5)
    rows = [
        (key, position, rng.randrange(9))
        for position, key in enumerate(make_skewed_keys(rng, 1200))
    ]
    groups = {
        key: [(position, n) for row_key, position, n in rows if row_key == key]
        for key, _, _ in rows
    }
    window_values = {
        position: [n for other_position, n in groups[key] if other_position <= position]
        for key, position, _ in rows
    }
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, place int, n int"
    )
    assert_same_rows(
        add_running_totals(df, ["key"], ["place"], ["n"]),
        [
            (
                key,
                position,
                n,
                sum(window_values[position]),
                sum(m for _, m in groups[key]),
            )
            for key, position, n in rows
        ],
    )
    assert_same_rows(
        add_row_numbers(df, ["key"], ["place"], "position"),
        [(*row, len(window_values[row[1]])) for row in rows],
    )


@pytest.mark.parametrize("weight", [None, "uses"])
def test_large_lookup_is_not_broadcast_and_salts_hot_keys(spark, large_scale, weight):
    keys = make_skewed_keys(Random(6), 2000)
    facts_df = create_local_dataframe(
        spark, enumerate(keys), "row_id bigint, key string"
    )
    key_counts = {key: keys.count(key) for key in ("hot", None, "a", "unused")}
    joined_df = Lookup.of(
        create_local_dataframe(spark, key_counts.items(), "key string, uses bigint"),
        ["key"],
        weight,
    ).attach(facts_df)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert "_salt" in next(
        line
        for line in get_physical_plan(joined_df).splitlines()
        if "hashpartitioning" in line
    )
    assert_same_rows(
        joined_df,
        [(row_id, key, key_counts.get(key)) for row_id, key in enumerate(keys)],
    )


def test_small_lookup_avoids_shuffle_and_large_lookup_keeps_partitions(spark):
    def make_lookup_df(row_count: int):
        return Lookup.of(
            spark.range(0, row_count, numPartitions=4).selectExpr(
                "id", "id % 3 AS key"
            ),
            ["id"],
        ).rows

    assert "Exchange" not in get_physical_plan(
        add_row_numbers(make_lookup_df(100), ["key"], ["id"], "place")
        .groupBy("place")
        .count()
    )
    assert make_lookup_df(400_000).rdd.getNumPartitions() == 4


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert (
        texts_df.mapInArrow(get_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
        < 5_000_000
    )


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        latest_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_features_need_one_shuffle(spark, sample):
    assert (
        get_physical_plan(cleaning.history_features(spark, sample)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_summary_scan_prunes_unused_columns(spark, sample):
    (scan,) = [
        line
        for line in get_physical_plan(
            summaries.region_mean_demand(spark, sample)
        ).splitlines()
        if "ReadSchema" in line
    ]
    assert (
        scan
        == "ReadSchema: struct<demand_date:string,drug:string,demand:string,region:string>"
    )


def test_single_vocabulary_tfidf_needs_no_join_or_window(spark, sample):
    plan = get_physical_plan(phrases.bigram_weights(spark, sample))
    assert "Join" not in plan and "Window" not in plan


def test_grouped_tfidf_tokenises_once_and_does_not_shuffle_documents(spark, sample):
    with executed_plans(spark) as plans:
        phrases.top_bigrams_by_drug(spark, sample).collect()
    assert sum("[^a-z]+" in plan for plan in plans) == 1
    assert not [
        line
        for line in plans[-1].splitlines()
        if "partitioning" in line and "row_id" in line
    ]


def test_large_stop_word_list_is_not_truncated(spark):
    stop_words = collect_stop_words(
        spark.range(50_001).selectExpr(
            "translate(string(id), '0123456789', 'abcdefghij') AS word"
        )
    )
    documents_df = ngram_documents(
        create_local_dataframe(spark, [("rare faaaa word",)], "text string"),
        [],
        "text",
        stop_words,
        [2],
    )
    assert documents_df.first().phrases == ["rare word"]
