"""Histogram-based tree training matches an exhaustive split search, regardless of partitioning."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.cloudpickle import CloudPickler

from apothecast.models import attributions, boosting
from apothecast.models.growth import repartition_by_prediction, grow_tree
from apothecast.models.histograms import BinGrid, TreeBuilder
from apothecast.models.trees import BoostedTrees, Forest, TrainingSet
from apothecast.session import TREE_PARTITION_ROWS
from apothecast.settings import BoostingSettings, ForestSettings
from tests.helpers import executed_plans


@pytest.fixture
def rows(spark):
    features = "double(id % 17) AS a", "double(pmod(hash(id), 500)) AS b"
    df = spark.range(0, 900, numPartitions=2).selectExpr(
        "id AS row_id", "'train' AS split_name", *features
    )
    return df.selectExpr("*", "a * a + sqrt(b) + pmod(hash(row_id, 1), 7) AS target")


def reference_tree_predictions(
    columns: np.ndarray, targets: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Return the in-sample predictions of a tree built by exhaustive split search."""
    split_masks = [column <= value for column in columns for value in np.unique(column)]
    split_masks = [
        mask for mask in split_masks if min(mask.sum(), (~mask).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(targets), targets.mean())
    if depth and split_masks:
        best_split = min(
            split_masks,
            key=lambda mask: sum(
                targets[child].var() * child.sum() for child in (mask, ~mask)
            ),
        )
        for child in (best_split, ~best_split):
            predictions[child] = reference_tree_predictions(
                columns[:, child], targets[child], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.mark.parametrize(("depth", "values"), [(0, 9), (3, 300), (9, 9)])
def test_tree_matches_exhaustive_split_search(depth, values):
    rng = np.random.default_rng(1)
    columns = rng.integers(0, values, (3, 800)).astype(float)
    row_seeds = rng.integers(0, 2**62, 800)
    targets = columns[0] * columns[1] + rng.normal(size=800)
    grid = BinGrid.of(columns, 512, np.abs(targets).sum())
    blocks = [
        grid.block(columns[:, part], row_seeds[part], targets[part])
        for part in (slice(300), slice(300, None))
    ]
    builder = grow_tree(
        TreeBuilder.root(1, 0, 1.0, depth, 5),
        partial(TreeBuilder.histogram, blocks=blocks, grid=grid),
    )
    tree = grid.unbinned(builder.tree)
    leaves = tree.descend(columns, np.arange(800), np.zeros(800, int), tree.depth)
    assert tree.value[leaves] == pytest.approx(
        reference_tree_predictions(columns, targets, depth, 5), abs=1e-6
    )


@pytest.mark.parametrize(
    ("share", "seen", "drawn"), [(None, 0.632, 1), (0.8, 0.8, 0.8)]
)
def test_each_tree_samples_independently_from_all_rows(share, seen, drawn):
    columns = np.arange(20_000.0)[None]
    row_seeds = np.random.default_rng(2).integers(0, 2**62, 20_000)
    grid = BinGrid.of(columns, 20_000, 20_000)
    block = grid.block(columns, row_seeds, np.ones(20_000))
    sample_counts = np.array(
        [
            TreeBuilder.root(42, n, share, 1).histogram([block], grid).real.ravel()
            for n in range(30)
        ]
    )
    assert (sample_counts > 0).mean(axis=1) == pytest.approx(seen, abs=0.02)
    assert sample_counts.mean(axis=1) == pytest.approx(drawn, abs=0.03)
    assert (
        sample_counts.any(axis=0).all()
        and np.abs(np.corrcoef(sample_counts) - np.eye(30)).max() < 0.05
    )


def test_partition_count_does_not_affect_forest(spark, rows):
    few_partitions = TrainingSet.of(rows, ["a", "b"])
    spark.conf.set(TREE_PARTITION_ROWS, "50")
    many_partitions = TrainingSet.of(rows, ["a", "b"])
    spark.conf.unset(TREE_PARTITION_ROWS)
    first, second = (
        Forest.fit(training, ForestSettings(trees=3, max_depth=3))
        for training in (few_partitions, many_partitions)
    )
    assert first.predict(rows).collect() == second.predict(rows).collect()


def test_forest_round_trips_through_single_node_table(spark, rows, tmp_path):
    forest = Forest.fit(
        TrainingSet.of(rows, ["a", "b"]), ForestSettings(trees=3, max_depth=3)
    )
    model_path = str(tmp_path / "forest")
    forest.model.save(model_path)
    assert spark.read.parquet(model_path).where("node = 0").count() == 3
    assert (
        Forest.load(model_path, ["a", "b"]).predict(rows).collect()
        == forest.predict(rows).collect()
    )


def test_boosting_with_cached_and_checkpointed_residuals_matches_single_job(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 4)
    few_partitions = TrainingSet.of(rows, ["a", "b"])
    many_partitions = replace(
        few_partitions, rows=few_partitions.rows.repartition(4), partitions=4
    )
    assert few_partitions.is_small and not many_partitions.is_small
    first, second = (
        BoostedTrees.fit(training, BoostingSettings(trees=7, max_depth=2))
        for training in (few_partitions, many_partitions)
    )
    assert first.nodes(spark).collect() == second.nodes(spark).collect()


def test_forest_supports_trees_of_different_depths(rows):
    small_df = rows.where("row_id < 3")
    forest = Forest.fit(
        TrainingSet.of(small_df, ["a", "b"]), ForestSettings(trees=30, min_leaf_rows=1)
    )
    assert len({tree.depth for tree in forest.model.trees}) > 1
    scored = forest.predict(small_df).toPandas()
    assert scored.predicted_demand.between(
        scored.target.min(), scored.target.max()
    ).all()


def make_partitioned_training_set(df) -> TrainingSet:
    training = TrainingSet.of(df, ["a", "b"])
    return replace(training, rows=training.rows.repartition(4), partitions=4)


def test_additional_boosting_rounds_run_no_extra_queries(spark, rows):
    def count_queries(num_trees: int) -> int:
        training = make_partitioned_training_set(rows)
        with executed_plans(spark) as plans:
            BoostedTrees.fit(training, BoostingSettings(trees=num_trees, max_depth=2))
        return len(plans)

    assert count_queries(3) == count_queries(1)


@pytest.mark.parametrize("share", [None, 0.8])
def test_bundled_histograms_match_per_feature_histograms(share):
    rng = np.random.default_rng(3)
    columns = np.array(
        [
            rng.integers(0, cardinality, 9_000)
            for cardinality in (2, 500, 7, 1, 500, 30, 4)
        ],
        float,
    )
    targets = columns[1] * columns[2] + rng.normal(size=9_000)
    grid = BinGrid.of(columns, 32, np.abs(targets).sum())
    assert [list(bundle) for bundle in grid.bundles()] == [[1, 4, 3], [5, 2, 6], [0]]
    block = grid.block(columns, rng.integers(0, 2**62, 9_000), targets)

    def build_and_check_histogram(builder: TreeBuilder) -> np.ndarray:
        bundled = builder.histogram([block], grid)
        assert np.array_equal(bundled, builder.histogram(block.pieces(500), grid))
        assert np.array_equal(
            2 * bundled, builder.histogram([block, *block.pieces(500)], grid)
        )
        return bundled

    assert (
        grow_tree(
            TreeBuilder.root(1, 0, share, 5), build_and_check_histogram
        ).tree.depth
        == 5
    )


def test_repartition_by_prediction_orders_and_balances_binned_rows_despite_skew(
    spark, rows
):
    training = make_partitioned_training_set(
        rows.selectExpr("row_id", "split_name", "a", "b", "greatest(a, 12D) AS target")
    )
    grid, blocks = training.binned(32)
    with executed_plans(spark) as plans:
        repartitioned = [
            grid.unpacked(*packed)
            for packed in repartition_by_prediction(blocks, grid, 4).collect()
        ]
    assert not any("parquet" in plan for plan in plans)
    assert [len(block.draws) for block in repartitioned] == pytest.approx(
        [225] * 4, abs=45
    )
    assert all(
        low.targets.max() <= high.targets.min()
        for low, high in zip(repartitioned, repartitioned[1:])
    )

    def to_sorted_rows(unpacked_blocks) -> list[tuple]:
        return sorted(
            row
            for block in unpacked_blocks
            for row in zip(block.draws, block.targets, *block.bins)
        )

    assert to_sorted_rows(repartitioned) == to_sorted_rows(
        grid.unpacked(*packed) for packed in blocks.collect()
    )


def test_boosting_reuses_rows_binned_for_forest(spark, rows):
    training = TrainingSet.of(rows, ["a", "b"])
    Forest.fit(training, ForestSettings(trees=1, max_depth=1))
    with executed_plans(spark) as plans:
        BoostedTrees.fit(training, BoostingSettings(trees=1, max_depth=1))
    assert plans and not any("parquet" in plan for plan in plans)


def test_explain_runs_one_query_and_ranks_by_magnitude_then_feature_order(spark, rows):
    dimension_exprs = "'x' AS drug", "'y' AS region", "DATE '2024-01-01' AS demand_date"
    rows, features = rows.selectExpr("*", "1D AS d", "2D AS c", *dimension_exprs), [
        "d",
        "a",
        "b",
        "c",
    ]
    forest = Forest.fit(
        TrainingSet.of(rows, features),
        ForestSettings(trees=2, max_depth=4, min_leaf_rows=60),
    )
    with executed_plans(spark) as plans:
        explanations = attributions.explain(forest, rows).toPandas()
    assert len(plans) == 1 and "lambdafunction" not in plans[0]
    predictions = {row.row_id: row for row in forest.predict(rows).collect()}
    for row_id, contributions in explanations.groupby("row_id"):
        ranked = sorted(
            contributions.itertuples(),
            key=lambda row: (-abs(row.contribution), features.index(row.feature)),
        )
        assert [row.contribution_rank for row in ranked] == [1, 2, 3, 4]
        assert all(
            row.feature_value == predictions[row_id][row.feature] for row in ranked
        )
        assert ranked[0].predicted_demand == pytest.approx(
            predictions[row_id].predicted_demand
        )


def test_tree_builder_class_is_pickled_at_most_once(rows, monkeypatch):
    training = make_partitioned_training_set(rows)
    is_builder_flags = []
    original_reducer = CloudPickler.reducer_override

    def spy_reducer(pickler, value):
        is_builder_flags.append(value is TreeBuilder)
        return original_reducer(pickler, value)

    monkeypatch.setattr(CloudPickler, "reducer_override", spy_reducer)
    BoostedTrees.fit(training, BoostingSettings(trees=2, max_depth=2))
    assert is_builder_flags and sum(is_builder_flags) <= 1
