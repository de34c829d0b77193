"""Test the table store and the shared scratch directory."""

from __future__ import annotations

import csv
import json
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from apothecast.session import run_concurrently
from apothecast.sources import store as store_module
from apothecast.sources.files import Files
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
    staged,
    stage_result,
)
from apothecast.sources.store import DELETED
from tests.helpers import assert_same_rows, get_physical_plan

SCHEMA = "id int, name string"
NAMES = [
    "plain",
    "a, b",
    " padded ",
    "",
    None,
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "Île",
    "#1",
]


def test_replaced_table_contains_only_new_rows(spark, store):
    assert not store["t"].exists()
    with pytest.raises(FileNotFoundError):
        store["t"].read()
    previous_df = store["t"].replace(
        create_local_dataframe(spark, [(1, "old")], SCHEMA)
    )
    store["t"].replace(create_local_dataframe(spark, [(2, "new")], SCHEMA))
    assert_same_rows(store["t"].read(), [(2, "new")])
    assert_same_rows(previous_df, [(1, "old")])


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_strings_round_trip_in_every_format(spark, store, file_format):
    rows = [(name, row_id) for row_id, name in enumerate(NAMES)]
    store["t"].replace(
        create_local_dataframe(spark, rows, "name string, id int"), file_format
    )
    assert_same_rows(store["t"].read(), rows)


def test_csv_and_json_output_is_readable_by_standard_parsers(spark, store):
    df = create_local_dataframe(spark, [(1, 'a, "b"'), (2, None)], SCHEMA).coalesce(1)
    store["c"].replace(df, "csv")
    store["j"].replace(df, "json")
    (csv_file,), (json_file,) = (
        Path(store[name].folders()[0]).glob("part-*") for name in "cj"
    )
    assert list(csv.reader(csv_file.read_text().splitlines())) == [
        ["id", "name"],
        ["1", 'a, "b"'],
        ["2", ""],
    ]
    assert json.loads(json_file.read_text().splitlines()[1]) == {"id": 2, "name": None}


def test_export_overwrites_previous_run_at_fixed_path(spark, store):
    for name in ("first", "second"):
        for file_format in ("csv", "json"):
            store["t"].export(
                create_local_dataframe(spark, [(1, name)], SCHEMA), file_format
            )
    assert_same_rows(
        spark.read.csv(f"{store.location}/t.csv", header=True), [("1", "second")]
    )
    assert_same_rows(spark.read.json(f"{store.location}/t.json"), [(1, "second")])


def test_table_opens_without_listing_versions(spark, store):
    table = store["t"]
    for row_id in range(3):
        table.replace(create_local_dataframe(spark, [(row_id, None)], SCHEMA))
    assert table.superseded() == [
        f"{table.location}/000001",
        f"{table.location}/000002",
    ]
    with patch.object(Files, "names_in", side_effect=AssertionError("listed")):
        table.upsert(create_local_dataframe(spark, [(3, None)], SCHEMA), ["id"])
        assert_same_rows(table.read(), [(2, None), (3, None)])
    # Simulate stale, empty and truncated version pointers left by an interrupted job.
    for pointer in ("000001\n", "", "0000"):
        Files(spark, table.location).write_text(f"{table.location}/_newest", pointer)
        assert_same_rows(table.read(), [(2, None), (3, None)])


def test_empty_partitioned_table_preserves_schema(spark, store):
    store["t"].replace(create_local_dataframe(spark, [], SCHEMA), partition_by=["id"])
    assert store["t"].read().dtypes == [("id", "int"), ("name", "string")]


def test_failed_write_preserves_previous_version(spark, store):
    table = store["t"]
    table.replace(create_local_dataframe(spark, [(1, "kept")], SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "int(id)", "if(id = 3, raise_error('stopped'), 'lost') AS name"
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.upsert(failing_df, ["id"]),
    ):
        with pytest.raises(PySparkException, match="stopped"):
            write()
        assert_same_rows(table.read(), [(1, "kept")])
    table.upsert(create_local_dataframe(spark, [(2, "added")], SCHEMA), ["id"])
    assert_same_rows(table.read(), [(1, "kept"), (2, "added")])


def test_upserts_replace_and_delete_by_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_WRITES", 2)
    table = store["t"]
    table.replace(
        create_local_dataframe(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA),
        partition_by=["name"],
    )
    steps = [
        ([(1, "e", False), (2, None, True)], [(1, "e"), (3, "d")], 2),
        ([(1, "f", False), (1, "g", False)], [(1, "f"), (1, "g"), (3, "d")], 3),
        ([(4, "h", False), (3, None, True)], [(1, "f"), (1, "g"), (4, "h")], 1),
    ]
    for changes, expected_rows, expected_dir_count in steps:
        table.upsert(
            create_local_dataframe(spark, changes, f"{SCHEMA}, {DELETED} boolean"),
            ["id"],
        )
        assert_same_rows(table.read(), expected_rows)
        assert len(table.folders()) == expected_dir_count
    assert_same_rows(
        table.read_with_deleted().filter(DELETED).select("id"), [(2,), (3,)]
    )
    assert "PartitionFilters: [isnotnull(name" in get_physical_plan(
        table.read().filter("name = 'h'")
    )


def test_changes_are_compacted_without_rewriting_larger_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_WRITES", 2)
    table = store["t"]
    table.replace(spark.range(20_000).selectExpr("int(id)", "md5(string(id)) AS name"))
    (base_dir,) = table.folders()
    for row_id in range(4):
        table.upsert(
            create_local_dataframe(
                spark, [(row_id, "new", row_id == 0)], f"{SCHEMA}, {DELETED} boolean"
            ),
            ["id"],
        )
        assert table.folders()[0] == base_dir and len(table.folders()) <= 3
    assert_same_rows(
        table.read().filter("id < 4"), [(1, "new"), (2, "new"), (3, "new")]
    )
    assert table.read().count() == 19_999


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_files_created_inside_it(spark):
    unscoped_df = staged(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: staged(spark.range(3))])
        scratch_files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in scratch_files)
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert unscoped_df.count() == 3


def test_staged_result_is_readable_after_intermediate_files_are_removed(spark):
    scratch_files = []

    def build_result():
        intermediate_df = staged(spark.range(3))
        scratch_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert stage_result(spark, build_result).count() == 2
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_application_removes_only_its_own_scratch_files_on_exit(tmp_path):
    (tmp_path / "run-of-another.parquet").touch()
    script = f"""
from apothecast.session import create_session
from apothecast.sources.scratch import staged
assert staged(create_session("local[1]", {{{CHECKPOINT_SETTING!r}: {str(tmp_path)!r}}}).range(3)).count() == 3
"""
    # The JVM inherits the captured stdout and stderr, so this also waits for it to exit.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert [file.name for file in tmp_path.rglob("*.parquet")] == [
        "run-of-another.parquet"
    ]


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
