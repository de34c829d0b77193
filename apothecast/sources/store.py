"""Versioned result tables with atomic overwrites and upserts.

A table is a directory of numbered versions, each a regular Spark output that is committed once its manifest exists::

    drug_demand/000001/  full snapshot
    drug_demand/000002/  upserted rows that replace those with the same key
    drug_demand/_newest  pointer to the latest committed version

Readers merge the latest committed version with the versions it builds on. A failed job therefore leaves the previous
version readable, a small update to a large table needs only a small write, and no files ever have to be deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apothecast.session import apply_defaults
from apothecast.sources.files import Files
from apothecast.sources.scratch import new_scratch_path

DELETED = "_deleted"
MAX_CHANGE_WRITES = 16

_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV, "json": {"ignoreNullFields": False}}
# A non-default null marker lets the CSV reader distinguish a quoted empty string from an empty field.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "lineSep": "\n", "nullValue": "\0"},
    "json": {},
}


@dataclass(frozen=True)
class _WriteManifest:
    """Metadata for one version. ``changes`` is the parent version whose rows it overrides by ``key``, if any."""

    number: int
    schema: dict
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    changes: int | None = None


class Table:
    """A versioned table that supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._files = Files(spark, location)
        self._pointer = f"{location}/_newest"

    def exists(self) -> bool:
        """Return whether the table has a committed version. Partial writes from failed jobs are ignored."""
        return bool(self._live_writes())

    def folders(self) -> list[str]:
        """Return the version directories in the current snapshot, oldest first."""
        return [self._folder(manifest.number) for manifest in self._live_writes()]

    def superseded(self) -> list[str]:
        """Return the obsolete version directories. They are safe to remove while no job is using the table."""
        active_versions = {manifest.number for manifest in self._live_writes()}
        return [
            self._folder(version)
            for version in sorted(self._numbers())
            if version not in active_versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_with_deleted().filter(f"NOT {DELETED}").drop(DELETED)

    def read_with_deleted(self) -> DataFrame:
        """Read the current snapshot including tombstones, which are flagged in the ``_deleted`` column."""
        manifests = self._live_writes()
        if not manifests:
            raise FileNotFoundError(f"no complete table at {self.location}")
        return _merge_layers(
            [self._rows(manifest) for manifest in manifests], manifests[-1].key
        )

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` as Parquet, CSV with a header or JSON Lines, and read the result back."""
        manifest = _WriteManifest(
            self._next_number(), rows.schema.jsonValue(), file_format, partition_by
        )
        self._save(rows, manifest)
        return self._rows(manifest)

    def export(self, rows: DataFrame, file_format: str) -> DataFrame:
        """Overwrite the table and publish a copy at the stable path ``<location>.<format>`` for external consumers.

        Any previous export is moved to ``_previous_export`` in the new version's directory.
        """
        stored_df, (version_dir,) = self.replace(rows, file_format), self.folders()
        stored_df.write.save(
            f"{version_dir}/_export", file_format, **_WRITE_OPTIONS[file_format]
        )
        export_path = f"{self.location}.{file_format}"
        if self._files.exists(export_path):
            self._files.rename(export_path, f"{version_dir}/_previous_export")
        self._files.rename(f"{version_dir}/_export", export_path)
        return stored_df

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace all stored rows for each key in ``updates_df``. The operation is idempotent.

        A row with ``_deleted`` set to true deletes its key. Updates use the table's existing partitioning;
        ``partition_by`` applies only to a new table. Filters on partition columns that are part of ``key`` enable
        partition pruning in every version.
        """
        manifests = self._live_writes()
        num_retained = self._writes_to_keep(manifests)
        merged_df = _merge_layers(
            [*map(self._rows, manifests[num_retained:]), updates_df], key
        )
        if partition_by := manifests[0].partition_by if manifests else partition_by:
            merged_df = merged_df.hint("rebalance", *map(F.col, partition_by))
        parent_version = manifests[num_retained - 1].number if num_retained else None
        self._save(
            merged_df,
            _WriteManifest(
                self._next_number(),
                merged_df.schema.jsonValue(),
                "parquet",
                partition_by,
                key,
                parent_version,
            ),
        )

    def stream_folder(self, schema: StructType) -> str:
        """Return the output directory for a streaming file sink, creating an empty table if needed."""
        if not self.exists():
            self._publish(_WriteManifest(self._next_number(), schema.jsonValue()))
        return self.folders()[0]

    def _writes_to_keep(self, manifests: list[_WriteManifest]) -> int:
        """Return how many of the oldest versions to retain; the rest are compacted into the next write.

        Above ``MAX_CHANGE_WRITES`` versions, compaction takes the latest two and extends backwards while the
        preceding version is no larger than the combined size of those already selected.
        """
        if len(manifests) <= MAX_CHANGE_WRITES:
            return len(manifests)
        sizes = [
            self._files.size(self._folder(manifest.number)) for manifest in manifests
        ]
        num_retained = len(manifests) - 2
        while num_retained > 0 and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        return num_retained

    def _rows(self, manifest: _WriteManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        options = _READ_OPTIONS[manifest.file_format]
        df = self.spark.read.load(
            self._folder(manifest.number), manifest.file_format, schema, **options
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _save(self, rows: DataFrame, manifest: _WriteManifest) -> None:
        options = _WRITE_OPTIONS[manifest.file_format]
        rows.write.save(
            self._folder(manifest.number),
            manifest.file_format,
            partitionBy=list(manifest.partition_by),
            **options,
        )
        self._publish(manifest)

    def _publish(self, manifest: _WriteManifest) -> None:
        self._files.publish_text(
            self._manifest(manifest.number), json.dumps(asdict(manifest))
        )
        self._files.write_text(self._pointer, f"{manifest.number:06d}\n")

    def _live_writes(self) -> list[_WriteManifest]:
        versions_desc = range(self._next_number() - 1, 0, -1)
        manifests = []
        version = next(
            (v for v in versions_desc if self._files.is_file(self._manifest(v))), None
        )
        while version is not None:
            manifests.insert(
                0,
                _WriteManifest(
                    **json.loads(self._files.read_text(self._manifest(version)))
                ),
            )
            version = manifests[0].changes
        return manifests

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in self._files.names_in(self.location)
            if name.isdecimal()
        ]

    def _next_number(self) -> int:
        """Return the next unused version number.

        The pointer file only avoids a directory listing; a failed job may have left it stale or partially written.
        """
        pointer = self._files.read_text(self._pointer, default="")
        version = (
            int(pointer)
            if re.fullmatch(r"\d+\n", pointer)
            else max(self._numbers(), default=0)
        )
        while self._files.exists(self._folder(version + 1)):
            version += 1
        return version + 1

    def _folder(self, version: int) -> str:
        return f"{self.location}/{version:06d}"

    def _manifest(self, version: int) -> str:
        return f"{self._folder(version)}/_manifest.json"


class Store:
    """A collection of named tables under one root path: ``store["drug_demand"].read()``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")


def apply_upserts(
    rows: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``rows``, replacing all rows with a matching key. Key columns must be non-null."""
    unchanged_df = rows.join(updates_df.select(*key), list(key), "left_anti").select(
        *rows.columns
    )
    return unchanged_df.unionByName(updates_df)


def _merge_layers(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer containing it. The base layer, usually the largest, isn't ranked."""
    base_df, *update_dfs = (
        df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        for df in layers
    )
    if not update_dfs:
        return base_df
    updates_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(update_dfs)),
    )
    if len(update_dfs) > 1:
        recency_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_layer")))
        updates_df = updates_df.withColumn("_age", recency_rank).filter("_age = 1")
    return apply_upserts(base_df, updates_df.drop("_layer", "_age"), key)
