"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apothecast.schemas import INPUT_SCHEMAS, to_ddl, require_columns
from apothecast.session import apply_defaults
from apothecast.sources.files import Files

REPARTITION_THRESHOLD_BYTES = 128 * 1024 * 1024
STREAM_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory, validate its columns and cast them to the schema of ``table_name``."""
    apply_defaults(spark)
    df = spark.read.parquet(path)
    require_columns(df, INPUT_SCHEMAS[table_name], table_name)
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in INPUT_SCHEMAS[table_name].items()
        )
    )


def stream_input(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema of ``table_name``."""
    return stream_parquet(
        spark, path, to_ddl(INPUT_SCHEMAS[table_name]), files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or single file. By default, the micro-batch size limit scales with the core count."""
    apply_defaults(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if Files(spark, path).is_file(path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with fewer input files than cores to parallelize expensive per-row work.

    The first column is the partition key. Any other DataFrame is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < REPARTITION_THRESHOLD_BYTES
        and 0 < len(df._jdf.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, df[0])
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def collect_stop_words(stop_words_df: DataFrame) -> list[str]:
    """Collect the distinct stop words to the driver. This config table is bounded by vocabulary, not data volume."""
    return sorted(
        {row.word for row in stop_words_df.select("word").collect() if row.word}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, embedded in the query plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
