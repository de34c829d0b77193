"""Write a tokenized corpus to seekable compressed files and read documents back from them.

A directory holds shard files (see ``seekable``) and a Parquet table ``index`` with one row per shard. Each task attempt
writes a uniquely named file, and only files listed in the committed index are read. Failed or retried tasks are
therefore safe, and no renames are needed on an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apothecast.llm.columns import null_to_empty
from apothecast.llm.seekable import TokenFileReader, TokenFileWriter
from apothecast.llm.tasks import (
    list_array,
    broadcast_per_worker,
    slice_by_size,
    slice_text_batches,
)
from apothecast.llm.text_encoder import text_encoder
from apothecast.operators.series import add_running_totals
from apothecast.sources.files import Files

_INDEX_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint, first_id bigint, last_id bigint"
_WRITE_BUFFER_BYTES = 1024 * 1024
_TOKENS_PER_BATCH = 1024 * 1024


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_file: Path | str,
    eos_token_id: int,
    shards: int | None = None,
) -> None:
    """Encode each text with a ``tokenizers`` JSON file, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    A null or empty text becomes just ``eos_token_id``. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are not stored, and empty input produces an empty index. The write
    fails if the directory already has an index. Without ``shards``, Spark sizes the shards like shuffle partitions.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    if eos_token_id < 0 or max_token_id >= 2**31:
        raise ValueError("token ids must be between 0 and 2**31 - 1")
    id_bytes = 2 if max_token_id < 2**16 else 4
    get_encoder = broadcast_per_worker(spark, text_encoder, definition)
    uri = Files(spark, directory).uri(directory)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.zst"
        fs, path = _file_system(uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for batch in chain([first_batch], slices):
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    get_encoder()(batch["text"]),
                    strict=True,
                ):
                    writer.add(doc_id, np.append(ids.values.to_numpy(), eos_token_id))
            writer.finish()
        with fs.open_input_file(f"{path}/{file_name}") as file:
            yield _index_row(shard, file_name, TokenFileReader(file))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _INDEX_SCHEMA
    ).write.parquet(f"{directory}/index")


def read_token_files(
    spark: SparkSession,
    directory: str,
    requested_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the documents in a directory as ``doc_id``, ``start`` (the token offset in the corpus) and ``ids``.

    If ``requested_ids`` is given, only the frames for its ``doc_id`` values are fetched and decompressed; null,
    duplicate and unknown values are ignored. ``ids`` is an array, or packed little-endian unsigned 32-bit integers if
    ``as_bytes`` is set. A corrupt frame fails the job.
    """
    uri = Files(spark, directory).uri(directory)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{directory}/index")
    totals = add_running_totals(
        index.withColumn("corpus", F.lit(0)), ["corpus"], ["shard"], ["n_tokens"]
    )
    shards = totals.selectExpr("shard", "file", "running_n_tokens - n_tokens AS start")
    if requested_ids is not None:
        shards = shards.join(_group_ids_by_shard(index, requested_ids), "shard")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _file_system(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _read_frames(
                    TokenFileReader(file), shard["start"], shard.get("wanted"), as_bytes
                )

    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return shards.repartition(max(index.count(), 1)).mapInArrow(read_shards, schema)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _index_row(shard: int, file_name: str, reader: TokenFileReader) -> pa.RecordBatch:
    row = {
        "shard": shard,
        "file": file_name,
        "n_documents": len(reader.lengths),
        "n_tokens": reader.lengths.sum(),
        "first_id": pc.min(reader.doc_ids),
        "last_id": pc.max(reader.doc_ids),
    }
    return pa.RecordBatch.from_pylist([row])


def _group_ids_by_shard(index: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Group the requested ids by each shard whose range contains them, in lists of at most about a million."""
    # Safe to collect: the index has at most one row per write task.
    ranges = (
        index.filter("first_id IS NOT NULL")
        .select("shard", "first_id", "last_id")
        .toArrow()
        .sort_by("shard")
    )
    ranges_broadcast = index.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in ranges.columns]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, first_ids, last_ids = ranges_broadcast.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            starts, ends = np.searchsorted(last_ids, ids), np.searchsorted(
                first_ids, ids, "right"
            )
            matching_shards = pa.array(
                [shards[start:end] for start, end in zip(starts, ends)],
                pa.list_(pa.int64()),
            )
            yield batch.append_column("shards", matching_shards)

    ids = requested_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    assigned = ids.mapInArrow(assign_shards, "doc_id bigint, shards array<bigint>")
    by_shard = assigned.select(
        "doc_id",
        F.explode("shards").alias("shard"),
        F.shiftright("doc_id", 20).alias("part"),
    )
    return (
        by_shard.groupBy("shard", "part")
        .agg(F.collect_list("doc_id").alias("wanted"))
        .drop("part")
    )


def _read_frames(
    reader: TokenFileReader,
    shard_offset: int,
    requested_ids: list[int] | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    frames = np.arange(len(reader.lengths))
    if requested_ids is not None:
        frames = np.flatnonzero(
            pc.is_in(reader.doc_ids, pa.array(requested_ids, pa.int64()))
        )
    for chunk in (
        frames[row_slice]
        for row_slice in slice_by_size(reader.lengths[frames], _TOKENS_PER_BATCH)
    ):
        documents = [reader.ids(frame) for frame in chunk]
        if as_bytes:
            ids = pa.array(
                [document.astype("<u4").tobytes() for document in documents],
                pa.binary(),
            )
        else:
            ids = list_array(
                reader.lengths[chunk], np.concatenate(documents).astype(np.int32)
            )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(chunk),
                "start": shard_offset + reader.starts[chunk],
                "ids": ids,
            }
        )
