"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH.

Each vector is hashed to one bucket in each of several cross-polytope tables, and each query probes the buckets most
likely to contain its neighbours. The query is scored exactly against every vector in those buckets, and only the local
top-k results are shuffled. Oversized buckets are split into cells that together still cover every query-vector pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from apothecast.functions import alias_columns
from apothecast.llm.cross_polytope import HashTables
from apothecast.llm.tasks import list_array, to_matrix, slice_by_size
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import top_per_group
from apothecast.sources.inputs import create_local_dataframe
from apothecast.sources.scratch import materialize_with_metrics, staged

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MAX_BATCH_ELEMENTS = 2**20
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Nearest neighbour search settings. The hash ``tables`` are sized for ``bucket_rows`` vectors per bucket.

    If the number of ``probes`` per table is not set, it is tuned automatically: one scan computes the exact neighbours
    of up to ``tuning_queries`` queries, and all queries use the fewest probes that reach ``recall`` on that sample.
    """

    neighbours: int = 5
    tables: int = 8
    bucket_rows: int = 1024
    probes: int | None = None
    recall: float = 0.97
    tuning_queries: int = 256
    cell_side: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate nearest neighbours.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
    The score is the cosine similarity in double precision, with ties broken by the smaller id. A row is skipped if its
    id is null, or its vector is null, zero, non-finite, contains a null, or does not have the most common dimension.
    Rows that share an id are deduplicated to the one whose vector sorts first. Empty input gives an empty result.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return create_local_dataframe(vectors.sparkSession, [], _RANKED_SCHEMA)
    vectors, queries = (
        _deduplicate_by_id(df, most_common.length) for df in (vectors, queries)
    )
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's results.
    vectors = top_per_group(
        vectors, ["vector"], ["vec_id"], config.neighbours + 1
    ).drop("_rank")
    (vectors, metrics), queries = materialize_with_metrics(
        vectors, staged, count="count(*)"
    ), staged(queries)

    min_bits = max(0, math.ceil(math.log2(metrics["count"] / config.bucket_rows)))
    tables = HashTables(most_common.length, config.tables, min_bits, config.seed)
    num_probes = config.probes or _tune_probes(vectors, queries, tables, config)
    bucketed_vectors = _assign_buckets(vectors, tables.assign, config.tables)
    bucketed_queries = _assign_buckets(
        queries,
        lambda unit_vectors: tables.probes(unit_vectors, num_probes),
        config.tables * num_probes,
    )
    return _rank_candidates(
        _search_cells(bucketed_vectors, bucketed_queries, config), config.neighbours
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "float"
        if isinstance(df.schema["embedding"].dataType.elementType, FloatType)
        else "double"
    )
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    is_finite_nonzero = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return typed.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}")


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    return top_per_group(
        df.filter(F.size("vector") == dimensions), ["vec_id"], ["vector"], 1
    ).drop("_rank")


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise in double precision. Prescaling by a power of two is exact and avoids overflow and underflow."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _assign_buckets(
    df: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray], buckets_per_row: int
) -> DataFrame:
    """Return one row per vector and assigned ``bucket``. The hashes are staged so they are computed only once."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["vector"].value_lengths().to_numpy() + buckets_per_row,
                _MAX_BATCH_ELEMENTS,
            ):
                buckets = hash_fn(_normalise_vectors(batch[chunk]["vector"]))
                bucket_lists = list_array(
                    np.full(len(buckets), buckets[0].size), buckets.ravel()
                )
                yield batch[chunk].append_column("buckets", bucket_lists)

    with_buckets = staged(
        df.mapInArrow(hash_partition, f"{df.schema.toDDL()}, buckets array<bigint>")
    )
    return with_buckets.select("vec_id", "vector", F.explode("buckets").alias("bucket"))


def _search_cells(
    bucketed_vectors: DataFrame, bucketed_queries: DataFrame, config: SearchConfig
) -> DataFrame:
    entries = bucketed_vectors.selectExpr("bucket", "true AS is_stored").union(
        bucketed_queries.selectExpr("bucket", "false")
    )
    block_counts = entries.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(is_stored) / {config.cell_side})").alias(
            "stored_blocks"
        ),
        F.expr(f"ceil(count_if(NOT is_stored) / {config.cell_side})").alias(
            "asked_blocks"
        ),
        F.count("*").alias("entries"),
    )
    shared_buckets = Lookup.of(
        block_counts.filter("stored_blocks > 0 AND asked_blocks > 0"),
        ["bucket"],
        "entries",
    )

    def group_by_cell(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_exprs = {
            side: f"pmod(hash(vec_id), {side}_blocks)",
            other_side: f"explode(sequence(0, {other_side}_blocks - 1))",
        }
        with_cells = shared_buckets.attach(df, "inner", ["vec_id"]).select(
            "vec_id", "vector", "bucket", *alias_columns(**block_exprs)
        )
        return with_cells.groupBy("bucket", "stored", "asked")

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_candidates(queries, candidates, config.neighbours)

    return (
        group_by_cell(bucketed_queries, "asked", "stored")
        .cogroup(group_by_cell(bucketed_vectors, "stored", "asked"))
        .applyInArrow(rerank, _CANDIDATE_SCHEMA)
    )


def _top_k_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the ``k`` nearest candidates for each query.

    The matrix product is only used to shortlist candidates, because its rounding depends on the matrix shape. Final
    scores are recomputed per pair, so that a pair gets the same score in every cell it appears in.
    """
    query_ids = np.asarray(queries["vec_id"])
    candidate_ids = np.asarray(candidates["vec_id"])
    if not (len(query_ids) and len(candidate_ids)):
        return pa.table(
            {
                "query_id": candidate_ids[:0],
                "vec_id": candidate_ids[:0],
                "score": np.zeros(0),
            }
        )
    query_vectors = _normalise_vectors(queries["vector"])
    candidate_vectors = _normalise_vectors(candidates["vector"])
    approx_scores = query_vectors @ candidate_vectors.T
    approx_scores[query_ids[:, None] == candidate_ids] = -np.inf
    kth_index = max(len(candidate_ids) - k, 0)
    i, j = np.nonzero(
        approx_scores
        >= np.maximum(
            np.partition(approx_scores, kth_index, axis=1)[:, [kth_index]], -1
        )
        - _ROUNDING_TOLERANCE
    )
    chunks = slice_by_size(
        np.full(len(i), candidate_vectors.shape[1]), _MAX_BATCH_ELEMENTS
    )
    scores = np.concatenate(
        [
            np.zeros(0),
            *(
                (query_vectors[i[chunk]] * candidate_vectors[j[chunk]]).sum(axis=1)
                for chunk in chunks
            ),
        ]
    )
    order = np.lexsort((candidate_ids[j], -scores, i))
    top_k = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
    return pa.table(
        {
            "query_id": query_ids[i[top_k]],
            "vec_id": candidate_ids[j[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating pairs that were found in several tables.

    Each task keeps only its local top ranks before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _tune_probes(
    vectors: DataFrame, queries: DataFrame, tables: HashTables, config: SearchConfig
) -> int:
    sample = (
        queries.orderBy(F.xxhash64("vec_id"))
        .limit(config.tuning_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(
                broadcast_sample.value, batch, config.neighbours
            ).to_batches()

    exact_neighbours = _rank_candidates(
        vectors.mapInArrow(search_partition, _CANDIDATE_SCHEMA), config.neighbours
    )
    ground_truth = vectors.join(F.broadcast(exact_neighbours), "vec_id").toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = tables.assign(_normalise_vectors(ground_truth["vector"]))
    query_indices = np.searchsorted(
        np.asarray(sample["vec_id"]), np.asarray(ground_truth["query_id"])
    )
    max_probes = 16
    while True:
        probes_needed = np.full(len(ground_truth), np.inf)
        for query_index, query_vector in enumerate(
            _normalise_vectors(sample["vector"])
        ):
            hits = (
                tables.probes(query_vector[None], max_probes)
                == neighbour_buckets[query_indices == query_index, :, None]
            ).any(axis=1)
            probes_needed[query_indices == query_index] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
        probes_for_recall = np.sort(probes_needed)[
            math.ceil(config.recall * len(probes_needed)) - 1
        ]
        if probes_for_recall <= max_probes:
            return int(probes_for_recall)
        max_probes *= 4
