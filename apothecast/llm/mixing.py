"""Weighted sampling of corpus sources into a data mix, in fixed-size blocks. Uses only native DataFrame functions.

1. Each source gets a target size based on its weight, capped by the maximum number of epochs.
2. Blocks are apportioned to sources, and then to each source's shards, using the Sainte-Laguë method.
3. A shard's documents, in seeded random order, form a circular sequence of words. The seed selects a starting block,
   and the shard's quota of blocks is read from there, wrapping around as needed. Sampling counts of a shard's words
   therefore differ by at most one, and at most two documents per shard are split.

Shards contain roughly equal numbers of documents, so a source of any size is spread evenly across tasks. Only word
counts are shuffled. They determine each shard's start and end offsets, which suffice to compute a document's spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.llm.apportionment import allocate_capped_shares, sainte_lague
from apothecast.llm.columns import (
    SPACE,
    WORD,
    array_sum,
    count_matches,
    extract_matches,
    own,
    prefix_input_columns,
    with_results,
)
from apothecast.operators.joins import Lookup
from apothecast.sources.scratch import materialize_with_metrics

_SHARD = ("source", "shard")
_MAX_SHARDS = 262_144
_MAX_TEXT_SIZE = 2**30


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a data mix. Token counts are measured in words.

    ``volume`` is the size of the mix relative to the corpus, and ``max_epochs`` caps how often a word can be sampled.
    Blocks contain ``block_words`` words, or fewer if the smallest target would otherwise get under ``min_blocks``
    blocks. A source's rounding error is therefore at most about ``1 / min_blocks`` of its target.
    """

    volume: float = 1.0
    max_epochs: int = 4
    block_words: int = 2048
    min_blocks: int = 1000
    shard_documents: int = 2048
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Annotate every document with its ``size``, its source's ``source_size`` and ``target``, and its sampled spans.

    ``weights`` has the columns ``source`` and ``weight``. ``spans`` lists the sampled ranges as (first word, word
    count), once per repetition, and ``taken`` is their total word count. Results are deterministic for a given input
    and seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive, finite weight are not sampled, and a
    source listed twice uses the larger weight. A null text has size 0 and no spans. Duplicate rows are all counted and
    get the same spans.
    """
    with_spans = _with_sampling_offsets(docs, weights, config).withColumn(
        "spans", _spans(F.col("size"))
    )
    sampled_words = array_sum(F.col("spans.words"))
    return with_results(
        with_spans,
        size="size",
        source_size="source_size",
        target="target",
        taken=sampled_words,
        spans="spans",
    )


def sample_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample the mix described by ``plan_mix``: one row per span, with the input columns and ``text`` sliced to the span."""
    # A span that runs to the end of its text needs no exact length, so an upper bound avoids recounting the words.
    max_size = F.lit(_MAX_TEXT_SIZE).cast("bigint")
    exploded = (
        _with_sampling_offsets(docs, weights, config)
        .filter(own("text").rlike(WORD))
        .select("*", F.inline_outer(_spans(max_size)))
    )
    span_words = F.slice(
        extract_matches(own("text"), f"{WORD}{SPACE}*"),
        F.expr("int(first + 1)"),
        F.expr("int(words)"),
    )
    text = F.when(F.col("words") == max_size, own("text")).otherwise(
        F.array_join(span_words, "")
    )
    return with_results(exploded.filter("words IS NOT NULL"), text=text)


def shard_quotas(
    shards: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return the shards (``source``, ``shard``, ``shard_size``) with their block ``quota``, and the block size in words."""
    shard_lookup = Lookup.of(shards, _SHARD, "shard_size")
    valid_weights = weights.selectExpr(
        "string(source) AS source", "double(weight) AS weight"
    ).filter("weight < double('inf')")
    weight_lookup = Lookup.of(
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")), ["source"]
    )
    source_stats = shard_lookup.rows.groupBy("source").agg(
        *alias_columns(source_size="sum(shard_size)", shards="count(*)")
    )
    weighted_sources = weight_lookup.attach_evenly(source_stats).withColumn(
        "cap", F.col("source_size") * config.max_epochs
    )
    shares = allocate_capped_shares(
        weighted_sources, "source", float(config.volume * shard_lookup.total_weight)
    )
    targets, metrics = materialize_with_metrics(
        shares, total="sum(share)", least="min(nullif(share, 0))"
    )
    block_size = max(
        1, min(config.block_words, int((metrics["least"] or 0) / config.min_blocks))
    )

    total_blocks = F.lit(round((metrics["total"] or 0) / block_size))
    source_votes = targets.withColumns(
        {"mix": F.lit(0), "votes": F.col("share"), "house_seats": total_blocks}
    )
    source_allocations = sainte_lague(source_votes, ["mix"], "source")
    source_quotas = source_allocations.selectExpr(
        "source", "shards", "source_size", "share AS target", "seats AS house_seats"
    )
    joined_shards = Lookup.of(source_quotas, ["source"], "shards").attach(
        shard_lookup.rows, salt_by=["shard"]
    )
    shard_allocations = sainte_lague(
        joined_shards.withColumn("votes", F.col("shard_size")), ["source"], "shard"
    )
    return (
        shard_allocations.select(
            *shards.columns, "source_size", "target", F.col("seats").alias("quota")
        ),
        block_size,
    )


def _with_sampling_offsets(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Prefix the input columns and add each document's random sort key (``draw``) and its shard's sampling offsets."""
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    df = prefix_input_columns(
        docs, source="string(source)", size=count_matches("text", WORD), draw=sort_key
    )
    source_counts = Lookup.of(df.groupBy("source").count(), ["source"], "count")
    docs_per_shard = max(
        config.shard_documents, math.ceil(source_counts.total_weight / _MAX_SHARDS)
    )
    shard = F.expr(f"pmod(draw, ceil(count / {docs_per_shard}))")
    sharded = source_counts.attach(df, salt_by=["draw"]).withColumn("shard", shard)

    by_sort_key = sharded.groupBy(*_SHARD, "draw").agg(
        *alias_columns(words="sum(size)", copies="count(*)")
    )
    doc_sizes = Lookup.of(by_sort_key, [*_SHARD, "draw"]).rows
    shards = doc_sizes.groupBy(*_SHARD).agg(
        *alias_columns(shard_size="sum(words)", shard_rows="sum(copies)")
    )
    return _marks(doc_sizes, *shard_quotas(shards, weights, config), config).attach(
        sharded, salt_by=["draw"]
    )


def _marks(
    doc_sizes: DataFrame, quotas: DataFrame, block_size: int, config: MixConfig
) -> Lookup:
    """Compute each shard's number of full epochs (``laps``) and the ``start`` and ``end`` of its partial epoch.

    Each boundary consists of a document's sort key (``draw``) and a word offset within that document.
    """
    shard_size = F.greatest("shard_size", F.lit(1))
    sampled_words = F.least(
        F.col("quota") * block_size, F.col("shard_size") * config.max_epochs
    )
    start = (
        F.pmod(F.xxhash64(F.lit(config.seed), *_SHARD), F.ceil(shard_size / block_size))
        * block_size
    )
    cumulative_window = (
        Window.partitionBy(*_SHARD)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = Lookup.of(quotas, _SHARD, "shard_rows").attach(doc_sizes, salt_by=["draw"])
    df = df.withColumn(
        "offset", F.sum("words").over(cumulative_window) - F.col("words")
    )

    def find_boundary(position: Column) -> Column:
        word_offset = F.floor((position - F.col("offset")) / F.col("copies"))
        return F.max(
            F.when(word_offset >= 0, F.struct("draw", word_offset.alias("word")))
        )

    epoch_aggs = alias_columns(
        laps=F.max(F.floor(sampled_words / shard_size)),
        start=find_boundary(start),
        end=find_boundary((start + sampled_words) % shard_size),
    )
    wraps = F.max(start + sampled_words % shard_size >= shard_size).alias("wraps")
    by_shard = df.groupBy(*_SHARD, "shard_rows", "source_size", "target")
    return Lookup.of(by_shard.agg(*epoch_aggs, wraps), _SHARD, "shard_rows")


def _spans(size: Column) -> Column:
    """Build a document's spans: the whole text per full epoch, then its overlap with the partial epoch, which may wrap."""
    zero = F.lit(0).cast("bigint")
    sort_key = F.col("draw")

    def count_words_before(boundary: Column) -> Column:
        return (
            F.when(sort_key < boundary["draw"], size)
            .when(sort_key == boundary["draw"], F.least(boundary["word"], size))
            .otherwise(zero)
        )

    def make_span(first: Column, end: Column) -> Column:
        return F.struct(first.alias("first"), (end - first).alias("words"))

    start = count_words_before(F.col("start"))
    end = count_words_before(F.col("end"))
    partial_spans = F.when(
        F.col("wraps"), F.array(make_span(start, size), make_span(zero, end))
    ).otherwise(F.array(make_span(start, end)))
    spans = F.concat(
        F.array_repeat(make_span(zero, size), F.col("laps").cast("int")), partial_spans
    )
    return F.filter(spans, lambda span: span["words"] > 0)
