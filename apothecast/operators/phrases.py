"""Extract key phrases with TF-IDF, fitted on the whole corpus or per group. All groups share the same Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apothecast.functions import (
    array_by_position,
    alias_columns,
    explode_variants,
    sum_by_position,
)
from apothecast.functions.numbers import round_half_even
from apothecast.functions.text import SHORT_RUNS, combine_text, letter_runs
from apothecast.operators.joins import Lookup
from apothecast.operators.ranking import top_per_group
from apothecast.schemas import TEXT_COLUMNS, row_key
from apothecast.sources.scratch import checkpointed, staged

VOCABULARY_SIZE = 200
TIE_TOLERANCE = 1e-12

# MLlib rejects an empty vocabulary, so fall back to a placeholder that matches nothing.
_PLACEHOLDER_PHRASE = ("", 1.0, 0)
_NUM_BUCKETS = 32_768
_BUCKET_EXPR = f"hash(phrase) & {_NUM_BUCKETS - 1}"
_BUCKETS_PER_ENTRY = 10
_NUM_VOCABULARY_SHARDS = 32


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words. Requires an active SparkSession."""
    return StopWordsRemover.loadDefaultStopWords("english")


def ngram_documents(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    text: Column | str,
    stop_words: Sequence[str],
    ngram_sizes: Sequence[int],
) -> DataFrame:
    """Remove stop words and build an array of n-gram ``phrases`` for each row and ``ngram_size``.

    With multiple sizes, the tokens are materialised because they are much smaller than the resulting n-grams.
    """
    excluded_tokens = [*stop_words, *SHORT_RUNS]
    remover = StopWordsRemover(
        inputCol="runs",
        outputCol="words",
        stopWords=excluded_tokens,
        caseSensitive=True,
    )
    tokens_df = remover.transform(
        df.select(*passthrough_cols, letter_runs(text).alias("runs"))
    ).drop("runs")
    variants = [
        alias_columns(ngram_size=F.lit(size), phrases=_ngrams(size))
        for size in ngram_sizes
    ]
    if len(variants) == 1:
        return tokens_df.select(*passthrough_cols, *variants[0])
    return staged(tokens_df).select(*passthrough_cols, explode_variants(variants))


def _ngrams(size: int) -> Column:
    """Build space-separated n-grams of length ``size`` from the ``words`` column."""
    if size < 1:
        raise ValueError(f"a phrase has at least one word, not {size}")
    if size == 1:
        return F.col("words")

    def build_ngram_sql(start: str) -> str:
        return f"concat_ws(' ', {', '.join(f'get(words, {start} + {offset})' for offset in range(size))})"

    return F.expr(array_by_position(f"(size(words) - {size - 1})", build_ngram_sql))


def record_bigrams(
    df: DataFrame,
    stop_words: Sequence[str],
    text_cols: Sequence[str] = tuple(TEXT_COLUMNS),
) -> DataFrame:
    """Build one bigram document per demand record. Bigrams span removed words and text column boundaries."""
    return ngram_documents(
        df, [*row_key(df), "drug"], combine_text(*text_cols), stop_words, [2]
    )


def stage_documents(documents: DataFrame) -> DataFrame:
    """Materialise ``ngram_documents`` output, storing phrases as a delimited string for faster Parquet writes."""
    staged_df = staged(documents.withColumn("phrases", F.concat_ws(",", "phrases")))
    return staged_df.withColumn(
        "phrases", F.expr("if(phrases = '', array(), split(phrases, ','))")
    )


def fit_vocabulary(
    documents: DataFrame, groups: Sequence[str] = (), size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each group's ``size`` most frequent phrases with their smoothed ``idf`` and its ``document_count``."""
    # After sorting, a phrase that differs from its predecessor is a first occurrence, which gives document frequency.
    # The shifted array is one longer, so every document, even an empty one, yields a null phrase used to count documents.
    sorted_df = documents.select(*groups, F.sort_array("phrases").alias("phrase"))
    shifted_df = sorted_df.withColumn("previous", F.array_prepend("phrase", ""))
    exploded_df = shifted_df.select(
        *groups, F.inline(F.arrays_zip("phrase", "previous"))
    )
    agg_exprs = alias_columns(
        occurrences="count(*)", documents="count_if(phrase != previous)"
    )
    phrase_counts = exploded_df.groupBy(*groups, "phrase").agg(*agg_exprs)
    top_df = top_per_group(
        phrase_counts,
        groups,
        [F.isnotnull("phrase"), F.desc("occurrences"), "phrase"],
        size + 1,
    )
    document_count = F.expr("max(if(phrase IS NULL, occurrences, NULL))").over(
        Window.partitionBy(*groups)
    )
    vocabulary = top_df.withColumn("document_count", document_count).filter(
        "phrase IS NOT NULL"
    )
    idf = "1 + ln((1 + document_count) / (1 + documents)) AS idf"
    return vocabulary.selectExpr(
        *groups, "phrase", "occurrences", "document_count", idf
    )


def sieved_vocabulary(
    documents: DataFrame,
    key: Sequence[str],
    groups: Sequence[str],
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute the same result as ``fit_vocabulary`` without shuffling the rare phrases that dominate long texts.

    Phrases are first counted by hash bucket. A bucket's count is an upper bound for each of its phrases, so only
    phrases in the top buckets are counted individually. If a pruned bucket reaches the lowest count in the resulting
    vocabulary, it is refitted on all buckets that reach that count, which makes the result exact.
    """
    phrases = documents.select(*groups, F.explode("phrases").alias("phrase"))
    bucket_counts = staged(
        phrases.groupBy(*groups, F.expr(_BUCKET_EXPR).alias("bucket")).count()
    )

    def fit_on_buckets(selected_buckets: DataFrame) -> DataFrame:
        bucket_lists = selected_buckets.groupBy(*groups).agg(
            *alias_columns(listed="sort_array(collect_list(bucket))")
        )
        # Build a boolean mask indexed by bucket: true for each selected bucket, false for the gaps between them.
        mask_expr = f"""flatten(zip_with(array_prepend(listed, -1), array_append(listed, {_NUM_BUCKETS}),
                        (a, b) -> array_append(array_repeat(false, b - a - 1), true))) AS flags"""
        joined_df = Lookup.of(
            bucket_lists.selectExpr(*groups, mask_expr), groups
        ).attach(documents, "inner", key)
        pruned_df = joined_df.select(
            *groups,
            *alias_columns(phrases=f"filter(phrases, phrase -> flags[{_BUCKET_EXPR}])"),
        )
        return checkpointed(fit_vocabulary(pruned_df, groups, size))

    top_buckets = top_per_group(
        bucket_counts, groups, [F.desc("count"), "bucket"], _BUCKETS_PER_ENTRY * size
    )
    vocabulary = fit_on_buckets(top_buckets)
    min_count_lookup = Lookup.of(
        vocabulary.groupBy(*groups).agg(*alias_columns(rarest="min(occurrences)")),
        groups,
    )
    candidate_buckets = min_count_lookup.attach_evenly(bucket_counts, "inner").filter(
        "count >= rarest"
    )
    unresolved_groups = (
        candidate_buckets.groupBy(*groups)
        .count()
        .filter(f"count > {_BUCKETS_PER_ENTRY * size}")
    )
    return (
        vocabulary if unresolved_groups.isEmpty() else fit_on_buckets(candidate_buckets)
    )


def tfidf_weights(
    documents: DataFrame,
    passthrough_cols: Sequence[str],
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return the sparse TF-IDF matrix: ``term_count`` and L2-normalised ``weight`` per document and vocabulary phrase.

    A single vocabulary has bounded size, so weights are computed within each document's row without a shuffle.
    """
    vocabulary_rows = (
        fit_vocabulary(documents, size=vocabulary_size)
        .select("phrase", "idf", "document_count")
        .collect()
    )
    phrases, idfs, document_counts = zip(*(vocabulary_rows or [_PLACEHOLDER_PHRASE]))
    stages = [
        CountVectorizerModel.from_vocabulary(
            list(phrases), inputCol="phrases", outputCol="counts"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(idfs), inputCol="counts", outputCol="raw"
        ),
        Normalizer(inputCol="raw", outputCol="weights"),
    ]
    vectors_df = PipelineModel(stages).transform(documents)
    unwrapped_df = vectors_df.select(
        *passthrough_cols,
        *alias_columns(counts=F.unwrap_udt("counts"), weights=F.unwrap_udt("weights")),
    )
    explode_expr = "inline(arrays_zip(counts.indices, counts.values, weights.values)) AS (entry, count, weight)"
    output_cols = alias_columns(
        phrase=F.get(F.split(F.lit(",".join(phrases)), ","), "entry"),
        term_count="bigint(count)",
        weight="weight",
        document_count=F.lit(document_counts[0]),
    )
    return unwrapped_df.selectExpr(*passthrough_cols, explode_expr).select(
        *passthrough_cols, *output_cols
    )


def top_phrases(
    documents: DataFrame, top_n: int, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``top_n`` phrases by mean TF-IDF weight over all documents, including empty ones."""
    by_phrase = tfidf_weights(documents, [], vocabulary_size).groupBy("phrase")
    return _rank_phrases(
        by_phrase.agg(*alias_columns(mean="sum(weight) / max(document_count)")),
        [],
        top_n,
    )


def top_phrases_per_group(
    documents: DataFrame,
    key: Sequence[str],
    groups: Sequence[str],
    top_n: int,
    vocabulary_size: int = VOCABULARY_SIZE,
    sieve: bool = False,
) -> DataFrame:
    """Return the ``top_n`` phrases per non-null group, treating each as a corpus of documents identified by ``key``.

    Each group's vocabulary is packed into one row and joined to its documents, so weights are computed within each
    row. Only the sums per group and phrase are shuffled, along with the documents of small groups whose vocabularies
    do not fit in the broadcast.

    ``documents`` is scanned twice. ``sieve`` uses ``sieved_vocabulary``, which gives the same result with one or two
    extra scans; this is worthwhile for a few large groups in which most phrases are rare.
    """
    documents = documents.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in groups)
    )
    fit = (
        partial(sieved_vocabulary, documents, key)
        if sieve
        else partial(fit_vocabulary, documents)
    )
    lookup = Lookup.of(
        _pack_vocabulary(fit(groups, vocabulary_size), groups), groups, "document_count"
    )
    indices_expr = (
        f"sort_array(array_remove({array_by_position('size(phrases)', _place)}, -1))"
    )
    indexed_df = lookup.attach_skewed(documents, key).select(
        *groups, "idfs", *alias_columns(places=indices_expr)
    )
    norms_df = indexed_df.select(*groups, "places", _l2_norm().alias("length"))
    occurrences = norms_df.select(
        *groups, "length", F.explode_outer("places").alias("place")
    ).filter("place IS NOT NULL")
    # Each occurrence contributes its IDF divided by the document's L2 norm, so the IDF can be applied after summing.
    sums_df = occurrences.groupBy(*groups, "place").agg(
        *alias_columns(total="sum(1 / length)")
    )
    unpack_expr = "inline(flatten(array_compact(transform(shelves, shelf -> map_entries(shelf))))) AS (phrase, place)"
    vocabulary = lookup.rows.selectExpr(*groups, "document_count", "idfs", unpack_expr)
    factors_df = vocabulary.selectExpr(
        *groups, "place", "phrase", "idfs[place] / document_count AS factor"
    )
    means_df = sums_df.join(factors_df.hint("merge"), [*groups, "place"]).selectExpr(
        *groups, "phrase", "total * factor AS mean"
    )
    return _rank_phrases(means_df, groups, top_n)


def _pack_vocabulary(vocabulary: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Pack each group's vocabulary into one row: ``idfs`` by index and ``shelves``, a sharded phrase-to-index map.

    Spark map lookups are linear scans, so phrases are hash-sharded across many small maps.
    """
    phrase_index = (
        F.row_number().over(
            Window.partitionBy(*groups).orderBy(F.desc("occurrences"), "phrase")
        )
        - 1
    )
    by_shard = vocabulary.withColumn("place", phrase_index).groupBy(
        *groups, "document_count", *alias_columns(shelf=_shard_expr("phrase"))
    )
    shards_df = by_shard.agg(
        *alias_columns(
            places="map_from_entries(collect_list(struct(phrase, place)))",
            idfs="collect_list(struct(place, idf))",
        )
    )
    packed_df = shards_df.groupBy(*groups, "document_count").agg(
        *alias_columns(
            shelves="map_from_entries(collect_list(struct(shelf, places)))",
            idfs="flatten(collect_list(idfs))",
        )
    )
    array_cols = alias_columns(
        shelves=f"transform(sequence(0, {_NUM_VOCABULARY_SHARDS - 1}), n -> shelves[n])",
        idfs="sort_array(idfs).idf",
    )
    return packed_df.select(*groups, "document_count", *array_cols)


def _shard_expr(phrase_expr: str) -> str:
    return f"hash({phrase_expr}) & {_NUM_VOCABULARY_SHARDS - 1}"


def _place(position: str) -> str:
    """Build SQL for the vocabulary index of ``phrases[position]``, or -1 if it is out of vocabulary."""
    phrase_expr = f"get(phrases, {position})"
    return f"coalesce(get(shelves, {_shard_expr(phrase_expr)})[{phrase_expr}], -1)"


def _l2_norm() -> Column:
    """Compute the L2 norm of a row's raw TF-IDF weights. Run lengths in the sorted ``places`` give the term counts."""
    run_ends = "array_remove(transform(places, (place, n) -> if(place = get(places, n + 1), -1, n)), -1)"
    term_counts = f"transform(array({run_ends}), ends -> zip_with(ends, array_prepend(ends, -1), (a, b) -> a - b))[0]"
    weights = f"zip_with(array_distinct(places), {term_counts}, (place, n) -> coalesce(n * idfs[place], 0D))"
    sum_squares_repeated = (
        f"aggregate({weights}, 0D, (total, weight) -> total + weight * weight)"
    )
    sum_squares_distinct = sum_by_position(
        "size(places)", lambda position: f"pow(get(idfs, get(places, {position})), 2)"
    )
    return F.expr(
        f"sqrt(if(size(array_distinct(places)) < size(places), {sum_squares_repeated}, {sum_squares_distinct}))"
    )


def _rank_phrases(scores_df: DataFrame, groups: Sequence[str], top_n: int) -> DataFrame:
    """Rank each group's phrases by mean weight. Means within floating-point tolerance tie and sort alphabetically."""
    window = Window.partitionBy(*groups).orderBy(F.desc("mean"), "phrase")
    flagged_df = scores_df.withColumn(
        "steps_down", F.lag("mean").over(window) - F.col("mean") > TIE_TOLERANCE
    )
    tie_groups_df = flagged_df.withColumn(
        "level", F.count_if("steps_down").over(window)
    )
    ranked_df = top_per_group(
        tie_groups_df, groups, ["level", "phrase"], top_n, "phrase_rank"
    )
    return ranked_df.select(
        *groups, "phrase", "phrase_rank", round_half_even("mean", 4).alias("score")
    )
