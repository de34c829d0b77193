"""Analysis of how sentiment and demand signals relate to demand."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apothecast.functions import lexicons, alias_columns
from apothecast.functions.lexicons import NEUTRAL, Lexicon
from apothecast.functions.numbers import round_half_even
from apothecast.functions.text import matched_keyword_indices, lower_text
from apothecast.schemas import TEXT_COLUMNS
from apothecast.sources.inputs import create_local_dataframe

SIGNAL_COLUMNS = {
    "Boost": "boost_demand",
    NEUTRAL: "neutral_demand",
    "Reduce": "reduce_demand",
}


def demand_by_label(df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Compute the row count, frequency rank and mean demand (to 2 decimals) per label column and label."""
    unpivoted = df.unpivot("demand", list(label_columns), "label_kind", "label")
    stats = unpivoted.groupBy("label_kind", "label").agg(
        *alias_columns(row_count="count(*)", mean="avg(demand)")
    )
    rank = F.row_number().over(
        Window.partitionBy("label_kind").orderBy(F.desc("row_count"), "label")
    )
    return stats.withColumns(
        {"count_rank": rank, "avg_demand": round_half_even("mean", 2)}
    ).drop("mean")


def label_combinations(df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Compute the row count and share of rows per label combination. Intended for a few three-valued labels."""
    counts = df.groupBy(*label_columns).agg(*alias_columns(row_count="count(*)"))
    return counts.withColumn("row_share", F.expr("row_count / sum(row_count) OVER ()"))


def pivot_demand_by_signal(df: DataFrame) -> DataFrame:
    """Pivot each drug's mean demand by demand signal (boost, neutral, reduce), filling missing values with 0."""
    aggregates = {
        column: f"coalesce(avg(demand) FILTER (WHERE demand_driver = '{label}'), 0D)"
        for label, column in SIGNAL_COLUMNS.items()
    }
    return (
        df.filter("drug IS NOT NULL").groupBy("drug").agg(*alias_columns(**aggregates))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, using rows where both are non-null.

    The correlation is null when undefined: there are fewer than two such rows, or either column is constant on them.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    stacked = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    pairwise_complete = stacked.selectExpr(
        "pair", "nvl2(y, x, NULL) AS a", "nvl2(x, y, NULL) AS b"
    )
    coefficient = "try_divide(covar_pop(a, b), sqrt(covar_pop(a, a) * covar_pop(b, b)))"
    correlations = pairwise_complete.groupBy("pair").agg(
        *alias_columns(
            points="count(a)",
            correlation=f"if(min(a) < max(a) AND min(b) < max(b), {coefficient}, NULL)",
        )
    )
    cells = {
        (a, b, index) for index, pair in enumerate(pairs) for a, b in (pair, pair[::-1])
    }
    matrix = create_local_dataframe(
        df.sparkSession, sorted(cells), "variable_a string, variable_b string, pair int"
    )
    return matrix.join(correlations, "pair", "left").selectExpr(
        "variable_a", "variable_b", "coalesce(points, 0) AS pair_count", "correlation"
    )


def keyword_effects(
    df: DataFrame, lexicon: Lexicon = lexicons.DEMAND_DRIVERS
) -> DataFrame:
    """For each lexicon keyword, count the matching rows and drugs and compute mean demand with and without it."""
    keyword_labels = dict.fromkeys(lexicon.up, lexicon.up_label) | dict.fromkeys(
        lexicon.down, lexicon.down_label
    )
    sentinel_index = len(keyword_labels)
    lowercased = df.select(
        "drug", "demand", *(lower_text(column).alias(column) for column in TEXT_COLUMNS)
    )
    # Append a sentinel index to every row to compute the grand totals in the same pass.
    indices = F.array_append(
        matched_keyword_indices(list(TEXT_COLUMNS), list(keyword_labels)),
        sentinel_index,
    )
    hits = lowercased.select("drug", "demand", F.explode(indices).alias("entry"))
    totals = hits.groupBy("entry").agg(
        *alias_columns(
            hit_rows="count(*)",
            drug_count="count(DISTINCT drug)",
            total="sum(demand)",
            known="count(demand)",
        )
    )
    keyword_rows = [
        (index, *pair)
        for index, pair in enumerate([*keyword_labels.items(), (None, None)])
    ]
    keywords = create_local_dataframe(
        df.sparkSession, keyword_rows, "entry int, keyword string, side string"
    )
    complement_sql = "max(if(keyword IS NULL, {0}, NULL)) OVER () - {0}"
    means = alias_columns(
        avg_demand_with="try_divide(total, known)",
        avg_demand_without=f"try_divide({complement_sql.format('total')}, {complement_sql.format('known')})",
    )
    effects = (
        keywords.join(totals, "entry", "left")
        .fillna(0)
        .select("keyword", "side", "hit_rows", "drug_count", *means)
    )
    return effects.filter("keyword IS NOT NULL")
