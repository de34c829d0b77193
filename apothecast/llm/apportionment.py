"""Capped proportional allocation and integer apportionment over any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecast.functions import alias_columns
from apothecast.operators.joins import Lookup
from apothecast.operators.series import add_running_totals


def allocate_capped_shares(df: DataFrame, key: str, total: float) -> DataFrame:
    """Add each row's ``share`` of ``total`` in proportion to ``weight``, redistributing any excess over its ``cap``.

    Rows with a null or non-positive weight get 0. If the caps sum to less than ``total``, all other rows get their cap.
    ``df`` is scanned more than once.
    """
    weighted = df.filter("weight > 0").selectExpr(
        key, "weight", "cap", "cap / weight AS full_at", "0 AS everyone"
    )
    totals = add_running_totals(
        weighted, ["everyone"], ["full_at", key], ["cap", "weight"]
    )
    # Water-filling: assume only the preceding rows are capped. A wrong split underestimates the rate, so take the max.
    uncapped_weight = F.greatest(
        F.expr("total_weight - running_weight + weight"), "weight"
    )
    share_per_weight = (
        totals.select(
            F.max((F.lit(total) - F.expr("running_cap - cap")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    share = F.when(
        F.col("weight") > 0, F.least(F.col("weight") * share_per_weight, "cap")
    ).otherwise(0)
    return df.withColumn("share", share.cast("double"))


def sainte_lague(
    parties: DataFrame, group_keys: Sequence[str], party_key: str
) -> DataFrame:
    """Add ``seats`` by apportioning each group's ``house_seats`` with the Sainte-Laguë method.

    Seats go to the highest quotients ``votes / 1, votes / 3, votes / 5, ...``, with ties broken by ascending
    ``party_key``, nulls first. Rounding shifts each of n parties by at most half a seat, so a party's allocation is
    bounded by its proportional shares of ``house_seats - n / 2`` and ``house_seats + n / 2``. Only the few quotients
    between these bounds are generated and ranked.
    """
    parties = Lookup.of(parties, [*group_keys, party_key]).rows
    totals = parties.groupBy(*group_keys).agg(
        *alias_columns(_all_votes="sum(votes)", _parties="count(*)")
    )
    vote_share = "coalesce(try_divide(votes, _all_votes), 0)"
    min_seats = f"greatest(floor({vote_share} * (house_seats - _parties / 2)) - 1, 0)"
    max_seats = f"ceil({vote_share} * (house_seats + _parties / 2)) + 1"
    with_totals = Lookup.of(totals, group_keys, "_parties").attach(
        parties, salt_by=[party_key]
    )
    candidate_seats = with_totals.selectExpr(
        *parties.columns,
        f"{min_seats} AS _sure",
        f"explode(sequence({min_seats} + 1, {max_seats})) AS _seat",
    )
    ranking_columns = alias_columns(
        _standing="-votes / (2 * _seat - 1)",
        _bids="1",
        _held="if(_seat = _sure + 1, _sure, 0)",
    )
    ranked = add_running_totals(
        candidate_seats.select("*", *ranking_columns),
        group_keys,
        ["_standing", party_key, "_seat"],
        ["_bids", "_held"],
    )
    extra_seats = "count_if(votes > 0 AND total__held + running__bids <= house_seats)"
    return ranked.groupBy(*parties.columns).agg(
        *alias_columns(seats=f"max(_sure) + {extra_seats}")
    )
