"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

A number is an array of structs, each with a ``digit`` less than its ``radix``. Even and odd positions form the two
halves of a Feistel network. Rounds alternate between the halves, shifting each digit modulo its radix by an offset
derived from the SHA-256 of the key and the other half. This is a bijection on numbers with the same radices, so no
cycle walking is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import let

ROUNDS = 12


def place(digit: Column, radix: Column | int) -> Column:
    """Build the ``(digit, radix)`` struct for one position of a mixed-radix number."""
    return F.struct(
        digit.cast("bigint").alias("digit"), F.lit(radix).cast("bigint").alias("radix")
    )


def permute(places: Column, key: Column, inverse: bool = False) -> Column:
    """Apply the keyed permutation to ``places``, or undo it if ``inverse`` is set, and return the resulting digits."""

    def apply_round(state: Column, round_number: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return index % 2 == round_number % 2

        def shift_digit(seed: Column, current: Column, index: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, index), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = place(
                F.pmod(
                    current["digit"] + (-shift if inverse else shift), current["radix"]
                ),
                current["radix"],
            )
            return F.when(in_active_half(index), shifted).otherwise(current)

        other_half = F.filter(
            state["digit"], lambda _, index: ~in_active_half(index)
        ).cast("array<string>")
        round_seed = F.sha2(
            F.concat_ws(
                "|", key, round_number, state["radix"].cast("array<string>"), other_half
            ),
            256,
        )
        return let(
            round_seed,
            lambda seed: F.transform(
                state, lambda current, index: shift_digit(seed, current, index)
            ),
        )

    round_numbers = sorted(range(ROUNDS), reverse=inverse)
    return F.aggregate(F.lit(round_numbers), places, apply_round)["digit"]
