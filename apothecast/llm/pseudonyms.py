"""Format-preserving pseudonymisation of PII, using only built-in DataFrame functions.

A pseudonym depends only on the key and the value, so equal values stay linked across documents, runs and formatting
variants. Distinct values never collide, and no lookup table is built or shuffled. Anyone with the key can reverse it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecast.functions import let, alias_columns
from apothecast.llm.columns import extract_matches, prefix_input_columns, with_results
from apothecast.llm.feistel import permute
from apothecast.llm.personal_formats import Format, interleave, standard_formats

# A match must not be part of a longer word or dotted number, but the time part of an ISO timestamp may follow it.
_START_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_END_BOUNDARY = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}]|\.\d))"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add ``n_replaced`` and ``kinds`` (the PII types in match order).

    ``formats`` defaults to email addresses, secrets, IBANs, card, social security and phone numbers, IPv4 addresses
    and dates. Pseudonyms preserve the length and validity of the original. Matches that fail validation, all other
    text and null text are left unchanged. Duplicate rows get the same result.

    A digest of ``key`` is embedded in the query plan, so plans and event logs are as sensitive as the key itself.
    """
    return _replace_pii(docs, key, formats or standard_formats(), inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[Format] | None = None
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _replace_pii(docs, key, formats or standard_formats(), inverse=True)


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[Format], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a secret key")
    digest = sha256(key.encode()).hexdigest()
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}"

    def rebuild_text(matches: Column) -> Column:
        text = F.when(F.size(matches) == 0, F.col("text")).otherwise(
            interleave(F.split("text", pattern), matches["value"])
        )
        return F.struct(
            *alias_columns(text=text, kinds=F.array_compact(matches["kind"]))
        )

    matches = F.transform(
        extract_matches("text", pattern),
        lambda value: _pseudonymise_match(value, digest, formats, inverse),
    )
    df = prefix_input_columns(docs, result=let(matches, rebuild_text))
    return with_results(
        df,
        text="result.text",
        n_replaced="bigint(size(result.kinds))",
        kinds="result.kinds",
    )


def _pseudonymise_match(
    value: Column, key: str, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original value if no format accepts it."""

    def replace_value(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[Format], Column | str]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == index, build_expr(fmt))
                    for index, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: fmt.kind)
        permuted = permute(
            dispatch(lambda fmt: fmt.read(value)), F.concat(F.lit(key), kind), inverse
        )
        replacement = let(
            permuted, lambda digits: dispatch(lambda fmt: fmt.write(value, digits))
        )
        return F.struct(
            *alias_columns(
                kind=kind,
                value=F.when(format_index.isNull(), value).otherwise(replacement),
            )
        )

    candidate_indices = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), index))
        for index, fmt in enumerate(formats)
    )
    return let(F.coalesce(*candidate_indices), replace_value)
