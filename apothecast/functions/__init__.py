"""Native Spark column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_UNROLLED_LENGTH = 32


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword argument name."""
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def explode_variants(variants: Iterable[Sequence[Column]]) -> Column:
    """Explode each row into one row per variant. All variants must have the same column names."""
    return F.inline(F.array(*(F.struct(*columns) for columns in variants)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda, which would then
    recompute it for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_by_position(count: str, element_sql: Callable[[str], str]) -> str:
    """Build SQL for an array of ``count`` elements, where ``element_sql`` returns the SQL for a zero-based index.

    Lambdas are interpreted rather than compiled by Spark's code generation, so short arrays are unrolled.
    """
    unrolled = ", ".join(
        f"if({position} < {count}, {element_sql(str(position))}, NULL)"
        for position in range(MAX_UNROLLED_LENGTH)
    )
    fallback = (
        f"transform(sequence(0, {count} - 1), _position -> {element_sql('_position')})"
    )
    return f"if({count} > {MAX_UNROLLED_LENGTH}, {fallback}, slice(array({unrolled}), 1, greatest({count}, 0)))"


def sum_by_position(count: str, term_sql: Callable[[str], str]) -> str:
    """Build SQL for the sum of ``count`` terms, unrolled as in ``array_by_position``."""
    terms = [
        f"if({position} < {count}, {term_sql(str(position))}, 0D)"
        for position in range(MAX_UNROLLED_LENGTH)
    ]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    fallback = f"aggregate(sequence(0, {count} - 1), 0D, (_total, _position) -> _total + {term_sql('_position')})"
    return f"if({count} > {MAX_UNROLLED_LENGTH}, {fallback}, {terms[0]})"
