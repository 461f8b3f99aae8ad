"""Literal text matching. Case-insensitive matching always lowercases both sides."""

import itertools
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, split

# Parquet checks up to ten values individually against its statistics; a longer list is pushed down as a min/max range.
_MAX_VALUES_PER_IN_LIST = 10
MAX_PUSHDOWN_VALUES = 1000


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, so hundreds of them do not overflow the optimizer's stack."""
    conditions = list(conditions) or [lit(False)]
    while len(conditions) > 1:
        conditions = [
            reduce(operator.or_, pair) for pair in itertools.batched(conditions, 2)
        ]
    return conditions[0]


def isin_with_pushdown(column: Column, values: Sequence[str]) -> Column:
    """Build an ``isin`` predicate that lets Parquet skip the pages that fall between the values."""
    if len(values) > MAX_PUSHDOWN_VALUES:
        return column.isin(*values)
    return any_of(
        column.isin(*batch)
        for batch in itertools.batched(values, _MAX_VALUES_PER_IN_LIST)
    )


def contains_all(
    text: Column, terms: Iterable[str], case_sensitive: bool = True
) -> Column:
    """Check whether ``text`` contains every term, at any position and in any order."""
    if case_sensitive:
        return all_of(text.contains(term) for term in terms)
    return all_of(lower(text).contains(lower(lit(term))) for term in terms)


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF only, preserving whitespace and empty lines."""
    return split(text, "\n")


def get_case_variants(word: str) -> tuple[str, ...]:
    """Return every uppercase/lowercase combination of a short ASCII word.

    Filtering on these variants allows Parquet dictionary filtering, which is not possible once the column is
    lowercased.
    """
    return tuple(map("".join, itertools.product(*zip(word.lower(), word.upper()))))
