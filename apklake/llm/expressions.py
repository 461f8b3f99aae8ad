"""Column expressions for words and arrays that run in roughly linear time in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    concat_ws,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

# Matches runs of any characters except ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CUMSUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(WHITESPACE_WORD_PATTERN), 0)


def extract_normalized_words(text: Column) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing A-Z. All other letters are left unchanged."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(NORMALIZED_WORD_PATTERN),
        0,
    )


def indices(count: Column) -> Column:
    """Return the integers 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def word_ngrams(words: Column, width: int) -> Column:
    """Return the space-joined n-grams of ``width`` words. ``words`` should be a plain column or bound with ``let``."""
    return transform(
        indices(size(words) - width + 1),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(width))
        ),
    )


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of an array. Works in blocks because each append copies the array."""

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(transform(blocks, total), lit(0).cast("long")), 1, size(blocks)
        )
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    scan(block, offset), 2, _CUMSUM_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(array: Column) -> Column:
        return transform(
            indices(ceil(size(array) / _CUMSUM_BLOCK_SIZE)),
            lambda n: F.slice(array, n * _CUMSUM_BLOCK_SIZE + 1, _CUMSUM_BLOCK_SIZE),
        )

    return let(let(values, split_into_blocks), scan_blocks)
