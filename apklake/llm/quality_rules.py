"""Rule-based quality filtering: per-document text metrics and per-host boilerplate line removal.

Both use only built-in DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from apklake.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    indices,
    let,
    split_on_whitespace,
    total,
    word_ngrams,
)
from apklake.llm.rows import left_join_lookup, sanitized_text, with_struct_fields
from apklake.operators.joins import broadcast_if_small
from apklake.session import materialize_as_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents that are too short after their removal.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, regardless of host size.
    A document that had lines removed is flagged as ``depleted`` if it retains fewer than ``min_words_left`` words or
    less than the fraction ``min_share_left`` of its words.
    """

    max_documents: int = 5
    min_words_left: int = 20
    min_share_left: float = 0.3


def compute_text_metrics(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add per-document metrics computed on the full text. Null text is treated as empty, so all its counts are 0.

    - ``n_words`` and ``word_chars``: number of words (split on ASCII whitespace) and of code points in them.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a word trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    """
    text = sanitized_text()
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words, width=3),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, let(split_on_whitespace(text), build_metrics)
    ).withColumn("base_failed", failed)


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate, adding ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``depleted``.

    Lines are normalised before comparison: they are lowercased, non-alphanumeric characters are stripped and numbers
    are replaced with a placeholder. Lines that normalise to an empty string are always kept. Documents are
    deduplicated by text before counting, so duplicates do not turn their own lines into boilerplate. Rows with a null
    host are grouped as one host. Null text stays null and is not ``depleted``, a count equal to a threshold passes,
    and empty input gives empty output.

    Detection shuffles only hashes and line positions. Texts are not shuffled as long as the boilerplate positions are
    small enough to broadcast; otherwise the join is keyed by document, which avoids skew from large hosts.
    """
    text = sanitized_text()
    doc_key = struct(
        xxhash64(host_col).alias("host"),
        xxhash64(text).alias("hash"),
        octet_length(text).alias("n"),
    )
    line_hashes_df = docs.select(
        doc_key.alias("document"), _hash_lines(text).alias("lines")
    )
    joined_df, positions_col = left_join_lookup(
        docs,
        doc_key,
        broadcast_if_small(
            _find_boilerplate_positions(line_hashes_df, limits.max_documents)
        ),
    )
    positions = coalesce(col(positions_col), array().cast("array<int>"))

    def strip_boilerplate(lines: Column) -> Column:
        retained_lines = transform(
            array_except(indices(size(lines)), positions),
            lambda position: lines[position],
        )
        removed_lines = transform(positions, lambda position: lines[position])
        n_removed_words = total(
            transform(removed_lines, lambda line: size(split_on_whitespace(line)))
        )

        def has_too_few_words_left(n_words: Column) -> Column:
            return n_words - n_removed_words < greatest(
                lit(limits.min_words_left), n_words * limits.min_share_left
            )

        return struct(
            when(col("text").isNotNull(), array_join(retained_lines, "\n")).alias(
                "clean_text"
            ),
            size(removed_lines).cast("long").alias("n_removed_lines"),
            n_removed_words.alias("n_removed_words"),
            (
                (size(removed_lines) > 0)
                & let(size(split_on_whitespace(text)), has_too_few_words_left)
            ).alias("depleted"),
        )

    return with_struct_fields(
        joined_df, let(split(text, "\n"), strip_boilerplate)
    ).drop(positions_col)


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add the columns of ``remove_frequent_lines`` and ``compute_text_metrics``, plus ``kept`` (both checks pass)."""
    metrics_df = compute_text_metrics(remove_frequent_lines(docs, host_col, limits))
    return metrics_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _find_boilerplate_positions(
    line_hashes_df: DataFrame, max_documents: int
) -> DataFrame:
    """Return the ``positions`` of boilerplate lines per affected ``document``. Row size is independent of host size."""
    deduped_df = materialize_as_table(line_hashes_df.distinct()).withColumn(
        "host", col("document.host")
    )
    doc_lines_df = deduped_df.select(
        "host", explode(array_distinct("lines")).alias("line")
    ).dropna()
    frequent_lines_df = (
        doc_lines_df.groupBy("host", "line")
        .count()
        .where(col("count") > max_documents)
        .drop("count")
    )
    line_positions_df = deduped_df.select(
        "document", "host", posexplode("lines").alias("position", "line")
    )
    boilerplate_df = line_positions_df.join(
        broadcast_if_small(frequent_lines_df), ["host", "line"], "left_semi"
    )
    return boilerplate_df.groupBy("document").agg(
        collect_list("position").alias("positions")
    )


def _hash_lines(text: Column) -> Column:
    """Return the hash of each normalised line, or null for lines that are empty after normalisation."""
    normalised = regexp_replace(
        regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}\n]+", ""), r"\p{N}+", "0"
    )
    return transform(
        split(normalised, "\n"), lambda line: when(line != "", xxhash64(line))
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the distinct word positions covered by duplicate n-grams. Sorting makes the duplicates adjacent."""

    def count_covered_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            ngram = entry["window"]
            return (ngram == get(sorted_ngrams, index - 1)["window"]) | (
                ngram == get(sorted_ngrams, index + 1)["window"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(starts, lambda start: sequence(start, start + width - 1))
        return size(array_distinct(flatten(positions)))

    def with_start_position(ngram: Column, start: Column) -> Column:
        return struct(ngram.alias("window"), start.alias("start"))

    return let(
        sort_array(transform(word_ngrams(words, width), with_start_position)),
        count_covered_positions,
    )
