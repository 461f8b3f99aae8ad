"""Detect license notices, including reworded or rewrapped ones, with an exact containment join against templates.

A *token* is a word bigram; with unigrams, "released under the Apache license" would match the MIT notice. A *block* is
a sliding window twice as long as the longest template. Blocks overlap by half, so every template-length passage lies
entirely within a block. The prefix, length and positional filters follow Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection".
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from apklake.llm.expressions import indices, let, extract_normalized_words, word_ngrams
from apklake.llm.license_templates import PHRASES, TEMPLATES
from apklake.llm.rows import (
    left_join_lookup,
    row_key,
    sanitized_text,
    with_struct_fields,
)
from apklake.operators.joins import broadcast_if_small
from apklake.session import materialize_as_table

MIN_CONTAINMENT = 0.8

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add the licenses detected in each text by phrase or template match. Phrases must be plain lower-case words.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (the number of phrase matches and the zero-based
    start positions of the first and last); ``base_labels`` (phrase matches) and ``labels`` (phrase and template
    matches), both deduplicated and sorted; and ``score``: 1 for a phrase match, else the highest containment of a
    matching template, else 0. A null text has no words, texts are never truncated, rows with null or duplicate ids
    each get the result for their own text, and empty input gives empty output.
    """

    def compute_phrase_stats(words: Column) -> Column:
        def summarize_matches(matches: Column) -> Column:
            return struct(
                size(words).cast("long").alias("n_words"),
                size(matches).cast("long").alias("n_base"),
                array_min(matches["start"]).cast("long").alias("first_word"),
                array_max(matches["start"]).cast("long").alias("last_word"),
                sort_array(array_distinct(matches["label"])).alias("base_labels"),
            )

        return let(_find_phrase_positions(words, phrases), summarize_matches)

    # Compute phrase stats before the join, so the text column can be pruned from it unless the caller selects it.
    with_phrase_stats = with_struct_fields(
        docs, let(extract_normalized_words(sanitized_text()), compute_phrase_stats)
    )
    summary = struct(
        collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    template_matches = (
        match_templates(docs, templates, threshold)
        .groupBy("key")
        .agg(summary.alias("summary"))
    )
    joined, summary_col = left_join_lookup(
        with_phrase_stats, row_key(), template_matches
    )
    labels = sort_array(
        array_union("base_labels", coalesce(col(summary_col)["labels"], array()))
    )
    score = greatest((col("n_base") > 0).cast("double"), col(summary_col)["score"])
    return joined.withColumns({"labels": labels, "score": score}).drop(summary_col)


def match_templates(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per (block, template) pair whose containment is at least ``threshold``.

    Containment is the fraction of the template's distinct tokens that occur in the block. The columns are ``key``
    (with the field ``doc_id``), ``start`` and ``end`` (the block's word offsets), ``template`` (its index in the
    list), ``label`` and ``containment``. Raises ``ValueError`` if a template has fewer than two words.
    """
    spark = docs.sparkSession
    template_tokens = _tokenize_templates(spark, templates)
    if not (template_tokens and all(template_tokens) and 0 < threshold <= 1):
        raise ValueError(
            "there must be templates, each of two words or more, and a threshold above 0 and up to 1"
        )
    vocabulary = sorted({token for tokens in template_tokens for token in tokens})
    blocks = materialize_as_table(
        _blocks(docs, vocabulary, stride=max(map(len, template_tokens)))
    )

    # Rank tokens by corpus-wide block frequency, rarest first. The collect is bounded by the template vocabulary.
    block_frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranked_tokens = sorted(vocabulary, key=lambda token: block_frequency.get(token, 0))
    rank_by_token = {token: rank for rank, token in enumerate(ranked_tokens, 1)}

    # Prefix filter: a matching block must contain one of the template's (size - min_overlap + 1) rarest tokens.
    prefix_rows = []
    for template_index, ((label, _), tokens) in enumerate(
        zip(templates, template_tokens)
    ):
        ranks = sorted({rank_by_token[token] for token in tokens})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefix_rows += [
            (ranked_tokens[rank - 1], rank, template_index, label, ranks, min_overlap)
            for rank in prefix
        ]
    schema = "token string, rank long, template int, label string, wanted array<long>, needed int"
    prefix_index = spark.createDataFrame(prefix_rows, schema)

    min_overlap, block_size, shared_ranks = col("needed"), size("tokens"), col("shared")
    return (
        blocks.withColumn("token", explode("tokens"))
        .join(broadcast_if_small(prefix_index), "token")
        # Length filter.
        .where(block_size >= min_overlap)
        .withColumn(
            "ranks",
            sort_array(
                transform(
                    "tokens", lambda token: array_position(lit(ranked_tokens), token)
                )
            ),
        )
        # Positional filter: if this is the first shared token, the rest of the overlap must come after it.
        .where(block_size - array_position("ranks", col("rank")) + 1 >= min_overlap)
        .withColumn("shared", array_intersect("ranks", "wanted"))
        # Deduplicate by emitting each pair only for its first shared token.
        .where(
            (size(shared_ranks) >= min_overlap)
            & (array_min(shared_ranks) == col("rank"))
        )
        .select(
            "key",
            "start",
            "end",
            "template",
            "label",
            (size(shared_ranks) / size("wanted")).alias("containment"),
        )
    )


def _extract_bigrams(text: Column) -> Column:
    return let(extract_normalized_words(text), lambda words: word_ngrams(words, 2))


def _tokenize_templates(
    spark: SparkSession, templates: LabelledTexts
) -> list[list[str]]:
    texts = lit([text for _, text in templates]).cast("array<string>")
    return (
        spark.range(1, numPartitions=1)
        .select(transform(texts, _extract_bigrams))
        .first()[0]
    )


def _blocks(docs: DataFrame, vocabulary: list[str], stride: int) -> DataFrame:
    """Return each block's distinct tokens. Out-of-vocabulary tokens cannot affect containment and are dropped."""

    def split_into_blocks(tokens: Column) -> Column:
        def build_block(block_index: Column) -> Column:
            start = block_index * stride
            return struct(
                start.alias("start"),
                (least(start + 2 * stride, size(tokens)) + 1).alias("end"),
                array_distinct(
                    array_compact(F.slice(tokens, start + 1, 2 * stride))
                ).alias("tokens"),
            )

        return transform(
            indices(greatest(ceil(size(tokens) / stride) - 1, lit(1))), build_block
        )

    known_tokens = transform(
        _extract_bigrams(sanitized_text()),
        lambda token: when(token.isin(vocabulary), token),
    )
    doc_blocks = docs.select(
        row_key().alias("key"), let(known_tokens, split_into_blocks).alias("blocks")
    )
    return doc_blocks.select("key", inline_outer("blocks")).where(size("tokens") > 0)


def _find_phrase_positions(words: Column, phrases: LabelledTexts) -> Column:
    def find_matches(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return (words[start] == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )

        starts = F.filter(
            indices(when(array_contains(words, phrase[0]), size(words))), matches_at
        )
        return transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )

    empty_matches = array().cast("array<struct<start: int, label: string>>")
    return concat(
        empty_matches,
        *(find_matches(label, phrase.split()) for label, phrase in phrases)
    )
