"""Score texts with character n-gram models that are too large to ship with each task.

Each task holds the most frequent contexts, with all their n-grams in all languages, and scores the n-grams that depend
only on those. The rest are joined to a table of the full models, so results do not depend on which contexts are local.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from apklake.llm.batches import make_chunk_udf
from apklake.llm.expressions import indices
from apklake.llm.kneser_ney import (
    UNIFORM_PROBABILITY,
    CharNgramModel,
    ngrams_to_strings,
    iter_ngram_batches,
)
from apklake.llm.rows import left_join_lookup, sanitized_text
from apklake.operators.joins import broadcast_if_small
from apklake.session import materialize_as_table

_PARTIAL_SCORE_SCHEMA = (
    "size long, bits array<double>, grams array<string>, times array<long>"
)


@dataclass(frozen=True)
class ModelTable:
    """A table of the discounted probability (``share``) of every ``gram`` in every ``model``.

    ``model`` is an index into ``held``, the list of partial models shipped with each task.
    """

    shares: DataFrame
    held: list[CharNgramModel]
    order: int

    def score(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Add a struct of each text's ``entropies`` and ``size``, as in ``compute_cross_entropies``.

        Returns the DataFrame and the name of the struct column.
        """
        local_models = self.held
        order = self.order
        digest = unhex(sha2(sanitized_text(), 256))
        local_score_udf = make_chunk_udf(
            lambda texts: _score_with_local_models(texts, local_models, order),
            _PARTIAL_SCORE_SCHEMA,
        )
        partial_scores = docs.select(
            digest.alias("digest"), local_score_udf(sanitized_text()).alias("part")
        ).select("digest", "part.*")
        partial_scores = materialize_as_table(partial_scores.dropDuplicates(["digest"]))

        unresolved = partial_scores.select(
            "digest", explode(map_from_arrays("grams", "times")).alias("gram", "times")
        )
        resolved = unresolved.join(
            broadcast_if_small(self._bits(unresolved.select("gram").distinct())), "gram"
        )
        bit_sums = (
            F.sum(col("times") * col("bits")[model_index])
            for model_index in range(len(local_models))
        )
        remaining_bits = resolved.groupBy("digest").agg(array(*bit_sums).alias("rest"))

        def cross_entropy(local_bits: Column, model_index: Column) -> Column:
            return (
                local_bits + coalesce(col("rest")[model_index], lit(0.0))
            ) / greatest("size", lit(1))

        score_struct = struct(
            transform("bits", cross_entropy).alias("entropies"), "size"
        ).alias("scored")
        return left_join_lookup(
            docs,
            digest,
            broadcast_if_small(
                partial_scores.join(remaining_bits, "digest", "left").select(
                    "digest", score_struct
                )
            ),
        )

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram`` with its surprisal in ``bits`` under each model, using ``CharNgramModel``'s formula."""
        ngram_probs = self.shares.selectExpr(
            "gram AS piece", "false AS is_context", "model", "share"
        )
        context_probs = self.shares.selectExpr(
            "left(gram, length(gram) - 1)", "true", "model", "share"
        )
        # Sum in sorted order so that identical models tie exactly. Each list has at most one value per character.
        sorted_sum = aggregate(
            sort_array(collect_list("share")), lit(0.0), lambda acc, prob: acc + prob
        )
        prob_sums = (
            ngram_probs.union(context_probs)
            .groupBy("piece", "is_context", "model")
            .agg(sorted_sum.alias("share"))
        )
        by_model = map_from_entries(collect_list(struct("model", "share"))).alias(
            "by_model"
        )
        prob_lookup = broadcast_if_small(
            prob_sums.groupBy("piece", "is_context").agg(by_model)
        )

        lengths = range(1, self.order + 1)
        lookup_keys = (
            ngrams.withColumn("length", explode(lit(list(lengths))))
            .withColumn("is_context", explode(lit([False, True])))
            .withColumn(
                "piece", expr("left(right(gram, length), length - int(is_context))")
            )
        )
        entries = collect_list(
            struct(expr("if(is_context, -length, length)"), "by_model")
        )
        probs_by_ngram = lookup_keys.join(
            prob_lookup, ["piece", "is_context"], "left"
        ).groupBy("gram")
        probs_by_ngram = probs_by_ngram.agg(map_from_entries(entries).alias("found"))

        def surprisal(model_index: Column) -> Column:
            probability = lit(UNIFORM_PROBABILITY)
            for length in lengths:
                discounted_prob, context_mass = (
                    coalesce(col("found")[key][model_index], lit(0.0))
                    for key in (length, -length)
                )
                probability = discounted_prob + (1 - context_mass) * probability
            return -log2(probability)

        return probs_by_ngram.select(
            "gram", transform(indices(lit(len(self.held))), surprisal).alias("bits")
        )


def _score_with_local_models(
    texts: list[str], local_models: list[CharNgramModel], order: int
) -> list[tuple]:
    """Return each text's size, its locally scored bits per model, and its unresolved n-grams with their counts."""
    bits = np.zeros((len(texts), len(local_models)))
    sizes = [0] * len(texts)
    unresolved = [Counter() for _ in texts]
    for ngrams in iter_ngram_batches(texts, order):
        is_resolved = np.any(
            [model.has_contexts(ngrams.distinct) for model in local_models], axis=0
        ).all(axis=0)
        surprisals = (
            -np.log2([model.probabilities(ngrams.distinct) for model in local_models])
            * is_resolved
        )
        ngram_strings = ngrams_to_strings(ngrams.distinct)
        for row, sequence in zip(
            ngrams.texts, np.split(ngrams.sequence, ngrams.sizes.cumsum()[:-1])
        ):
            ngram_ids, counts = np.unique(sequence, return_counts=True)
            needs_lookup = ~is_resolved[ngram_ids]
            sizes[row] += len(sequence)
            bits[row] += (surprisals[:, ngram_ids] * counts).sum(axis=1)
            unresolved[row].update(
                dict(
                    zip(
                        ngram_strings[ngram_ids[needs_lookup]].tolist(),
                        counts[needs_lookup].tolist(),
                    )
                )
            )
    return [
        (size, local_bits, list(counter), list(counter.values()))
        for size, local_bits, counter in zip(sizes, bits.tolist(), unresolved)
    ]
