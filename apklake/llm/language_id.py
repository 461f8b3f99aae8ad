"""Language identification using one character n-gram model per language.

Spark counts the n-grams of all labelled documents and derives the Kneser-Ney statistics. One text in ten, selected by
hash, is also scored by *trial* models trained without it. These held-out scores calibrate the final models.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    pmod,
    right,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from apklake.llm.batches import iter_chunk_slices, make_chunk_udf
from apklake.llm.kneser_ney import (
    CharNgramModel,
    ngrams_to_strings,
    compute_cross_entropies,
    iter_ngram_batches,
)
from apklake.llm.model_table import ModelTable
from apklake.llm.rows import sanitized_text, with_struct_fields
from apklake.operators.joins import broadcast_if_small
from apklake.session import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
MAX_MODEL_NGRAMS = 1_000_000
REJECTION_RATE = 0.01

_CALIBRATION_FOLDS = 10
_LENGTH_BANDS = (32, 128, 512, 2048)
_INVERSE_TEMPERATURE_GRID = tuple(2 ** (-step / 2) for step in range(13))
_COUNT_BINS_PER_DOUBLING = 8
_LEVEL_KEY = ["lang", "is_trial", "length"]
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with an inverse temperature (``sharpness``) and cross-entropy thresholds (``limits``).

    Thresholds are indexed by language and length band. If the models are too large to ship with each task, ``table``
    holds the full models and ``models`` holds only their most frequent contexts.
    """

    languages: list[str]
    models: list[CharNgramModel]
    order: int
    sharpness: float
    limits: np.ndarray
    table: ModelTable | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

        Predicts the language with the lowest cross-entropy over the whole text, breaking ties alphabetically. The
        prediction is rejected if its cross-entropy exceeds the language's threshold or its probability is at most 0.5.
        A text that is null or has no letters gets ``und`` with score 0 and is rejected, as is every text if no language
        was trained. Only ``text`` is read, so duplicate rows get identical results. Empty input gives empty output.
        """
        local_identifier = replace(self, table=None)

        def predict_from_texts(texts: list[str]) -> list[tuple]:
            return local_identifier._guess(
                *compute_cross_entropies(
                    texts, local_identifier.models, local_identifier.order
                )
            )

        def predict_from_entropies(entropies: pa.Array, sizes: pa.Array) -> pa.Array:
            entropy_matrix = (
                entropies.flatten()
                .to_numpy()
                .reshape(-1, len(local_identifier.languages))
            )
            return pa.array(
                local_identifier._guess(entropy_matrix, sizes.to_numpy()), arrow_type
            )

        if self.table is None:
            return with_struct_fields(
                docs,
                make_chunk_udf(predict_from_texts, _PREDICTION_SCHEMA)(
                    sanitized_text()
                ),
            )
        arrow_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))
        scored, score_col = self.table.score(docs)
        predict_udf = arrow_udf(
            predict_from_entropies, _PREDICTION_SCHEMA
        ).asNondeterministic()
        return with_struct_fields(
            scored, predict_udf(col(score_col)["entropies"], col(score_col)["size"])
        ).drop(score_col)

    def _guess(self, entropies: np.ndarray, sizes: np.ndarray) -> list[tuple]:
        undetermined = (UNDETERMINED, 0.0, None, True)
        if not self.languages:
            return [undetermined] * len(sizes)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        scores = 1 / np.exp2(
            (min_entropies[:, None] - entropies) * sizes[:, None] * self.sharpness
        ).sum(axis=1)
        rejected = (
            min_entropies
            > self.limits[best_indices, np.searchsorted(_LENGTH_BANDS, sizes)]
        ) | (scores <= 0.5)
        predictions = zip(
            (self.languages[index] for index in best_indices),
            scores.tolist(),
            min_entropies.tolist(),
            rejected.tolist(),
        )
        return [
            prediction if size else undetermined
            for prediction, size in zip(predictions, sizes)
        ]


def train_identifier(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    max_grams: int = MAX_MODEL_NGRAMS,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on every row that has a ``lang`` and at least one letter in its ``text``. Rows are not deduplicated.

    No n-grams are pruned. At most ``max_grams`` are shipped with each task and the rest are looked up by a join, which
    affects only performance. About ``rejection_rate`` of the texts in a trained language will be rejected.
    """
    is_held_out = pmod(xxhash64(sanitized_text()), _CALIBRATION_FOLDS) == 0
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        sanitized_text().alias("text"),
        is_held_out.alias("is_set_aside"),
    )
    ngram_counts = materialize(_count_ngrams(labelled, order))
    probs = materialize(
        _compute_discounted_probabilities(
            materialize(_compute_kneser_ney_counts(ngram_counts, order))
        )
    )
    model_sizes = dict(probs.where("NOT is_trial").groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    fits_in_task = sum(model_sizes.values()) <= max_grams
    if not languages:
        return LanguageIdentifier([], [], order, 1.0, np.empty(0))
    local_probs = (
        probs
        if fits_in_task
        else materialize(_filter_to_top_contexts(probs, ngram_counts, order, max_grams))
    )
    final_models, trial_models = (
        _build_models(local_probs.where(col("is_trial") == is_trial), languages, order)
        for is_trial in (False, True)
    )
    lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")

    def build_model_table(is_trial: bool) -> ModelTable:
        model_probs = probs.where(col("is_trial") == is_trial).select(
            lang_index.alias("model"), "gram", "share"
        )
        return ModelTable(
            model_probs, trial_models if is_trial else final_models, order
        )

    def score_texts(texts: list[str]) -> list[tuple]:
        return list(
            zip(
                *(
                    values.tolist()
                    for values in compute_cross_entropies(texts, trial_models, order)
                )
            )
        )

    held_out = labelled.where("is_set_aside")
    score_col = "scored"
    if fits_in_task:
        scored = held_out.withColumn(
            score_col,
            make_chunk_udf(score_texts, "entropies array<double>, size long")("text"),
        )
    else:
        scored, score_col = build_model_table(is_trial=True).score(held_out)
    held_out_scores = scored.select(lang_index.alias("truth"), f"{score_col}.*")
    held_out_scores = materialize(
        held_out_scores.where("size > 0").withColumn("own", expr("entropies[truth]"))
    )
    thresholds = _compute_entropy_thresholds(
        held_out_scores, len(languages), rejection_rate
    )
    return LanguageIdentifier(
        languages,
        final_models,
        order,
        _fit_inverse_temperature(held_out_scores),
        thresholds,
        None if fits_in_task else build_model_table(False),
    )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` per ``lang``, ``is_trial`` and ``gram``. Tasks pre-aggregate a megabyte at a time."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_group = defaultdict(list)
            for row, group in enumerate(
                zip(batch["lang"].to_pylist(), batch["is_set_aside"].to_pylist())
            ):
                rows_by_group[group].append(row)
            for group, rows in rows_by_group.items():
                texts = batch["text"].take(rows)
                for ngrams in (
                    ngrams
                    for chunk in iter_chunk_slices(texts)
                    for ngrams in iter_ngram_batches(texts[chunk].to_pylist(), order)
                ):
                    ngram_strings = pa.array(
                        ngrams_to_strings(ngrams.distinct), pa.string()
                    )
                    counts = np.bincount(ngrams.sequence)
                    columns = [
                        *(pa.repeat(value, len(counts)) for value in group),
                        ngram_strings,
                        counts,
                    ]
                    yield pa.record_batch(
                        columns, ["lang", "is_set_aside", "gram", "n"]
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, is_set_aside boolean, gram string, n long"
    )
    model_counts = partial_counts.withColumn("is_trial", explode(lit([False, True])))
    model_counts = model_counts.where("NOT (is_trial AND is_set_aside)")
    return model_counts.groupBy("lang", "is_trial", "gram").agg(F.sum("n").alias("n"))


def _compute_kneser_ney_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with continuation counts (distinct preceding characters) and each context's ``total``."""
    suffixes = array(
        *(right("gram", lit(length)) for length in range(2, order + 1))
    ).cast("array<string>")
    distinct_suffixes = ngram_counts.select(
        "lang", "is_trial", explode(suffixes).alias("extended")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", "is_trial", expr("substr(extended, 2) AS gram")
    ).agg(F.count("*").alias("n"))
    context = expr("left(gram, length(gram) - 1)")
    counts = ngram_counts.union(continuation_counts).withColumns(
        {"length": F.length("gram"), "context": context}
    )
    # Window partitions are bounded: a context has at most one row per character.
    return counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("lang", "is_trial", "context"))
    )


def _compute_discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Return each model's n-grams with their discounted probability, ``share``.

    The discount for each n-gram order is estimated from the number of n-grams with counts of one and two.
    """
    n_singletons, n_doubletons = (count_if(col("n") == count) for count in (1, 2))
    discount = least(
        greatest(
            n_singletons / greatest(n_singletons + 2 * n_doubletons, lit(1)), lit(0.1)
        ),
        lit(0.9),
    )
    discounts = broadcast_if_small(
        counts.groupBy(*_LEVEL_KEY).agg(discount.alias("discount"))
    )
    discounted_prob = expr("(n - discount) / total").alias("share")
    return counts.join(discounts, _LEVEL_KEY).select(
        "lang", "is_trial", "context", "gram", discounted_prob
    )


def _filter_to_top_contexts(
    probs: DataFrame, ngram_counts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Keep all rows of the most frequent contexts, limiting the final models to ``max_grams`` n-grams in total."""
    contexts = array(
        *(substring("gram", order - length, length) for length in range(order))
    )
    by_context = (
        ngram_counts.where("NOT is_trial")
        .select(explode(contexts).alias("context"), "n")
        .groupBy("context")
    )
    context_bins = by_context.agg(
        floor(log2(F.sum("n")) * _COUNT_BINS_PER_DOUBLING).alias("count_class")
    )
    binned = probs.join(broadcast_if_small(context_bins), "context")
    bins_desc, bin_sizes = zip(
        *sorted(binned.where("NOT is_trial").groupBy("count_class").count().collect())[
            ::-1
        ]
    )
    cutoff_bin = [*bins_desc, -1][
        np.searchsorted(np.cumsum(bin_sizes), max_grams, side="right")
    ]
    return binned.where(col("count_class") > cutoff_bin)


def _build_models(
    probs: DataFrame, languages: list[str], order: int
) -> list[CharNgramModel]:
    probs_by_lang = defaultdict(dict)
    for batch in probs.select("lang", "gram", "share").toArrow().to_batches():
        for lang, ngram, prob in zip(*(column.to_pylist() for column in batch.columns)):
            probs_by_lang[lang][ngram] = prob
    return [CharNgramModel(probs_by_lang[lang], order) for lang in languages]


def _fit_inverse_temperature(held_out_scores: DataFrame) -> float:
    """Grid-search the log-likelihood scaling factor that minimises the log loss on the held-out texts."""

    def log_loss(inverse_temperature: float) -> Column:
        def logit(entropy: Column) -> Column:
            return (
                (array_min("entropies") - entropy) * col("size") * inverse_temperature
            )

        normalizer = aggregate(
            "entropies", lit(0.0), lambda acc, entropy: acc + F.pow(2, logit(entropy))
        )
        # Clip the per-text loss so that one long, mislabelled text cannot flatten all scores.
        return F.round(F.sum(least(log2(normalizer) - logit(col("own")), lit(20))), 6)

    losses = held_out_scores.agg(*map(log_loss, _INVERSE_TEMPERATURE_GRID)).first()
    return _INVERSE_TEMPERATURE_GRID[np.argmin([loss or 0.0 for loss in losses])]


def _compute_entropy_thresholds(
    held_out_scores: DataFrame, n_languages: int, rejection_rate: float
) -> np.ndarray:
    """Return the cross-entropy rejection threshold for each language and length band.

    A band with too few texts to estimate the quantile falls back to the language's overall threshold, which is
    loosened more for smaller samples.
    """
    band = sum((col("size") > edge).cast("int") for edge in _LENGTH_BANDS)
    # Rounding leaves few distinct values, which bounds the aggregation state of the exact percentile.
    threshold = percentile(ceil(col("own") * 100) / 100, 1 - rejection_rate)
    band_stats = (
        held_out_scores.withColumn("band", band)
        .rollup("truth", "band")
        .agg(F.count("*"), threshold)
        .dropna(subset="truth")
    )
    thresholds = np.full((n_languages, len(_LENGTH_BANDS) + 1), np.inf)
    for lang_index, band, n_texts, threshold in sorted(
        band_stats.collect(), key=lambda row: row.band is not None
    ):
        if band is None:
            thresholds[lang_index] = threshold * (1 + 3 / n_texts)
        elif n_texts * rejection_rate >= 1:
            thresholds[lang_index, band] = threshold
    return thresholds
