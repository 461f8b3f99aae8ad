"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each document has a raw score (its Bradley-Terry *strength*) that is linear in its text features, and
P(a is preferred to b) = sigmoid(strength_a - strength_b). Preferences only determine score differences, so the
decision threshold is calibrated after training, at a quantile of the raw scores of the whole corpus.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    xxhash64,
)

from apklake.llm.batches import make_row_udf
from apklake.llm.rows import sanitized_text
from apklake.session import materialize

MAX_LABELLED_ROWS = 20_000
MAX_PAIRS = 100_000

_BINS_PER_UNIT = 256
_MAX_RAW_SCORE = 64.0
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>{}^~\\",
    "|",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    dtype=np.int64,
)


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model. The raw score is the dot product of ``weights`` and the features minus ``centre``."""

    centre: np.ndarray
    weights: np.ndarray

    def strength(self) -> Column:
        def compute_raw_score(text: bytes) -> float:
            raw_score = math.fsum((text_features(text) - self.centre) * self.weights)
            return min(max(raw_score, -_MAX_RAW_SCORE), _MAX_RAW_SCORE)

        return make_row_udf(compute_raw_score, "double")(
            sanitized_text().cast("binary")
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and its decision ``threshold``. ``quantile`` is the fraction of the corpus below the threshold."""

    ranker: Ranker
    quantile: float
    threshold: float

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being preferred to a document at the threshold, and ``predicted``.

        ``predicted`` is 1 when ``score >= 0.5``, so ties at the threshold all pass. The score depends only on the
        full text, with null treated as empty, so identical texts get the same score. Empty input gives empty output.
        """
        scored_df = docs.withColumn(
            "score", 1 / (1 + exp(self.threshold - self.ranker.strength()))
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_rows: int = MAX_LABELLED_ROWS,
) -> QualityClassifier:
    """Train a classifier that rejects at most the lowest-scoring ``quantile`` of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The ranker is fitted on at most ``max_rows`` labelled
    documents. The quantile is computed over all documents; if omitted, it is chosen to minimise misclassifications
    over all labels. Null labels, conflicting labels and labels with no matching document are ignored. Unless both
    classes are present, every document scores 0.5 and passes.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    ranker = fit_ranker(docs, build_preference_pairs(labels, max_rows))
    return QualityClassifier(
        ranker,
        *_compute_rejection_threshold(
            _build_score_histogram(docs, labels, ranker), quantile
        ),
    )


def build_preference_pairs(
    labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS, rivals: int = 8
) -> DataFrame:
    """Return ``winner`` and ``loser`` id pairs for a sample of at most ``max_rows`` documents.

    Each sampled document appears in at least ``rivals`` pairs with documents of the opposite label, if any exist.
    """

    def sample_ids(label: int) -> np.ndarray:
        ids = (
            labels.where(col("quality") == label)
            .select(col("doc_id").cast("long"))
            .dropna()
        )
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_rows // 2)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    n_anchors = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    anchor_idx, offset = np.divmod(np.arange(n_anchors * rivals), rivals)
    pairs = pa.table(
        {
            "winner": positive_ids.take(anchor_idx, mode="wrap"),
            "loser": negative_ids.take(anchor_idx + offset, mode="wrap"),
        }
    )
    return labels.sparkSession.createDataFrame(pairs, "winner long, loser long")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on the feature differences of ``winner`` and ``loser`` pairs.

    At most ``max_pairs`` pairs are sampled by hash. Pairs that reference a missing document are ignored. If several
    texts have the same id, only one of them is used.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = materialize(
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(max_pairs)
    )
    doc_ids_df = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features = make_row_udf(text_features, "array<double>")(
        sanitized_text().cast("binary")
    )
    features_df = docs.join(broadcast(doc_ids_df), "doc_id", "left_semi").select(
        "doc_id", features.alias("features")
    )
    features_table = (
        features_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    features_by_id = dict(
        zip(features_table["doc_id"].to_pylist(), features_table["features"].to_numpy())
    )
    valid_pairs = [
        pair for pair in pairs.collect() if features_by_id.keys() >= set(pair)
    ]
    pair_features = np.array(
        [
            (features_by_id[winner], features_by_id[loser])
            for winner, loser in valid_pairs
        ]
    )
    if not len(pair_features):
        return Ranker(text_features(b""), np.zeros_like(text_features(b"")))
    feature_diffs = pair_features[:, 0] - pair_features[:, 1]
    # Floor the standard deviation so that near-constant features do not get very large weights.
    scale = np.maximum(pair_features.std(axis=(0, 1)), 0.05)
    return Ranker(
        pair_features.mean(axis=(0, 1)),
        _minimise_logistic_loss(feature_diffs / scale, l2_penalty) / scale,
    )


def text_features(text: bytes) -> np.ndarray:
    """Extract language-agnostic features that indicate low-quality text.

    Each ratio is included along with its square root, which lets a linear model respond almost as strongly to a
    small amount of noise as to a large amount.
    """
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = np.array(
        [
            *(
                _BYTE_CLASS_MATRIX
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / max(len(text), 1)
            ),
            sum(map(operator.eq, words, words[1:])) / n_words,
            (len(words) - len(set(words))) / n_words,
            (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
            / n_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
            np.count_nonzero(word_lengths <= 3) / n_words,
            np.count_nonzero(word_lengths > 20) / n_words,
        ]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log1p([len(words), word_lengths.sum() / n_words])]
    )


def _minimise_logistic_loss(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise L2-regularised logistic loss using Newton's method with backtracking line search."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    while True:
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - error_prob @ feature_diffs / n_pairs
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs / n_pairs + l2_penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        prev_loss = compute_loss(weights)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - compute_loss(weights) < 1e-12:
            return weights


def _build_score_histogram(
    docs: DataFrame, labels: DataFrame, ranker: Ranker
) -> pa.Table:
    """Count documents and labels per raw score bin, keyed by the bin's lower ``edge``.

    Raw scores are clipped, so the number of bins is bounded.
    """
    bin_edge = floor(ranker.strength() * _BINS_PER_UNIT) / _BINS_PER_UNIT
    grouped = (
        docs.select("doc_id", bin_edge.alias("edge"))
        .join(labels, "doc_id", "left")
        .groupBy("edge")
    )
    count_exprs = (
        count("*").alias("n"),
        expr("count_if(quality = 1) AS good"),
        expr("count_if(quality = 0) AS bad"),
    )
    return grouped.agg(*count_exprs).toArrow().sort_by("edge")


def _compute_rejection_threshold(
    histogram: pa.Table, quantile: float | None
) -> tuple[float, float]:
    """Return the fraction of the corpus to reject and the raw score threshold at that quantile."""
    if not histogram.num_rows:
        return 0.0, 0.0
    edges, n_docs, n_positive, n_negative = (
        column.to_numpy() for column in histogram.columns
    )
    fraction_below = (n_docs.cumsum() - n_docs) / n_docs.sum()
    if quantile is None:
        n_errors = n_positive.cumsum() - n_positive + n_negative[::-1].cumsum()[::-1]
        best_bins = np.flatnonzero(n_errors == n_errors.min())
        midpoint = (edges[best_bins[0]] + edges[best_bins[-1]]) / 2
        quantile = fraction_below[
            best_bins[np.searchsorted(edges[best_bins], midpoint)]
        ]
    first_accepted_bin = np.searchsorted(fraction_below, quantile, side="right") - 1
    # Place the threshold midway between the last rejected bin and the first accepted bin.
    gap_start = (
        edges[first_accepted_bin - 1] + 1 / _BINS_PER_UNIT
        if first_accepted_bin
        else edges[0]
    )
    return (
        float(fraction_below[first_accepted_bin]),
        float(gap_start + edges[first_accepted_bin]) / 2,
    )
