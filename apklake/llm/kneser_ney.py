"""Character n-gram extraction and an interpolated Kneser-Ney language model backed by sorted hash arrays.

Each n-gram is an array row of code points. Text is lowercased, and every run of characters other than letters and
marks is collapsed to one space, so digits, punctuation and layout do not affect language identification.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

# Longer texts are processed in chunks of this size to bound memory usage. The context resets at each chunk.
PIECE_CHARS = 2**20
UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramBatch:
    """Dictionary-encoded n-grams of ``texts``: ``distinct`` values, a ``sequence`` of indices and per-text ``sizes``."""

    texts: list[int]
    distinct: np.ndarray
    sequence: np.ndarray
    sizes: np.ndarray


def iter_ngram_batches(texts: Sequence[str], order: int) -> Iterator[NgramBatch]:
    """Yield batches with one n-gram ending at each character, skipping texts that contain no letters."""
    pending, start = [
        index for index, text in enumerate(texts) if any(map(str.isalpha, text))
    ], 0
    while pending:
        yield NgramBatch(
            pending,
            *_extract_ngrams(
                [texts[index][start : start + PIECE_CHARS] for index in pending], order
            ),
        )
        start += PIECE_CHARS
        pending = [index for index in pending if len(texts[index]) > start]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


class SortedHashMap:
    """Maps 64-bit hashes to summed values, using two arrays sorted by hash and binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._hashes, slots = np.unique(hashes, return_inverse=True)
        self._sums = np.bincount(slots, values)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sum for each hash, or 0 if the hash is missing."""
        if not len(self._hashes):
            return np.zeros(len(hashes))
        slots = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[slots] == hashes, self._sums[slots], 0.0)


class CharNgramModel:
    """Interpolated character model: P(c | context) = d(context + c) + backoff(context) * P(c | context[1:]).

    The discounted probability d is the n-gram's discounted count divided by its context's total, and the backoff weight
    is 1 minus the sum of d over the context. The shortest context backs off to a uniform distribution over all code
    points. The probability mass of pruned n-grams goes to the shorter context, so each distribution still sums to 1.
    """

    def __init__(self, discounted_probs: dict[str, float], order: int):
        self._levels = []
        for length in range(1, order + 1):
            level = dict(
                sorted(
                    entry
                    for entry in discounted_probs.items()
                    if len(entry[0]) == length
                )
            )
            ngrams = to_code_points("".join(level)).reshape(-1, length)
            values = np.array(list(level.values()))
            self._levels.append(
                (
                    SortedHashMap(hash_ngrams(ngrams), values),
                    SortedHashMap(hash_ngrams(ngrams[:, :-1]), values),
                )
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probs = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for length, (ngram_probs, context_mass) in enumerate(self._levels, 1):
            backoff_weight = 1 - context_mass.get(hash_ngrams(ngrams[:, -length:-1]))
            probs = (
                ngram_probs.get(hash_ngrams(ngrams[:, -length:]))
                + backoff_weight * probs
            )
        return probs

    def has_contexts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask, indexed by length and n-gram, of the contexts for which the model has probability mass."""
        levels = enumerate(self._levels, 1)
        return np.array(
            [
                context_mass.get(hash_ngrams(ngrams[:, -length:-1])) > 0
                for length, (_, context_mass) in levels
            ]
        )


def compute_cross_entropies(
    texts: list[str], models: list[CharNgramModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character by text and model, and each text's character count. Both are 0 if it has no letters."""
    bits = np.zeros((len(texts), len(models)))
    char_counts = np.zeros(len(texts), np.int64)
    for batch in iter_ngram_batches(texts, order):
        is_nonempty = batch.sizes > 0
        rows = np.array(batch.texts)[is_nonempty]
        starts = (batch.sizes.cumsum() - batch.sizes)[is_nonempty]
        char_counts[rows] += batch.sizes[is_nonempty]
        for column, model in enumerate(models):
            bits[rows, column] -= np.add.reduceat(
                np.log2(model.probabilities(batch.distinct))[batch.sequence], starts
            )
    return bits / np.maximum(char_counts, 1)[:, None], char_counts


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngrams_to_strings(ngrams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel()


def _extract_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded = [f"{' ' * (order - 1)}{text} " for text in texts]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    symbols = _normalize_code_points(to_code_points("".join(padded)))
    is_predicted = symbols != _SPACE
    is_predicted[1:] |= symbols[:-1] != _SPACE
    keep_mask = is_predicted.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    keep_mask[-1] = True

    windows = sliding_window_view(symbols[keep_mask], order)
    positions = np.flatnonzero(is_predicted[keep_mask][order - 1 :])
    sequence, hashes = pd.factorize(hash_ngrams(windows)[positions], size_hint=2**15)
    distinct_positions = np.empty(len(hashes), np.int64)
    distinct_positions[sequence] = positions
    return (
        windows[distinct_positions],
        sequence,
        np.add.reduceat(is_predicted, starts, dtype=np.int64),
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), _SPACE, "<u4")
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[code_points]
