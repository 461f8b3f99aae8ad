"""Detection of evaluation benchmark contamination in training documents."""

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from apklake.llm.batches import make_row_udf
from apklake.llm.expressions import let, extract_normalized_words, word_ngrams
from apklake.llm.rows import (
    left_join_lookup,
    row_key,
    sanitized_text,
    with_struct_fields,
)
from apklake.llm.wu_manber import Words, build_searchers_by_length
from apklake.operators.joins import broadcast_if_small
from apklake.session import materialize

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 200_000

_HITS_SCHEMA = "hit_spans array<struct<start: long, end: long>>, item_ids array<string>"
# Byte-level equivalent of ``extract_normalized_words``: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """Search each document for every ``width``-word window of the benchmark (columns ``item_id`` and ``text``).

    Shorter items are matched in full, and items with no words are ignored. Matching ignores ASCII case and
    punctuation. Adds ``n_words``, ``hit_spans`` (merged, zero-based, end-exclusive word ranges), ``n_hit`` (the number
    of words in those spans), ``item_ids`` (distinct, sorted as strings) and ``contaminated``. An item with a null id
    still matches but is omitted from ``item_ids``. Null text has no words, text is never truncated, duplicate rows get
    identical results, and an empty benchmark matches nothing.

    The lookup tables are shipped to the executors, so they are limited to about ``windows_per_pass`` windows. A larger
    benchmark is hash-partitioned across multiple scans, and every scan except the last keeps only its hits.
    """
    windows = materialize(build_benchmark_windows(benchmark, width))
    n_passes = max(1, math.ceil(windows.count() / windows_per_pass))
    *earlier_partitions, last_partition = (
        windows.where(pmod(xxhash64("window", "item_id"), n_passes) == n)
        for n in range(n_passes)
    )
    text = sanitized_text().cast("binary")
    no_hits = lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")

    def find_hits(partition: DataFrame) -> DataFrame:
        search_results = docs.select(
            row_key().alias("key"), _search(partition)(text, no_hits).alias("found")
        )
        contaminated = search_results.where("found.contaminated")
        return materialize(
            contaminated.select(
                "key", struct("found.hit_spans", "found.item_ids").alias("hits")
            )
        )

    if not earlier_partitions:
        return with_struct_fields(docs, _search(last_partition)(text, no_hits))
    hits = (
        reduce(DataFrame.union, map(find_hits, earlier_partitions))
        .groupBy("key")
        .agg(collect_set("hits"))
    )
    joined, earlier_hits = left_join_lookup(docs, row_key(), broadcast_if_small(hits))
    return with_struct_fields(joined, _search(last_partition)(text, earlier_hits)).drop(
        earlier_hits
    )


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct pairs of ``window`` (space-joined words) and ``item_id``."""

    def to_windows(words: Column) -> Column:
        is_short = size(words).between(1, width)
        return when(is_short, array(array_join(words, " "))).otherwise(
            word_ngrams(words, width)
        )

    item_id = col("item_id").cast("string").alias("item_id")
    return benchmark.select(
        explode(let(extract_normalized_words(sanitized_text()), to_windows)).alias(
            "window"
        ),
        item_id,
    ).distinct()


def _search(windows: DataFrame) -> Callable[..., Column]:
    """Build a UDF that searches a text's bytes for ``windows`` and merges in the hits from earlier passes."""
    item_ids_by_window: dict[Words, list[str | None]] = {}
    interned_words: dict[bytes, bytes] = {}
    for window, item_id in windows.collect():
        item_ids_by_window.setdefault(
            tuple(
                interned_words.setdefault(word, word)
                for word in window.encode().split()
            ),
            [],
        ).append(item_id)
    searchers = build_searchers_by_length(item_ids_by_window)

    def search_text(text: bytes, earlier_hits: list[dict] | None) -> dict:
        words = tuple(text.translate(_NORMALIZATION_TABLE).split())
        matches = [
            occurrence
            for searcher in searchers
            for occurrence in searcher.occurrences(words)
        ]
        spans = [(start, start + len(window)) for start, window in matches]
        item_ids = {
            item_id
            for window in {window for _, window in matches}
            for item_id in item_ids_by_window[window]
        }
        for hits in earlier_hits or ():
            spans += [(span["start"], span["end"]) for span in hits["hit_spans"]]
            item_ids.update(hits["item_ids"])
        spans = _merge_spans(spans)
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in spans),
            "hit_spans": spans,
            "item_ids": sorted(item_ids - {None}),
            "contaminated": bool(spans),
        }

    return make_row_udf(
        search_text, f"n_words long, n_hit long, {_HITS_SCHEMA}, contaminated boolean"
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
