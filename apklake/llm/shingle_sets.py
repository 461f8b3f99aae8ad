"""Build each document's word shingle set, pruned to the shingles it shares with other documents.

A corpus has about as many shingles as words, so one Spark row per shingle would be several times larger than the
text. Instead, *postings*, or (shingle, set) pairs, are shuffled as packed arrays, one per bucket.

A shingle is a 64-bit hash, and a set is identified by its 64-bit digest and its size. Exact duplicates therefore map
to the same set from the start.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from apklake.llm.batches import iter_chunk_slices, apply_per_group, release_memory
from apklake.llm.rows import row_key, sanitized_text
from apklake.session import materialize_as_table

SET_KEY = ["digest", "size"]
POSTINGS_PER_BUCKET = 2_000_000
MAX_HOT_SHINGLES = 100_000

_TEXT_BYTES_PER_CHUNK = 8 * 2**20
_LOCAL_FREQUENCY_THRESHOLD = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_TYPES = {
    "shingle": np.int64,
    "digest": np.int64,
    "size": np.int32,
    "frequency": np.int32,
}

Postings = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. ``members`` has ``key``, ``digest`` and ``size`` for each input row.

    ``shared`` has a unique ``node``, ``digest``, ``size`` and ``shingles`` for each distinct set that could be
    similar to another. ``shingles`` lists only those that also occur in another set, in a global order of ascending
    frequency. ``core`` is a hash of that list.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> ShingleSets:
    """Build the sets in two scans: one to size the buckets and find hot shingles, and one to count shingles exactly."""
    texts_df = docs.select(
        row_key().alias("key"), sanitized_text().cast("binary").alias("text")
    )
    members_df = materialize_as_table(_compute_set_stats(texts_df, shingle_size))
    n_postings = members_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(n_postings / POSTINGS_PER_BUCKET))
    shared_df = _find_shared_shingles(
        texts_df.select("text"),
        shingle_size,
        threshold,
        _find_hot_shingles(members_df),
        n_buckets,
    )
    nodes_df = shared_df.withColumns(
        {"node": monotonically_increasing_id(), "core": xxhash64("shingles")}
    )
    return ShingleSets(members_df.drop("frequent"), materialize_as_table(nodes_df))


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all word n-grams. A text shorter than ``shingle_size`` is one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_size = min(shingle_size, len(words))
    shingles = word_hashes[: len(words) - shingle_size + 1]
    for offset in range(1, shingle_size):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[_is_run_start(shingles)]


def _compute_set_stats(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's set digest and size. The first row of each chunk also holds its ``frequent`` shingles."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, set_keys, sets_by_key in _iter_set_chunks(batches, shingle_size):
            shingles, counts = np.unique(
                np.concatenate(list(sets_by_key.values())), return_counts=True
            )
            is_frequent = counts >= _LOCAL_FREQUENCY_THRESHOLD
            shingle_counts = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "n"]
            )
            frequent = pa.ListArray.from_arrays(
                [0] + [len(shingle_counts)] * len(chunk), shingle_counts
            )
            digests, sizes = zip(*set_keys)
            columns = [
                chunk["key"],
                pa.array(digests, pa.int64()),
                pa.array(sizes, pa.int32()),
                frequent,
            ]
            yield pa.record_batch(columns, ["key", *SET_KEY, "frequent"])

    key_type = texts_df.schema["key"].dataType.simpleString()
    output_schema = f"key {key_type}, digest long, size int, frequent array<struct<shingle: long, n: long>>"
    return texts_df.mapInArrow(compute_batch_stats, output_schema)


def _find_hot_shingles(members_df: DataFrame) -> pd.Series:
    """Return the most frequent shingles, each with a conservative estimate of how many sets contain it.

    The choice of hot shingles affects only load balancing, not correctness.
    """
    estimated_frequency = least(F.sum("n"), lit(2**31 - 1)).alias("n")
    counts_df = (
        members_df.select(inline("frequent"))
        .groupBy("shingle")
        .agg(estimated_frequency)
    )
    hot_shingles = (
        counts_df.orderBy(desc("n"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    return pd.Series(hot_shingles["n"].to_numpy(), hot_shingles["shingle"].to_numpy())


def _find_shared_shingles(
    texts_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    hot_shingles: pd.Series,
    n_buckets: int,
) -> DataFrame:
    def build_postings(sets_by_key: dict) -> pa.Table:
        """Build postings partitioned by shingle. Hot shingles need no counting, so they are salted to avoid skew."""
        digests, sizes = zip(*sets_by_key)
        shingle = np.concatenate(list(sets_by_key.values()))
        digest = np.repeat(digests, sizes)
        partition_keys = np.where(
            hot_shingles.index.get_indexer(shingle) >= 0, shingle ^ digest, shingle
        )
        postings = {
            "shingle": shingle,
            "digest": digest,
            "size": np.array(sizes, np.int32).repeat(sizes),
        }
        return _partition_postings(postings, partition_keys, n_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, sets_by_key in _iter_set_chunks(batches, shingle_size):
            yield from build_postings(sets_by_key).to_batches()

    def count_shingles(bucket: pa.Table) -> pa.Table:
        """Add shingle frequencies, drop shingles that occur in only one set, and repartition by set digest."""
        postings = _unpack_postings(bucket)
        sorted_shingles = np.sort(postings["shingle"])
        is_repeated = (
            pd.Series(postings["shingle"])
            .isin(
                np.append(
                    sorted_shingles[~_is_run_start(sorted_shingles)], hot_shingles.index
                )
            )
            .to_numpy()
        )
        postings = _sort_postings(
            _take_postings(postings, is_repeated), "shingle", *SET_KEY
        )
        # Deduplicate: identical texts in different chunks emit the same postings.
        postings = _take_postings(postings, _is_run_start(*postings.values()))
        _, run_lengths = _find_runs(postings["shingle"])
        estimated_frequency = hot_shingles.reindex(
            postings["shingle"], fill_value=0
        ).to_numpy()
        postings["frequency"] = np.where(
            estimated_frequency > 0,
            estimated_frequency,
            np.repeat(run_lengths, run_lengths),
        )
        postings = _take_postings(postings, postings["frequency"] > 1)
        return _partition_postings(postings, postings["digest"], n_buckets)

    def assemble_sets(bucket: pa.Table) -> pa.Table:
        """Group postings by set. Prune sets whose shared fraction is below ``threshold``, as they cannot match."""
        postings = _sort_postings(_unpack_postings(bucket), *SET_KEY)
        starts, run_lengths = _find_runs(postings["digest"], postings["size"])
        sizes = postings["size"][starts]
        is_candidate = (
            run_lengths * threshold.denominator
            >= sizes.astype(np.int64) * threshold.numerator
        )
        candidate_postings = _sort_postings(
            _take_postings(postings, np.repeat(is_candidate, run_lengths)),
            *SET_KEY,
            "frequency",
            "shingle",
        )
        shingles = pa.ListArray.from_arrays(
            np.append(0, run_lengths[is_candidate].cumsum()).astype(np.int32),
            candidate_postings["shingle"],
        )
        return pa.table(
            {
                "digest": postings["digest"][starts][is_candidate],
                "size": sizes[is_candidate],
                "shingles": shingles,
            }
        )

    postings_schema = "bucket int, shingle binary, digest binary, size binary"
    counted_df = apply_per_group(
        texts_df.mapInArrow(emit_postings, postings_schema).groupBy("bucket"),
        count_shingles,
        f"{postings_schema}, frequency binary",
    )
    return apply_per_group(
        counted_df.groupBy("bucket"),
        assemble_sets,
        "digest long, size int, shingles array<long>",
    )


def _iter_set_chunks(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, list, dict]]:
    """Yield each chunk of rows, the (digest, size) set key of each row, and the distinct sets by key."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK)
    ):
        sets = [hash_shingles(text, shingle_size) for text in chunk["text"].to_pylist()]
        set_keys = [
            (
                int.from_bytes(xxhash.xxh3_64_digest(shingles), signed=True),
                len(shingles),
            )
            for shingles in sets
        ]
        yield chunk, set_keys, dict(zip(set_keys, sets))
        release_memory()


def _partition_postings(
    postings: Postings, partition_keys: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack postings into one row per non-empty ``bucket``. Each set's postings stay contiguous to compress well."""
    buckets = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.lexsort([postings["digest"], buckets])
    starts, _ = _find_runs(buckets[order])
    offsets = np.append(starts, len(order))
    columns = {"bucket": buckets[order[starts]].astype(np.int32)}
    for name, values in postings.items():
        values = values.astype(_COLUMN_TYPES[name], copy=False)[order]
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(pa.binary())
    return pa.table(columns)


def _unpack_postings(bucket: pa.Table) -> Postings:
    names = [name for name in bucket.column_names if name != "bucket"]
    return {
        name: np.frombuffer(b"".join(bucket[name].to_pylist()), _COLUMN_TYPES[name])
        for name in names
    }


def _take_postings(postings: Postings, indexer: np.ndarray) -> Postings:
    return {name: values[indexer] for name, values in postings.items()}


def _sort_postings(postings: Postings, *sort_keys: str) -> Postings:
    return _take_postings(
        postings, np.lexsort([postings[name] for name in reversed(sort_keys)])
    )


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(_is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))
