"""Approximate nearest neighbour search over small sets, using Jaccard similarity.

Sets are sorted by their tokens under a random token permutation. As with MinHash, this places similar sets
close together. The sorted sets are split into blocks, and exact similarities are computed within each block.
This is repeated for several permutations and the top matches are kept. Block size is bounded regardless of
data skew, so the cost is linear in the number of sets.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    transform,
)

from apklake.session import materialize


def find_nearest_neighbours(
    items: DataFrame, count: int, n_permutations: int = 16, block_rows: int = 512
) -> DataFrame:
    """Return up to ``count`` rows per ``item``: a ``neighbour``, its rank (``place``) and its ``similarity``.

    ``items`` must have a string ``item`` column and a sorted, distinct, non-empty ``tokens`` array. Similarities
    are exact and positive. Increasing ``n_permutations`` or ``block_rows`` improves recall.
    """
    items = materialize(items)
    # Items with identical sets are interchangeable as neighbours, so only a few representatives are searched.
    copy_no = row_number().over(Window.partitionBy("tokens").orderBy("item"))
    representatives = materialize(
        items.withColumn("copy_no", copy_no).where(col("copy_no") <= count + 1)
    )
    first_copies = representatives.where(col("copy_no") <= count).withColumnRenamed(
        "item", "neighbour"
    )
    duplicate_matches = (
        items.join(representatives, "item", "left_anti")
        .join(first_copies, "tokens")
        .select(
            "item",
            col("copy_no").alias("place"),
            "neighbour",
            lit(1.0).alias("similarity"),
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_top_k_in_block(block, count) for block in _blocks(batches, block_rows))

    permuted_tokens = sort_array(
        transform("tokens", lambda token: F.hash(token, "order_no"))
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("similarity"), "neighbour")
    )
    search_matches = (
        representatives.withColumn(
            "order_no", explode(sequence(lit(1), lit(n_permutations)))
        )
        .withColumn("sort_key", permuted_tokens)
        .repartitionByRange("order_no", "sort_key")
        .sortWithinPartitions("order_no", "sort_key", "item")
        .select("order_no", "item", "tokens")
        .mapInArrow(
            search_partition, "item string, neighbour string, similarity double"
        )
        .repartition("item")
        .distinct()
        .withColumn("place", rank)
        .where(col("place") <= count)
    )
    return duplicate_matches.unionByName(search_matches).withColumn(
        "place", col("place").cast("long")
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by permutation, then into evenly sized blocks of at most ``block_rows`` rows."""
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["order_no"].to_numpy(), return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths):
            for indices in np.array_split(
                np.arange(start, start + length), -(-length // block_rows)
            ):
                yield batch.slice(indices[0], len(indices))


def _top_k_in_block(block: pa.RecordBatch, count: int) -> pa.RecordBatch:
    sizes = pc.list_value_length(block["tokens"]).to_numpy()
    tokens = pc.list_flatten(block["tokens"]).dictionary_encode()
    membership = np.zeros((block.num_rows, len(tokens.dictionary)), np.float32)
    membership[
        np.repeat(np.arange(block.num_rows), sizes), tokens.indices.to_numpy()
    ] = 1
    overlap = (membership @ membership.T).astype(np.float64)
    similarity = overlap / (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(similarity, 0)

    top_k = np.argpartition(-similarity, min(count, block.num_rows - 1), axis=1)[
        :, :count
    ]
    item_idx, top_k_idx = np.nonzero(np.take_along_axis(similarity, top_k, axis=1))
    neighbour_idx = top_k[item_idx, top_k_idx]
    return pa.record_batch(
        {
            "item": block["item"].take(item_idx),
            "neighbour": block["item"].take(neighbour_idx),
            "similarity": similarity[item_idx, neighbour_idx],
        }
    )
