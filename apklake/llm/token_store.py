"""Store a tokenized corpus as compressed shard files that can be read and searched without decompression.

The store is a single sequence of token ids: documents in ascending ``doc_id`` order, each terminated by an end token.
Its folder contains the shard files under ``shards`` and a Parquet ``manifest`` with each shard's start offset.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apklake.llm.batches import iter_chunk_slices
from apklake.llm.piecewise_encoder import PiecewiseEncoder
from apklake.llm.rows import sanitized_text
from apklake.llm.token_shards import TokenShard
from apklake.llm.vocabularies import TOKEN_ID_DTYPE, read_vocabulary
from apklake.session import materialize
from apklake.sources.filesystem import Folder, resolve_filesystem, write_file_atomically

TOKENS_PER_SHARD = 2**22

_TEXT_BYTES_PER_CHUNK = 2 * 2**20
_WRITE_RESULT_SCHEMA = (
    "file string, slice int, start long, n_documents long, n_tokens long"
)


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = TOKENS_PER_SHARD,
    ) -> None:
        """Tokenize ``docs`` into a new store, flushing a shard after the document that reaches ``shard_tokens``.

        Documents are never split or deduplicated. Null text produces only the end token. Null ids sort last, ties on
        id are broken by a hash of the text, other columns are ignored, and empty input produces an empty store.

        Shard files are named by content hash and written atomically, so task retries are idempotent. The manifest is
        written last, and only the files it lists belong to the store.
        """
        if Folder(self.spark, f"{self.folder}/manifest").exists():
            raise FileExistsError(f"{self.folder} already holds a token store")
        texts = docs.select(
            col("doc_id").cast("long"), sanitized_text().cast("binary").alias("text")
        )
        sort_keys = asc_nulls_last("doc_id"), col("tie")
        sorted_docs = (
            texts.withColumn("tie", xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = materialize(
            sorted_docs.mapInArrow(
                self._writer(tokenizer_file, end_id, shard_tokens), _WRITE_RESULT_SCHEMA
            )
        )

        # The unpartitioned window is safe because its input has only one row per partition.
        partition_offset = F.sum("size").over(Window.orderBy("slice")) - col("size")
        offsets = (
            shards.groupBy("slice")
            .agg(F.sum("n_tokens").alias("size"))
            .select("slice", partition_offset.alias("before"))
        )
        shards_with_offsets = shards.join(offsets, "slice")
        manifest = shards_with_offsets.selectExpr(
            "file", "before + start AS start", "n_documents", "n_tokens"
        )
        manifest.write.parquet(f"{self.folder}/manifest")

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32), including end tokens."""

        def read_documents(shard: TokenShard, shard_start: int) -> Iterator[list]:
            token_ids = [
                ids.tobytes() for ids in np.split(shard.tokens(), shard.starts[1:])
            ]
            yield [shard.doc_ids, shard_start + shard.starts, shard.lengths, token_ids]

        return self._ask(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[start, stop)``, reading only overlapping shards."""

        def read_range(shard: TokenShard, shard_start: int) -> Iterator[list]:
            return (
                [shard_start + positions, ids]
                for positions, ids in shard.tokens_in(
                    start - shard_start, stop - shard_start
                )
            )

        overlapping_shards = self.manifest.where(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return self._ask(overlapping_shards, read_range, "position long, token_id long")

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Return ``token_id`` and ``count`` for each of the given ids, using rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: TokenShard, _: int) -> Iterator[list]:
            yield [unique_ids, list(map(shard.count, unique_ids))]

        schema = "token_id long, count long"
        zero_counts = self.spark.createDataFrame(
            [(token_id, 0) for token_id in unique_ids], schema
        )
        shard_counts = self._ask(self.manifest, count_tokens, schema)
        return (
            shard_counts.union(zero_counts)
            .groupBy("token_id")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and in-document ``offset`` for every occurrence, using select queries."""

        def find_occurrences(shard: TokenShard, shard_start: int) -> Iterator[list]:
            doc_starts = shard.starts
            for positions in shard.occurrences(token_id):
                doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
                yield [
                    shard_start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - doc_starts[doc_indices],
                ]

        return self._ask(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    @property
    def _shard_folder(self) -> str:
        return f"{Folder(self.spark, self.folder).uri}/shards"

    def _writer(self, tokenizer_file: str, end_id: int, shard_tokens: int) -> Callable:
        tokenizer = self.spark.sparkContext.broadcast(
            {"definition": read_vocabulary(tokenizer_file)}
        )
        shards_uri = self._shard_folder
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        schema = _ddl_to_arrow_schema(_WRITE_RESULT_SCHEMA)

        def get_encoder() -> PiecewiseEncoder:
            """Cache the encoder on the broadcast value, so a Python worker reuses its encoded pieces across tasks."""
            if "encoder" not in tokenizer.value:
                tokenizer.value["encoder"] = PiecewiseEncoder(
                    tokenizer.value["definition"]
                )
            return tokenizer.value["encoder"]

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenShard]:
            buffered_docs, n_tokens = [], 0
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK)
            ):
                for doc_id, ids in zip(
                    rows["doc_id"].to_pylist(),
                    get_encoder().encode(rows["text"].to_pylist()),
                ):
                    buffered_docs.append((doc_id, np.concatenate([ids, end_token])))
                    n_tokens += len(ids) + 1
                    if n_tokens >= shard_tokens:
                        yield TokenShard.build(*zip(*buffered_docs))
                        buffered_docs, n_tokens = [], 0
            if buffered_docs:
                yield TokenShard.build(*zip(*buffered_docs))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = resolve_filesystem(shards_uri)
            partition_id = TaskContext.get().partitionId()
            start = 0
            for shard_index, shard in enumerate(build_shards(batches)):
                content = shard.to_bytes()
                file_name = f"{partition_id:06d}-{shard_index:05d}-{hashlib.sha256(content).hexdigest()[:16]}.wm"
                write_file_atomically(filesystem, f"{folder}/{file_name}", content)
                yield pa.record_batch(
                    [
                        [file_name],
                        [partition_id],
                        [start],
                        [len(shard.lengths)],
                        [shard.n_tokens],
                    ],
                    schema=schema,
                )
                start += shard.n_tokens

        return write_partition

    def _ask(
        self,
        manifest: DataFrame,
        query_fn: Callable[..., Iterator[list]],
        output_schema: str,
    ) -> DataFrame:
        """Run ``query_fn(shard, shard_start)`` on executors for each shard in ``manifest``; return the yielded columns."""
        shards_uri = self._shard_folder
        arrow_schema = _ddl_to_arrow_schema(output_schema)

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = resolve_filesystem(shards_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with filesystem.open_input_stream(
                    f"{folder}/{entry['file']}", compression=None
                ) as stream:
                    shard = TokenShard.from_bytes(stream.read())
                yield from (
                    pa.record_batch(columns, schema=arrow_schema)
                    for columns in query_fn(shard, entry["start"])
                )

        # Set the partition count explicitly: manifest rows are tiny, so AQE would coalesce all shards into one task.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return manifest.repartitionByRange(n_partitions, "start").mapInArrow(
            query_partition, output_schema
        )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
