"""Append-only Parquet tables with atomic batch commits.

A plain Parquet append can fail partway, and an overwrite deletes the old rows before the new ones are
committed. Here Spark writes each batch to a hidden staging folder, and a single rename commits it as the
partition ``batch=N``. An interrupted job has either committed its batch or changed nothing, and data is
never deleted. Like Spark's streaming checkpoints, this requires a single writer and a filesystem with
atomic folder renames.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from apklake.operators.joins import prune_scan_by_keys
from apklake.sources.filesystem import Folder

BATCH_COLUMN = "batch"
COMPACTION_FACTOR = 4


class BatchFolder:
    """A folder of numbered batches. Streaming jobs use the micro-batch ID, which makes replays idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self, before: int | None = None) -> list[int]:
        names = Folder(self.spark, self.path).visible_children()
        batch_ids = [
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        return Folder(self.spark, self.batch_path(batch_id)).exists()

    def unabsorbed(self, before: int | None = None, first: int = 0) -> list[int]:
        """Return the IDs of batches not yet compacted into a later one.

        Together they cover all data, provided each batch was merged with its ``absorbed_by`` batches on write.
        """
        batch_ids = []
        batch_id = (self.next_batch() if before is None else before) - 1
        while batch_id >= first:
            if self.has_batch(batch_id):
                batch_ids.append(batch_id)
            batch_id -= (
                _compaction_span(batch_id) if batch_ids[-1:] == [batch_id] else 1
            )
        return batch_ids

    def absorbed_by(self, batch_id: int) -> list[int]:
        """Return the IDs of the batches to compact into ``batch_id``.

        Every 4th batch covers the previous 3, every 16th the previous 15, and so on.
        """
        return self.unabsorbed(
            before=batch_id, first=batch_id - _compaction_span(batch_id) + 1
        )

    def draft_folder(self) -> str:
        """Return a unique staging path for a batch, hidden from readers."""
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def publish(self, staging_path: str, batch_id: int) -> None:
        Folder(self.spark, staging_path).publish_as(
            Folder(self.spark, self.batch_path(batch_id))
        )


class BatchTable(BatchFolder):
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.batch_path, batch_ids)).select(*schema.names)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch already exists."""
        if not self.has_batch(batch_id):
            staging_path = self.draft_folder()
            df.select(*self.schema.names).write.parquet(staging_path)
            self.publish(staging_path, batch_id)


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as sorted batches of changed rows.

    Batches are compacted, so after n upserts a row has been rewritten O(log n) times and a read opens O(log n) batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self._changes = BatchTable(spark, path, schema)
        self._key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        batch_ids = self._changes.unabsorbed(before)
        versions = self._changes.read_batches(batch_ids)
        return (
            self._newest(versions)
            if len(batch_ids) > 1
            else versions.drop(BATCH_COLUMN)
        )

    def read_near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the rows that match ``keys`` on the first key column. Small key sets read few pages."""
        versions = self._changes.read_batches(self._changes.unabsorbed(before))
        return self._newest(prune_scan_by_keys(versions, keys, self._key[0]))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. An already committed ``batch_id`` is skipped."""
        batch_id = self._changes.next_batch() if batch_id is None else batch_id
        df = df.select(*self._changes.schema.names)
        if batches_to_compact := self._changes.absorbed_by(batch_id):
            df = self._newest(
                df.withColumn(BATCH_COLUMN, lit(batch_id)).unionByName(
                    self._changes.read_batches(batches_to_compact)
                )
            )
            df = df.repartitionByRange(*self._key)
        self._changes.append(df.sortWithinPartitions(*self._key), batch_id)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._changes.schema.names), BATCH_COLUMN)
        return versions.groupBy(*self._key).agg(latest_row.alias("row")).select("row.*")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _compaction_span(batch_id: int) -> int:
    """Return the highest power of ``COMPACTION_FACTOR`` that divides the batch's 1-based position."""
    span = 1
    while (batch_id + 1) % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return span
