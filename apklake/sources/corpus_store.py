"""The corpus store: a plain partitioned Parquet table, with a ledger that maps releases to data files.

::

    STORE/batch=N/content_mode=MODE/app_shard=S/part-*.parquet    data files
    STORE/batch=N/_ledger/                                        release-to-file index

Partitioning by app would create millions of small files, so apps are hashed into shards. Reads that select apps by
name or glob use the ledger to open only the relevant files. Within a file, rows are sorted by top-level folder and then
by app, so Parquet data skipping can read the manifests, the code or a single app without decoding the rest.

Replacing releases is copy-on-write: the affected files are rewritten without the old rows, in the same batch as the new
rows. The old files are then renamed to hidden names. Nothing is deleted; ``compact_into`` creates a copy without them.
"""

import posixpath
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    raise_error,
    sha2,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from apklake.functions.content import (
    CONTENT_MODES,
    PART,
    row_digest,
    content_size_bytes,
)
from apklake.functions.globs import ALL_APPS
from apklake.functions.text import any_of
from apklake.operators.filters import of_apps
from apklake.operators.joins import broadcast_if_small
from apklake.operators.projections import union_by_name
from apklake.schemas import CORPUS_SCHEMA, FILE_ID, RELEASE_ID
from apklake.sources.batch_tables import BATCH_COLUMN, BatchFolder, create_empty_df
from apklake.sources.filesystem import Folder

SHARD_COLUMN = "app_shard"
MAX_SHARD_DIGITS = 4
DEFAULT_PARTITION_COLUMNS = ("content_mode",)

_STORAGE_SCHEMA = StructType([*CORPUS_SCHEMA, StructField(SHARD_COLUMN, StringType())])
# Ledger events: "holds" (a file contains a release), "set_aside" (a file was superseded) and
# "retired" (a release was replaced; records its row and byte counts).
_LEDGER_SCHEMA = "event string, file string, app_id string, apk_sha256 string, rows bigint, bytes bigint"
# Marker folder that lists the files a batch supersedes, until they have been renamed to hidden names.
_IN_PROGRESS_MARKER = "_unfinished"


class InvalidCorpusError(ValueError):
    """Raised when the table at a path is not a valid corpus store to write releases to."""


class CorpusStore:
    """A corpus stored at ``path``. The first write creates it and fixes its ``partition_columns``.

    Each batch is split into ``16 ** shard_digits`` shards. Readers do not depend on the shard count, so it can be
    raised for a bulk load and lowered again for small incremental loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard_digits: int = 1,
        partition_columns: Sequence[str] = DEFAULT_PARTITION_COLUMNS,
    ):
        if not 0 <= shard_digits <= MAX_SHARD_DIGITS:
            raise ValueError(f"shard_digits must be from 0 to {MAX_SHARD_DIGITS}")
        if invalid_columns := set(partition_columns) - (
            set(CORPUS_SCHEMA.names) - {"content_text", "content_blob"}
        ):
            raise ValueError(
                f"a corpus cannot be partitioned by {', '.join(sorted(invalid_columns))}"
            )
        self.spark = spark
        self._folder = BatchFolder(spark, path)
        self.path = self._folder.path
        self._shard_digits = shard_digits
        self._first_partitions = [*partition_columns, SHARD_COLUMN]

    def read(
        self, apps: Sequence[str] = ALL_APPS, modes: Sequence[str] = CONTENT_MODES
    ) -> DataFrame:
        """Read the rows for the given apps (names or globs) and content modes."""
        self._require_store()
        df = (
            self._live_rows()
            if "*" in apps
            else of_apps(self._read_files(of_apps(self._holdings(), apps)), apps)
        )
        mode = col("content_mode")
        return df.where(
            mode != PART if set(modes) == set(CONTENT_MODES) else mode.isin(list(modes))
        )

    def read_releases(self, releases: DataFrame) -> DataFrame:
        """Read the given releases in all content modes, opening only the files that contain them."""
        matched_entries = broadcast_if_small(
            self._holdings().join(releases, RELEASE_ID, "left_semi")
        )
        return (
            self._read_files(matched_entries)
            .join(matched_entries, RELEASE_ID, "left_semi")
            .select(*CORPUS_SCHEMA.names)
        )

    def releases(self) -> DataFrame:
        """Return ``app_id`` and ``apk_sha256`` for every stored release. Filtering on ``app_id`` skips most of the ledger."""
        return self._holdings().select(*RELEASE_ID).distinct()

    def retirements(self) -> DataFrame:
        """Return ``app_id``, ``apk_sha256``, ``rows`` and content ``bytes`` for each replacement of a release."""
        return self._ledger().where("event = 'retired'").drop("event", "file")

    def location_of(self, app_id: Column) -> Column:
        """Build a glob matching the partition folders that contain an app's rows."""
        shards = concat_ws(
            ",",
            *(_compute_shard(app_id, digits) for digits in range(MAX_SHARD_DIGITS + 1)),
        )
        parent_glob = "".join(
            f"/{name}=*" for name in (BATCH_COLUMN, *self._partitions()[:-1])
        )
        return concat(
            lit(f"{self.path}{parent_glob}/{SHARD_COLUMN}={{"), shards, lit("}")
        )

    def exists(self) -> bool:
        return Folder(self.spark, f"{self._folder.batch_path(0)}/_ledger").exists()

    def disk_usage(self) -> dict[str, int]:
        """Return the number of live ``data_files`` and the total size of the store's folder in ``bytes``."""
        return {
            "data_files": len(self._live_rows().inputFiles()),
            "bytes": Folder(self.spark, self.path).size(),
        }

    def check(self) -> None:
        """Raise ``InvalidCorpusError`` unless the path is unused or contains a store with all corpus columns."""
        is_store = self.exists()
        if not is_store and not Folder(self.spark, self.path).visible_children():
            return
        # Every write validates the previous batch, so only the latest batch's files need to be listed.
        columns = read_column_names(
            self.spark, self._last_batch() if is_store else self.path
        )
        if missing_columns := sorted(set(CORPUS_SCHEMA.names) - columns):
            raise InvalidCorpusError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}"
            )
        if not is_store:
            raise InvalidCorpusError(
                f"{self.path} is a plain table; append its rows to a new store instead"
            )

    def create(self, df: DataFrame) -> None:
        """Create a store from ``df`` without deduplicating. Fails if a store already exists at the path."""
        if self.exists():
            raise FileExistsError(f"{self.path} holds a corpus already")
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. See ``ingest.loading`` for the duplicate check."""
        self._write(df, replacing=None)

    def replace_releases(self, df: DataFrame, drop_repeats: bool = False) -> None:
        """Overwrite the releases present in ``df``, deduplicating its rows if ``drop_repeats`` is set."""
        self._write(df, RELEASE_ID, drop_repeats)

    def replace_apps(self, df: DataFrame) -> None:
        """Overwrite the apps present in ``df``, across all releases and content modes."""
        self._write(df, replacing=["app_id"])

    def compact_into(self, target: "CorpusStore") -> None:
        """Copy the live rows to a new store as a single batch. This store is not modified."""
        self._require_store()
        target.create(self._live_rows())

    def _require_store(self) -> None:
        """Fail on a missing or invalid store, so that a mistyped path is not read as an empty corpus."""
        if not self.exists():
            if not Folder(self.spark, self.path).exists():
                raise FileNotFoundError(f"there is no store at {self.path}")
            self.check()

    def _write(
        self, df: DataFrame, replacing: Sequence[str] | None, drop_repeats: bool = False
    ) -> None:
        self.check()
        self._finish_replacing()
        batch_id = self._count_batches()
        staging_path = self._folder.draft_folder()
        self._add_to_draft(df, staging_path, drop_repeats)
        if not Folder(self.spark, staging_path).visible_children():
            return
        events = [self._ledger(self._folder.absorbed_by(batch_id))]
        if replacing and batch_id:
            events.append(
                self._replace(
                    self._draft_holdings(staging_path, batch_id),
                    replacing,
                    staging_path,
                )
            )
        ledger = union_by_name(
            *events, self._draft_holdings(staging_path, batch_id)
        ).hint("rebalance", "app_id")
        ledger.sortWithinPartitions("event", *RELEASE_ID).write.parquet(
            f"{staging_path}/_ledger"
        )
        self._folder.publish(staging_path, batch_id)
        self._finish_replacing()

    def _add_to_draft(
        self, df: DataFrame, staging_path: str, drop_repeats: bool = False
    ) -> None:
        """Write ``df`` to the staging folder with one shuffle and one sort, which deduplication also reuses."""
        partition_columns = self._partitions()
        # Spark would read an empty partition value back as null.
        has_empty_value = any_of(
            col(name).cast("string").eqNullSafe("") for name in partition_columns[:-1]
        )
        shard = when(
            has_empty_value, raise_error("a partition column holds an empty string")
        )
        df = df.select(
            *CORPUS_SCHEMA.names,
            shard.otherwise(_compute_shard(col("app_id"), self._shard_digits)).alias(
                SHARD_COLUMN
            ),
        )
        df = df.withColumn("top_folder", substring_index("relative_path", "/", 2))
        sort_columns = [*partition_columns, "top_folder", *FILE_ID]
        if drop_repeats:
            num_salt_buckets = (
                int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 4 + 1
            )
            salted_df = df.withColumns(
                {
                    "slice": pmod(xxhash64("apk_sha256"), num_salt_buckets),
                    "digest": row_digest(),
                }
            )
            row_number = F.row_number().over(
                Window.partitionBy(*sort_columns, "slice", "digest").orderBy("digest")
            )
            repartitioned_df = (
                salted_df.repartition(*partition_columns, "slice")
                .withColumn("copy_no", row_number)
                .where("copy_no = 1")
            )
        else:
            # Rebalancing coalesces small shards into one task and splits skewed shards across many.
            repartitioned_df = df.hint("rebalance", *partition_columns)
        sorted_df = repartitioned_df.sortWithinPartitions(*sort_columns).select(
            *_STORAGE_SCHEMA.names
        )
        sorted_df.write.parquet(
            staging_path,
            mode="append",
            partitionBy=partition_columns,
            compression="zstd",
        )

    def _replace(
        self, new_entries: DataFrame, join_key: Sequence[str], staging_path: str
    ) -> DataFrame:
        """Copy the retained rows of the affected files to the staging folder and return the new ledger events."""
        replaced_entries = broadcast_if_small(
            self._holdings().join(new_entries, join_key, "left_semi")
        )
        affected_rows = self._read_files(replaced_entries)
        self._add_to_draft(
            affected_rows.join(replaced_entries, RELEASE_ID, "left_anti"), staging_path
        )
        release_sizes = affected_rows.groupBy(*RELEASE_ID).agg(
            count("*").alias("rows"), F.sum(content_size_bytes()).alias("bytes")
        )
        superseded_files = replaced_entries.select("file").distinct()
        superseded_files.write.parquet(f"{staging_path}/{_IN_PROGRESS_MARKER}")
        return union_by_name(
            superseded_files.withColumn("event", lit("set_aside")),
            release_sizes.join(replaced_entries, RELEASE_ID, "left_semi").withColumn(
                "event", lit("retired")
            ),
        )

    def _finish_replacing(self) -> None:
        """Rename superseded files so that external readers skip them too. If interrupted, the next write resumes."""
        if marker := self._unfinished():
            for path in self._paths(
                self.spark.read.schema("file string").parquet(f"{marker.uri}/*.parquet")
            ):
                folder, name = posixpath.split(path)
                if (file := Folder(self.spark, path)).exists():
                    file.publish_as(Folder(self.spark, f"{folder}/_replaced-{name}"))
            marker.publish_as(
                Folder(self.spark, f"{posixpath.dirname(marker.uri)}/_finished")
            )

    def _unfinished(self) -> Folder | None:
        marker = Folder(self.spark, f"{self._last_batch()}/{_IN_PROGRESS_MARKER}")
        return marker if marker.exists() else None

    def _count_batches(self) -> int:
        """Count the batches by exponential search, which relies on batch IDs being contiguous."""
        upper_bound = 1
        while self._folder.has_batch(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._folder.has_batch(batch_id),
        )

    def _last_batch(self) -> str:
        return self._folder.batch_path(self._count_batches() - 1)

    def _partitions(self) -> list[str]:
        if not self.exists():
            return self._first_partitions
        columns, path = [], self._last_batch()
        while SHARD_COLUMN not in columns:
            child = Folder(self.spark, path).visible_children()[0]
            columns = [*columns, child.partition("=")[0]]
            path = f"{path}/{child}"
        return columns

    def _live_rows(self) -> DataFrame:
        if self._unfinished():
            return self._read_files(self._holdings())
        return self._read_paths([self.path] if self.exists() else [])

    def _read_files(self, ledger_entries: DataFrame) -> DataFrame:
        return self._read_paths(self._paths(ledger_entries))

    def _paths(self, events: DataFrame) -> list[str]:
        """Collect the distinct file paths, which the ledger stores as URIs relative to the store.

        The result is no larger than the file listing Spark would build to read the table.
        """
        return [
            f"{self.path}/{unquote(file)}"
            for (file,) in events.select("file").distinct().collect()
        ]

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, CORPUS_SCHEMA)
        return (
            self.spark.read.schema(_STORAGE_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*CORPUS_SCHEMA.names)
        )

    def _holdings(self) -> DataFrame:
        ledger = self._ledger()
        return ledger.where("event = 'holds'").join(
            ledger.where("event = 'set_aside'"), "file", "left_anti"
        )

    def _draft_holdings(self, staging_path: str, batch_id: int) -> DataFrame:
        relative_path = substring_index(
            "_metadata.file_path", posixpath.basename(staging_path), -1
        )
        file = concat(lit(f"{BATCH_COLUMN}={batch_id}"), relative_path)
        staged_df = self.spark.read.schema(_STORAGE_SCHEMA).parquet(staging_path)
        return staged_df.select(
            lit("holds").alias("event"), file.alias("file"), *RELEASE_ID
        ).distinct()

    def _ledger(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        batch_ids = (
            self._folder.unabsorbed(self._count_batches())
            if batch_ids is None
            else batch_ids
        )
        paths = [
            f"{self._folder.batch_path(batch_id)}/_ledger/*.parquet"
            for batch_id in batch_ids
        ]
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


def read_column_names(spark: SparkSession, path: str) -> set[str]:
    """Return a Parquet table's column names, excluding the internal batch and shard partition columns."""
    return set(spark.read.parquet(path).columns) - {BATCH_COLUMN, SHARD_COLUMN}


def validate_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Report the missing and extra columns of each named Parquet table, relative to the corpus schema.

    Names are compared case-sensitively. Types, column order and extra columns do not make a table invalid.
    """

    def to_sorted_array(columns: set[str]) -> Column:
        return lit(sorted(columns)).cast("array<string>")

    def validate_table(table_name: str, path: str) -> DataFrame:
        expected = set(CORPUS_SCHEMA.names)
        actual = read_column_names(spark, path)
        return spark.read.parquet(path).agg(
            lit(table_name).alias("table_name"),
            to_sorted_array(expected - actual).alias("missing_columns"),
            to_sorted_array(actual - expected).alias("extra_columns"),
            lit(expected <= actual).alias("is_valid"),
            count("*").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (validate_table(name, path) for name, path in paths.items()),
    )


def _compute_shard(app_id: Column, digits: int) -> Column:
    """Return the leading hex digits of the app ID's hash. The ``h`` prefix stops Spark from inferring a numeric type."""
    return concat(lit("h"), substring(sha2(app_id, 256), 1, digits))
