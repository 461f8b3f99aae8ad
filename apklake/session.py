"""Spark session setup and checkpointing of intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from apklake.sources.filesystem import Folder
from apklake.sources.tables import write_table

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Each corpus row contains a whole file, so the default of 4096 rows produces very large batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Code compresses more than 10x, so an input split takes far more work than its on-disk size suggests.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("apklake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="apklake-"))
    return sc.getCheckpointDir()


def make_work_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table. Use this for data that is large or feeds many joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies, so after a dozen
    steps query planning takes longer than execution. Writing a table resets the estimate to the actual size.
    """
    return write_table(df, make_work_dir_path(df.sparkSession, "table"))


class IterationCheckpointer:
    """Checkpoints each loop iteration as a table, deleting the previous table once the new one is written."""

    def __init__(self):
        self._written: Folder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        path = make_work_dir_path(df.sparkSession, "step")
        table = write_table(df, path)
        if self._written:
            self._written.remove()
        self._written = Folder(df.sparkSession, path)
        return table


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
