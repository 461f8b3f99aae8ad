"""Test checkpoint locations and the restoration of temporarily overridden Spark settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from apklake.session import (
    IterationCheckpointer,
    materialize_as_table,
    setting,
    get_checkpoint_dir,
)


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master, None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("local[2]", None)
    get_checkpoint_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_materialized_table_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert {
        checkpoint_dir in uri
        for uri in materialize_as_table(spark.range(3)).inputFiles()
    } == {True}


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    assert checkpointer.advance(first_df.union(first_df)).count() == 6
    assert first_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in first_files
    )


@pytest.mark.parametrize(
    "key", ["spark.sql.shuffle.partitions", "spark.apklake.neverSet"]
)
def test_setting_is_restored_after_exception(spark, key):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), setting(spark, key, 3):
        assert spark.conf.get(key) == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
