"""Shared input and output helpers for plans."""

import uuid

from pyspark.sql import SparkSession

from apklake.analyses.tracker_rules import TrackerRules
from apklake.operators.releases import LatestCorpus
from apklake.session import make_work_dir_path
from apklake.sources.corpus_store import CorpusStore
from apklake.sources.tables import TableReader

PRIMARY_TRACKER_LIST = "main"
SECONDARY_TRACKER_LIST = "second"


def compile_primary_rules(tables: TableReader) -> TrackerRules:
    return TrackerRules.compile(tables.trackers, [PRIMARY_TRACKER_LIST])


def get_latest_corpus(tables: TableReader) -> LatestCorpus:
    return LatestCorpus(tables.corpus_files)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, else a unique path under ``spark.apklake.outputDir`` or, if unset, the checkpoint directory."""
    if out_dir:
        return out_dir
    base_dir = spark.conf.get("spark.apklake.outputDir", None)
    return (
        f"{base_dir}/{uuid.uuid4().hex}"
        if base_dir
        else make_work_dir_path(spark, "output")
    )


def copy_corpus_to_store(tables: TableReader, folder: str) -> CorpusStore:
    """Copy ``corpus_files`` to a new store so that a plan can write to it without modifying its input."""
    store = CorpusStore(tables.spark, f"{folder}/corpus")
    store.create(tables.corpus_files)
    return store
