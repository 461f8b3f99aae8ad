"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``labels`` and ``benchmark``. All but the
last preserve their input columns, including extra columns of any name. Null text is treated as empty and stays null,
long texts are never truncated, and empty input produces empty output.

To run it: ``spark-submit corpus_pipeline.py TABLES_FOLDER OUT_FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from apklake.llm.byte_bpe import BytePairCodec
from apklake.llm.decontamination import find_contamination
from apklake.llm.jaccard_join import drop_near_duplicates
from apklake.llm.plans import RANK_FILE, read_table, round_trip_digests
from apklake.llm.quality_ranking import train_classifier
from apklake.llm.secret_scan import find_secrets, mask_secrets
from apklake.llm.vocabularies import resolve_vocabulary_path
from apklake.session import build_session, make_work_dir_path
from apklake.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop those it rejects, keeping ties at the threshold."""
    classifier = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        classifier.classify(_with_original_row(docs))
        .where("predicted = 1")
        .select("original.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates (80% five-word shingle overlap), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from the benchmark, or a shorter benchmark item in full."""
    flagged_docs = find_contamination(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.where("NOT contaminated").select("original.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents, and recompute ``n_chars`` where the text changes."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(
        col("original.n_chars")
    )
    masked_row = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        mask_secrets(find_secrets(_with_original_row(docs)))
        .select(masked_row.alias("changed"))
        .select("changed.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, with digests of the ids and decoded text."""
    encoded = BytePairCodec(resolve_vocabulary_path(RANK_FILE)).round_trip(docs)
    return encoded.select("doc_id", "n_tokens", *round_trip_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_credentials),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each writes a Parquet table under ``out_dir``, which the next one reads."""
    base_dir = out_dir or make_work_dir_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(
            stage(spark, docs, sf_dir), f"{base_dir}/{stage_number}_{name}"
        )
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Pack the input row into an ``original`` struct to avoid name collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
