"""Ready-to-run jobs over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each takes ``(spark, data_dir)`` and returns a compact report with one row per document. Large outputs, such as token
ids, are reported as digests so that runs are easy to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from apklake.llm.byte_bpe import BytePairCodec
from apklake.llm.decontamination import find_contamination
from apklake.llm.jaccard_join import find_near_duplicates
from apklake.llm.language_id import train_identifier
from apklake.llm.license_scan import scan_licenses
from apklake.llm.quality_ranking import train_classifier
from apklake.llm.quality_rules import apply_quality_rules
from apklake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from apklake.llm.token_store import TokenStore
from apklake.llm.vocabularies import resolve_vocabulary_path
from apklake.session import make_work_dir_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(plan: str) -> str:
    """Return a plan's equivalent DuckDB query. Only plans whose columns are all expressible in SQL have one."""
    return (Path(__file__).parent / "sql" / f"{plan}.sql").read_text(encoding="utf-8")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern matches, plus all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(
                    ":", secret["kind"], secret["start"], secret["end"]
                ),
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and content remaining after per-source boilerplate removal."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_removed_lines",
            "n_removed_words",
            sha2("clean_text", 256).alias("clean_sha256"),
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of the documents; ``held_out`` marks the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(0, n_folds=5)
    )
    predictions = train_identifier(docs.where("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the labels; ``held_out`` marks the excluded ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, n_folds=3)
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return classifier.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document by phrase or template match."""
    label_cols = [
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *label_cols, "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit", size("item_ids").cast("long").alias("n_items")),
        *(sha2(array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    round_tripped = codec.round_trip(read_table(spark, data_dir, "documents"))
    return round_tripped.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and links, at Jaccard similarity 0.85 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store in ``out_dir``, then read back each one's offset and checksum."""
    store = TokenStore(spark, out_dir or make_work_dir_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
