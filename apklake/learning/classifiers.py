"""Classifiers that predict app genre, ad support and tracker code from package contents.

App store listings supply labels only, never features.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    map_entries,
    regexp_extract_all,
    struct,
    transform,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import with_tracker
from apklake.functions import smali
from apklake.functions.aggregates import collect_sorted_set
from apklake.functions.content import is_smali, sha256_hex
from apklake.learning import token_classifier
from apklake.learning.token_classifier import (
    fold,
    positive_class_probability,
    train_and_score,
)
from apklake.operators.projections import with_class_name
from apklake.operators.releases import LatestCorpus, collect_finding_sets
from apklake.schemas import RELEASE_ID
from apklake.studies.listings import get_latest_listings
from apklake.studies.profiles import (
    to_prefixed_tokens,
    get_latest_permissions,
    get_latest_trackers,
)


class ClassificationResult(NamedTuple):
    """Predictions for all examples, and evaluation metrics for the test fold."""

    predictions: DataFrame
    quality: dict


def classify_genres(
    latest_corpus: LatestCorpus,
    rules: TrackerRules,
    store_records: DataFrame,
    model_path: str,
) -> ClassificationResult:
    """Predict the store genre of every app, including apps without a listing."""
    examples = _build_app_examples(latest_corpus, rules, store_records, "genre")
    top_class = array_max(
        transform(
            map_entries("probabilities"), lambda entry: struct(entry.value, entry.key)
        )
    )
    predictions = train_and_score(examples, "genre", model_path).select(
        "app_id",
        "fold",
        col("genre").alias("actual_genre"),
        top_class["key"].alias("predicted_genre"),
        top_class["value"].alias("confidence"),
    )
    return ClassificationResult(
        predictions,
        token_classifier.compute_test_accuracy(
            predictions, "actual_genre", "predicted_genre"
        ),
    )


def classify_ad_support(
    latest_corpus: LatestCorpus,
    rules: TrackerRules,
    store_records: DataFrame,
    model_path: str,
    suspect_threshold: float = 0.8,
) -> ClassificationResult:
    """Predict whether each app shows ads. An app is ``suspect`` if ads are likely but its listing declares none."""
    examples = _build_app_examples(latest_corpus, rules, store_records, "ad_supported")
    predictions = train_and_score(examples, "ad_supported", model_path).select(
        "app_id",
        "fold",
        col("ad_supported").alias("declared"),
        positive_class_probability().alias("ad_probability"),
        (~col("ad_supported") & (positive_class_probability() >= suspect_threshold))
        .eqNullSafe(True)
        .alias("suspect"),
    )
    return ClassificationResult(
        predictions,
        token_classifier.compute_test_roc_auc(
            predictions, "declared", "ad_probability"
        ),
    )


def classify_tracker_code(
    corpus: DataFrame, rules: TrackerRules, model_path: str
) -> ClassificationResult:
    """Score each distinct code file by its similarity to files that match the tracker list.

    Class names and paths are not used as features, so a renamed copy gets the same score as the original.
    """
    classes = with_tracker(
        with_class_name(corpus.where(is_smali())), rules.classes, "class_name"
    )
    labels = classes.groupBy("file_sha256").agg(
        count_distinct("app_id").alias("apps"),
        bool_or(col("tracker").isNotNull()).alias("listed"),
    )
    # Reduce each text to a short array of token hashes during the scan; duplicate files are merged map-side.
    hashed = corpus.where(is_smali()).select(
        "file_sha256", transform(_extract_code_tokens(), _hash_token).alias("tokens")
    )
    tokens = hashed.groupBy("file_sha256").agg(
        coalesce(F.max("tokens"), array()).alias("tokens")
    )
    examples = tokens.join(labels, "file_sha256").withColumn(
        "fold", fold(col("file_sha256"), col("listed"))
    )
    predictions = train_and_score(examples, "listed", model_path, penalty=1e-4).select(
        "file_sha256",
        "apps",
        "listed",
        "fold",
        positive_class_probability().alias("score"),
    )
    return ClassificationResult(
        predictions,
        token_classifier.compute_test_roc_auc(predictions, "listed", "score"),
    )


def _build_app_examples(
    latest_corpus: LatestCorpus,
    rules: TrackerRules,
    store_records: DataFrame,
    label_col: str,
) -> DataFrame:
    features = {
        "permissions": get_latest_permissions(latest_corpus),
        "trackers": get_latest_trackers(latest_corpus, rules),
    }
    return (
        collect_finding_sets(latest_corpus.releases, **features)
        .join(latest_corpus.scan(_collect_release_tokens), RELEASE_ID, "left")
        .withColumn("code", coalesce("code", array()))
        .join(get_latest_listings(store_records), "app_id", "left")
        .select(
            "app_id",
            label_col,
            fold(sha256_hex(col("app_id")), col(label_col)).alias("fold"),
            to_prefixed_tokens(*features, "code").alias("tokens"),
        )
    )


def _collect_release_tokens(files: DataFrame) -> DataFrame:
    """Collect the distinct code tokens of each release, with partial aggregation before the shuffle."""
    tokens = files.where(is_smali()).select(
        *RELEASE_ID, explode(_extract_code_tokens()).alias("token")
    )
    return tokens.groupBy(*RELEASE_ID).agg(collect_sorted_set("token").alias("code"))


def _hash_token(token: Column) -> Column:
    return F.hash(token)


def _extract_code_tokens() -> Column:
    """Extract the words in a class's string constants and the platform methods it calls."""
    text = col("content_text")
    words = regexp_extract_all(
        array_join(smali.string_constants(text), " "), lit(r"[\p{L}_]{2,}"), 0
    )
    return array_union(words, smali.extract_platform_calls(text))
