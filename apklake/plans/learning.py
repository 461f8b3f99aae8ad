"""Plans that train a model. Classifiers save the model to ``model`` and holdout metrics to ``quality``."""

from pyspark.sql import DataFrame, SparkSession

from apklake.learning import classifiers
from apklake.learning.clusters import cluster_app_profiles
from apklake.plans.inputs import (
    get_latest_corpus,
    compile_primary_rules,
    resolve_output_folder,
)
from apklake.sources.tables import TableReader, write_json_value


def genre_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each app's genre from its package contents."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    result = classifiers.classify_genres(
        get_latest_corpus(tables),
        compile_primary_rules(tables),
        tables.store_records,
        f"{folder}/model",
    )
    return _write_classifier_report(result, folder)


def ad_support_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each app shows ads and flag listings that appear mislabeled as ad-free."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    result = classifiers.classify_ad_support(
        get_latest_corpus(tables),
        compile_primary_rules(tables),
        tables.store_records,
        f"{folder}/model",
    )
    return _write_classifier_report(result, folder)


def tracker_code_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how closely each distinct code file resembles tracker code."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    result = classifiers.classify_tracker_code(
        tables.corpus_files, compile_primary_rules(tables), f"{folder}/model"
    )
    return _write_classifier_report(result, folder)


def app_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group apps into eight clusters by permissions and trackers."""
    tables = TableReader(spark, data_dir)
    return cluster_app_profiles(
        get_latest_corpus(tables),
        compile_primary_rules(tables),
        tables.permission_levels,
    )


def _write_classifier_report(
    result: classifiers.ClassificationResult, folder: str
) -> DataFrame:
    write_json_value(
        result.predictions.sparkSession, result.quality, f"{folder}/quality"
    )
    return result.predictions
