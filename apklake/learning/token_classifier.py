"""Logistic regression on bag-of-tokens features, with a held-out test fold.

Feature hashing keeps the model size fixed and avoids collecting a vocabulary. Each example's fold is derived
from a hash of its ID, so the train/test split stays stable as the corpus grows.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from apklake.session import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def fold(hex_hash: Column, label: Column) -> Column:
    """Assign each example to a fold, holding out about 25% of the labelled examples for testing."""
    return (
        when(label.isNull(), UNLABELLED)
        .when(hex_hash.rlike("^[0-3]"), TEST)
        .otherwise(TRAIN)
    )


def train_and_score(
    examples: DataFrame,
    label_col: str,
    model_path: str,
    num_features: int = 2**14,
    penalty: float = 0.01,
    max_iter: int = 25,
) -> DataFrame:
    """Fit ``label_col`` on the training fold's ``tokens``, save the model, and score all examples with the saved model.

    If the training fold is empty, no model is saved and ``probabilities`` is null.
    """
    examples = materialize(examples)
    train_df = examples.where(col("fold") == TRAIN).select(
        "tokens", col(label_col).cast("string").alias("name")
    )
    labels = sorted(label for (label,) in train_df.select("name").distinct().collect())
    if not labels:
        return examples.drop("tokens").withColumn(
            "probabilities", lit(None).cast("map<string, double>")
        )
    stages = [
        StringIndexerModel.from_labels(labels, inputCol="name", outputCol="label"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        # Without standardization, regularization is strongest on rare tokens, which are mostly noise.
        LogisticRegression(
            family="multinomial",
            regParam=penalty,
            standardization=False,
            maxIter=max_iter,
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return score(examples, model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Replace ``tokens`` with ``probabilities``, a map from each training label (as a string) to its probability."""
    indexer, hashing_tf, lr_model = PipelineModel.load(model_path).stages
    probabilities = map_from_arrays(
        lit(indexer.labels), vector_to_array(col("probability"))
    )
    scored = lr_model.transform(hashing_tf.transform(examples))
    return scored.select(
        *examples.drop("tokens").columns, probabilities.alias("probabilities")
    )


def positive_class_probability() -> Column:
    probabilities = col("probabilities")
    return when(probabilities.isNotNull(), coalesce(probabilities["true"], lit(0.0)))


def compute_test_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> dict:
    is_correct = (col(label_col) == col(prediction_col)).cast("int")
    test_df = predictions.where(col("fold") == TEST)
    return (
        test_df.agg(F.count("*").alias("tested"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )


def compute_test_roc_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> dict:
    """Compute ROC AUC on the test fold. The AUC is None unless the fold has scored examples of both classes."""
    test_df = predictions.where(
        (col("fold") == TEST) & col(probability_col).isNotNull()
    )
    count, positives = test_df.agg(F.count("*"), count_if(label_col)).first()
    if not 0 < positives < count:
        return {"tested": count, "roc_area": None}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {
        "tested": count,
        "roc_area": evaluator.evaluate(
            test_df.withColumn("label", col(label_col).cast("double"))
        ),
    }
