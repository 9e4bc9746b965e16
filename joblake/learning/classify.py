"""Predict a posting's job group or level from its description, requirement and skills using complement naive Bayes.

This variant handles class imbalance and trains in a single aggregation. Feature hashing avoids collecting a vocabulary
and keeps the model size fixed. The title is excluded to prevent label leakage, since the level is derived from it.
"""

import json

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from joblake.learning.holdout import is_held_out
from joblake.operators.frames import ensure_parallelism
from joblake.storage.files import HadoopFileSystem
from joblake.storage.scratch import materialize

FEATURE_COUNT = 2**14


def _with_features(df: DataFrame) -> DataFrame:
    # Text and skill names are lowercase, so uppercase prefixes distinguish the tokens of the three source columns.
    terms = expr("""concat(
        split('D' || replace(job_description, ' ', ' D'), ' '),
        split(job_requirement, ' '),
        split('S' || replace(all_skills, ', ', ',S'), ','))""")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))


def _label_list(labels: list[str]) -> Column:
    return lit(labels).cast("array<string>")


def train_classifier(df: DataFrame, label_col: str, model_dir: str) -> None:
    """Train a classifier to predict `label_col` from training table rows, and save it to a new directory."""
    labels = sorted(value for (value,) in df.select(label_col).distinct().collect())
    if labels:
        indexed_df = df.withColumn(
            "label", array_position(_label_list(labels), col(label_col)) - 1
        )
        NaiveBayes(modelType="complement", smoothing=0.2).fit(
            _with_features(indexed_df)
        ).save(f"{model_dir}/bayes")
    HadoopFileSystem(df.sparkSession, model_dir).create_text(
        f"{model_dir}/labels.json", json.dumps(labels)
    )


def classify(df: DataFrame, model_dir: str) -> DataFrame:
    """Add a `predicted` label column using a saved model. Predictions are null if the training set was empty."""
    labels = json.loads(
        HadoopFileSystem(df.sparkSession, model_dir).read_text(
            f"{model_dir}/labels.json"
        )
    )
    if not labels:
        return df.selectExpr("*", "CAST(NULL AS STRING) AS predicted")
    model = (
        NaiveBayesModel.load(f"{model_dir}/bayes")
        .setRawPredictionCol("")
        .setProbabilityCol("")
    )
    predicted = _label_list(labels)[col("prediction").cast("int")]
    return model.transform(_with_features(df)).select(
        *df.columns, predicted.alias("predicted")
    )


def train_and_evaluate(df: DataFrame, label_col: str, model_dir: str) -> DataFrame:
    """Train on the non-holdout rows, then return `job_id`, `held_out`, `actual` and `predicted` for all rows."""
    input_cols = ["job_description", "job_requirement", "all_skills"]
    labelled_df = df.select(
        "job_id",
        is_held_out().alias("held_out"),
        col(label_col).alias("actual"),
        *input_cols,
    )
    prepared_df = ensure_parallelism(materialize(labelled_df), "job_id")
    train_classifier(prepared_df.filter("NOT held_out"), "actual", model_dir)
    return classify(prepared_df, model_dir).drop(*input_cols)
