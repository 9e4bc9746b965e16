"""Estimate undisclosed maximum salaries with a ridge regression on the log of the disclosed ones.

The log target gives each job level or category a multiplicative effect. The model is small enough to solve in closed
form in one pass over the postings. Company, skill and city features are excluded because they didn't lower the error.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, ln, when

from joblake.functions.salary import MISLABELLED_USD_THRESHOLD, SALARY_FLOOR
from joblake.learning.holdout import is_held_out
from joblake.plans.star import Star, plausible_salary
from joblake.storage.scratch import materialize

INPUT_COLUMNS = ["job_level", "group_job_function_id", "job_function_id", "industry_id"]
FEATURE_COUNT = 1024
# Regularization strength: each multiplier shrinks towards 1 as if this many extra postings had shown no effect.
PRIOR_POSTINGS = 1


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=INPUT_COLUMNS,
        categoricalCols=INPUT_COLUMNS,
        outputCol="features",
        numFeatures=FEATURE_COUNT,
    )
    return hasher.transform(df)


def train_salary_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit `actual_salary` on INPUT_COLUMNS and save the model to `model_dir`, which must not exist yet."""
    regression = LinearRegression(
        regParam=PRIOR_POSTINGS / train_df.count(),
        standardization=False,
        solver="normal",
    )
    regression.fit(
        _with_features(train_df).withColumn("label", ln("actual_salary"))
    ).save(model_dir)


def estimate_salaries(df: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_salary` from the saved model, clamped to the plausible salary range."""
    predictions = LinearRegressionModel.load(model_dir).transform(_with_features(df))
    salary_expr = f"greatest({SALARY_FLOOR}D, least({MISLABELLED_USD_THRESHOLD}D, exp(prediction)))"
    return predictions.selectExpr(*df.columns, f"{salary_expr} AS predicted_salary")


def train_and_evaluate(star: Star, model_dir: str) -> DataFrame:
    """Train the model and predict every posting's salary. `row_role` is train, test or unknown (no actual salary).

    If the training set is empty, no model is saved and every prediction is SALARY_FLOOR.
    """
    row_role = (
        when(isnull("actual_salary"), "unknown")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    jobs = star.jobs.withColumn("actual_salary", plausible_salary("salary_max"))
    dataset = materialize(
        jobs.select(
            "job_id", row_role.alias("row_role"), "actual_salary", *INPUT_COLUMNS
        )
    )
    train_df = dataset.filter("row_role = 'train'")
    if train_df.isEmpty():
        return dataset.drop(*INPUT_COLUMNS).withColumn(
            "predicted_salary", lit(float(SALARY_FLOOR))
        )
    train_salary_model(train_df, model_dir)
    return estimate_salaries(dataset, model_dir).drop(*INPUT_COLUMNS)
