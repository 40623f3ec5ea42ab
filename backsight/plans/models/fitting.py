"""Helpers to fit a Spark ML model, save it, and score with the saved copy."""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# L2 regularisation strength as an equivalent number of rows, so it mainly shrinks the weights of rare features.
PRIOR_ROWS = 30


def linear_model(family: str, row_count: int) -> Estimator:
    """Build an L2-regularised GLM: "binomial" predicts a probability, "gaussian" a continuous value.

    It is fitted with Newton's method, which takes few passes over the data and converges tightly
    enough that the result doesn't depend on how the rows are partitioned.
    """
    return GeneralizedLinearRegression(family=family, regParam=PRIOR_ROWS / row_count)


def fit_and_score(
    estimator_factory: Callable[[int], Estimator],
    training_df: DataFrame,
    scoring_df: DataFrame,
    model_path: str,
    without_training: float,
) -> DataFrame:
    """Fit on `training_df`, save the model to `model_path`, and add a `prediction` column to `scoring_df`.

    `model_path` must not already exist. `estimator_factory` is called with the training row count.
    If the training set is empty, no model is saved and the prediction defaults to `without_training`.
    """
    row_count = training_df.count()
    if row_count == 0:
        return scoring_df.withColumn("prediction", F.lit(without_training))
    model = estimator_factory(row_count).fit(training_df)
    model.save(model_path)
    return type(model).load(model_path).transform(scoring_df)
