"""Fitting and applying a yes-or-no model."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero


def fit_logistic_regression(
    training: DataFrame, features: Mapping[str, Column], outcome: str
) -> Column:
    """Fit a logistic regression of the boolean ``outcome``, and return it as an expression over the features.

    Being an expression, the model scores any frame with the same columns inside generated code.
    A missing feature counts as 0. With only one kind of outcome, or no rows, there is nothing to
    fit and the result is the smoothed rate.
    """
    rows, positives = training.agg(F.count("*"), F.count_if(outcome)).first()
    if positives in (0, rows):
        return F.lit((positives + 1) / (rows + 2))
    values = [
        coalesce_zero(feature.cast("double"), "double") for feature in features.values()
    ]
    examples = training.select(
        array_to_vector(F.array(*values)).alias("features"),
        F.col(outcome).cast("double"),
    )
    model = LogisticRegression(
        labelCol=outcome, regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(examples)
    log_odds = sum(
        (value * float(weight) for value, weight in zip(values, model.coefficients)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
