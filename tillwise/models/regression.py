"""Generalized linear models, fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, least, lit, zeroifnull

# A small ridge penalty keeps the fit solvable with constant or duplicate features. The prior term decays with row count.
RIDGE_PENALTY = 1e-4
PRIOR_RIDGE_PENALTY = 0.2
# Two pseudo-observations at the feature means, labeled 0 and 1, keep the fit finite when all real labels are equal.
PSEUDO_OBSERVATION_WEIGHT = 0.05
MAX_LINEAR_PREDICTOR = 30.0

# Coefficients are rounded so that results do not depend on the floating-point summation order across partitions.
COEFFICIENT_DECIMALS = 7


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression to a 0/1 label and return the predicted probability as a column expression."""
    return 1 / (1 + exp(-_fit_linear_predictor(training, features, label, "binomial")))


def fit_poisson_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression to a non-negative label and return the expected value as a column expression."""
    return exp(_fit_linear_predictor(training, features, label, "poisson"))


def _fit_linear_predictor(
    training: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    examples = training.select(
        array(*features).alias("features"),
        label.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    count, *means = training.agg(
        F.count("*"), *(zeroifnull(avg(feature)) for feature in features)
    ).first()
    pseudo_rows = training.sparkSession.range(2, numPartitions=1).select(
        lit(means), "id", lit(PSEUDO_OBSERVATION_WEIGHT)
    )
    examples = examples.union(pseudo_rows).withColumn(
        "features", array_to_vector(col("features"))
    )

    penalty = RIDGE_PENALTY + PRIOR_RIDGE_PENALTY / (count + 1)
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=1e-3
    ).fit(examples)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    score = sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
    return greatest(least(score, lit(MAX_LINEAR_PREDICTOR)), lit(-MAX_LINEAR_PREDICTOR))
