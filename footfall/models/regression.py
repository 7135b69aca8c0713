"""Ridge and logistic regression for small feature sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, covar_pop, exp, lit


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: the intercept, one weight per feature, and the training row count."""

    intercept: float
    weights: tuple[float, ...]
    rows: int

    def apply(self, features: Sequence[Column]) -> Column:
        return sum(
            (feature * weight for feature, weight in zip(features, self.weights)),
            lit(self.intercept),
        )

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + exp(-self.apply(features)))


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> LinearFit:
    """Fit a ridge regression with L2 regularisation strength ``penalty``. The intercept is not penalised.

    A single aggregation computes the means and covariances needed for the closed-form solution.
    """
    columns = [column.cast("double") for column in (*features, label)]
    covariance_expr = array(
        *[array(*[covar_pop(a, b) for b in columns]) for a in columns[:-1]]
    )
    count, means, covariance = df.agg(
        F.count("*"), array(*map(avg, columns)), covariance_expr
    ).first()
    if not count:
        return LinearFit(0.0, (0.0,) * len(features), 0)
    scatter = count * np.array(covariance)
    weights = np.linalg.solve(
        scatter[:, :-1] + penalty * np.eye(len(features)), scatter[:, -1]
    )
    return LinearFit(
        float(means[-1] - weights @ means[:-1]), tuple(weights.tolist()), count
    )


def fit_logistic(df: DataFrame, features: Sequence[Column], label: Column) -> LinearFit:
    """Fit a logistic regression on a boolean label, falling back to the smoothed base rate if a class is missing."""
    count, positives = df.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return LinearFit(
            math.log((positives + 1) / (count - positives + 1)),
            (0.0,) * len(features),
            count,
        )
    training_data = df.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=1 / count).fit(training_data)
    return LinearFit(
        model.intercept, tuple(model.coefficients.toArray().tolist()), count
    )
