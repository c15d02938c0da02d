"""Logistic regression with deterministic scores.

Floating-point sums depend on task completion order. To keep scores reproducible, fitted coefficients are rounded,
sums that feed a score use decimals, and scoring is a plain column expression.
"""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions import literal
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, summarize
from careops.sources.scratch import materialize, materialize_with_metrics

WEIGHT_DECIMALS = 3


def sigmoid(log_odds: str) -> str:
    """Return a SQL expression that converts log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def logit(probability: str) -> str:
    """Return a SQL expression that converts a probability to log odds."""
    return f"(ln({probability}) - ln(1 - ({probability})))"


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[str], penalty: float
) -> str:
    """Fit an L2-regularized logistic regression and return its log odds as a SQL expression.

    Duplicate examples are first aggregated into one weighted row. If either class is missing from the training data,
    the result is the log odds of the smoothed base rate.

    Args:
        train_df: The training examples.
        label_col: The name of a 0/1 label column.
        features: Non-null numeric SQL expressions, each roughly unit scale.
        penalty: The L2 penalty, as the inverse prior variance of a coefficient. Its effect shrinks with more examples.
    """
    features_df = project(
        train_df,
        label=label_col,
        features=f"CAST(array({', '.join(features)}) AS array<double>)",
    )
    weighted_df, metrics = materialize_with_metrics(
        summarize(features_df, "label features", weight="count(*)"),
        examples="coalesce(sum(weight), 0)",
        positives="coalesce(sum(weight * label), 0)",
    )
    positives = metrics["positives"]
    negatives = metrics["examples"] - metrics["positives"]
    if not positives or not negatives:
        return literal(math.log((positives + 1) / (negatives + 1)))

    # With few features, the IRLS solver converges in a handful of passes over the data. It expects the penalty
    # relative to the total variance of the examples.
    variance = positives * negatives / (positives + negatives)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=penalty / variance
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.col("features")))
    )
    coefficients = [
        literal(round(float(coef), WEIGHT_DECIMALS))
        for coef in (model.intercept, *model.coefficients)
    ]
    return " + ".join(
        f"{coef} * ({term})"
        for coef, term in zip(coefficients, ("1", *features), strict=True)
    )


def add_group_effect(
    scored_df: DataFrame,
    group_col: str,
    label_col: str,
    train_filter: str,
    prior_weight: int,
) -> DataFrame:
    """Adjust ``log_odds`` by the gap between each group's observed and predicted rates in the training data.

    This lets the model use high-cardinality IDs without a coefficient per ID. Each group's observed rate is shrunk
    toward its predicted rate using ``prior_weight`` pseudo-observations. Unseen groups are not adjusted.
    """
    clipped_probability = f"least(greatest({sigmoid('log_odds')}, 1e-6), 1 - 1e-6)"
    group_stats = summarize(
        scored_df.filter(train_filter),
        group_col,
        size="count(*)",
        observed=f"sum({label_col})",
        expected=f"CAST(sum(CAST({clipped_probability} AS DECIMAL(7, 6))) AS DOUBLE) / count(*)",
    )
    smoothed_rate = f"(observed + {prior_weight} * expected) / (size + {prior_weight})"
    effects = materialize(
        project(
            group_stats,
            group_col,
            shift=f"{logit(smoothed_rate)} - {logit('expected')}",
        )
    )
    return derive_columns(
        salted_join(scored_df, effects, group_col, "left"),
        log_odds="log_odds + coalesce(shift, 0)",
    ).drop("shift")
