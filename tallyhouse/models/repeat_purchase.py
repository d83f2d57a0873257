"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources import scratch

FEATURES = ("sale_days", "recent_sale_days", "days_since_last", "days_since_first")
_TRAINING_PERIODS = 3
_REGULARISATION = 0.01


def predict_repeat_purchase(
    customer_days: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict the ``probability`` of a purchase within the horizon for each customer who bought before ``cutoff``.

    Trains a logistic regression on snapshots from one, two and three horizons earlier, whose labels are known
    by the cutoff. Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    origins = [
        cutoff - timedelta(horizon_days * periods)
        for periods in range(_TRAINING_PERIODS + 1)
    ]
    is_training = F.col("origin") < cutoff
    staged = scratch.stage_with_metrics(
        _build_examples(
            customer_days.filter(F.col("sale_day") < cutoff), origins, horizon_days
        ),
        "repeat-examples",
        known=F.count_if(is_training),
        returned=F.count_if(is_training & (F.col("label") == 1)),
    )
    training_count = staged.measures["known"]
    positive_count = staged.measures["returned"]
    if 0 < positive_count < training_count:
        probability = _fit_logistic_regression(staged.rows.filter(is_training))
    else:
        probability = F.lit((positive_count + 1) / (training_count + 2))
    customers = staged.rows.filter(~is_training)
    return customers.select(
        "customer_key", "last_sale_day", "sale_days", probability.alias("probability")
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over ``FEATURES``."""
    features = [F.log1p(name) for name in FEATURES]
    training = examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(training)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_examples(
    customer_days: DataFrame, origins: list[date], horizon_days: int
) -> DataFrame:
    """Build customer features as of each forecast origin, labelled by whether a purchase follows within the horizon."""
    age_days = F.datediff("origin", "sale_day")
    is_past = age_days > 0
    examples = (
        customer_days.withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("customer_key", "origin")
        .agg(
            F.max(F.when(is_past, F.col("sale_day"))).alias("last_sale_day"),
            F.count_if(is_past).alias("sale_days"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_sale_days"),
            F.min(F.when(is_past, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.bool_or(age_days.between(1 - horizon_days, 0))
            .cast("double")
            .alias("label"),
        )
    )
    return examples.filter(F.col("sale_days") > 0)
