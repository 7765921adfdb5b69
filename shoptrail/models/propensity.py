"""Predict the probability that a user buys on a given day, using logistic regression on their prior activity."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    is_cart,
    is_favourite,
    is_purchase,
    is_view,
    all_not_null,
)
from shoptrail.functions.timestamps import DAY, period_index
from shoptrail.storage import materialize

FEATURES = (
    "views",
    "interest",
    "purchases",
    "active_days",
    "buying_days",
    "days_idle",
    "days_known",
)
TRAINING_DAYS = 3

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class PropensityModel:
    """A fitted logistic regression: the intercept and one weight per feature."""

    weights: Mapping[str, float]

    def score(self, daily_activity: DataFrame, day: int) -> DataFrame:
        """Return a ``score`` for each user seen before ``day``, and whether they have ``bought`` on that day so far."""
        log_odds = sum(
            (F.col(name) * self.weights[name] for name in FEATURES),
            F.lit(self.weights[_INTERCEPT]),
        )
        return _build_examples(daily_activity, [day]).select(
            "user_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "bought"
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        columns = (F.lit(weight).alias(name) for name, weight in self.weights.items())
        return spark.range(1, numPartitions=1).select(*columns)

    @classmethod
    def from_rows(cls, df: DataFrame) -> "PropensityModel":
        return cls(df.first().asDict())


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and day, the only input to training and scoring."""
    return (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", period_index("ts", DAY).alias("day"))
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_cart() | is_favourite()).alias("interest"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def train(
    daily_activity: DataFrame, cutoff_day: int, training_days: int = TRAINING_DAYS
) -> PropensityModel:
    """Train on the ``training_days`` days before ``cutoff_day``, predicting each from all earlier activity."""
    examples = materialize(
        _build_examples(
            daily_activity, range(cutoff_day - training_days, cutoff_day)
        ).drop("user_id")
    )
    n_examples, n_positive = examples.agg(F.count("*"), F.count_if("bought")).first()
    if n_positive in (0, n_examples):
        # With only one class there is nothing to discriminate, so fall back to an intercept-only model.
        odds = (n_positive + 1) / (n_examples - n_positive + 1)
        return PropensityModel(
            {_INTERCEPT: math.log(odds)} | dict.fromkeys(FEATURES, 0.0)
        )
    features = array_to_vector(F.array(*FEATURES))
    label = F.col("bought").cast("double")
    # With so few features, the IRLS solver needs far fewer passes over the data than a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3
    )
    model = regression.fit(
        examples.select(features.alias("features"), label.alias("label"))
    )
    return PropensityModel(
        {_INTERCEPT: model.intercept}
        | dict(zip(FEATURES, map(float, model.coefficients)))
    )


def _build_examples(daily_activity: DataFrame, target_days: Sequence[int]) -> DataFrame:
    """Build log-scaled features from prior activity, and the label, for each target day and previously seen user."""
    age = F.col("target") - F.col("day")
    is_past = age > 0
    past_age = F.when(is_past, age)
    bought = F.col("purchases") > 0

    def sum_past(column: str) -> Column:
        return F.sum(F.when(is_past, F.col(column)).otherwise(0))

    features = {
        "views": sum_past("views"),
        "interest": sum_past("interest"),
        "purchases": sum_past("purchases"),
        "active_days": F.count_if(is_past),
        "buying_days": F.count_if(is_past & bought),
        "days_idle": F.min(past_age),
        "days_known": F.max(past_age),
    }
    return (
        daily_activity.withColumn("target", F.explode(F.lit(list(target_days))))
        .filter(age >= 0)
        .groupBy("user_id", "target")
        .agg(
            *(F.log1p(features[name]).alias(name) for name in FEATURES),
            F.max((age == 0) & bought).alias("bought")
        )
        .filter(all_not_null("days_idle"))
    )
