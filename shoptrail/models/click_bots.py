"""Detect ad click bots with unsupervised outlier scoring.

The baseline is the median and spread of each signal across all users, which is robust to a minority
of bots. Users are weighted equally, regardless of their click count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.timestamps import DAY, MINUTE, floor_div, period_index
from shoptrail.storage import materialize

# All signals are non-negative and increase with bot-like behavior.
SIGNALS = (
    "peak_ad_day_clicks",
    "peak_minute_clicks",
    "clicks_per_ad",
    "clicks_per_action",
)

# The 84th percentile of a normal distribution lies one standard deviation above its median.
_QUANTILES = [0.5, 0.84]
_MIN_SPREAD = 0.25
# The root-mean-square robust z-score that maps to a score of 0.5.
_OUTLIER_THRESHOLD = 3.0


def compute_click_signals(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each user's total clicks, peak daily and per-minute clicks on one ad, and clicks per ad and per action."""
    per_minute = clicks.filter(all_not_null("user_id", "ad_id", "ts")).groupBy(
        "user_id", "ad_id", period_index("ts", MINUTE).alias("minute")
    )
    per_day = (
        per_minute.count()
        .groupBy("user_id", "ad_id", floor_div(F.col("minute"), DAY // MINUTE))
        .agg(F.sum("count").alias("in_day"), F.max("count").alias("in_minute"))
    )
    per_user = per_day.groupBy("user_id").agg(
        F.sum("in_day").alias("clicks"),
        F.max("in_day").alias("peak_ad_day_clicks"),
        F.max("in_minute").alias("peak_minute_clicks"),
        (F.sum("in_day") / F.count_distinct("ad_id")).alias("clicks_per_ad"),
    )
    action_counts = events.groupBy("user_id").agg(F.count("*").alias("actions"))
    clicks_per_action = F.col("clicks") / (F.zeroifnull("actions") + 1)
    return (
        per_user.join(action_counts, "user_id", "left")
        .withColumn("clicks_per_action", clicks_per_action)
        .drop("actions")
    )


def compute_bot_scores(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``compute_click_signals`` with a ``score`` from 0 (typical) toward 1. Scores above 0.5 warrant review."""
    signals = materialize(compute_click_signals(clicks, events))
    baseline = signals.agg(
        *(F.percentile_approx(F.log1p(name), _QUANTILES) for name in SIGNALS)
    ).first()
    squared_z_scores = []
    for name, quantiles in zip(SIGNALS, baseline):
        median, upper = quantiles or (0.0, 0.0)
        z_score = F.greatest(F.log1p(name) - median, F.lit(0.0)) / max(
            upper - median, _MIN_SPREAD
        )
        squared_z_scores.append(z_score**2)
    mean_square = sum(squared_z_scores) / len(squared_z_scores)
    return signals.withColumn(
        "score", mean_square / (mean_square + _OUTLIER_THRESHOLD**2)
    )
