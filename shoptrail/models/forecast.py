"""Forecast hourly page views per category as the category's daily level times the shop-wide hourly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_view, all_not_null
from shoptrail.functions.timestamps import DAY, HOUR, period_end, period_index
from shoptrail.storage import materialize

HOURS_PER_DAY = DAY // HOUR


def filter_category_views(events: DataFrame) -> DataFrame:
    return events.filter(is_view() & all_not_null("category_id", "ts"))


def forecast_page_views(
    events: DataFrame, day: int, history_days: int = 7
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` views so far for each hour of ``day`` and each previously viewed category.

    Promotions spike one category for a few hours and do not recur the next day. To be robust to them, the
    level is the median over recent days on which the shop had traffic, and the seasonality is pooled across
    all categories.
    """
    age = F.col("age")
    hour = F.col("hour")
    views = F.col("views")
    hourly = materialize(
        filter_category_views(events)
        .groupBy(
            "category_id",
            F.least(day - period_index("ts", DAY), F.lit(history_days + 1)).alias(
                "age"
            ),
            F.pmod(period_index("ts", HOUR), F.lit(HOURS_PER_DAY)).alias("hour"),
        )
        .agg(F.count("*").alias("views"))
    )
    # Safe to collect: at most one row per hour of the history window.
    shop_hourly = (
        hourly.filter(age.between(1, history_days))
        .groupBy(age, hour)
        .agg(F.sum(views).alias("views"))
        .collect()
    )
    active_days = sorted({row.age for row in shop_hourly}) or [1]
    total_views = sum(row.views for row in shop_hourly) or 1
    seasonality = [
        sum(row.views for row in shop_hourly if row.hour == hour_of_day) / total_views
        for hour_of_day in range(HOURS_PER_DAY)
    ]

    daily_totals = F.sort_array(
        F.array(
            *(
                F.sum(F.when(age == days_ago, views).otherwise(0))
                for days_ago in active_days
            )
        )
    )
    median = (
        daily_totals[(len(active_days) - 1) // 2] + daily_totals[len(active_days) // 2]
    ) / 2
    levels = hourly.filter(age > 0).groupBy("category_id").agg(median.alias("level"))
    return (
        levels.select("*", F.posexplode(F.lit(seasonality)).alias("hour", "share"))
        .join(hourly.filter(age == 0), ["category_id", "hour"], "left")
        .select(
            "category_id",
            period_end(hour.cast("long") + day * HOURS_PER_DAY, HOUR).alias(
                "window_end"
            ),
            (F.col("level") * F.col("share")).alias("forecast"),
            F.zeroifnull(views).alias("actual"),
        )
    )
