"""Number each user's clicks on an ad in arrival order, resetting every UTC day.

A streaming aggregation keeps one counter per user, ad and day, which expires when the watermark passes the end of
the day. Subtracting a micro-batch's click count from the counter gives the offset for numbering those clicks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.timestamps import DAY, period_index, tumbling_window
from shoptrail.operators.ranking import first_n

_COUNTER_KEY_COLUMNS = ("user_id", "ad_id", "_day", "_apart")


def add_counter_totals(clicks: DataFrame) -> DataFrame:
    """Union a watermarked click stream with one ``_total`` row per updated counter. Requires update output mode.

    A click is late only after its daily window has closed, in which case it increments no counter.
    """
    # Salt clicks that have a null user or ad with ``seq``, so they do not form one skewed group.
    keyed_df = clicks.withColumns(
        {
            "_day": period_index("ts", DAY),
            "_apart": F.when(~_is_countable(), F.col("seq")),
        }
    )
    counters = keyed_df.groupBy(tumbling_window(DAY), *_COUNTER_KEY_COLUMNS).agg(
        F.count("*").alias("_total")
    )
    return keyed_df.unionByName(counters.drop("window"), allowMissingColumns=True)


def number_clicks_by_arrival(batch_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` clicks per user, ad and day from a micro-batch of ``add_counter_totals``.

    ``nth`` is the 1-based click number, or 0 if the user or ad is null. Late clicks are dropped.
    """
    is_click = F.col("_total").isNull()
    prior_counts = (
        batch_df.groupBy(
            *(F.col(name).alias(f"_of{name}") for name in _COUNTER_KEY_COLUMNS)
        )
        .agg((F.max("_total") - F.count_if(is_click)).alias("_before"))
        .filter(F.col("_before") < limit)
    )
    click_number = F.col("_before") + F.col("nth")
    return (
        first_n(batch_df.filter(is_click), _COUNTER_KEY_COLUMNS, limit, ["seq"])
        .join(
            prior_counts,
            [
                F.col(name).eqNullSafe(F.col(f"_of{name}"))
                for name in _COUNTER_KEY_COLUMNS
            ],
        )
        .filter(click_number <= limit)
        .withColumn("nth", F.when(_is_countable(), click_number).otherwise(0))
        .select(*batch_df.drop("_day", "_apart", "_total").columns, "nth")
    )


def _is_countable() -> Column:
    return all_not_null("user_id", "ad_id")
