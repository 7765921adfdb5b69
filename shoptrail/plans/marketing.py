"""App marketing metrics: channel activity, conversion funnels and install attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_promotion, all_not_null
from shoptrail.functions.timestamps import HOUR, SECOND, shift_timestamp
from shoptrail.operators.funnel import compute_funnel
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.operators.windows import SlidingWindows

PROMOTION_WINDOWS = SlidingWindows(HOUR, 10 * SECOND)

# Placeholder channel and behavior values for total rows.
TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}

# App lifecycle steps in funnel order, mapped to their ``behavior`` values.
APP_FUNNEL_STEPS = {
    "clicked": "CLICK",
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def count_promotions_by_channel(
    events: DataFrame, windows: SlidingWindows = PROMOTION_WINDOWS
) -> DataFrame:
    """Count events per window, channel and behavior, excluding uninstalls. Supports batch and streaming."""
    return _add_window_start(
        windows.count(events.filter(is_promotion()), ["channel", "behavior"]), windows
    )


def count_total_promotions(
    events: DataFrame, windows: SlidingWindows = PROMOTION_WINDOWS
) -> DataFrame:
    """Return one total per window, with the schema of ``count_promotions_by_channel``. Supports batch and streaming."""
    totals = windows.count(events.filter(is_promotion()), [])
    return _add_window_start(
        totals.withColumns(
            {name: F.lit(label) for name, label in TOTAL_LABELS.items()}
        ),
        windows,
    )


def build_channel_funnel(events: DataFrame) -> DataFrame:
    """Count the devices per channel that reached each of the ``APP_FUNNEL_STEPS`` at or after the previous step."""
    # Break timestamp ties by step number so that simultaneous events still advance the funnel.
    step = F.array_position(F.lit(list(APP_FUNNEL_STEPS.values())), F.col("behavior"))
    actions = events.filter(all_not_null("user_id", "ts")).select(
        "user_id", "channel", "ts", step.alias("step")
    )
    step_conditions = {
        name: F.col("step") == number
        for number, name in enumerate(APP_FUNNEL_STEPS, start=1)
    }
    return (
        compute_funnel(
            actions.distinct(),
            ["user_id", "channel"],
            step_conditions,
            ["ts", "step"],
            sample_from=actions,
        )
        .groupBy("channel")
        .agg(*(F.count_if(name).alias(name) for name in step_conditions))
        .withColumn("install_rate", F.col("installed") / F.col("clicked"))
    )


def attribute_installs(events: DataFrame) -> DataFrame:
    """Attribute each device's first install to the channel of its last click at or before the install.

    Timestamp ties are broken by channel in ascending order. Clicks with a null channel are ignored.
    """
    is_click = (F.col("behavior") == "CLICK") & all_not_null("channel")
    actions = events.filter(
        all_not_null("user_id", "ts") & (is_click | (F.col("behavior") == "INSTALL"))
    ).select(
        "user_id",
        "ts",
        (~is_click).alias("installs"),
        F.coalesce("channel", F.lit("")).alias("channel"),
    )
    timeline = Timeline.of(
        actions.distinct(),
        ["user_id"],
        ["ts", "installs", "channel"],
        sample_from=actions,
    )
    is_install = F.col("installs")
    recency_key = F.struct(-F.unix_micros("ts"), "channel", "ts")
    return (
        timeline.preceding(earlier_installs=cumulative_count(is_install))
        .rows.filter(F.col("earlier_installs") == 0)
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_install, F.col("ts"))).alias("install_ts"),
            F.min(F.when(~is_install, recency_key)).alias("click"),
            F.count_distinct(F.when(~is_install, F.col("channel"))).alias(
                "channels_clicked"
            ),
        )
        .filter(all_not_null("install_ts"))
        .select(
            "user_id",
            "install_ts",
            "click.channel",
            F.col("click.ts").alias("click_ts"),
            "channels_clicked",
        )
    )


def _add_window_start(counts: DataFrame, windows: SlidingWindows) -> DataFrame:
    window_start = shift_timestamp("window_end", -windows.size).alias("window_start")
    return counts.select(window_start, "window_end", "channel", "behavior", "cnt")
