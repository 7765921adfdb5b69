"""Top-N queries for the most viewed and purchased items and the most requested URLs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.jobs import trending as jobs
from shoptrail.jobs.replay import replay, run_batch
from shoptrail.plans import trending as plans
from shoptrail.plans.estimates import find_heavy_hitter_items
from shoptrail.sources.formats import ACCESS, ACTION, BEHAVIOR
from shoptrail.sources.shop_logs import (
    ACCESS_LINES,
    ACTION_MESSAGES,
    BEHAVIOR_LOG,
    FEED_LINES,
)


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top three items by views in the streamed behavior feed, per one-hour window with a five-minute slide."""
    return replay(spark, jobs.hot_items, (FEED_LINES.source(folder), BEHAVIOR)).result(
        "rankings"
    )


def top_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream app messages and rank the stored top three purchased items per one-hour window (five-minute slide)."""
    run = replay(spark, jobs.top_purchases, (ACTION_MESSAGES.source(folder), ACTION))
    counts_df = run.result("item_buy_counts").withColumnsRenamed(jobs.PURCHASE_COLUMNS)
    rank_window = Window.partitionBy("window_end").orderBy(F.desc("cnt"), "item_id")
    return counts_df.select(
        "window_end",
        F.row_number().over(rank_window).cast("long").alias("rnk"),
        "item_id",
        "cnt",
    )


def hot_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five URLs by hits in one-minute windows sliding every five seconds."""
    return run_batch(spark, jobs.hot_urls, ACCESS_LINES.source(folder)).result(
        "rankings"
    )


def stream_hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Build the leaderboard of the top five URLs by hits from the streamed access log."""
    rankings = replay(
        spark, jobs.hot_urls, (ACCESS_LINES.source(folder), ACCESS)
    ).result("rankings")
    return rankings.withColumn("report_line", plans.format_report_line("url", "hits"))


def hot_items_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the top three items by views for every window from the full history."""
    return run_batch(
        spark, jobs.backfill_hot_items, BEHAVIOR_LOG.source(folder)
    ).result("rankings")


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format each window's top three items by views as a text leaderboard."""
    return run_batch(spark, jobs.hot_items_report, BEHAVIOR_LOG.source(folder)).result(
        "reports"
    )


def item_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count views and purchases per item in one-hour windows sliding every five minutes."""
    return plans.count_item_events(BEHAVIOR_LOG.read(spark, folder))


def hot_items_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top three items by views per category and window."""
    return plans.rank_hot_items_by_category(BEHAVIOR_LOG.read(spark, folder))


def hot_items_by_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top three items by unique visitors per window."""
    return plans.rank_hot_items_by_visitors(BEHAVIOR_LOG.read(spark, folder))


def hot_items_versus_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the most viewed and most purchased items in each window."""
    return plans.compare_view_and_purchase_ranks(BEHAVIOR_LOG.read(spark, folder))


def leaderboard_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, end and best rank of each item's streaks in the top three by views."""
    return plans.find_leaderboard_streaks(
        plans.rank_hot_items(BEHAVIOR_LOG.read(spark, folder))
    )


def rising_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top three items by hour-over-hour view growth, every five minutes."""
    return plans.rank_rising_items(BEHAVIOR_LOG.read(spark, folder))


def approx_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (items with at least 1% of a day's views) in bounded memory."""
    return find_heavy_hitter_items(BEHAVIOR_LOG.read(spark, folder))


def late_purchase_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchases kept and dropped per window under a ten-second watermark delay."""
    return plans.count_late_purchases(
        ACTION.decode(ACTION_MESSAGES.read(spark, folder))
    )
