"""Queries for app marketing, ad clicks and click fraud."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.timestamps import DAY
from shoptrail.jobs import marketing as jobs
from shoptrail.jobs.replay import by_day_and_arrival, replay, run_batch
from shoptrail.models.click_bots import compute_bot_scores
from shoptrail.plans import ads
from shoptrail.plans import marketing as plans
from shoptrail.sources.formats import AD_CLICK, MARKETING
from shoptrail.sources.shop_logs import (
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    FEED_LINES,
    MARKETING_LOG,
)


def marketing_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed marketing events per channel and behavior in one-hour windows sliding every ten seconds."""
    return replay(
        spark, jobs.marketing_by_channel, (MARKETING_LOG.source(folder), MARKETING)
    ).result("counts")


def marketing_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed marketing events across all channels in one-hour windows sliding every ten seconds."""
    return replay(
        spark, jobs.marketing_total, (MARKETING_LOG.source(folder), MARKETING)
    ).result("counts")


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices per channel at each funnel stage: click, download, install and uninstall."""
    return plans.build_channel_funnel(MARKETING_LOG.read(spark, folder))


def install_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each device's first install to the channel of the last preceding click."""
    return plans.attribute_installs(MARKETING_LOG.read(spark, folder))


def ad_clicks_by_province_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per province in the raw ad click feed, in one-hour windows sliding every five seconds."""
    return run_batch(
        spark, jobs.ad_clicks_by_province, FEED_LINES.source(folder)
    ).result("counts")


def stream_ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per province in the streamed ad click feed, emitting each window once when it closes."""
    return replay(
        spark, jobs.ad_clicks_by_province, (FEED_LINES.source(folder), AD_CLICK)
    ).result("counts")


def ad_fraud_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per province and window, keeping only the first 100 by event time per user, ad and day."""
    return run_batch(spark, jobs.ad_fraud_filter, FEED_LINES.source(folder)).result(
        "counts"
    )


def stream_ad_fraud_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per province and window, keeping only the first 100 by arrival order per user, ad and day."""
    click_feed = FEED_LINES.source(folder), AD_CLICK
    return replay(
        spark, jobs.ad_fraud_filter, click_feed, order=by_day_and_arrival, disorder=DAY
    ).result("counts")


def ad_click_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click history capped at 100 clicks per user, ad and day."""
    return ads.apply_click_cap(AD_CLICK_LOG.read(spark, folder))


def ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who clicked the same ad more than 100 times in a day."""
    return ads.build_blacklist(AD_CLICK_LOG.read(spark, folder))


def ad_fraud_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clicks dropped and users blacklisted by the click cap, per ad and day."""
    return ads.summarize_fraud_impact(AD_CLICK_LOG.read(spark, folder))


def top_ads_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three ads by clicks per province and hour, after applying the click cap."""
    return ads.rank_ads_by_province(AD_CLICK_LOG.read(spark, folder))


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per ad, attributing each to the buyer's last click under the cap in the preceding 24 hours."""
    return ads.attribute_purchases(
        AD_CLICK_LOG.read(spark, folder), BEHAVIOR_LOG.read(spark, folder)
    )


def click_bot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user's ad clicks for bot-like behavior to detect fraud that stays under the click cap."""
    return compute_bot_scores(
        AD_CLICK_LOG.read(spark, folder), BEHAVIOR_LOG.read(spark, folder)
    )
