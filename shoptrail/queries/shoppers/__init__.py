"""Queries for shopper behavior analysis and prediction."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import all_not_null
from shoptrail.jobs.replay import run_batch
from shoptrail.jobs.scoring import score_propensity, train_propensity
from shoptrail.models import segments
from shoptrail.models.holdout import is_before_day, get_last_event_day
from shoptrail.models.recommendations import recommend
from shoptrail.plans import shoppers as plans
from shoptrail.sources.readers import ParquetFiles
from shoptrail.sources.shop_logs import BEHAVIOR_LOG


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return plans.sessionize_events(BEHAVIOR_LOG.read(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per item at each funnel stage: view, cart or favourite, and purchase."""
    return plans.build_purchase_funnel(BEHAVIOR_LOG.read(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Find add-to-cart events not followed by a purchase of the item within a day."""
    return plans.find_abandoned_carts(BEHAVIOR_LOG.read(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many visitors from each daily cohort of new visitors returned on each later day."""
    return plans.compute_cohort_retention(BEHAVIOR_LOG.read(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of items purchased by the same users, with the lift of each pair."""
    return plans.find_co_purchased_items(BEHAVIOR_LOG.read(spark, folder))


def item_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score items by PageRank over the transitions between consecutive views."""
    return plans.compute_item_pagerank(BEHAVIOR_LOG.read(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier days and return each user's purchase probability and actual label for the log's last day."""
    source = BEHAVIOR_LOG.source(folder)
    model_table = run_batch(spark, train_propensity, source).table("model")
    return run_batch(
        spark, score_propensity, source, ParquetFiles(model_table.path)
    ).result("scores")


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten items each user has not interacted with, holding out the log's last day from training."""
    events = BEHAVIOR_LOG.read(spark, folder).filter(all_not_null("user_id", "item_id"))
    return recommend(events.filter(is_before_day(get_last_event_day(events))))


def shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by their view, cart, favourite and purchase activity."""
    return segments.segment_shoppers(BEHAVIOR_LOG.read(spark, folder))
