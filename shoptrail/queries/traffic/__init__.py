"""Queries for page views, unique visitors and URL traffic."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import site
from shoptrail.jobs import traffic as jobs
from shoptrail.jobs.replay import by_arrival, replay, run_batch
from shoptrail.jobs.run import Run
from shoptrail.jobs.upkeep import upsert_hourly_traffic
from shoptrail.models.forecast import filter_category_views, forecast_page_views
from shoptrail.models.holdout import get_last_event_day
from shoptrail.plans import estimates
from shoptrail.plans import traffic as plans
from shoptrail.sinks.text import write_log_files
from shoptrail.sources.formats import ACCESS, BEHAVIOR, LOGIN, ORDER
from shoptrail.sources.readers import ParquetFiles
from shoptrail.sources.shop_logs import ACCESS_LINES, BEHAVIOR_LOG, FEED_LINES
from shoptrail.storage import new_scratch_path


def page_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views per five-second window in the raw behavior feed."""
    return run_batch(spark, jobs.page_views, FEED_LINES.source(folder)).result(
        "page_views"
    )


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact hourly unique visitor counts from the raw behavior feed."""
    return run_batch(spark, jobs.unique_visitors, FEED_LINES.source(folder)).result(
        "visitors"
    )


def bitmap_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw behavior feed and return the keyed table of hourly bitmap visitor counts."""
    return replay(
        spark, jobs.bitmap_visitors, (FEED_LINES.source(folder), BEHAVIOR)
    ).result("visitors")


def stream_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact hourly unique visitor counts from the streamed behavior history."""
    return replay(
        spark, jobs.unique_visitors, (BEHAVIOR_LOG.source(folder), BEHAVIOR)
    ).result("visitors")


def stream_page_views_drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views per five-second window as the streaming job does, dropping late views for closed windows."""
    source = BEHAVIOR_LOG.source(folder)
    run = replay(spark, jobs.page_views, (source, BEHAVIOR), order=by_arrival)
    return (
        Run(spark, run.output)
        .execute(jobs.late_page_views, source)
        .result("page_views")
    )


def traffic_hourly_upsert(
    spark: SparkSession, folder: str, increments: int = 3
) -> DataFrame:
    """Load the history incrementally, upserting hourly view, visitor, purchase and buyer counts."""
    run = run_batch(
        spark,
        upsert_hourly_traffic,
        BEHAVIOR_LOG.source(folder),
        name="history",
        increments=increments,
    )
    return run.result("hourly")


def text_log_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly web hits, page views, visitors, login warnings and order timeouts from text log files."""
    landing_dir = new_scratch_path(spark)
    logs = (
        (ACCESS_LINES, ACCESS),
        (FEED_LINES, BEHAVIOR),
        (FEED_LINES, LOGIN),
        (FEED_LINES, ORDER),
    )
    sources = [
        write_log_files(
            fmt.own_rows(log.read(spark, folder)), f"{landing_dir}/{fmt.name}"
        )
        for log, fmt in logs
    ]
    return run_batch(spark, site.hourly_report, *sources).result("report")


def page_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute entry pages, page-to-page transitions and exit pages from the access log."""
    return run_batch(spark, site.page_flow, ACCESS_LINES.source(folder)).result("moves")


def url_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per URL in one-minute windows sliding every five seconds."""
    return plans.count_url_hits(ACCESS.decode(ACCESS_LINES.read(spark, folder)))


def busiest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five IP addresses by hits per hour in the access log, with crawler and gateway indicators."""
    return plans.rank_ips_by_hits(ACCESS.decode(ACCESS_LINES.read(spark, folder)))


def running_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running bitmap visitor count within each hour, as of each page view."""
    return plans.add_running_visitor_count(BEHAVIOR_LOG.read(spark, folder))


def sliding_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact unique visitor and page view counts in one-hour windows sliding every five minutes."""
    return plans.count_sliding_visitors(BEHAVIOR_LOG.read(spark, folder))


def bitmap_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions for several bitmap sizes."""
    return plans.audit_bitmap_sizes(BEHAVIOR_LOG.read(spark, folder))


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique visitors per hour in constant memory."""
    return estimates.estimate_visitors_per_window(BEHAVIOR_LOG.read(spark, folder))


def visitor_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stored hourly sketches into visitor counts by day, by category, by both and overall."""
    sketch_table = run_batch(
        spark, jobs.visitor_summaries, BEHAVIOR_LOG.source(folder)
    ).table("summaries")
    return run_batch(
        spark, jobs.visitor_rollup, ParquetFiles(sketch_table.path)
    ).result("rollup")


def approx_new_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate new visitors per day, using a persisted Bloom filter to identify returning visitors."""
    return run_batch(spark, jobs.new_visitors, BEHAVIOR_LOG.source(folder)).result(
        "new_visitors"
    )


def page_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly page views per category for the log's last day from the preceding days."""
    views = filter_category_views(BEHAVIOR_LOG.read(spark, folder))
    return forecast_page_views(views, get_last_event_day(views))
