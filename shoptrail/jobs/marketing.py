"""Jobs that count app promotion events and ad clicks. In streaming mode each window is written once, when it closes."""

from datetime import timedelta

from pyspark.sql import DataFrame

from shoptrail.functions.timestamps import MILLISECOND
from shoptrail.jobs.run import Output, Run
from shoptrail.operators.windows import SlidingWindows
from shoptrail.plans import ads, marketing
from shoptrail.plans.ads import DAILY_CLICK_CAP, PROVINCE_WINDOWS
from shoptrail.plans.marketing import PROMOTION_WINDOWS
from shoptrail.sources.formats import AD_CLICK, MARKETING
from shoptrail.sources.readers import Source
from shoptrail.storage import cache
from shoptrail.streaming.click_counter import (
    number_clicks_by_arrival,
    add_counter_totals,
)
from shoptrail.streaming.event_time import with_watermark


def marketing_by_channel(
    run: Run,
    source: Source,
    *,
    windows: SlidingWindows = PROMOTION_WINDOWS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write promotion event counts per window, channel and behavior to ``counts``."""
    run.save(
        "counts",
        marketing.count_promotions_by_channel(
            run.read(source, MARKETING, disorder), windows
        ),
    )


def marketing_total(
    run: Run,
    source: Source,
    *,
    windows: SlidingWindows = PROMOTION_WINDOWS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write promotion event counts per window, across all channels, to ``counts``."""
    run.save(
        "counts",
        marketing.count_total_promotions(
            run.read(source, MARKETING, disorder), windows
        ),
    )


def ad_clicks_by_province(
    run: Run,
    source: Source,
    *,
    windows: SlidingWindows = PROVINCE_WINDOWS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write unfiltered ad click counts per window and province to ``counts``."""
    run.save(
        "counts",
        ads.count_clicks_by_province(run.read(source, AD_CLICK, disorder), windows),
    )


def ad_fraud_filter(
    run: Run,
    source: Source,
    *,
    cap: int = DAILY_CLICK_CAP,
    windows: SlidingWindows = PROVINCE_WINDOWS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write capped click counts per window and province to ``counts``, and users over the daily cap to ``blacklist``.

    Batch mode accepts the earliest clicks by event time. Streaming mode decides immediately, so it accepts
    clicks in arrival order; it also stores the accepted clicks in ``passed``.
    """
    clicks_df = run.read(source, AD_CLICK, disorder)
    if not run.is_streaming:
        numbered_df = run.keep(ads.add_click_numbers(clicks_df, cap + 1))
        run.save(
            "counts",
            ads.count_clicks_by_province(
                ads.filter_within_cap(numbered_df, cap), windows
            ),
        )
        run.save("blacklist", ads.build_blacklist_entries(numbered_df, cap))
        return

    passed_table = run.table("passed")
    passed_table.declare(clicks_df.schema)

    def write_cap_results(totals_df: DataFrame, out: Output) -> None:
        numbered_df = cache(number_clicks_by_arrival(totals_df, cap + 1))
        try:
            out.store(passed_table, ads.filter_within_cap(numbered_df, cap))
            out.write("blacklist", ads.build_blacklist_entries(numbered_df, cap))
        finally:
            numbered_df.unpersist()

    run.emit(add_counter_totals(clicks_df), write_cap_results, "cap", "update")
    # Counters must emit immediately but windows only on close, so a second query aggregates the accepted clicks.
    counts_df = ads.count_clicks_by_province(
        with_watermark(run.with_end_signal(passed_table.follow()), disorder, "passed"),
        windows,
    )
    run.emit(
        counts_df,
        lambda batch_df, out: out.write("counts", batch_df),
        "counts",
        stage=1,
    )
