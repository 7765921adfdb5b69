"""Jobs that count page views and visitors."""

import logging
from datetime import timedelta

from pyspark.sql import functions as F

from shoptrail.functions.hashing import BITMAP_BITS
from shoptrail.functions.timestamps import HOUR, MILLISECOND
from shoptrail.jobs.run import Run
from shoptrail.operators import bloom
from shoptrail.plans import estimates, traffic
from shoptrail.sources.formats import BEHAVIOR
from shoptrail.sources.readers import Source

log = logging.getLogger(__name__)

# Without an explicit capacity, the Bloom filter of seen visitors is sized for this much growth.
CAPACITY_GROWTH_FACTOR = 4
MIN_CAPACITY = 10_000
OPEN_DAYS = 2

_MIN_EPOCH_DAY = -(2**31)


def page_views(
    run: Run,
    source: Source,
    *,
    size: timedelta = traffic.PAGE_VIEW_WINDOW,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write the page views per window to ``page_views``. A stream writes each window once and drops late views."""
    run.save(
        "page_views", traffic.page_views(run.read(source, BEHAVIOR, disorder), size)
    )


def late_page_views(
    run: Run, source: Source, *, size: timedelta = traffic.PAGE_VIEW_WINDOW
) -> None:
    """Write to ``late_views`` the exact number of views per window dropped by the page view stream with the same output."""
    run.require(streaming=False)
    streamed_counts = run.result("page_views")
    is_closed = F.col("window_end") <= streamed_counts.agg(F.max("window_end")).scalar()
    batch_counts = traffic.page_views(run.read(source, BEHAVIOR), size).filter(
        is_closed
    )
    run.save(
        "late_views", traffic.find_undercounted_windows(batch_counts, streamed_counts)
    )


def unique_visitors(
    run: Run,
    source: Source,
    *,
    size: timedelta = HOUR,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write the exact number of distinct visitors per window to ``visitors``."""
    run.save(
        "visitors", traffic.unique_visitors(run.read(source, BEHAVIOR, disorder), size)
    )


def approx_visitors(
    run: Run,
    source: Source,
    *,
    size: timedelta = HOUR,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write each window's views and estimated visitors to ``visitors``, using constant memory per window."""
    run.save(
        "visitors",
        estimates.estimate_visitors_per_window(
            run.read(source, BEHAVIOR, disorder), size
        ),
    )


def bitmap_visitors(
    run: Run,
    source: Source,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Upsert each window's bitmap visitor count into ``visitors``. A stream updates windows while they are still open."""
    run.save(
        "visitors",
        traffic.count_bitmap_visitors(run.read(source, BEHAVIOR, disorder), size, bits),
        key=["window_end"],
    )


def visitor_summaries(
    run: Run, source: Source, *, disorder: timedelta = MILLISECOND
) -> None:
    """Write one visitor sketch per hour and category to ``summaries``."""
    run.save(
        "summaries",
        estimates.build_visitor_summaries(run.read(source, BEHAVIOR, disorder)),
    )


def visitor_rollup(run: Run, summaries: Source) -> None:
    """Merge stored visitor summaries into daily and overall totals in ``rollup``, without reading raw events."""
    run.require(streaming=False)
    run.save("rollup", estimates.roll_up_summaries(run.load(summaries)))


def new_visitors(
    run: Run, source: Source, *, capacity: int | None = None, open_days: int = OPEN_DAYS
) -> None:
    """Upsert daily counts of visitors and first-time visitors into ``new_visitors``.

    Later runs resume from the ``seen`` table. It stores individual visitors for the latest ``open_days``, which
    can therefore still accept late data, and compacts all earlier (sealed) days into a Bloom filter. Visitors who
    arrive late for a sealed day cannot be counted for it. They are reported in ``late_visitors`` and are never
    counted as new afterwards. ``capacity``, the maximum number of visitors the filter should hold, is fixed by
    the first run.
    """
    run.require(streaming=False)
    if open_days < 1:
        raise ValueError("at least the latest day must stay open")
    events = run.read(source, BEHAVIOR, reread=True)
    seen_table = run.table("seen")
    day = F.col("epoch_day")
    saved_state = seen_table.read().first() if seen_table.exists() else None
    if saved_state:
        num_words = saved_state.words
        sealed_until = saved_state.sealed_until
    else:
        capacity = capacity or max(
            CAPACITY_GROWTH_FACTOR * estimates.estimate_total_visitors(events),
            MIN_CAPACITY,
        )
        num_words = bloom.words_for_capacity(capacity)
        sealed_until = _MIN_EPOCH_DAY
    incoming_df = run.keep(
        estimates.get_daily_visitor_hashes(events).select(
            "*", *bloom.bloom_signature("visitor", num_words)
        )
    )
    combined_df = (
        run.keep(
            incoming_df.union(seen_table.read().select(*incoming_df.columns)).distinct()
        )
        if saved_state
        else incoming_df
    )

    # Write the counts before the state, so that if the run fails between writes, the next run redoes them all.
    counts = estimates.new_visitors(
        combined_df.filter(day > sealed_until), combined_df.filter(day <= sealed_until)
    )
    run.save("new_visitors", counts, key=["day"])
    late_counts = (
        incoming_df.filter(day <= sealed_until)
        .groupBy(F.date_from_unix_date(day.cast("int")))
        .count()
    )
    if saved_state and not late_counts.isEmpty():
        log.warning(
            "some visitors came for days that are sealed; see the table late_visitors"
        )
        run.save("late_visitors", late_counts.toDF("day", "visitors"), key=["day"])
    if (last_day := combined_df.agg(F.max(day)).first()[0]) is not None:
        cutoff_day = F.lit(max(sealed_until, last_day - open_days)).cast("long")
        bloom_df = bloom.merge(combined_df.filter(day <= cutoff_day)).withColumn(
            "epoch_day", cutoff_day
        )
        state_df = combined_df.filter(day > cutoff_day).unionByName(
            bloom_df, allowMissingColumns=True
        )
        seen_table.replace(
            state_df.withColumns(
                {"sealed_until": cutoff_day, "words": F.lit(num_words).cast("long")}
            )
        )
