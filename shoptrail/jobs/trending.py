"""Jobs that rank items and URLs over sliding windows. A stream writes each window once, when it closes."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import MILLISECOND
from shoptrail.jobs.run import Output, Run, Writer
from shoptrail.operators.ranking import top_n
from shoptrail.operators.windows import SlidingWindows
from shoptrail.plans import trending
from shoptrail.plans.traffic import HOUR_SLIDING_WINDOWS, MINUTE_SLIDING_WINDOWS
from shoptrail.plans.trending import PURCHASE_WATERMARK_DELAY, TOP_N_ITEMS
from shoptrail.sinks.relational import JdbcTable
from shoptrail.sources.formats import ACCESS, ACTION, BEHAVIOR
from shoptrail.sources.readers import Source

TOP_URLS = 5
ACCESS_WATERMARK_DELAY = 40 * MILLISECOND

# Maps each column of the purchase table to its source column.
PURCHASE_COLUMNS = {"itemId": "item_id", "buyCount": "cnt", "createDate": "window_end"}


def hot_items(
    run: Run,
    source: Source,
    *,
    top: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write each window's most viewed items to ``rankings``, and as text to ``leaderboards``."""

    def write_rankings(ranked_df: DataFrame, out: Output) -> None:
        _write_as_text(
            trending.format_leaderboards(
                out.write("rankings", ranked_df), "item_id", "views"
            ),
            out,
        )

    _emit_rankings(
        run,
        trending.filter_item_views(run.read(source, BEHAVIOR, disorder)),
        "item_id",
        top,
        windows,
        write_rankings,
    )


def hot_urls(
    run: Run,
    source: Source,
    *,
    top: int = TOP_URLS,
    windows: SlidingWindows = MINUTE_SLIDING_WINDOWS,
    disorder: timedelta = ACCESS_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> None:
    """Write each window's most requested URLs to ``rankings``, and as text to ``leaderboards``."""

    def write_rankings(ranked_df: DataFrame, out: Output) -> None:
        _write_as_text(
            trending.format_leaderboards(
                out.write("rankings", ranked_df), "url", "hits"
            ),
            out,
        )

    _emit_rankings(
        run,
        run.read(source, replace(ACCESS, time_zone=time_zone), disorder),
        "url",
        top,
        windows,
        write_rankings,
    )


def top_purchases(
    run: Run,
    source: Source,
    *,
    top: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
    disorder: timedelta = PURCHASE_WATERMARK_DELAY,
    database: JdbcTable | None = None,
) -> None:
    """Append each window's most purchased items to a JDBC table, or to ``item_buy_counts`` if none is given.

    The input is JSON action messages. The output columns are ``itemId``, ``buyCount`` and ``createDate`` (the window end).
    """

    def write_rankings(ranked_df: DataFrame, out: Output) -> None:
        output_df = ranked_df.select(
            *(
                F.col(source_col).alias(target_col)
                for target_col, source_col in PURCHASE_COLUMNS.items()
            )
        )
        if database is None:
            out.write("item_buy_counts", output_df)
        else:
            database.append_missing(output_df, "createDate", "itemId")

    _emit_rankings(
        run,
        trending.filter_item_purchases(run.read(source, ACTION, disorder)),
        "item_id",
        top,
        windows,
        write_rankings,
    )


def backfill_hot_items(
    run: Run,
    source: Source,
    *,
    top: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> None:
    """Recompute the most viewed items from history, overwriting only the recomputed windows in ``rankings``."""
    run.require(streaming=False)
    run.save(
        "rankings",
        trending.rank_hot_items(run.read(source, BEHAVIOR), top, windows),
        key=["window_end"],
    )


def hot_items_report(
    run: Run,
    source: Source,
    *,
    top: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> None:
    """Write the leaderboard of every historical window to the ``reports`` table, and as text in chronological order."""
    run.require(streaming=False)
    reports = trending.format_leaderboards(
        trending.rank_hot_items(run.read(source, BEHAVIOR), top, windows),
        "item_id",
        "views",
    )
    run.emit(run.table("reports").replace(reports), _write_as_text)


def _emit_rankings(
    run: Run,
    events: DataFrame,
    key: str,
    top: int,
    windows: SlidingWindows,
    writer: Writer,
) -> None:
    columns = ["window_end", "rnk", key, "cnt"]
    if run.is_streaming:
        # All counts for a window are emitted in the same micro-batch, so they can be ranked as a batch.
        def rank_closed_windows(window_counts: DataFrame) -> DataFrame:
            return top_n(window_counts, ["window_end"], "cnt", key, top).select(
                *columns
            )

        run.emit(windows.count(events, [key]), writer, condense=rank_closed_windows)
    else:
        count_runs = windows.runs(events, [key], {"cnt": F.lit(True)})
        run.emit(windows.top(count_runs, [], "cnt", key, top).select(*columns), writer)


def _write_as_text(reports: DataFrame, out: Output) -> None:
    out.write(
        "leaderboards",
        reports.orderBy("window_end").select(F.col("report").alias("value")),
        file_format="text",
    )
