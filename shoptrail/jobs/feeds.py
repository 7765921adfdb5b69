"""Jobs that ingest, validate, deduplicate and publish event feeds."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.timestamps import DAY
from shoptrail.jobs.run import Output, Run
from shoptrail.plans import quality
from shoptrail.plans.trending import PURCHASE_WATERMARK_DELAY
from shoptrail.sinks.messages import (
    to_messages,
    encode_action_messages,
    encode_behavior_lines,
    publish_messages,
)
from shoptrail.sources.formats import (
    ACCESS,
    ACTION,
    BEHAVIOR,
    CSV_FORMATS,
    LINE_FORMATS,
)
from shoptrail.sources.readers import KafkaTopic, Source
from shoptrail.sources.shop_logs import ACCESS_LINES, ACTION_MESSAGES, FEED_LINES
from shoptrail.streaming.dedup import deduplicate_events


def capture(run: Run, source: Source, *, feed: str | None = None) -> None:
    """Land raw lines from a topic or socket in ``lines``, which any number of jobs can read as a stream.

    Lines are tagged with ``feed``, the name of their format, unless the source already has that column.
    """
    lines_df = run.load(source)
    if "feed" not in lines_df.columns:
        if feed not in LINE_FORMATS:
            raise ValueError(
                f"name the feed of these lines: one of {', '.join(LINE_FORMATS)}"
            )
        lines_df = lines_df.withColumn("feed", F.lit(feed))
    run.land("lines", lines_df.select("seq", "feed", "line"))


def ingest(run: Run, source: Source, *, feed: str, time_zone: str = "UTC") -> None:
    """Parse the lines of one feed into the typed ``events`` table.

    ``time_zone`` applies to the local timestamps in access logs; the other feeds use epoch time.
    """
    if feed not in LINE_FORMATS:
        raise ValueError(
            f"unknown feed {feed!r}; choose one of {', '.join(LINE_FORMATS)}"
        )
    line_format = (
        replace(ACCESS, time_zone=time_zone)
        if feed == ACCESS.name
        else LINE_FORMATS[feed]
    )
    run.land("events", run.read(source, line_format))


def dedup_actions(
    run: Run,
    source: Source,
    *,
    remember: timedelta = DAY,
    disorder: timedelta = PURCHASE_WATERMARK_DELAY,
) -> None:
    """Deduplicate the actions sent by the app and append them to ``actions``.

    Deduplication state is retained for ``remember`` or ``disorder``, whichever is longer. Messages
    delayed beyond that are dropped as late.
    """
    run.save(
        "actions", deduplicate_events(run.read(source, ACTION, max(remember, disorder)))
    )


def validate_feeds(
    run: Run, feed_lines: Source, action_messages: Source, access_lines: Source
) -> None:
    """Write lines that would fail a job to ``quarantine``, and per-feed validation counts to ``acceptance``."""
    run.require(streaming=False)
    validation_df = run.keep(
        quality.check_feeds(FEED_LINES.name, run.load(feed_lines), CSV_FORMATS)
        .unionByName(
            quality.validate_lines(
                ACTION_MESSAGES.name, run.load(action_messages), ACTION
            )
        )
        .unionByName(
            quality.validate_lines(ACCESS_LINES.name, run.load(access_lines), ACCESS)
        )
    )
    run.save("quarantine", validation_df.filter(all_not_null("reason")))
    run.save("acceptance", quality.count_validation_results(validation_df))


def publish(
    run: Run, source: Source, *, as_json: bool = False, topic: KafkaTopic | None = None
) -> None:
    """Publish behavior events as CSV or JSON to ``topic``, or to the ``messages`` table if no topic is given.

    Rows that cannot be serialized in the chosen format are written to ``set_aside``.
    """
    encode = encode_action_messages if as_json else encode_behavior_lines

    def write_batch(events_df: DataFrame, out: Output) -> None:
        encoded_df = encode(events_df)
        if topic is None:
            out.write("messages", to_messages(encoded_df))
        else:
            publish_messages(to_messages(encoded_df), topic)
        out.write(
            "set_aside", encoded_df.filter(~F.col("fits")).select(*events_df.columns)
        )

    run.emit(run.read(source, BEHAVIOR, reread=True), write_batch)
