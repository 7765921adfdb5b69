"""Incremental merge of incoming events into a stored event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.timeline import Timeline, cumulative_count


def find_new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate incoming events, keeping the lowest ``seq``, and drop those that are already stored.

    The comparison is null-safe and covers all columns except ``seq``. Using one aggregation instead of an anti-join
    lets partial aggregation collapse duplicates on both sides before the shuffle.
    """
    stored_values = stored.drop("seq")
    combined = incoming.unionByName(
        stored_values.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*stored_values.columns).agg(
        F.min("seq").alias("seq"), F.count("held").alias("held")
    )
    return deduplicated.filter(F.col("held") == 0).select(*stored.columns)


def renumber_sequence(events: DataFrame, last_seq: int) -> DataFrame:
    """Renumber ``seq`` starting at ``last_seq + 1``, preserving arrival order."""
    numbered = (
        Timeline.of(events, [], ["seq"])
        .preceding(earlier=cumulative_count(F.lit(True)))
        .rows
    )
    return numbered.withColumn("seq", F.col("earlier") + (last_seq + 1)).drop("earlier")


def compute_daily_stats(stored: DataFrame) -> DataFrame:
    """Return the pre-merge row count (``rows_before``) and highest ``seq`` (``last_seq``) per ``day``."""
    return stored.groupBy("day").agg(
        F.count("*").alias("rows_before"), F.max("seq").alias("last_seq")
    )


def merge_report(daily_stats: DataFrame, new_events: DataFrame) -> DataFrame:
    """Report daily row counts before and after merging ``new_events``, given the output of ``compute_daily_stats``."""
    added_counts = new_events.groupBy("day").agg(F.count("*").alias("rows_added"))
    return (
        daily_stats.unionByName(added_counts, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_added")
            )
        )
        .withColumn("rows_after", F.col("rows_before") + F.col("rows_added"))
    )
