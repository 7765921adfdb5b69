"""Detect consecutive login failures across micro-batches, regardless of the time between a user's attempts."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptrail.functions.events import is_failure
from shoptrail.plans.logins import build_failure_pair_columns


def summarize_period_boundaries(attempts_df: DataFrame) -> DataFrame:
    """Aggregate a period's login attempts into one row per user, describing their first and last attempt."""
    attempt = F.struct(
        F.unix_micros("ts").alias("at"), "seq", is_failure().alias("failed")
    )
    first, last = F.min(attempt), F.max(attempt)
    return attempts_df.groupBy("user_id").agg(
        *(first[name].alias(f"first_{name}") for name in ("at", "seq", "failed")),
        *(last[name].alias(f"last_{name}") for name in ("at", "failed")),
    )


def detect_cross_period_failures(boundaries_df: DataFrame) -> DataFrame:
    """Emit a warning when a user's period ends with a failure and their next period begins with one.

    The input is a stream of ``summarize_period_boundaries`` rows. Spark's state store keeps one
    timestamp for each user whose last attempt failed.
    """
    columns = boundaries_df.drop("user_id").columns

    def emit_failure_pairs(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (failed_at,), pairs = state.getOption or (None,), []
        periods = sorted(
            row
            for batch in batches
            for row in zip(*(batch[name].tolist() for name in columns))
        )
        for first_at, first_seq, first_failed, last_at, last_failed in periods:
            if first_failed and failed_at is not None:
                pairs.append(
                    {
                        "seq": first_seq,
                        "user_id": key[0],
                        "earlier": failed_at,
                        "later": first_at,
                    }
                )
            failed_at = last_at if last_failed else None
        if failed_at is None:
            state.remove()
        else:
            state.update((failed_at,))
        if pairs:
            yield pd.DataFrame(pairs)

    output_schema = f"seq {boundaries_df.schema['first_seq'].dataType.simpleString()}, user_id long, earlier long, later long"
    pairs_df = boundaries_df.groupBy("user_id").applyInPandasWithState(
        emit_failure_pairs,
        output_schema,
        "failed_at long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return pairs_df.select(
        *build_failure_pair_columns(
            F.timestamp_micros("earlier"), F.timestamp_micros("later")
        )
    )
