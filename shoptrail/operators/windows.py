"""Sliding-window counts whose cost is independent of the window overlap.

A one-hour window with a five-second slide assigns each event to 720 windows. Batch queries avoid
that fan-out by pre-aggregating events into *panes*, each one slide long. A pane emits a positive
delta when it enters the window and a negative delta when it leaves. The total is constant between
deltas, so each *run* of consecutive windows is encoded as a single row. Running sums are partitioned
into *blocks* of a few window lengths, each seeded with the total carried over from the previous
block, so no single task has to process a key's entire history.

A window is indexed by its last pane. Runs have the columns ``first_window`` and ``last_window``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import (
    ZERO_DURATION,
    format_interval,
    period_end,
    period_index,
)
from shoptrail.operators.combine import combine_into_runs, count_local_duplicates
from shoptrail.operators.ranking import top_n
from shoptrail.session import shuffle_width

# Maximum overlap at which streams use Spark's native windows, which generate code for each overlapping window.
MAX_NATIVE_OVERLAP = 16

WINDOW_LENGTHS_PER_BLOCK = 8

# Target events per task for distinct counts, which hold state in memory for nearly every event.
EVENTS_PER_TASK = 400_000


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open, epoch-aligned windows of length ``size`` that start every ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not ZERO_DURATION < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"the window size {self.size} must be a positive multiple of the slide {self.slide}"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain each event."""
        return self.size // self.slide

    def count(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count events as ``cnt`` per ``window_end`` and key, in batch or streaming. Empty windows are omitted."""
        if events.isStreaming:
            return self._count_stream(events, keys)
        return self.expand(self.runs(events, keys, {"cnt": F.lit(True)}))

    def runs(
        self, events: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Return runs per key, with one column per entry in ``conditions`` that counts the matching events."""
        deltas = self._count_changes(events, keys, conditions)
        return self._accumulate(
            deltas, keys, list(conditions), shuffle_width(events.sparkSession)
        )

    def runs_with_distinct(
        self,
        events: DataFrame,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
        alias: str,
        member: Column,
    ) -> DataFrame:
        """Like ``runs``, but also add the exact distinct count of non-null ``member`` values as column ``alias``.

        Triggers a count job to choose the number of partitions.
        """
        filtered = events.filter(
            F.col("ts").isNotNull()
            & reduce(or_, conditions.values(), member.isNotNull())
        )
        num_partitions = max(
            shuffle_width(events.sparkSession),
            math.ceil(filtered.count() / EVENTS_PER_TASK),
        )
        deltas = self._member_changes(
            filtered, keys, conditions, alias, member, num_partitions
        )
        return self._accumulate(deltas, keys, [*conditions, alias], num_partitions)

    def expand(self, runs: DataFrame) -> DataFrame:
        """Explode each run into one row per window, identified by ``window_end``."""
        windows = runs.withColumn(
            "window", F.explode(F.sequence("first_window", "last_window"))
        )
        other_cols = runs.drop("first_window", "last_window").columns
        return windows.select(
            period_end(F.col("window"), self.slide).alias("window_end"), *other_cols
        )

    def top(
        self,
        runs: DataFrame,
        group_cols: Sequence[str],
        score: str,
        tie_break: str,
        n: int,
    ) -> DataFrame:
        """Return the top ``n`` rows per window and group, with their rank in ``rnk``.

        Runs outside the top ``n`` for their exact window range are pruned before being expanded.
        """
        candidates = top_n(
            runs, [*group_cols, "first_window", "last_window"], score, tie_break, n
        ).drop("rnk")
        return top_n(
            self.expand(candidates), ["window_end", *group_cols], score, tie_break, n
        )

    @property
    def _block_length(self) -> int:
        return WINDOW_LENGTHS_PER_BLOCK * self.overlap

    def _count_changes(
        self, events: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        panes = (
            events.filter(F.col("ts").isNotNull() & reduce(or_, conditions.values()))
            .groupBy(*keys, period_index("ts", self.slide).alias("pane"))
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        enter_at = F.col("pane")
        exit_at = F.col("pane") + self.overlap
        last_block = _floor_to_multiple(exit_at, self._block_length)
        deltas = _explode_deltas(
            (enter_at, 1), (F.when(last_block > enter_at, last_block), 1), (exit_at, -1)
        )
        signed_counts = [
            (F.col(name) * F.col("sign")).alias(name) for name in conditions
        ]
        return (
            panes.select("*", deltas)
            .filter(F.col("at").isNotNull())
            .select(*keys, "at", *signed_counts)
        )

    def _member_changes(
        self,
        events: DataFrame,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
        alias: str,
        member: Column,
        num_partitions: int,
    ) -> DataFrame:
        """Compute deltas for the conditional and distinct counts, with one shuffle into ``num_partitions``.

        A pane increments the distinct count on entry unless the member's previous pane is still in the window, and
        decrements it on exit unless the member's next pane has entered. Keys are salted by member to mitigate skew.
        """
        pane, block = F.col("pane"), F.col("block")
        exit_at = pane + self.overlap
        blocks = F.array_distinct(
            F.array(
                *(
                    _floor_to_multiple(at, self._block_length)
                    for at in (pane, exit_at - 1)
                )
            )
        )
        salt = F.pmod(
            F.xxhash64("member", F.when(F.col("member").isNull(), pane)),
            F.lit(num_partitions),
        )
        partition_cols = [*keys, "block", "share"]
        flag_cols = (condition.alias(name) for name, condition in conditions.items())
        member_panes = (
            events.select(
                *keys,
                member.alias("member"),
                period_index("ts", self.slide).alias("pane"),
                *flag_cols,
            )
            .select("*", salt.alias("share"), F.explode(blocks).alias("block"))
            .repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols, "member", "pane")
            .agg(*(F.count_if(name).alias(name) for name in conditions))
        )
        member_window = Window.partitionBy(*partition_cols, "member").orderBy("pane")
        gaps = {
            "since": pane - F.lag(pane).over(member_window),
            "until": F.lead(pane).over(member_window) - pane,
        }
        sign = F.col("sign")
        has_other_pane = (
            F.when(sign > 0, F.col("since")).otherwise(F.col("until")) <= self.overlap
        )
        distinct_delta = F.when(F.col("member").isNull() | has_other_pane, 0).otherwise(
            sign
        )
        return (
            member_panes.withColumns(gaps)
            .select("*", _explode_deltas((F.greatest(pane, block), 1), (exit_at, -1)))
            .filter(F.col("at") < block + self._block_length)
            .groupBy(*partition_cols, "at")
            .agg(
                *(F.sum(F.col(name) * sign).alias(name) for name in conditions),
                F.sum(distinct_delta).alias(alias),
            )
            .drop("block", "share")
        )

    def _accumulate(
        self,
        deltas: DataFrame,
        keys: Sequence[str],
        count_cols: Sequence[str],
        num_partitions: int,
    ) -> DataFrame:
        block_window = Window.partitionBy(*keys, "block").orderBy("at")
        cumulative_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_delta_at = F.coalesce(
            F.lead("at").over(block_window), F.col("block") + self._block_length
        )
        runs = (
            deltas.withColumn(
                "block", _floor_to_multiple(F.col("at"), self._block_length)
            )
            # An explicit partition count stops AQE from coalescing these few rows into one task before they fan out.
            .repartition(num_partitions, *keys, "block").select(
                *keys,
                F.col("at").alias("first_window"),
                (next_delta_at - 1).alias("last_window"),
                *(
                    F.sum(name).over(cumulative_window).alias(name)
                    for name in count_cols
                ),
            )
        )
        is_non_empty = reduce(or_, (F.col(name) > 0 for name in count_cols))
        return runs.filter(
            (F.col("first_window") <= F.col("last_window")) & is_non_empty
        )

    def _count_stream(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count a stream per window and key. On both code paths, late events count only in windows still open."""
        if self.overlap <= MAX_NATIVE_OVERLAP:
            window = F.window(
                "ts", format_interval(self.size), format_interval(self.slide)
            )
            counts = events.groupBy(window, *keys).agg(F.count("*").alias("cnt"))
            return counts.select(F.col("window.end").alias("window_end"), *keys, "cnt")
        panes = events.filter(F.col("ts").isNotNull()).select(
            *keys, period_index("ts", self.slide).alias("pane")
        )
        # Co-locate each pane's partial counts so that it is expanded into windows once rather than once per task.
        colocated = count_local_duplicates(panes).repartition(
            *keys, _floor_to_multiple(F.col("pane"), self._block_length)
        )
        # Native windows can't handle this overlap, so copy the watermark metadata from ``ts`` to ``window_end``.
        window_end = F.col("window_end").alias(
            "window_end", metadata=events.schema["ts"].metadata
        )
        return (
            self.expand(combine_into_runs(colocated, self.overlap))
            .select(window_end, *keys, "cnt")
            .groupBy("window_end", *keys)
            .agg(F.sum("cnt").alias("cnt"))
        )


def _floor_to_multiple(value: Column, multiple: int) -> Column:
    return value - F.pmod(value, F.lit(multiple))


def _explode_deltas(*deltas: tuple[Column, int]) -> Column:
    """Generate one row per delta, with its window index ``at`` and its ``sign``."""
    return F.inline(
        F.array(
            *(
                F.struct(at.alias("at"), F.lit(sign).alias("sign"))
                for at, sign in deltas
            )
        )
    )
