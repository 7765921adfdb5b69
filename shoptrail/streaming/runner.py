"""Start, monitor and stop a job's streaming queries."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.functions.timestamps import format_interval
from shoptrail.session import settings, get_stream_settings
from shoptrail.storage import Location

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


class StreamRunner:
    """Runs streaming queries under a common checkpoint directory. ``late_rows`` counts the rows dropped as late."""

    def __init__(self, spark: SparkSession, checkpoint_dir: Location):
        self.late_rows = 0
        self._spark = spark
        self._checkpoints = checkpoint_dir
        self._stages: dict[int, list[DataStreamWriter]] = defaultdict(list)
        self._active: list[StreamingQuery] = []
        self._last_reported: dict[str, int] = {}

    def add(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        stage: int = 0,
    ) -> None:
        """Register a query. A query that reads another's output must use a later ``stage``."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        self._stages[stage].append(
            writer.option("checkpointLocation", (self._checkpoints / name).path)
        )

    @property
    def are_chained(self) -> bool:
        """Whether any query reads another's output."""
        return len(self._stages) > 1

    def follow(self, interval: timedelta) -> None:
        """Run all queries until they are stopped or one fails."""
        with self._running(
            sorted(self._stages), processingTime=format_interval(interval)
        ):
            self._await_termination()

    def catch_up(self) -> None:
        """Process all currently available input, stage by stage."""
        for stage in sorted(self._stages):
            with self._running([stage], availableNow=True):
                self._await_termination()

    def keep_up(self, input_batches: Iterator[object]) -> None:
        """Run all queries until ``input_batches`` is exhausted, advancing it only when all input is processed."""
        next(input_batches)
        with self._running(sorted(self._stages), processingTime="0 seconds"):
            self._work_off()
            for _ in input_batches:
                self._work_off()

    def stop(self) -> None:
        for query in self._active:
            query.stop()

    @contextmanager
    def _running(self, stages: list[int], **trigger: str | bool) -> Iterator[None]:
        self._active = []
        try:
            with settings(
                self._spark,
                get_stream_settings(self._spark, self._checkpoints.is_on_local_disk()),
            ):
                for writer in (
                    writer for stage in stages for writer in self._stages[stage]
                ):
                    self._active.append(writer.trigger(**trigger).start())
            yield
        finally:
            self.stop()

    def _work_off(self) -> None:
        for query in self._active:
            # The first call may return after a source poll that began before the new input arrived; the second cannot.
            query.processAllAvailable()
            query.processAllAvailable()
            self._report_late_rows(query)

    def _await_termination(self) -> None:
        running = list(self._active)
        while running:
            for query in list(running):
                if query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                    running.remove(query)
                self._report_late_rows(query)

    def _report_late_rows(self, query: StreamingQuery) -> None:
        """Log Spark's late row count. It is measured after pre-aggregation, so one row may represent several events."""
        for progress in query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._last_reported.get(query.id, -1)
            ):
                self._last_reported[query.id] = progress.batchId
                if late_count := sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    self.late_rows += late_count
                    log.warning(
                        "micro-batch %d dropped %d rows as late",
                        progress.batchId,
                        late_count,
                    )
