"""Job execution context: reads sources, handles malformed records and writes output."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import timedelta
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import ZERO_DURATION, SECOND, shift_timestamp
from shoptrail.session import shuffle_width
from shoptrail.sinks.console import print_rows
from shoptrail.sinks.tables import Table, create_empty_df
from shoptrail.sources.formats import EventType, LineFormat
from shoptrail.sources.readers import Source
from shoptrail.storage import Location, cache, new_scratch_path
from shoptrail.streaming.event_time import EndOfInputSignal, with_watermark
from shoptrail.streaming.runner import StreamRunner
from shoptrail.streaming.settling import EventTimeBounds

_MICRO_BATCH_COLUMN = "batch"
_IN_FUTURE_COLUMN = "in_future"


class Mode(StrEnum):
    BATCH = "batch"
    """Compute the full result from all available input."""
    FOLLOW = "follow"
    """Stream until stopped."""
    CATCH_UP = "catch-up"
    """Stream the available input and stop. Pending state stays in the checkpoint for the next run."""
    FINISH = "finish"
    """Stream the available input, then signal end of input to close all windows and expire all deadlines."""


class OnMalformed(StrEnum):
    STOP = "stop"
    QUARANTINE = "quarantine"
    SKIP = "skip"


Writer = Callable[[DataFrame, "Output"], object]


class Run:
    """Runs a job, writing its tables to the ``output`` directory, or printing them under ``label`` if it is None.

    Streaming checkpoints are also stored in ``output``, so reusing a directory resumes a job and a new one
    starts it from scratch. ``interval`` is the trigger interval in follow mode, and ``batch_limit`` is the
    maximum number of files or messages per micro-batch. Streams treat events more than ``most_ahead`` in the
    future as malformed, since they would advance the watermark past every window. In finish mode, each callback
    in ``feed`` adds input to the sources; they are called one at a time, whenever the streams have caught up.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        mode: Mode = Mode.BATCH,
        on_malformed: OnMalformed = OnMalformed.STOP,
        label: str | None = None,
        interval: timedelta = ZERO_DURATION,
        batch_limit: int | None = None,
        most_ahead: timedelta | None = None,
        feed: Sequence[Callable[[], None]] = (),
    ):
        self.spark = spark
        self.output = output
        self.mode = Mode(mode)
        self.on_malformed = OnMalformed(on_malformed)
        self.label = label
        self._interval = interval
        self._batch_limit = batch_limit
        self._most_ahead = most_ahead
        self._feed = feed
        self._folder = Location(spark, output or new_scratch_path(spark))
        self._checkpoint = self._folder / "_checkpoint"
        self._streams = StreamRunner(spark, self._checkpoint)
        self._end = EndOfInputSignal(self.state("end-of-input"))
        self._tables: dict[str, Table] = {}
        self._cached: list[DataFrame] = []
        self._silent: dict[str, tuple[Writer, DataFrame]] = {}

    @property
    def is_streaming(self) -> bool:
        return self.mode != Mode.BATCH

    @property
    def late_rows(self) -> int:
        return self._streams.late_rows

    def execute(
        self, job: Callable[..., None], *sources: Source, **job_kwargs: object
    ) -> "Run":
        """Run ``job`` to completion, or until ``stop`` is called in follow mode. A ``Run`` is single-use."""
        if self.is_streaming:
            self._check_output_is_usable()
        try:
            job(self, *sources, **job_kwargs)
            if self.is_streaming:
                self._run_streams()
        finally:
            for df in reversed(self._cached):
                df.unpersist()
        return self

    def stop(self) -> None:
        """Stop the job's streaming queries from another thread."""
        self._streams.stop()

    def result(self, *names: str) -> DataFrame:
        """Read one of the job's tables, or the union of several with the same columns."""
        return reduce(
            DataFrame.unionByName, (self.table(name).read() for name in names)
        )

    def table(self, name: str, **table_options: object) -> Table:
        """Return the named output table. ``table_options`` are passed to ``Table`` on first access."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, (self._folder / name).path, **table_options
            )
        return self._tables[name]

    def state(self, name: str) -> Location:
        """Return a location for job state inside the checkpoint directory."""
        return self._checkpoint / name

    def pinned(self, name: str, value: int) -> int:
        """Return the ``value`` persisted by the job's first run, for a setting that its state layout depends on."""
        state_file = self.state(name)
        if not state_file.exists():
            state_file.write_text(str(value))
        return int(state_file.read_text())

    def require(self, streaming: bool) -> None:
        if streaming != self.is_streaming:
            raise ValueError(
                f"this job runs only as a {'stream' if streaming else 'batch'}, not in mode {self.mode}"
            )

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused batch DataFrame until the job ends."""
        self._cached.append(cache(df))
        return df

    def load(self, source: Source) -> DataFrame:
        """Load a source's raw rows as a batch or streaming DataFrame."""
        return (
            source.stream(self.spark, self._batch_limit)
            if self.is_streaming
            else source.read(self.spark)
        )

    def read(
        self,
        source: Source,
        event_type: EventType,
        watermark_delay: timedelta | None = None,
        reread: bool = False,
        is_delivery: bool = False,
    ) -> DataFrame:
        """Read typed events from a source, parsing them if it contains text lines.

        ``watermark_delay`` adds a watermark with that delay to a stream. Set ``reread`` when a batch
        plan scans the events several times, so that lines are parsed only once. Set ``is_delivery``
        for an incremental batch, whose quarantined lines are upserted instead of overwriting earlier ones.
        """
        raw_df = event_type.own_rows(self.load(source))
        if "line" not in raw_df.columns:
            events = raw_df.select(
                *(["seq"] if "seq" in raw_df.columns else []), *event_type.schema.names
            )
            events = self._screen(events, event_type)
        elif isinstance(event_type, LineFormat):
            events = self._decode(
                raw_df.select("seq", "line"), event_type, reread, is_delivery
            )
        else:
            raise ValueError(
                f"{event_type.name} events have no text format; give them as a typed table"
            )
        if self.is_streaming and watermark_delay is not None:
            return with_watermark(
                self.with_end_signal(events), watermark_delay, event_type.name
            )
        return events

    def with_end_signal(self, events: DataFrame) -> DataFrame:
        return self._end.attach(events)

    def save(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Write ``df`` to one table. With a ``key``, rows are upserted and streams use update output mode."""
        self.emit(
            df,
            lambda batch_df, out: out.write(name, batch_df, key),
            name,
            "update" if key else "append",
        )

    def land(self, name: str, df: DataFrame) -> None:
        """Like ``save``, but for stateless queries, whose rows can be written without being cached first.

        The table is created up front, so other jobs can stream from it immediately.
        """
        if df.isStreaming:
            Output(self, columns_only=True).write(name, df)
            self._streams.add(
                name,
                df,
                lambda batch_df, batch_id: Output(self, batch_id).write(name, batch_df),
            )
        else:
            Output(self).write(name, df)

    def emit(
        self,
        df: DataFrame,
        writer: Writer,
        name: str = "main",
        output_mode: str = "append",
        stage: int = 0,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Pass ``df`` to ``writer``: once for a batch, or once per non-empty micro-batch for a stream.

        ``name`` identifies a stream's checkpoint. A stream that reads another's output needs a later ``stage``.
        ``condense`` is a batch transformation that reads all rows and is applied before they are cached.
        """
        if not df.isStreaming:
            writer(condense(df), Output(self))
            return

        num_partitions = shuffle_width(self.spark)
        empty_df = create_empty_df(self.spark, df.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union moves the rows into the job's session, since the stream's session has AQE disabled.
            # Coalescing drops a stateful operator's sort order, which can break Spark's cache.
            cached_df = cache(
                condense(empty_df.union(batch_df.coalesce(num_partitions)))
            )
            try:
                # The count runs the stateful operators exactly once, even if every write is skipped as already committed.
                if cached_df.count():
                    self._silent.pop(name, None)
                    writer(cached_df, Output(self, batch_id))
            finally:
                cached_df.unpersist()

        self._silent[name] = (writer, condense(empty_df))
        self._streams.add(name, df, process_batch, output_mode, stage)

    def emit_rule(
        self,
        events: DataFrame,
        rule: Callable[[DataFrame], DataFrame],
        bounds: EventTimeBounds,
        result_time_col: str,
        writer: Writer,
    ) -> None:
        """Emit the results of a batch ``rule``. A stream emits each result once the events within its ``bounds`` are final."""
        if not events.isStreaming:
            self.emit(rule(events), writer)
            return
        paced_bounds = self.paced(bounds)
        self.emit(
            paced_bounds.hold(events),
            lambda finalized_df, out: writer(
                paced_bounds.apply(finalized_df, rule, result_time_col), out
            ),
        )

    def paced(self, bounds: EventTimeBounds) -> EventTimeBounds:
        """Set the minimum period to the trigger interval; shorter periods would add state without emitting sooner."""
        return replace(
            bounds,
            shortest_period=self.pinned("period", max(self._interval // SECOND, 1))
            * SECOND,
        )

    def _is_ahead(self) -> Column:
        return F.coalesce(
            F.col("ts") > shift_timestamp(F.current_timestamp(), self._most_ahead),
            F.lit(False),
        )

    def _screen(self, events: DataFrame, event_type: EventType) -> DataFrame:
        """Apply the ``on_malformed`` policy to a stream's typed events that are dated too far in the future."""
        if not self.is_streaming or self._most_ahead is None:
            return events
        if self.on_malformed == OnMalformed.STOP:
            error_message = F.format_string(
                f"{event_type.name} event at %s: {_IN_FUTURE_COLUMN}",
                F.col("ts").cast("string"),
            )
            return events.withColumn(
                "ts",
                F.when(self._is_ahead(), F.raise_error(error_message)).otherwise(
                    F.col("ts")
                ),
            )
        if self.on_malformed == OnMalformed.QUARANTINE:
            self.save(
                f"quarantine_{event_type.name}",
                events.filter(self._is_ahead()).withColumn(
                    "reason", F.lit(_IN_FUTURE_COLUMN)
                ),
            )
        return events.filter(~self._is_ahead())

    def _decode(
        self, lines: DataFrame, line_format: LineFormat, reread: bool, is_delivery: bool
    ) -> DataFrame:
        parsed = line_format.parse(lines)
        if self.is_streaming and self._most_ahead is not None:
            parsed = parsed.withColumn(
                "reason",
                F.coalesce("reason", F.when(self._is_ahead(), _IN_FUTURE_COLUMN)),
            )
        if self.on_malformed == OnMalformed.QUARANTINE:
            if not self.is_streaming:
                parsed = self.keep(
                    parsed.withColumn(
                        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
                    )
                )
            key = ["seq", "raw"] if is_delivery else []
            self.save(
                f"quarantine_{line_format.name}", line_format.rejected(parsed), key
            )
            return line_format.accepted(parsed)
        fail_fast = self.on_malformed == OnMalformed.STOP
        events = (
            line_format.accepted_or_fail(parsed)
            if fail_fast
            else line_format.accepted(parsed)
        )
        return self.keep(events) if reread and not self.is_streaming else events

    def _check_output_is_usable(self) -> None:
        """Raise if streaming to this output would silently lose rows. An interrupted finish run may be retried."""
        if self.state("finished").exists() or (
            self.mode != Mode.FINISH and self._end.is_reached()
        ):
            raise ValueError(
                f"the stream in {self.output} has finished and would drop all further input as late"
            )
        if not self._checkpoint.exists():
            for name in self._folder.names():
                if any(
                    tag.startswith(_MICRO_BATCH_COLUMN)
                    for tag in Table(self.spark, (self._folder / name).path).tags()
                ):
                    raise ValueError(
                        f"{self.output} was written by a stream whose checkpoint is gone"
                    )

    def _run_streams(self) -> None:
        if self.mode == Mode.FOLLOW:
            self._streams.follow(self._interval)
        elif self.mode == Mode.CATCH_UP:
            self._streams.catch_up()
        else:
            self._finish()
        # Create the output tables even for streams that produced no rows.
        for writer, empty_df in self._silent.values():
            writer(empty_df, Output(self, columns_only=True))

    def _finish(self) -> None:
        is_retry = self._end.is_reached()
        if self._feed:
            self._streams.keep_up(self._deliveries())
        else:
            # The end-of-input signal may share a micro-batch with the last input, but must not precede rate-limited input.
            if self._batch_limit:
                self._streams.catch_up()
            self._end.announce()
            self._streams.catch_up()
        self.state("finished").write_text("")
        if is_retry and self.late_rows:
            raise ValueError(
                f"the stream in {self.output} is complete, but dropped input that came after its end"
            )

    def _deliveries(self) -> Iterator[None]:
        for add_input in self._feed[:-1]:
            yield add_input()
        self._feed[-1]()
        # The end-of-input signal can be read one micro-batch ahead of input added before it. Spark filters late
        # rows using the previous micro-batch's watermark, so no data is lost unless the streams are chained.
        if self._streams.are_chained:
            yield
        yield self._end.announce()


class Output:
    """Writes a job's results for a full batch, or for the micro-batch ``batch_id``."""

    def __init__(
        self, run: Run, batch_id: int | None = None, columns_only: bool = False
    ):
        self.batch_id = batch_id
        self._run = run
        self._columns_only = columns_only

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Store or print ``df``, and return its rows as a DataFrame that is cheap to reread.

        A batch overwrites the table, unless it upserts by ``key``. Micro-batch writes are idempotent:
        a replayed micro-batch is added only once.
        """
        table = self._run.table(name, key=key, file_format=file_format)
        if self._columns_only:
            table.declare(df.schema)
            return df
        if self._run.output is None:
            print_rows(df, " ".join(filter(None, (self._run.label, name))))
            return df
        return self.store(table, df, upsert=bool(key))

    def store(self, table: Table, df: DataFrame, upsert: bool = False) -> DataFrame:
        """Like ``write``, but for an internal table that must be persisted even when results are printed."""
        if self._columns_only:
            return df
        if self.batch_id is None:
            return table.add(df) if upsert else table.replace(df)
        return table.add(df, f"{_MICRO_BATCH_COLUMN}{self.batch_id}")

    def route(self, df: DataFrame, **conditions: Column) -> None:
        """Compute ``df`` once and write the rows matching each condition to the table of that name."""
        try:
            cache(df)
            for name, condition in conditions.items():
                self.write(name, df.filter(condition))
        finally:
            df.unpersist()
