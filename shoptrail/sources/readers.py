"""Job input sources: log files, Parquet tables, Kafka topics and sockets.

A source yields either raw lines, as ``seq`` and ``line``, or already typed rows. ``seq`` is unique
and sorts in arrival order; the rules use it as a tiebreaker for events with the same timestamp.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.combine import schema_with_long_columns
from shoptrail.operators.skew import lookup_join
from shoptrail.sinks.tables import Table
from shoptrail.storage import Location

# Range reserved in a message's ``seq`` for its topic partition ID.
MAX_TOPIC_PARTITIONS = 2**16

# Range reserved in a line's ``seq`` for its position within a file.
MAX_POSITIONS_PER_FILE = 10**12


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available data as a batch."""

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        """Read the same columns as a stream, with at most ``limit`` files or messages per micro-batch."""


@dataclass(frozen=True)
class TextFiles:
    """Headerless log files, plain or compressed. When streaming, files must be added to the directory atomically.

    Arrival order is path order. ``seq`` is the zero-based file index followed by twelve digits that increase with each
    line. A stream cannot index files that have not arrived yet, so its ``seq`` is a string containing the file path.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        path = F.col("_metadata.file_path")
        # The binaryFile format lists one row per file without reading the contents.
        listing_df = spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        sorted_df = (
            listing_df.select(path).repartition(1).sortWithinPartitions("file_path")
        )
        files = sorted_df.select(
            F.xxhash64("file_path").alias("file"),
            F.monotonically_increasing_id().alias("number"),
        )
        text_df = spark.read.text(self.path, recursiveFileLookup=True)
        # A split has more bytes than lines, so its byte offset plus the row index stays below the next split's offset.
        position = (
            F.col("_metadata.file_block_start")
            + F.monotonically_increasing_id() % 2**33
        )
        lines = text_df.select(
            F.xxhash64(path).alias("file"),
            position.alias("position"),
            F.col("value").alias("line"),
        )
        seq = F.col("number") * MAX_POSITIONS_PER_FILE + F.col("position")
        return lookup_join(lines, files, "file", len(listing_df.inputFiles())).select(
            seq.alias("seq"), "line"
        )

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        reader = spark.readStream.options(**_build_file_limit_options(limit))
        text_df = reader.text(
            _to_streaming_path(spark, self.path), recursiveFileLookup=True
        )
        lines = _add_task_row_index(
            text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")
        )
        seq = F.format_string(
            "%s %012d", "file_path", F.col("file_block_start") + F.col("row")
        )
        return lines.select(seq.alias("seq"), F.col("value").alias("line"))


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet file, directory or job output table containing raw lines or typed rows.

    A ``payload`` column is renamed to ``line``. If ``schema`` is omitted, it is inferred from the files.
    """

    path: str
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        table = Table(spark, self.path)
        df = (
            table.read()
            if table.exists()
            else spark.read.schema(self._schema(spark)).parquet(self.path)
        )
        return df.withColumnRenamed("payload", "line")

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        table = Table(spark, self.path)
        if table.exists():
            return table.follow(**_build_file_limit_options(limit)).withColumnRenamed(
                "payload", "line"
            )
        reader = spark.readStream.schema(self._schema(spark)).options(
            **_build_file_limit_options(limit)
        )
        return reader.parquet(_to_streaming_path(spark, self.path)).withColumnRenamed(
            "payload", "line"
        )

    def _schema(self, spark: SparkSession) -> StructType:
        return self.schema or spark.read.parquet(self.path).schema


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of text messages. Requires Spark's Kafka connector on the classpath.

    A stream with no checkpointed offsets begins at ``starting``. ``client`` holds Kafka client properties
    under their unprefixed names, such as ``group.id`` or ``security.protocol``.
    """

    servers: str
    topic: str
    starting: str = "latest"
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connection(self) -> dict[str, str]:
        """The options that Spark passes through to the Kafka client."""
        return {
            f"kafka.{name}": value
            for name, value in {
                "bootstrap.servers": self.servers,
                **self.client,
            }.items()
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._lines(spark.read.load(format="kafka", **self._options()))

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": limit} if limit else {}
        messages = spark.readStream.load(
            format="kafka",
            startingOffsets=self.starting,
            **rate_limit,
            **self._options(),
        )
        return self._lines(messages)

    def _options(self) -> dict[str, str]:
        return self.connection | {"subscribe": self.topic}

    @staticmethod
    def _lines(messages: DataFrame) -> DataFrame:
        seq = F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")
        return messages.select(
            seq.alias("seq"), F.col("value").cast("string").alias("line")
        )


@dataclass(frozen=True)
class SocketLines:
    """Lines from a TCP socket. The source is not replayable, so capture the lines before jobs depend on them."""

    host: str
    port: int

    def read(self, spark: SparkSession) -> DataFrame:
        raise ValueError("a socket can only be followed as a stream")

    def stream(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        text_df = spark.readStream.load(format="socket", host=self.host, port=self.port)
        # A micro-batch distributes lines to tasks round-robin, so sorting by row and then task restores their order.
        tagged_df = text_df.select(
            "value",
            F.unix_millis(F.current_timestamp()).alias("batch"),
            F.spark_partition_id().alias("task"),
        )
        seq = F.format_string("%013d %010d %05d", "batch", "row", "task")
        return _add_task_row_index(tagged_df).select(
            seq.alias("seq"), F.col("value").alias("line")
        )


def source_from_text(address: str) -> Source:
    """Parse ``kafka://servers/topic``, ``socket://host:port``, ``parquet:path`` or a log file path into a source.

    A topic may be followed by ``?starting=earliest&group.id=shop`` and other client properties. ``client=PATH``
    loads additional properties from a JSON file, which keeps passwords off the command line.
    """
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        options = dict(parse_qsl(parts.query))
        if "client" in options:
            options = (
                json.loads(Path(options.pop("client")).read_text(encoding="utf-8"))
                | options
            )
        return KafkaTopic(
            parts.netloc,
            parts.path.lstrip("/"),
            options.pop("starting", KafkaTopic.starting),
            options,
        )
    if parts.scheme == "socket":
        return SocketLines(parts.hostname, parts.port)
    if parts.scheme == "parquet":
        return ParquetFiles(address.removeprefix("parquet:"))
    return TextFiles(address)


def _build_file_limit_options(limit: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": limit} if limit else {}


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob matching only that file, as file streams require a directory or glob."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"


def _add_task_row_index(df: DataFrame) -> DataFrame:
    """Add ``row``, a zero-based index within each task. Streams do not support ``monotonically_increasing_id``."""

    def append_row_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            yield batch.append_column(
                "row", pa.array(np.arange(offset, offset + len(batch), dtype="int64"))
            )
            offset += len(batch)

    return df.mapInArrow(append_row_index, schema_with_long_columns(df, "row"))
