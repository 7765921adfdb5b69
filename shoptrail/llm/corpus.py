"""Document tables and helpers for passing their text to Python workers in size-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import slice_by_budget
from shoptrail.operators.skew import fits_broadcast
from shoptrail.session import is_local_mode, settings
from shoptrail.storage import materialize

MAX_CHUNK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 16
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A chunk takes seconds to process, so a worker that is idle this long has hung and its task should be retried.
_UDF_IDLE_TIMEOUT_CONF = {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "100",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, with their total size in bytes.

    Rows with a null id are dropped because results cannot reference them. Among rows with the same id,
    the one whose text sorts last is kept.
    """

    documents: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Build a corpus with one scan of ``documents``. The text is shuffled only if there are duplicate ids."""
        limit_arrow_batch_size(documents.sparkSession)
        documents = documents.filter(F.col("doc_id").isNotNull())
        row_bytes = F.octet_length(text_or_empty("text")) + _ROW_OVERHEAD_BYTES
        stats_by_id = documents.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.max(row_bytes).alias("bytes")
        )
        has_duplicate_ids, n_bytes = stats_by_id.agg(
            F.max("rows") > 1, F.sum("bytes")
        ).first()
        return cls(
            _deduplicate_by_id(documents) if has_duplicate_ids else documents,
            n_bytes or 0,
        )

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, with null text replaced by an empty string."""
        return self.documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty("text").alias("text"),
        )

    def shares(self, partition_bytes: int) -> int:
        """Return the number of partitions of ``partition_bytes`` each needed to hold the corpus."""
        return self.n_bytes // partition_bytes + 1


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            F.desc("text"), F.col("row").cast("string")
        )
    )
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        packed_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_utf8(name: str) -> Column:
    """Return the column as valid UTF-8: null becomes an empty string and invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit executor memory use, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(MAX_CHUNK_BYTES * 15 // 16))


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files on the executors.

    Config values already set on the session take precedence.
    """
    spark, default_conf = df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}
    if not is_local_mode(spark):
        default_conf |= _UDF_IDLE_TIMEOUT_CONF
    with settings(
        spark,
        {
            key: value
            for key, value in default_conf.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return materialize(df, path)


def broadcast_if_small(df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Broadcast ``df`` if it is small enough, to avoid shuffling the corpus. Each row counts as ``weight`` rows."""
    weighted_count = df.agg(F.sum(F.lit(weight))).first()[0] or 0
    return F.broadcast(df) if fits_broadcast(df, weighted_count) else df


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` bytes of ``text``, or a single oversized row."""
    release_memory()
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
    release_memory()


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to ``texts`` in size-bounded chunks. It must return one result per text."""
    lengths = pc.binary_length(texts).to_numpy()
    return pa.concat_arrays(
        [
            func(texts[row_slice])
            for row_slice in slice_by_budget(lengths, MAX_CHUNK_BYTES)
        ]
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})
