"""Utilities for shuffling large numbers of small records, such as one per word in a corpus.

The overhead of a Spark row is several times the size of such a record. Records from the same text
batch that go to the same bucket are therefore packed into one row, with a binary column per field.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import from_byte_buffers, mix64, runs, to_byte_buffers
from shoptrail.llm.corpus import release_memory, split_text_batches

MAX_HOT_KEYS = 2**20
_HOT_KEY_MIN_OCCURRENCES = 32


class RecordLayout:
    """Schema of packed records: the ordered field names and their NumPy dtypes."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in fields)])

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, preserving order so that runs of equal values compress well."""
        sort_dtype = np.min_scalar_type(-np.abs(buckets).max(initial=0) - 1)
        order = np.argsort(buckets.astype(sort_dtype), kind="stable")
        buckets = buckets[order]
        starts, _ = runs(buckets)
        packed = {"bucket": buckets[starts]}
        for (name, dtype), column in zip(self._fields.items(), columns, strict=True):
            values = column.astype(dtype, copy=False)[order]
            packed[name] = from_byte_buffers(
                values, np.append(starts, len(values)) * values.itemsize
            )
        return pa.record_batch(packed)

    def reduce(
        self, packed_df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the records by bucket and call ``func(bucket, *columns)`` once per bucket."""

        def reduce_bucket(group: pa.Table) -> pa.Table:
            release_memory()
            columns = [
                to_byte_buffers(group[name])[0].view(dtype)
                for name, dtype in self._fields.items()
            ]
            return pa.table(func(group["bucket"][0].as_py(), *columns))

        return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((mix64(keys) >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


class Postings(NamedTuple):
    """Occurrences of 64-bit keys in documents, with the load each adds to the task that processes its key."""

    key: np.ndarray
    doc_id: np.ndarray
    load: np.ndarray


def hot_keys(
    texts_df: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    min_load: int,
) -> Postings:
    """Return the keys too frequent for one task, sorted, each with an example document and its estimated load.

    Load is estimated from a sample, and at most ``MAX_HOT_KEYS`` keys are returned. This only affects
    how a key's postings are shuffled; results do not depend on it.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                [column.astype(np.int64) for column in extract_postings(batch)],
                list(Postings._fields),
            )

    sample_fraction = min(1.0, _HOT_KEY_MIN_OCCURRENCES / min_load)
    hot_key_table = (
        texts_df.sample(sample_fraction, seed=0)
        .mapInArrow(emit_postings, "key long, doc_id long, load long")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.ceil(F.sum("load") / sample_fraction).alias("load"),
        )
        .filter(F.col("load") >= min_load)
        .orderBy(F.desc("load"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    keys = hot_key_table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Postings(
        keys[order],
        hot_key_table["doc_id"].to_numpy()[order],
        hot_key_table["load"].to_numpy()[order],
    )


def map_sorted_partitions(
    df: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    """Repartition by ``key``, sort each partition by it, and stream the partition's batches through ``func``."""
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(func, schema)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, yielding the groups that each batch completes and then the final group."""
    release_memory()
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(runs(batch[key].to_numpy())[0].max(initial=0))
        complete = [batch[:last_group_start]]
        if len(batch):
            if pending and pending[-1][key][-1] != batch[key][-1]:
                complete, pending = pending + complete, []
            pending.append(batch[last_group_start:])
        yield pa.concat_batches(complete)
    if pending:
        yield pa.concat_batches(pending)
