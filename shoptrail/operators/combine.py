"""Stateless map-side pre-aggregation for streams, where Spark only offers stateful aggregation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType


def schema_with_long_columns(df: DataFrame, *names: str) -> StructType:
    """Return the schema of ``df`` with a ``LongType`` column appended for each of ``names``."""
    fields = [
        StructField(field.name, field.dataType, metadata=field.metadata)
        for field in df.schema
    ]
    return StructType([*fields, *(StructField(name, LongType()) for name in names)])


def prune_to_local_top_n(
    df: DataFrame, keys: Sequence[str], n: int = 1, order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first ``n`` rows per key within each Arrow batch, sorted by ``order``.

    There is no shuffle, so a key may keep more than ``n`` rows overall, but a hot key shrinks to ``n`` per batch.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "ascending") for name in order])
                if order
                else batch
            )
            key_table = pa.table(sorted_batch.select(keys)).flatten()
            indexed = key_table.append_column("_row", [np.arange(len(batch))])
            rows_by_key = indexed.group_by(
                key_table.column_names, use_threads=False
            ).aggregate([("_row", "list")])
            yield sorted_batch.take(
                pc.list_slice(rows_by_key["_row_list"].combine_chunks(), 0, n).flatten()
            )

    return df.mapInArrow(prune_batches, schema_with_long_columns(df))


def count_local_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows within each Arrow batch into one row with their count in ``cnt``."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "cnt"}).to_batches()

    return df.mapInArrow(count_duplicates, schema_with_long_columns(df, "cnt"))


def combine_into_runs(panes: DataFrame, panes_per_window: int) -> DataFrame:
    """Convert each partition's pane counts (key columns, ``pane`` and ``cnt``) into partial sliding-window counts.

    The output is run-length encoded: each row's ``cnt`` applies to all windows from ``first_window`` to ``last_window``.
    """
    keys = panes.drop("pane", "cnt").columns
    group_columns = [*keys, "pane"]

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        delta_tables = []
        for batch in batches:
            pane_counts = (
                pa.table(batch)
                .group_by(group_columns, use_threads=False)
                .aggregate([("cnt", "sum")])
            )
            pane = pane_counts["pane"].to_numpy()
            count = pane_counts["cnt_sum"].to_numpy()
            for boundary, delta in ((pane, count), (pane + panes_per_window, -count)):
                delta_tables.append(
                    pa.table(
                        {key: pane_counts[key] for key in keys}
                        | {"pane": boundary, "change": delta}
                    )
                )
        if not delta_tables:
            return
        deltas = (
            pa.concat_tables(delta_tables)
            .group_by(group_columns, use_threads=False)
            .aggregate([("change", "sum")])
        )
        deltas = deltas.sort_by([(name, "ascending") for name in group_columns])
        # Each key's deltas sum to zero, so a single cumulative sum works across all keys.
        boundary = deltas["pane"].to_numpy()
        running_total = np.cumsum(deltas["change_sum"].to_numpy())
        runs = {
            "first_window": boundary,
            "last_window": np.roll(boundary, -1) - 1,
            "cnt": running_total,
        }
        yield from pa.table({key: deltas[key] for key in keys} | runs).filter(
            running_total > 0
        ).to_batches()

    return panes.mapInArrow(
        combine_partition,
        schema_with_long_columns(
            panes.select(keys), "first_window", "last_window", "cnt"
        ),
    )
