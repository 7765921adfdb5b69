"""Skew-resistant window aggregates over each key's preceding or following rows.

``Window.partitionBy(key)`` sorts all of a key's rows in one task. A ``Timeline`` first takes a
bounded sample. Every key with more than one partition's share of it is range-partitioned, at
sampled rows, into chunks that are processed in parallel. Each chunk is also reduced to a single
summary row, and these give every chunk the aggregate of the chunks before or after it. Split points
come from the data, so even many rows with the same key and timestamp are spread out. The sample
affects only partitioning, never the result, and without a hot key the plan is a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampType

from shoptrail.operators.skew import choose_split_points, fingerprint
from shoptrail.storage import materialize

_CHUNK_COL = "_chunk"


@dataclass(frozen=True)
class CumulativeAggregate:
    """An aggregate over preceding or following rows, with the running, summary and merge forms that chunking needs."""

    value: Column
    running: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def summary(self, sort_key: Column, look_ahead: bool) -> Column:
        if not self.depends_on_order:
            return self.running(self.value)
        agg_func = F.min_by if look_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))


def cumulative_count(condition: Column) -> CumulativeAggregate:
    """Count the rows that meet ``condition``."""
    return CumulativeAggregate(
        condition.cast("long"),
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def cumulative_max(value: Column) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.max, F.greatest)


def cumulative_min(value: Column) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> CumulativeAggregate:
    """Take ``value`` from the nearest row where it is not null."""
    return CumulativeAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Build one with ``of``, add aggregates, and read the result from ``rows``."""

    _chunked: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_hot: Column | None
    _passes: tuple[tuple[dict[str, CumulativeAggregate], bool], ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("ts", "seq"),
        sample_from: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline over ``df``. This runs one sampling job.

        The ``order`` columns must be non-null and together unique within each key. With no ``keys``,
        all rows form a single group. ``sample_from`` is an optional DataFrame to sample instead, which
        should be cheaper to compute than ``df`` and have a similar distribution.
        """
        sort_key_cols = _build_sort_key(df, keys, order)
        sort_keys = (df if sample_from is None else sample_from).select(*sort_key_cols)
        split_points = choose_split_points(sort_keys)
        if not split_points:
            return cls(df, keys, order, None)
        is_hot = fingerprint(keys).isin(sorted({point[0] for point in split_points}))
        sort_key = F.col("_position")
        chunked = (
            df.withColumn("_position", F.when(is_hot, F.struct(*sort_key_cols)))
            .withColumn(
                _CHUNK_COL,
                F.when(sort_key.isNull(), 0).otherwise(
                    _bisect_boundaries(sort_key, split_points, sort_keys.schema)
                ),
            )
            .drop("_position")
        )
        return cls(chunked, keys, order, is_hot)

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregates. After sampling, the input is read at most twice for any number of passes."""
        df = self._chunked
        if self._is_hot is None:
            for aggregates, look_ahead in self._passes:
                df = self._scan(df, aggregates, look_ahead, None)
            return df
        hot_df = df.filter(self._is_hot)
        if len(self._passes) > 1:
            hot_df = materialize(hot_df)
        for aggregates, look_ahead in self._passes:
            carry_df = self._beyond_each_chunk(hot_df, aggregates, look_ahead)
            df = self._scan(df, aggregates, look_ahead, carry_df)
            hot_df = self._scan(hot_df, aggregates, look_ahead, carry_df)
        return df.drop(_CHUNK_COL)

    def preceding(self, **aggregates: CumulativeAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the key's rows strictly before each row."""
        return replace(self, _passes=(*self._passes, (aggregates, False)))

    def following(self, **aggregates: CumulativeAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the key's rows strictly after each row."""
        return replace(self, _passes=(*self._passes, (aggregates, True)))

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, CumulativeAggregate],
        look_ahead: bool,
        carry_df: DataFrame | None,
    ) -> DataFrame:
        group_cols = self._keys if carry_df is None else [*self._keys, _CHUNK_COL]
        window = _build_directional_window(group_cols, self._order, look_ahead)
        local_values = {
            name: agg.running(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        if carry_df is None:
            return df.withColumns(
                {
                    name: agg.merge(local_values[name], F.lit(None))
                    for name, agg in aggregates.items()
                }
            )

        # Safe to broadcast: there is one row per chunk, and the chunk count is bounded by the maximum sample size.
        joined = df.withColumns(local_values).join(
            F.broadcast(carry_df), F.struct(*group_cols) == F.col("_group"), "left"
        )
        merged_values = {
            name: agg.merge(F.col(name), F.col(f"_beyond_{name}"))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged_values).drop(*carry_df.columns)

    def _beyond_each_chunk(
        self,
        hot_df: DataFrame,
        aggregates: dict[str, CumulativeAggregate],
        look_ahead: bool,
    ) -> DataFrame:
        """Compute the carry for every chunk of a hot key: each aggregate over the preceding or following chunks."""
        sort_key = F.struct(*self._order)
        window = _build_directional_window(self._keys, [_CHUNK_COL], look_ahead)
        return (
            hot_df.groupBy(*self._keys, _CHUNK_COL)
            .agg(
                *(
                    agg.summary(sort_key, look_ahead).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                F.struct(*self._keys, _CHUNK_COL).alias("_group"),
                *(
                    agg.running(F.col(name)).over(window).alias(f"_beyond_{name}")
                    for name, agg in aggregates.items()
                ),
            )
        )


def _build_directional_window(
    group_cols: Sequence[str], order: Sequence[str], look_ahead: bool
) -> WindowSpec:
    # Sort descending to look ahead: a growing frame takes linear time, a shrinking one quadratic.
    sort_cols = [F.desc(name) if look_ahead else F.asc(name) for name in order]
    # Only chunk summaries or tiny inputs are ungrouped, so a constant key suppresses Spark's no-partition warning.
    partition_cols = group_cols or [F.hash(*order) % 1]
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _bisect_boundaries(
    sort_key: Column, split_points: list[tuple], schema: StructType
) -> Column:
    """Count the sorted ``split_points`` at or before ``sort_key``, using binary search."""
    split_points_json = json.dumps(
        [dict(zip(schema.names, point, strict=True)) for point in split_points]
    )
    boundaries = F.from_json(F.lit(split_points_json), ArrayType(schema))
    strides = F.lit(
        [2**power for power in reversed(range(len(split_points).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            sort_key >= F.get(boundaries, index + stride - 1), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Return the key fingerprint and order columns as values that sort the same way in Spark and in Python."""
    order_cols = [
        (
            F.unix_micros(name).alias(name)
            if df.schema[name].dataType == TimestampType()
            else F.col(name)
        )
        for name in order
    ]
    return [fingerprint(keys).alias("_key"), *order_cols]
