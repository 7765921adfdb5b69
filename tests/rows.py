"""Helpers for building and collecting small test DataFrames.

Timestamps are passed and returned as offsets in seconds from ``START_EPOCH_SECOND``, which is midnight UTC.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail.sources.formats import EventType

START_EPOCH_SECOND = 1_704_067_200
START_EPOCH_DAY = START_EPOCH_SECOND // 86_400


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    def to_arrow_value(value: object, field: pa.Field) -> object:
        is_timestamp = pa.types.is_timestamp(field.type) and value is not None
        return (
            START_EPOCH_SECOND * 10**6 + round(value * 10**6) if is_timestamp else value
        )

    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            field.name: to_arrow_value(value, field)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(StructType.fromDDL(schema_ddl), rows)
    )


def create_events_df(
    spark: SparkSession, event_type: EventType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of the given event type, with a zero-based ``seq`` column in input order."""
    schema = StructType([StructField("seq", LongType()), *event_type.schema])
    return spark.createDataFrame(
        create_arrow_table(schema, ((seq, *row) for seq, row in enumerate(rows)))
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all columns by default) as a sorted list of tuples."""
    dtypes = dict(df.dtypes)
    select_exprs = (
        (
            (F.unix_micros(name) - START_EPOCH_SECOND * 10**6) / 10**6
            if dtypes[name] == "timestamp"
            else F.col(name)
        )
        for name in columns or df.columns
    )
    return sort_rows(map(tuple, df.select(*select_exprs).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
