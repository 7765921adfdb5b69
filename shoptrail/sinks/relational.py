"""JDBC sink with idempotent appends, so that a retried micro-batch inserts no duplicates."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.storage import materialize


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table. ``properties`` (user, password, batchsize, etc.) go to Spark's JDBC connector."""

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append_missing(self, df: DataFrame, time_column: str, id_column: str) -> None:
        """Insert rows whose (time, id) key is not yet in the table, reading back only the time range of ``df``."""
        min_ts, max_ts = df.agg(
            F.min(F.unix_micros(time_column)), F.max(F.unix_micros(time_column))
        ).first()
        if min_ts is None:
            return
        in_range = F.col(time_column).between(
            F.timestamp_micros(F.lit(min_ts)), F.timestamp_micros(F.lit(max_ts))
        )
        existing_df = df.sparkSession.read.jdbc(
            self.url, self.name, properties=dict(self.properties)
        ).filter(in_range)
        new_df = materialize(
            df.join(existing_df, [time_column, id_column], "left_anti").select(
                *df.columns
            )
        )
        new_df.write.jdbc(
            self.url, self.name, mode="append", properties=dict(self.properties)
        )
