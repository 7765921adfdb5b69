"""The shop's stored logs, each a Parquet table named ``<name>.parquet`` in a common directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shoptrail.sources.formats import (
    AD_CLICK,
    BEHAVIOR,
    ID,
    LOGIN,
    MARKETING,
    ORDER,
    RECEIPT,
    TEXT,
)
from shoptrail.sources.readers import ParquetFiles


@dataclass(frozen=True)
class StoredLog:
    name: str
    schema: StructType

    def source(self, base_dir: str) -> ParquetFiles:
        return ParquetFiles(
            f"{str(base_dir).rstrip('/')}/{self.name}.parquet", self.schema
        )

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        return self.source(base_dir).read(spark)


def _define_sequenced_log(name: str, *fields: StructField) -> StoredLog:
    return StoredLog(name, StructType([StructField("seq", ID), *fields]))


# Raw lines and messages, exactly as received. The CSV feeds share one table.
FEED_LINES = _define_sequenced_log(
    "feed_lines", StructField("feed", TEXT), StructField("line", TEXT)
)
ACTION_MESSAGES = _define_sequenced_log("action_messages", StructField("payload", TEXT))
ACCESS_LINES = _define_sequenced_log("access_lines", StructField("line", TEXT))

# Historical data that is typed but not cleaned: any column except ``seq`` may be null.
BEHAVIOR_LOG = _define_sequenced_log("behavior_log", *BEHAVIOR.schema)
LOGIN_LOG = _define_sequenced_log("login_log", *LOGIN.schema)
AD_CLICK_LOG = _define_sequenced_log("ad_click_log", *AD_CLICK.schema)
ORDER_LOG = _define_sequenced_log("order_log", *ORDER.schema)
RECEIPT_LOG = _define_sequenced_log("receipt_log", *RECEIPT.schema)
MARKETING_LOG = StoredLog("marketing_log", MARKETING.schema)
