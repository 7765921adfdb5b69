"""Serialize and publish behavior events in the CSV and JSON formats consumed by the streaming jobs.

The encoders add a ``payload`` column and a ``fits`` flag, which is false for rows the format cannot represent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.sources.formats import ACTION_FIELD_MAP, BEHAVIOR
from shoptrail.sources.readers import KafkaTopic


def encode_behavior_lines(events: DataFrame) -> DataFrame:
    """Encode events as CSV lines. Fields are unquoted, so ``behavior`` must not contain commas or line breaks."""
    is_encodable = all_not_null(*BEHAVIOR.schema.names) & ~F.col("behavior").rlike(
        r"[,\r\n]"
    )
    fields = (
        F.unix_seconds(name) if name == "ts" else F.col(name)
        for name in BEHAVIOR.schema.names
    )
    return events.withColumns(
        {"payload": F.concat_ws(",", *fields), "fits": is_encodable}
    )


def encode_action_messages(events: DataFrame) -> DataFrame:
    """Encode each event as a single-line JSON object."""
    fields = (
        (F.unix_millis(name) if name == "ts" else F.col(name)).alias(json_key)
        for json_key, name in ACTION_FIELD_MAP.items()
    )
    return events.withColumns(
        {
            "payload": F.to_json(F.struct(*fields)),
            "fits": all_not_null(*ACTION_FIELD_MAP.values()),
        }
    )


def to_messages(encoded_df: DataFrame) -> DataFrame:
    """Select ``seq``, ``key`` and ``payload`` for encodable rows. A null key balances messages across partitions."""
    return encoded_df.filter("fits").select(
        "seq", F.lit(None).cast("string").alias("key"), "payload"
    )


def publish_messages(messages: DataFrame, topic: KafkaTopic) -> None:
    """Write to Kafka from all executors in parallel. Delivery is at-least-once: task retries may send duplicates."""
    options = topic.connection | {"topic": topic.topic}
    messages.select("key", F.col("payload").alias("value")).write.save(
        format="kafka", **options
    )
