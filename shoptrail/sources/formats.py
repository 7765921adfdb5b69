"""Wire formats of the shop's logs. Parsing uses only built-in expressions and supports batch and streaming.

``parse`` keeps every line and adds the typed columns and a ``reason``, which is null for a
well-formed line and otherwise the first of ``blank``, ``bad_shape`` and ``bad_value`` that applies.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoptrail.functions.events import all_not_null

# Timestamps outside this range indicate a faulty clock or the wrong time unit.
MIN_EPOCH_SECOND = int(datetime(1970, 1, 1, tzinfo=UTC).timestamp())
END_EPOCH_SECOND = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())

# ASCII space and all control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))

ID = LongType()
SMALL_ID = IntegerType()
TEXT = StringType()
TIME = TimestampType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class EventType:
    """An event type, defined by its feed name and schema."""

    name: str
    schema: StructType

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter to this feed's rows when multiple feeds share a table."""
        return df.filter(F.col("feed") == self.name) if "feed" in df.columns else df


class LineFormat(EventType, ABC):
    """An event type serialized as a single line of text."""

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and ``reason`` to a DataFrame with a ``line`` column."""
        has_valid_shape, values = self._interpret(F.col("_parts"))
        typed_columns = (
            value.alias(name)
            for name, value in zip(self.schema.names, values, strict=True)
        )
        record = F.struct(has_valid_shape.alias("_shaped"), *typed_columns)
        # The generator blocks predicate pushdown, which would make every filter parse the line again.
        parsed_df = lines.withColumn("_parts", self._take_apart(F.col("line"))).select(
            *lines.columns, F.inline(F.array(record))
        )
        reason = (
            F.when(F.col("_shaped") & all_not_null(*self._required()), None)
            .when(
                F.col("line").isNull() | ~F.col("line").rlike(r"[^\x00-\x20]"), "blank"
            )
            .when(F.col("_shaped"), "bad_value")
            .otherwise("bad_shape")
        )
        return parsed_df.withColumn("reason", reason).drop("_shaped")

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return ``seq`` and the typed columns of the well-formed lines."""
        return parsed_df.filter(F.col("reason").isNull()).select(
            "seq", *self.schema.names
        )

    def accepted_or_fail(self, parsed_df: DataFrame) -> DataFrame:
        """Like ``accepted``, but fail the job on the first malformed line."""
        error_message = F.format_string(
            f"malformed {self.name} line at %s: %s", "seq", "reason"
        )
        record = F.when(F.col("reason").isNull(), F.struct("seq", *self.schema.names))
        return parsed_df.select(
            F.inline(F.array(record.otherwise(F.raise_error(error_message))))
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return ``seq``, ``reason`` and the original text (``raw``) of the malformed lines."""
        return parsed_df.filter(F.col("reason").isNotNull()).select(
            "seq", "reason", F.col("line").alias("raw")
        )

    def decode(self, lines: DataFrame) -> DataFrame:
        """Parse ``seq`` and ``line`` into typed rows, skipping malformed lines."""
        return self.accepted(self.parse(lines))

    @abstractmethod
    def _take_apart(self, line: Column) -> Column:
        """Apply the expensive first parsing step, such as splitting. Evaluated once per line."""

    @abstractmethod
    def _interpret(self, parts: Column) -> tuple[Column, list[Column]]:
        """Return whether the line is structurally valid, and its values in schema order (null if invalid)."""

    @abstractmethod
    def _required(self) -> list[str]:
        """Return the columns that must be non-null in a well-formed line."""


class CsvLineFormat(LineFormat):
    """Unquoted CSV fields in schema order, with timestamps in epoch seconds.

    Padding is trimmed, extra fields are ignored and empty strings become null.
    """

    def _take_apart(self, line: Column) -> Column:
        return F.split(line, ",", len(self.schema) + 1)

    def _interpret(self, parts: Column) -> tuple[Column, list[Column]]:
        values = [
            self._value(F.get(parts, index), field.dataType)
            for index, field in enumerate(self.schema)
        ]
        return F.size(parts) >= len(self.schema), values

    def _required(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType != TEXT]

    @staticmethod
    def _value(text: Column, data_type: DataType) -> Column:
        if data_type == TEXT:
            return F.nullif(F.btrim(text, F.lit(TRIM_CHARS)), F.lit(""))
        # Casting trims padding implicitly, but would also trim DEL, which is not valid padding.
        digits = F.when(~text.contains("\x7f"), text)
        return (
            _epoch_to_timestamp(digits.try_cast(ID), per_second=1)
            if data_type == TIME
            else digits.try_cast(data_type)
        )


# Maps the JSON fields of an action message to column names.
ACTION_FIELD_MAP = {
    "userId": "user_id",
    "itemId": "item_id",
    "categoryId": "category_id",
    "behavior": "behavior",
    "timestamp": "ts",
}


class ActionMessageFormat(LineFormat):
    """A single strict JSON object with integer IDs, a string behavior and a timestamp in epoch milliseconds."""

    _MEMBERS = "userId: long, itemId: long, categoryId: int, behavior: variant, timestamp: long"
    _STRICT = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "_flaw",
    }

    def _take_apart(self, line: Column) -> Column:
        return F.from_json(
            line, f"struct<{self._MEMBERS}, _flaw: string>", self._STRICT
        )

    def _interpret(self, parts: Column) -> tuple[Column, list[Column]]:
        line = F.col("line")
        # Only JSON strings can be cast to binary, so any other type becomes null.
        behavior = parts["behavior"].try_cast("binary").cast(TEXT)
        timestamp = _epoch_to_timestamp(parts["timestamp"], per_second=1000)
        ends_at_first_brace = (
            F.concat(F.substring_index(line, "}", 1), F.lit("}")) == line
        )
        is_simple_object = (
            parts["_flaw"].isNull() & line.startswith("{") & ends_at_first_brace
        )
        has_valid_shape = F.when(is_simple_object, True).otherwise(
            self._is_one_object(line)
        )
        return has_valid_shape, [
            parts["userId"],
            parts["itemId"],
            parts["categoryId"],
            behavior,
            timestamp,
        ]

    def _is_one_object(self, line: Column) -> Column:
        """Check that the line is exactly one JSON object with no trailing text.

        Spark's parser ignores anything after the first value, so the line is parsed as the first of two array
        elements. The second is a sentinel containing the line's hash, which trailing text cannot forge.
        """
        line_hash = F.xxhash64(line)
        wrapped_json = F.concat(
            F.lit('{"items":['),
            line,
            F.lit(',{"userId":'),
            line_hash.cast(TEXT),
            F.lit("}]}"),
        )
        items = F.from_json(
            wrapped_json, f"items array<struct<{self._MEMBERS}>>", self._STRICT
        )["items"]
        return line.rlike(r"^\s*\{") & (F.get(items, 1)["userId"] == line_hash)

    def _required(self) -> list[str]:
        return self.schema.names


@dataclass(frozen=True)
class AccessLogFormat(LineFormat):
    """A space-delimited access log line: ``ip - user dd/MM/yyyy:HH:mm:ss zone method url``.

    The timestamp is interpreted in ``time_zone``; the line's own zone token is not trusted.
    """

    time_zone: str = "UTC"

    _TOKENS = 7
    _TIME_PATTERN = r"^\d\d/\d\d/(19[7-9]\d|20\d\d):\d\d:\d\d:[0-5]\d\z"

    def _take_apart(self, line: Column) -> Column:
        return F.split(line, " ", self._TOKENS + 1)

    def _interpret(self, parts: Column) -> tuple[Column, list[Column]]:
        ip, _, user_name, time, _, method, url = (
            F.get(parts, index) for index in range(self._TOKENS)
        )
        day, month, year, hour, minute, second = (
            time.substr(start, width).try_cast(SMALL_ID)
            for start, width in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
        )
        timestamp = F.try_make_timestamp(
            year, month, day, hour, minute, second, F.lit(self.time_zone)
        )
        values = [
            ip,
            user_name,
            F.when(time.rlike(self._TIME_PATTERN), timestamp),
            method,
            F.nullif(url, F.lit("")),
        ]
        return F.size(parts) >= self._TOKENS, values

    def _required(self) -> list[str]:
        return ["ts", "url"]


def _epoch_to_timestamp(epoch: Column, per_second: int) -> Column:
    is_in_range = (epoch >= MIN_EPOCH_SECOND * per_second) & (
        epoch < END_EPOCH_SECOND * per_second
    )
    return F.when(is_in_range, F.timestamp_micros(epoch * (1_000_000 // per_second)))


BEHAVIOR = CsvLineFormat(
    "behavior",
    _schema(user_id=ID, item_id=ID, category_id=SMALL_ID, behavior=TEXT, ts=TIME),
)
LOGIN = CsvLineFormat("login", _schema(user_id=ID, ip=TEXT, event_type=TEXT, ts=TIME))
AD_CLICK = CsvLineFormat(
    "ad_click", _schema(user_id=ID, ad_id=ID, province=TEXT, city=TEXT, ts=TIME)
)
ORDER = CsvLineFormat(
    "order", _schema(order_id=ID, event_type=TEXT, tx_id=TEXT, ts=TIME)
)
RECEIPT = CsvLineFormat("receipt", _schema(tx_id=TEXT, pay_channel=TEXT, ts=TIME))
ACTION = ActionMessageFormat("action", BEHAVIOR.schema)
ACCESS = AccessLogFormat(
    "access", _schema(ip=TEXT, user_name=TEXT, ts=TIME, method=TEXT, url=TEXT)
)
MARKETING = EventType(
    "marketing", _schema(user_id=TEXT, behavior=TEXT, channel=TEXT, ts=TIME)
)

CSV_FORMATS = (BEHAVIOR, LOGIN, AD_CLICK, ORDER, RECEIPT)
LINE_FORMATS = {
    line_format.name: line_format for line_format in (*CSV_FORMATS, ACTION, ACCESS)
}
