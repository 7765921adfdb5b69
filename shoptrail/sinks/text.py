"""Sink that writes raw lines to plain-text log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import shuffle_width
from shoptrail.sources.readers import TextFiles


def write_log_files(lines: DataFrame, path: str) -> TextFiles:
    """Write each ``line`` unchanged to multiple new files that preserve ``seq`` order when read in file name order.

    Lines that are null or contain a line break cannot be represented in a text file and are dropped.
    """
    valid_df = lines.select("seq", "line").filter(~F.col("line").rlike(r"[\r\n]"))
    sorted_df = valid_df.repartitionByRange(
        max(2, shuffle_width(lines.sparkSession)), "seq"
    ).sortWithinPartitions("seq")
    sorted_df.select("line").write.text(path)
    return TextFiles(path)
