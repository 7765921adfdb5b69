"""Console sink for inspecting results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print all rows in DataFrame order, fetching one partition at a time.

    A single string column is printed as is; any other schema is printed as JSON. Each line is prefixed with ``label``.
    """
    is_text = [data_type for _, data_type in df.dtypes] == ["string"]
    json_col = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    prefix = f"{label}> " if label else ""
    for (text,) in (df if is_text else df.select(json_col)).toLocalIterator():
        for line in str(text).split("\n"):
            print(prefix + line)
