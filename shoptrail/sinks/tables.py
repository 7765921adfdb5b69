"""Result tables stored as versioned directories of plain Parquet files.

Each write goes to a staging directory and is committed atomically by a rename, so readers never see
partial output and a failed rerun cannot corrupt the last good result. Nothing is overwritten or deleted::

    rankings/_table.json              table metadata: schema and key
    rankings/00000000-full/           full snapshot; supersedes all earlier versions
    rankings/00000001-more-batch7/    delta; appended, or upserted if the table has a key
    rankings/00000002-compacted/      compacted snapshot of the above; also supersedes earlier versions

A retention policy can remove superseded directories once no streaming reader needs them.
Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.storage import Location

_FULL = "full"
_MORE = "more"
_COMPACTED = "compacted"


class Table:
    """A versioned table at ``path``. Key, partitioning and format apply only to the first write, which saves them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._description_file = self._folder / "_table.json"
        self._layout = {
            "key": list(key),
            "partition_by": list(partition_by),
            "format": file_format,
        }
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._description_file.exists()

    def declare(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            columns = [
                field.jsonValue() | {"nullable": True, "metadata": {}}
                for field in schema
            ]
            self._description_file.write_text(
                json.dumps(self._layout | {"fields": columns})
            )

    def is_written(self) -> bool:
        return bool(self._writes)

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, including superseded ones."""
        return [tag for name in self._writes for tag in name.split("-", 2)[2:]]

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the written rows."""
        return self._write(df, _FULL)

    def add(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows.

        An upsert replaces all rows with a matching key. ``tag`` is an idempotency key: repeated writes are skipped.
        """
        if tag is None:
            return self._write(df, _MORE)
        if not tag.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a tag may hold only letters, digits, hyphens and underscores, not {tag!r}"
            )
        committed = [
            name for name in self._writes if name.partition("-")[2] == f"{_MORE}-{tag}"
        ]
        return self._load(committed) if committed else self._write(df, f"{_MORE}-{tag}")

    def compact(self) -> None:
        """Compact the current contents into a single snapshot to keep reads fast."""
        self._write(self.read(), _COMPACTED)

    def read(self) -> DataFrame:
        """Read the current contents by merging the latest snapshot with any later deltas."""
        writes = self._list_writes()
        snapshot_index = max(
            (i for i, name in enumerate(writes) if _parse_folder_kind(name) != _MORE),
            default=0,
        )
        active_writes = writes[snapshot_index:]
        key = self._description["key"]
        if not key or len(active_writes) < 2:
            return self._load(active_writes)
        # Rank only the deltas. The base is usually much larger, so just drop its updated keys with an anti join.
        base_df = self._load(active_writes[:1])
        delta_df = self._load(active_writes[1:])
        version = F.regexp_extract("_metadata.file_path", rf".*/(\d+)-{_MORE}", 1)
        version_window = Window.partitionBy(*key).orderBy(F.desc("_write"))
        ranked_df = delta_df.withColumn("_write", version).withColumn(
            "_age", F.rank().over(version_window)
        )
        unchanged_df = base_df.join(
            delta_df,
            [base_df[name].eqNullSafe(delta_df[name]) for name in key],
            "left_anti",
        )
        return unchanged_df.unionByName(
            ranked_df.filter(F.col("_age") == 1).drop("_write", "_age")
        )

    def last_writes(self, count: int) -> DataFrame:
        """Return the rows from the last ``count`` writes."""
        return self._load(self._writes[-count:])

    def follow(self, **options: int | str) -> DataFrame:
        """Read all existing and future writes as a stream. Upserts appear as additional rows."""
        if _FULL in map(_parse_folder_kind, self._list_writes()[1:]):
            raise ValueError(
                f"{self.path} has been replaced, so it can only be read as a batch"
            )
        reader = self._spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **options
        )
        path_glob = f"{self.path}/{{00000000-{_FULL},[0-9]*-{_MORE}*}}"
        return reader.load(path_glob, format=self._description["format"]).drop(
            *self._description["partition_by"]
        )

    @cached_property
    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return json.loads(self._description_file.read_text())

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._description)

    @cached_property
    def _writes(self) -> list[str]:
        return self._list_writes()

    def _list_writes(self) -> list[str]:
        return [name for name in self._folder.names() if name[0].isdigit()]

    def _write(self, df: DataFrame, suffix: str) -> DataFrame:
        self.declare(df.schema)
        if df.schema.simpleString() != self._schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self._schema.simpleString()}, not {df.schema.simpleString()}"
            )
        version = int(self._writes[-1].split("-")[0]) + 1 if self._writes else 0
        name = f"{version:08d}-{suffix}"
        target = self._folder / name
        staging = target.draft()
        df.write.partitionBy(*self._description["partition_by"]).save(
            staging.path, format=self._description["format"]
        )
        target.publish(staging)
        self._writes.append(name)
        return self._load([name])

    def _load(self, folder_names: list[str]) -> DataFrame:
        if not folder_names:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        paths = [f"{self.path}/{name}" for name in folder_names]
        return reader.load(paths, format=self._description["format"]).select(
            *self._schema.names
        )


def _parse_folder_kind(folder_name: str) -> str:
    return folder_name.split("-")[1]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )
