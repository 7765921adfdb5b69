"""Helpers for Hadoop file system paths and scratch space in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_local_mode, settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Thread-local Spark property holding the directory of the innermost ``temporary_results`` block.
_TEMP_DIR_KEY = "shoptrail.temporaryFolder"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        staging = self.draft()
        stream = self._files.create(staging._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging)

    def draft(self) -> "Location":
        """Return a unique sibling staging path that Spark's readers ignore."""
        return Location(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def publish(self, staging: "Location") -> None:
        """Rename a fully written staging path to this path, which must not exist yet."""
        if self.exists() or not self._files.rename(staging._path, self._path):
            raise FileExistsError(
                f"cannot publish {self.path}; is another writer at work there?"
            )

    def remove(self) -> None:
        """Delete this path recursively. Use only for data that the caller wrote earlier in the same run."""
        self._files.delete(self._path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is accessible to all executors.

    ``spark.checkpoint.dir`` may be left unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    shared_dir = get_shared_dir(spark)
    temp_dir = spark.sparkContext.getLocalProperty(_TEMP_DIR_KEY)
    return f"{temp_dir or shared_dir}/shoptrail-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[str]:
    """On exit, delete the scratch directories created in the ``with`` block. Yields a result path that is retained."""
    sc = spark.sparkContext
    result_path = new_scratch_path(spark)
    temp_dir = new_scratch_path(spark)
    previous_temp_dir = sc.getLocalProperty(_TEMP_DIR_KEY)
    sc.setLocalProperty(_TEMP_DIR_KEY, temp_dir)
    try:
        yield result_path
    finally:
        sc.setLocalProperty(_TEMP_DIR_KEY, previous_temp_dir)
        Location(spark, temp_dir).remove()


def cache(df: DataFrame) -> DataFrame:
    """Persist ``df`` with adaptively sized partitions, so that writing it does not produce many small files."""
    with settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        return df.persist()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed once and survives executor loss."""
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
