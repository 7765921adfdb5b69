import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import SHUFFLE_PARTITIONS_KEY, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session whose time zone enters DST within the stored logs, to expose any use of local time."""
    return (
        SparkSession.builder.master("local[*]")
        .config(SHUFFLE_PARTITIONS_KEY, "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def stored_logs() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions, since each state store partition writes a file per micro-batch."""
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        yield
