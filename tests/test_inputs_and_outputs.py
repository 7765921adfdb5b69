"""Tests for sources, sinks and scratch storage.

Kafka brokers, sockets and databases are mocked, and their addresses are placeholders.
"""

import gzip
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from shoptrail.jobs.feeds import capture
from shoptrail.jobs.run import Mode, Run
from shoptrail.session import settings
from shoptrail.sinks.console import print_rows
from shoptrail.sinks.messages import publish_messages
from shoptrail.sinks.relational import JdbcTable
from shoptrail.sinks.tables import Table
from shoptrail.sinks.text import write_log_files
from shoptrail.sources.readers import (
    KafkaTopic,
    ParquetFiles,
    SocketLines,
    TextFiles,
    source_from_text,
)
from shoptrail.storage import Location, materialize, new_scratch_path, temporary_results
from tests.rows import create_df, collect_sorted_tuples


@pytest.mark.parametrize("mode", [Mode.BATCH, Mode.CATCH_UP])
def test_capture_preserves_line_order_across_files_and_splits(spark, tmp_path, mode):
    lines = [f"line {number}" for number in range(3000)]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("\n".join(lines[:10]))
    (tmp_path / "logs" / "b.log").write_text("\n".join(lines[10:2900]))
    (tmp_path / "logs" / "c.log.gz").write_bytes(
        gzip.compress("\n".join(lines[2900:]).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        run = Run(spark, str(tmp_path / "out"), mode).execute(
            capture, TextFiles(str(tmp_path / "logs")), feed="login"
        )
    lines_by_seq = dict(collect_sorted_tuples(run.result("lines"), "seq", "line"))
    assert list(lines_by_seq.values()) == lines


def test_log_files_round_trip_in_order_with_integer_seq(spark, tmp_path):
    lines = [f' "line",\t{number} ' for number in range(500)] + ["", "é"]
    input_df = create_df(
        spark,
        "seq long, line string",
        enumerate([*lines, None, "a\nb", "a\rb"], start=-7),
    ).repartition(5)
    result_df = write_log_files(input_df, str(tmp_path / "a folder")).read(spark)
    assert len(list(tmp_path.glob("*/part-*"))) > 1
    assert result_df.schema.simpleString() == "struct<seq:bigint,line:string>"
    assert list(dict(collect_sorted_tuples(result_df)).values()) == lines


@pytest.mark.parametrize(
    ("address", "source"),
    [
        ("logs/2024", TextFiles("logs/2024")),
        ("hdfs://store.example/logs", TextFiles("hdfs://store.example/logs")),
        ("parquet:hdfs://store.example/t", ParquetFiles("hdfs://store.example/t")),
        (
            "kafka://a.example:9092,b.example:9092/clicks",
            KafkaTopic("a.example:9092,b.example:9092", "clicks"),
        ),
        ("socket://localhost:7000", SocketLines("localhost", 7000)),
    ],
)
def test_parses_source_addresses(address, source):
    assert source_from_text(address) == source


def capture_from_mock_source(spark, tmp_path, source, df):
    df.coalesce(1).write.parquet(str(tmp_path / "wire"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "wire"))
    with patch.object(DataStreamReader, "load", return_value=stream_df) as mock_load:
        run = Run(spark, str(tmp_path / "out"), Mode.CATCH_UP).execute(
            capture, source, feed="order"
        )
    lines_by_seq = dict(collect_sorted_tuples(run.result("lines"), "seq", "line"))
    return list(lines_by_seq.values()), mock_load.call_args.kwargs


def test_kafka_capture_starts_from_latest_offset(spark, tmp_path):
    messages = create_df(
        spark,
        "partition int, offset long, value binary",
        [(0, 8, None), (1, 7, b"b"), (0, 7, b"a")],
    )
    lines, options = capture_from_mock_source(
        spark, tmp_path, KafkaTopic("broker.example:9092", "orders"), messages
    )
    assert lines == ["a", "b", None]
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
    }


def test_kafka_client_properties_are_passed_to_reader_and_writer(spark, tmp_path):
    (tmp_path / "client.json").write_text('{"security.protocol": "SSL"}')
    query_string = f"starting=earliest&group.id=shop&client={tmp_path}/client.json"
    topic = source_from_text(f"kafka://broker.example:9092/orders?{query_string}")
    client_options = {"kafka.group.id": "shop", "kafka.security.protocol": "SSL"}
    messages = create_df(
        spark, "partition int, offset long, value binary", [(0, 7, b"a")]
    )
    _, options = capture_from_mock_source(spark, tmp_path, topic, messages)
    assert (client_options | {"startingOffsets": "earliest"}).items() <= options.items()
    with patch.object(DataFrameWriter, "save") as mock_save:
        publish_messages(create_df(spark, "key string, payload string", []), topic)
    assert client_options.items() <= mock_save.call_args.kwargs.items()


def test_socket_capture_preserves_line_order(spark, tmp_path):
    socket_df = create_df(spark, "value string", [("b",), ("a",), ("b",)])
    lines, options = capture_from_mock_source(
        spark, tmp_path, SocketLines("localhost", 7000), socket_df
    )
    assert lines == ["b", "a", "b"]
    assert options == {"format": "socket", "host": "localhost", "port": 7000}


def test_messages_are_published_as_key_and_value(spark):
    messages = create_df(
        spark, "seq long, key string, payload string", [(1, None, "text")]
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_messages(messages, KafkaTopic("broker.example:9092", "views"))
    assert collect_sorted_tuples(mock_save.call_args.args[0]._df, "key", "value") == [
        (None, "text")
    ]
    assert mock_save.call_args.kwargs["topic"] == "views"


def test_replayed_micro_batch_inserts_only_missing_jdbc_rows(spark):
    schema = "itemId long, buyCount long, createDate timestamp"
    existing_df = create_df(spark, f"id int, {schema}", [(1, 7, 2, 300), (2, 8, 1, 0)])
    batch_df = create_df(spark, schema, [(7, 2, 300), (8, 1, 300), (7, 3, 600)])
    with (
        patch.object(DataFrameReader, "jdbc", return_value=existing_df),
        patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_write,
    ):
        JdbcTable("jdbc:mysql://db.example/shop", "top_items").append_missing(
            batch_df, "createDate", "itemId"
        )
    assert collect_sorted_tuples(mock_write.call_args.args[0]._df) == [
        (7, 3, 600),
        (8, 1, 300),
    ]
    assert mock_write.call_args.kwargs["mode"] == "append"


def test_print_rows_with_and_without_label(spark, capsys):
    print_rows(create_df(spark, "ts timestamp, n long", [(1, None)]), "views")
    print_rows(create_df(spark, "report string", [("a\nb",)]))
    assert (
        capsys.readouterr().out
        == 'views> {"ts":"2024-01-01T00:00:01.000Z","n":null}\na\nb\n'
    )


def test_keyed_table_returns_latest_rows_per_key(spark, tmp_path):
    def create_keyed_df(*rows):
        return create_df(spark, "key string, n long", rows)

    table = Table(spark, str(tmp_path), key=["key"])
    table.replace(create_keyed_df(("gone", 0)))
    table.replace(create_keyed_df(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.add(create_keyed_df(("a", 3), (None, 3)), "first")
    table.add(create_keyed_df(("a", 4), ("c", 4)))
    expected = [(None, 3), ("a", 4), ("b", 1), ("c", 4)]
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == expected
    table.compact()
    table.add(create_keyed_df(("a", 5)), "first")
    assert collect_sorted_tuples(table.read()) == expected
    with pytest.raises(ValueError, match="holds"):
        table.add(spark.range(1))


def test_table_stream_reads_each_row_once_and_fails_after_replace(spark, tmp_path):
    def create_lines_df(*lines):
        return create_df(spark, "seq long, line string", enumerate(lines))

    def capture_lines():
        run = Run(spark, str(tmp_path / "out"), Mode.CATCH_UP).execute(
            capture, ParquetFiles(table.path), feed="login"
        )
        return collect_sorted_tuples(run.result("lines"), "line")

    table = Table(spark, str(tmp_path / "table"))
    table.replace(create_lines_df("a"))
    table.add(create_lines_df("b"))
    assert capture_lines() == [("a",), ("b",)]
    table.compact()
    table.add(create_lines_df("c"))
    assert capture_lines() == [("a",), ("b",), ("c",)]
    table.replace(create_lines_df("d"))
    with pytest.raises(ValueError, match="replaced"):
        capture_lines()


def test_stream_fails_when_output_exists_without_checkpoint(spark, tmp_path):
    existing_df = create_df(
        spark, "seq string, feed string, line string", [("0", "login", "old")]
    )
    Table(spark, str(tmp_path / "out" / "lines")).add(existing_df, "batch0")
    (tmp_path / "new.log").write_text("new")
    run = Run(spark, str(tmp_path / "out"), Mode.CATCH_UP)
    with pytest.raises(Exception, match="checkpoint is gone"):
        run.execute(capture, TextFiles(str(tmp_path / "new.log")), feed="login")


def test_temporary_results_deletes_intermediates_and_keeps_final_result(spark):
    with temporary_results(spark) as result_path:
        intermediate_df = materialize(spark.range(3))
        result_df = materialize(intermediate_df.filter("id > 0"), result_path)
    assert collect_sorted_tuples(result_df) == [(1,), (2,)]
    assert [
        Location(spark, file).exists() for file in intermediate_df.inputFiles()[:1]
    ] == [False]


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    mock_spark.sparkContext.getLocalProperty.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
    mock_spark.conf.get.return_value = "hdfs://store.example/shared"
    assert new_scratch_path(mock_spark).startswith("hdfs://store.example/shared/")
