import pytest
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import SECOND
from shoptrail.operators import skew, temporal_joins
from shoptrail.operators.temporal_joins import interval_join
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.session import settings
from tests.rows import collect_sorted_tuples

# Disable automatic broadcast joins and AQE partition coalescing so that small inputs behave like large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key -1 and another third have a null key."""
    remainder = F.col("id") % 3
    return spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(remainder == 0, -1).when(remainder == 1, F.col("id") % 900)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, rows, how):
    key_counts = rows.groupBy("key").count().filter("key % 2 <> 0")
    with settings(spark, LARGE_TABLE_CONF):
        joined = skew.salted_join(rows, key_counts, "key", how=how)
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(
            rows.join(key_counts, "key", how)
        )
        partition_sizes = [
            count
            for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize(("table_rows", "is_broadcast"), [(1000, True), (10**9, False)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, rows, table_rows, is_broadcast, capsys
):
    with settings(spark, LARGE_TABLE_CONF):
        skew.lookup_join(rows, rows.groupBy("key").count(), "key", table_rows).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_interval_join_balances_partitions_with_skew_on_one_side(spark, rows):
    left = rows.withColumn("ts", F.timestamp_seconds("key"))
    right = spark.range(-1, 900).select(
        F.col("id").alias("key"), F.timestamp_seconds("id").alias("other_ts")
    )
    joined = interval_join(left, right, "key", "ts", "other_ts", -SECOND, SECOND)
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_interval_join_balances_partitions_with_skew_on_both_sides(spark):
    left = spark.range(5000).selectExpr(
        "id", "'UNKNOWN' AS key", "timestamp_seconds(id % 2) AS ts"
    )
    joined = interval_join(
        left,
        left.toDF("other", "key", "other_ts"),
        "key",
        "ts",
        "other_ts",
        -SECOND,
        SECOND,
    )
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000**2
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_outer_join_emits_each_unmatched_row_once(spark, monkeypatch):
    monkeypatch.setattr(temporal_joins, "ROWS_PER_CELL", 20)
    seconds = F.when(F.col("id") % 9 == 0, F.col("id") % 50).otherwise(
        F.col("id") % 2 * 7
    )
    left = spark.range(900).select(
        "id",
        (F.col("id") % 7 == 0).alias("key"),
        F.timestamp_seconds(seconds).alias("ts"),
    )
    right = (
        left.filter("id % 5 = 0")
        .withColumn("ts", F.timestamp_seconds(seconds * 3))
        .toDF("other", "key", "other_ts")
    )
    joined = interval_join(
        left, right, "key", "ts", "other_ts", -SECOND, SECOND, keep_unmatched=True
    )
    join_condition = F.expr(
        "key = other_key AND abs(unix_seconds(ts) - unix_seconds(other_ts)) <= 1"
    )
    expected = left.join(
        right.withColumnRenamed("key", "other_key"), join_condition, "full"
    )
    assert collect_sorted_tuples(joined, "id", "other") == collect_sorted_tuples(
        expected, "id", "other"
    )


def test_chained_timeline_scans_on_hot_key_read_source_once(
    spark, rows, tmp_path, capsys
):
    rows.write.parquet(str(tmp_path / "source"))
    timeline = Timeline.of(
        spark.read.parquet(str(tmp_path / "source")), ["key"], ["id"]
    )
    timeline = timeline.preceding(a=cumulative_count(F.lit(True))).following(
        b=cumulative_count(F.col("a") > 0)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        timeline.preceding(c=cumulative_count(F.col("b") > 0)).rows.explain()
    assert capsys.readouterr().out.count("/source]") == 1


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not skew.Salting.of(
        spark.range(30_000).withColumn("key", F.col("id") % 100), "key"
    ).hot_keys


def test_timeline_handles_large_shuffle_partition_count(rows, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_width", lambda _: 8000)
    result_df = (
        Timeline.of(rows, [], ["id"])
        .preceding(earlier=cumulative_count(F.lit(True)))
        .rows
    )
    assert result_df.filter("earlier = id").count() == 30_000
