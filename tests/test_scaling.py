"""Tests for the query plan properties that let jobs scale with fleet size."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.sessions import sessionize
from boxwatch.operators.timeline import time_bucket
from boxwatch.plans import detections, devices, rosters, visits
from boxwatch.sources.history import History
from boxwatch.sources.tables import Tables
from tests.building import at, status
from tests.comparing import max_partition_size, collect_sorted_rows, values


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_task_share(df: DataFrame) -> float:
    partition_sizes = values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "job",
    [
        detections.weight_drop_alerts,
        detections.usage_spike_alerts,
        detections.missed_day_alerts,
    ],
)
def test_detection_pushes_down_filters_and_prunes_columns(
    spark, tiny_fleet, plan_of, job
):
    plan = plan_of(job(spark, tiny_fleet))
    (scan,) = re.findall(
        r"activity_log\.parquet\]\n(PushedFilters: .*\nReadSchema: .*)", plan
    )
    assert "GreaterThanOrEqual(ts," in scan
    assert "StringStartsWith(action,Pet Weight Recorded)" in scan
    assert "fetched_at" not in scan and "device_id" not in scan


@pytest.mark.usefixtures("at_any_scale")
@pytest.mark.parametrize(
    "job",
    [rosters.attribute_readings, visits.visit_sessions, detections.usage_trend_alerts],
)
def test_plan_parses_once_per_scan_and_avoids_unscalable_operators(
    spark, tiny_fleet, plan_of, job
):
    plan = plan_of(job(spark, tiny_fleet))
    assert plan.count("regexp_extract(action") == plan.count("activity_log.parquet")
    assert not re.search("SinglePartition|NestedLoop|Cartesian|EvalPython", plan)


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_join_avoids_broadcast_and_distributes_duplicate_rows(
    spark, configure, plan_of
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id < 29000, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 30_000
    assert get_max_task_share(joined_df) < 0.5


def test_sessionize_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    markers_df = spark.range(300_000).selectExpr(
        "id DIV 299000 AS box",
        "timestamp_seconds(id * 9) AS ts",
        "id % 2 = 0 AS is_start",
        "true AS is_end",
        "1d AS value",
    )
    sessions_df = sessionize(markers_df, ["box"])
    assert sessions_df.count() == 150_000
    assert get_max_task_share(sessions_df) < 0.25


@pytest.mark.parametrize(
    ("n_tasks", "n_slices"), [(8, 24), (1440, 1440), (500_000, 86_400)]
)
def test_time_bucket_count_scales_with_shuffle_partitions(
    spark, configure, n_tasks, n_slices
):
    day_df = spark.range(86_400).select(timestamp_seconds("id").alias("ts"))
    configure("spark.sql.shuffle.partitions", str(n_tasks))
    assert (
        len(set(values(day_df.withColumn("slice", time_bucket(day_df)), "slice")))
        == n_slices
    )


def test_only_keys_causing_straggler_tasks_are_hot(spark):
    skewed_df = spark.range(6_000_000).selectExpr(
        "IF(id < 2000000, 0, id DIV 200000) AS key"
    )
    routed_df = HotKeys(skewed_df, ["key"]).route(
        skewed_df,
        ordinary=lambda df: df.withColumn("hot", lit(False)),
        hot=lambda df: df.withColumn("hot", lit(True)),
    )
    assert collect_sorted_rows(routed_df.groupBy("hot").count()) == [
        (False, 4_000_000),
        (True, 2_000_000),
    ]


def test_partition_size_stays_bounded_with_many_devices(spark, fleet, configure):
    configure("spark.boxwatch.taskRows", "1000")
    statuses = [(at(-day), "OFFLINE" if day % 2 else "READY") for day in range(10)]
    log = [
        status(ts, code, device=device_id)
        for device_id in range(2000)
        for ts, code in statuses
    ]
    outages_df = devices.device_outages(spark, fleet(activity_log=log))
    assert values(outages_df, "down_seconds") == [86_400] * 10_000
    assert max_partition_size(outages_df) < 1000


def test_key_exceeding_task_row_limit_is_hot_regardless_of_share(spark):
    skewed_df = spark.range(40_000_000).selectExpr("IF(id < 900000, 0, id) AS key")
    split_counts_df = (
        spark.range(2)
        .toDF("key")
        .withColumn("parts", HotKeys(skewed_df, ["key"]).n_parts())
    )
    assert collect_sorted_rows(split_counts_df) == [(0, 2), (1, 1)]


@pytest.mark.parametrize("n_keys", [3, 1200])
def test_join_salting_only_hot_keys_does_not_drop_or_duplicate_rows(
    spark, configure, n_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(6100).selectExpr(
        "id", f"IF(id < 6000, id % {n_keys}, id) AS key"
    )
    hot_keys = HotKeys(skewed_df, ["key"], limit=2)
    joined_df = lookup_join(
        skewed_df, spark.range(6100).toDF("key"), ["key"], hot_keys=hot_keys
    )
    assert values(joined_df, "id") == list(range(6100))
    assert collect_sorted_rows(skewed_df.select(hot_keys.n_parts()).distinct()) == (
        [(1,), (8,)] if n_keys == 3 else [(3,)]
    )


def test_history_read_prunes_old_partitions(spark, tiny_fleet, home, plan_of):
    history = History(spark, home)
    history.create(Tables(spark, tiny_fleet).activity_log)
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-03-15",
        plan_of(history.read(since=at(-6).date())),
    )


def test_shuffled_log_is_written_as_one_file_per_date_partition(
    spark, tiny_fleet, home
):
    history = History(spark, home)
    history.create(Tables(spark, tiny_fleet).activity_log.repartition(16))
    partition_dirs = [path.rsplit("/", 1)[0] for path in history.read().inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs)) > 20


def test_refresh_merges_against_only_affected_account_and_date(spark, tiny_fleet, home):
    log_df = Tables(spark, tiny_fleet).activity_log
    history = History(spark, home)
    compared_keys = []

    def merge_spy(fetched_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        compared_keys.extend(
            collect_sorted_rows(
                stored_df.select("account_id", "event_date").dropna().distinct()
            )
        )
        return fetched_df.limit(0)

    history.create(log_df)
    entry = log_df.filter(col("ts").between(at(-3), at(-3, "23:00"))).first()
    history.refresh(spark.createDataFrame([entry], log_df.schema), merge_spy)
    assert compared_keys == [(entry.account_id, at(-3).date())]
