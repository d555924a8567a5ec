"""Tests for crash-safe tables and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxwatch.sources import files, scratch
from boxwatch.sources.store import AppendTable, KeyedTable
from tests.comparing import collect_sorted_rows, values
from tests.crashing import run_with_crashes

KEY_VALUE_SCHEMA = "key string, n bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_append_is_atomic_and_idempotent_per_batch_name(spark, home):
    table = AppendTable(spark, home, "id bigint")
    assert not table.exists()
    assert table.read().isEmpty()
    run_with_crashes(lambda: table.append(spark.range(2), "first"))
    assert values(table.append(spark.range(5, 9), "first"), "id") == [0, 1]
    assert values(table.read(), "id") == [0, 1]


def test_table_can_be_rewritten_from_itself(spark, home):
    table = AppendTable(spark, home, "id bigint")
    table.append(spark.range(3))
    table.rewrite(table.read().filter("id > 0"))
    table.append(spark.range(7, 8))
    assert values(table.read(), "id") == [1, 2, 7]


def test_append_new_uses_null_safe_key_comparison(spark, home, pairs):
    table = AppendTable(spark, home, KEY_VALUE_SCHEMA)
    table.append_new(pairs((None, 1)), ["key"])
    assert collect_sorted_rows(
        table.append_new(pairs((None, 2), ("a", 3)), ["key"])
    ) == [("a", 3)]


def test_rejects_path_traversal_in_batch_name(spark, home):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, home, "id bigint").append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("max_batches", [2, 24])
def test_read_returns_latest_version_of_each_key(spark, home, pairs, max_batches):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, home, KEY_VALUE_SCHEMA, ["key"], max_batches=max_batches)
    table.merge(pairs(("a", 1), ("b", 1), (None, 1), (None, 1)), sum_by_key, "first")
    table.replace(table.read().dropna(), pairs(("b", 5)))
    table.merge(pairs((None, 10), ("c", 1)), sum_by_key, "second")
    table.merge(pairs(("a", 1), ("b", 1), (None, 1), (None, 1)), sum_by_key, "first")
    assert collect_sorted_rows(table.read()) == [(None, 12), ("b", 5), ("c", 1)]


def test_compaction_preserves_deletes_and_skips_unchanged_partitions(spark, home):
    def make_counts_df(*rows):
        return spark.createDataFrame(rows, f"day date, {KEY_VALUE_SCHEMA}").coalesce(1)

    old_date = date(2020, 1, 1)
    new_date = date(2020, 6, 1)
    table = KeyedTable(
        spark,
        home,
        f"{KEY_VALUE_SCHEMA}, day date",
        ["key", "day"],
        "day",
        max_batches=3,
    )
    table.upsert(
        make_counts_df((old_date, "a", 0), (new_date, "a", 0), (new_date, "gone", 0))
    )
    for n in range(1, 6):
        table.replace(
            table.read().filter(col("day") == new_date),
            make_counts_df((new_date, "a", n)),
        )
    assert collect_sorted_rows(table.read()) == [("a", 0, old_date), ("a", 5, new_date)]
    assert len(table.read().inputFiles()) == 4
    assert len(list(Path(home).glob(f"*/day={old_date}"))) == 1


def test_workspace_deletes_intermediate_files_and_keeps_results(spark):
    with scratch.Workspace(spark, "numbers") as workspace:
        intermediate_df = workspace.step(spark.range(3))
        intermediate_files = intermediate_df.inputFiles()
        result_df = workspace.result(intermediate_df.filter("id > 0"))
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert values(result_df, "id") == [1, 2]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    written_files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert written_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in written_files
    )


def test_cluster_never_falls_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
