"""Streaming tables include late data and give the same results regardless of batch boundaries or restarts."""

from pathlib import Path

import pytest

from boxwatch import catalog
from boxwatch.operators.detections import measure_cats
from boxwatch.sources.tables import Tables
from boxwatch.streaming import results_sql
from boxwatch.streaming.alerts import stream_alert_cooldown
from boxwatch.streaming.boxes import StreamingDeviceState, StreamingUnfinishedCycles
from boxwatch.streaming.cats import (
    StreamingInactivityGaps,
    StreamingSpikes,
    StreamingWeightDrops,
    stream_weight_drops,
)
from boxwatch.streaming.ingest import StreamingEvents
from boxwatch.streaming.visits import StreamingDurationAlerts, StreamingVisits
from tests.building import alert, at, make_cat, status, visit, weight, write_rows
from tests.comparing import (
    assert_matches_sql,
    max_partition_size,
    collect_sorted_rows,
    values,
)
from tests.crashing import run_with_crashes

STREAMING_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("stream_")
}


@pytest.fixture
def feed(spark, tmp_path, home):
    """Return a function that writes entries to a new input file, runs the stream and reads the resulting table."""
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    write_rows(tmp_path / "cats.parquet", "cats", [make_cat(1, reach=5)])

    def process_batch(table_cls, entries: list[dict], *args):
        write_rows(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            "activity_log",
            entries,
        )
        stream = table_cls(Tables(spark, str(tmp_path)), home, *args)
        schema = spark.read.parquet(str(input_dir)).schema
        stream.start(
            spark.readStream.schema(schema).parquet(str(input_dir))
        ).awaitTermination()
        return stream.read()

    return process_batch


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_reference_sql_despite_crash_after_each_write(
    spark, small_fleet, home, name
):
    result_df = run_with_crashes(
        lambda: STREAMING_JOBS[name](spark, small_fleet, home),
        "micro_batch_1",
        committed=True,
    )
    assert (
        assert_matches_sql(result_df, getattr(results_sql, name.upper()), small_fleet)
        > 0
    )


def test_multi_file_table_is_streamed_without_staging(spark, tmp_path, home):
    def add_file(day: int, code: str) -> None:
        write_rows(
            tmp_path / "activity_log.parquet" / f"{code}.parquet",
            "activity_log",
            [status(at(day), code)],
        )

    def run_stream() -> list[tuple]:
        tables = Tables(spark, str(tmp_path))
        stream = StreamingDeviceState(tables, home)
        stream.start(
            tables.file_stream("activity_log", files_per_batch=1)
        ).awaitTermination()
        return collect_sorted_rows(stream.read(), "n_events", "last_status")

    (tmp_path / "activity_log.parquet").mkdir()
    add_file(-2, "OFF")
    add_file(0, "READY")
    assert run_stream() == [(2, "Ready")]
    add_file(-1, "PAUSED")
    assert run_stream() == [(3, "Ready")]
    assert len(list(Path(home).glob("state/batch=*"))) == 3
    assert not Path(home, "inbox").exists()


def test_future_timestamp_does_not_drop_late_readings(feed):
    assert feed(
        StreamingSpikes, [weight(at(300), 10), *[weight(at(-9), 10)] * 3]
    ).isEmpty()
    assert collect_sorted_rows(
        feed(StreamingSpikes, [weight(at(-9, "01:00"), 10)]),
        "window_start",
        "activity_count",
    ) == [(at(-9), 4)]


def test_micro_batch_reads_only_affected_date_partitions(feed, home):
    feed(StreamingSpikes, [weight(at(-20), 10), weight(at(0), 10)] * 3)
    # Corrupt the older partition's counts so that any attempt to read them fails.
    (old_counts_file,) = Path(home).glob(f"windows/*/day={at(-20).date()}/*.parquet")
    original_bytes = old_counts_file.read_bytes()
    old_counts_file.write_bytes(bytes(len(original_bytes)))
    spikes_df = feed(StreamingSpikes, [weight(at(0), 10)])
    old_counts_file.write_bytes(original_bytes)
    assert collect_sorted_rows(spikes_df, "window_start", "activity_count") == [
        (at(0), 4)
    ]


def test_late_start_marker_reassigns_completion_in_multi_day_session(feed):
    long_session = [
        status(at(-9), "CAT_DETECTED"),
        weight(at(-6), 10),
        status(at(-2), "CLEAN_CYCLE_COMPLETE"),
    ]
    assert collect_sorted_rows(
        feed(StreamingVisits, long_session), "start_time", "weight"
    ) == [(at(-9), 10)]
    assert collect_sorted_rows(
        feed(StreamingVisits, [status(at(-4), "CAT_DETECTED")]), "start_time", "weight"
    ) == [(at(-4), None)]


def test_late_visit_updates_baseline_and_retracts_alert(feed):
    log = visit(at(-3), 50) + visit(at(-2), 60) + visit(at(0), 200)
    assert values(feed(StreamingDurationAlerts, log), "start_time") == [at(0)]
    assert feed(StreamingDurationAlerts, visit(at(-6), 300, device=2)).isEmpty()


def test_late_reading_retracts_weight_drop_alert(feed):
    assert values(
        feed(StreamingWeightDrops, [weight(at(-6), 11), weight(at(-1), 10)]),
        "alert_date",
    ) == [at(0).date()]
    assert feed(StreamingWeightDrops, [weight(at(-1), 12)]).isEmpty()


def test_partition_size_stays_bounded_when_aggregates_are_replicated_per_date(
    spark, fleet, configure, monkeypatch
):
    partition_sizes = []

    def measure_cats_spy(daily_stats_df, policy):
        partition_sizes.append(max_partition_size(daily_stats_df))
        return measure_cats(daily_stats_df, policy)

    configure("spark.boxwatch.taskRows", "300")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("boxwatch.streaming.cats.measure_cats", measure_cats_spy)
    log = [
        weight(at(day), pounds, account=n)
        for n in range(400)
        for day, pounds in [(-6, 11), (-1, 10)]
    ]
    drops_df = stream_weight_drops(
        spark,
        fleet(activity_log=log, cats=[make_cat(n, account=n) for n in range(400)]),
    )
    assert collect_sorted_rows(drops_df, "cat_id", "alert_date") == [
        (n, at(0).date()) for n in range(400)
    ]
    assert max(partition_sizes) < 600


def test_late_readings_close_and_retract_inactivity_gaps(feed):
    def process_readings(*timestamps) -> list[tuple]:
        gaps_df = feed(
            StreamingInactivityGaps,
            [weight(ts, 10) for ts in timestamps],
            at(-4).date(),
            at(0).date(),
        )
        return collect_sorted_rows(gaps_df, "silent_from", "seen_again_at")

    assert process_readings(at(-2)) == [(at(-4), at(-2)), (at(-2), None)]
    assert process_readings(at(-3), at(0)) == [(at(-2), at(0))]


def test_cat_added_to_roster_is_monitored_for_inactivity(feed, tmp_path):
    date_range = at(-4).date(), at(0).date()
    feed(StreamingInactivityGaps, [weight(at(0), 10)], *date_range)
    write_rows(tmp_path / "cats.parquet", "cats", [make_cat(1), make_cat(2, pounds=4)])
    gaps_df = feed(StreamingInactivityGaps, [weight(at(-3), 4)], *date_range)
    assert collect_sorted_rows(gaps_df) == [(1, at(-4), at(0)), (2, at(-3), None)]


def test_cycle_start_and_completion_match_in_any_arrival_order(feed):
    first_batch = [
        status(at(0, "01:05"), "CLEAN_CYCLE"),
        status(at(0, "02:15"), "CLEAN_CYCLE_COMPLETE"),
    ]
    second_batch = [
        status(at(0, time), "CLEAN_CYCLE") for time in ("02:04:59", "02:05")
    ]
    second_batch.append(status(at(0, "01:15"), "CLEAN_CYCLE_COMPLETE"))
    assert values(feed(StreamingUnfinishedCycles, first_batch), "started_at") == [
        at(0, "01:05")
    ]
    assert values(feed(StreamingUnfinishedCycles, second_batch), "started_at") == [
        at(0, "02:04:59")
    ]


def test_suppressed_alerts_do_not_extend_cooldown(spark, fleet):
    log = [alert(n, at(day), rule=None) for n, day in enumerate([0, 0, 2, 3, 5, 7])] + [
        alert(9, at(1))
    ]
    emitted_df = stream_alert_cooldown(spark, fleet(alert_log=log))
    assert collect_sorted_rows(emitted_df, "alert_id", "muted_before") == [
        (0, 0),
        (3, 2),
        (5, 1),
        (9, 0),
    ]


def test_every_landed_line_is_ingested_or_quarantined(spark, tiny_fleet, home):
    tables = Tables(spark, tiny_fleet)
    stream = StreamingEvents(tables, home)
    processed_ids = values(stream.catch_up(), "line_id") + values(
        stream.quarantine.read(), "line_id"
    )
    assert sorted(processed_ids) == values(tables.landing_lines, "line_id")
