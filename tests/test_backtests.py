"""Tests that partition sizes stay bounded when backtests replicate each aggregate row across many dates."""

import pytest

from boxwatch.operators import detections
from boxwatch.plans import backtests
from tests.building import at, make_cat, weight
from tests.comparing import max_partition_size, collect_sorted_rows


@pytest.mark.parametrize(
    "job", [backtests.late_data_revisions, backtests.backfill_daily_alerts]
)
def test_backtest_sizes_partitions_for_replicated_aggregates(
    spark, fleet, configure, monkeypatch, job
):
    original_measure_cats = detections.measure_cats
    partition_sizes = []

    def spy_measure_cats(dated_df, *args):
        partition_sizes.append(max_partition_size(dated_df))
        return original_measure_cats(dated_df, *args)

    configure("spark.boxwatch.taskRows", "500")
    for module in (backtests, detections):
        monkeypatch.setattr(module, "measure_cats", spy_measure_cats)
    events = [weight(at(-13), 11, account=n) for n in range(400)]
    events += [weight(at(-8), 10, account=n, fetched_at=at(-5)) for n in range(400)]
    alerts_df = job(
        spark,
        fleet(activity_log=events, cats=[make_cat(n, account=n) for n in range(400)]),
    )
    weight_alerts_df = alerts_df.filter(
        "rule_triggered = 'weight_trajectory_detection'"
    )
    assert collect_sorted_rows(weight_alerts_df, "cat_id", "alert_date") == [
        (n, at(-7).date()) for n in range(400)
    ]
    assert max(partition_sizes) < 1000
