"""Test which rows the streaming visit joins shuffle when broadcast joins are disabled."""

from boxwatch.operators import joins
from boxwatch.streaming.visits import stream_duration_alerts
from tests.building import at, make_cat, visit
from tests.comparing import collect_sorted_rows, values


def test_salts_only_hot_keys_and_builds_baselines_only_for_visit_dates(
    spark, fleet, configure, monkeypatch
):
    original_join = joins._join
    salts = set()
    baseline_days = set()

    def spy_join(fact_df, lookup_df, *args):
        if "baseline_n" in lookup_df.columns:
            baseline_days.update(values(lookup_df, "day"))
        else:
            salts.update(values(lookup_df, "salt"))
        return original_join(fact_df, lookup_df, *args)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "_join", spy_join)
    duration_by_day = {-7: 55, -6: 50, -1: 56, 0: 200}
    log = [
        entry
        for day, seconds in duration_by_day.items()
        for entry in visit(at(day), seconds)
    ]
    alerts_df = stream_duration_alerts(
        spark, fleet(activity_log=log, cats=[make_cat(1)])
    )
    assert collect_sorted_rows(alerts_df, "start_time", "z_score") == [
        (at(0), 147 / 18**0.5)
    ]
    assert salts == {0}
    assert baseline_days == {at(day).date() for day in duration_by_day}
