"""Evaluate the models on held-out data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from boxwatch.models.discovery import discover_cats
from boxwatch.models.faults import device_fault_model
from boxwatch.models.forecast import visit_count_forecast
from boxwatch.models.habits import habit_clusters
from boxwatch.models.identity import cat_identity_model
from boxwatch.models.illness import illness_risk_model
from boxwatch.models.unusual_days import unusual_day_model
from boxwatch.plans.usage_sql import WITH_LOCAL_READINGS
from tests.building import at, make_cat, status, visit, weight
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def query_local_readings(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(f"{WITH_LOCAL_READINGS} {sql}", folder).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_illness_risk_meets_auc_threshold_on_held_out_checks(spark, large_fleet):
    risks_pdf = illness_risk_model(spark, large_fleet).toPandas()
    labels_pdf = query_local_readings(
        "SELECT check_id, unwell FROM vet_checks WHERE checked_on >= '2025-03-20'",
        large_fleet,
    )
    assert sorted(risks_pdf.check_id) == sorted(labels_pdf.check_id)
    assert risks_pdf.risk.between(0, 1).all()
    eval_pdf = risks_pdf.merge(labels_pdf.dropna())
    assert compute_roc_auc(eval_pdf.risk, eval_pdf.unwell.astype(bool)) >= 0.7


def test_illness_risk_has_no_leakage_from_label_or_check_day(spark, fleet):
    def build_check(check_id: int, cat_id: int, day: int, unwell: bool | None) -> dict:
        return {
            "check_id": check_id,
            "cat_id": cat_id,
            "checked_on": at(day).date(),
            "unwell": unwell,
        }

    def predict_risks(label: bool | None, extra_entries: list[dict]):
        checks = [build_check(n, n, -2, n % 2 == 0) for n in range(6)] + [
            build_check(10, 1, 0, label),
            build_check(11, 99, 0, None),
        ]
        return illness_risk_model(
            spark, fleet(cats=cats, vet_checks=checks, activity_log=log + extra_entries)
        )

    cats = [make_cat(n, account=n) for n in range(6)]
    log = [
        weight(at(day), 10 - (n % 2 == 0 and day > -5), account=n)
        for n in range(6)
        for day in range(-9, 0)
    ]
    assert_same_rows(
        predict_risks(None, []), predict_risks(True, [weight(at(0), 9)] * 20)
    )


def test_fault_risk_meets_auc_threshold_on_following_week(spark, large_fleet):
    risks_pdf = device_fault_model(spark, large_fleet).toPandas()
    labels_pdf = query_local_readings(
        """SELECT account_id, device_id, EXISTS (
            FROM events e WHERE e.account_id = log.account_id AND e.device_id = log.device_id
                AND family = 'fault' AND e.ts >= '2025-03-15' AND e.ts < '2025-03-22') AS faulted
        FROM (SELECT DISTINCT account_id, device_id FROM log WHERE ts < '2025-03-15') log""",
        large_fleet,
    )
    eval_pdf = risks_pdf.merge(labels_pdf)
    assert len(eval_pdf) == len(risks_pdf) == len(labels_pdf)
    assert risks_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(eval_pdf.risk, eval_pdf.faulted) >= 0.68


def test_fault_risk_and_forecast_ignore_data_after_cutoff(spark, fleet):
    codes = ["PINCH_DETECT", "CLEAN_CYCLE", None]
    log = [
        status(at(day), codes[n % 3], device=n) for n in range(6) for day in (-18, -9)
    ] + [weight(at(-7), 10)]
    extra_entries = [
        status(at(-6), "PINCH_DETECT"),
        status(None, "PINCH_DETECT", device=7),
        weight(at(-3), 10),
    ]
    folders = [
        fleet(activity_log=entries, cats=[make_cat(1), make_cat(2, pounds=None)])
        for entries in (log, log + extra_entries)
    ]
    for model in (device_fault_model, visit_count_forecast):
        assert_same_rows(*[model(spark, folder) for folder in folders])


def test_forecast_mae_meets_thresholds_relative_to_naive_baselines(spark, large_fleet):
    counts_pdf = query_local_readings(
        "SELECT cat_id, ts::DATE AS day, count(*) AS n FROM readings GROUP BY ALL",
        large_fleet,
    )
    visit_counts = Counter(
        {(cat_id, day): n for cat_id, day, n in counts_pdf.itertuples(index=False)}
    )
    forecast = collect_sorted_rows(visit_count_forecast(spark, large_fleet))
    y_true = np.array([visit_counts[cat_id, day] for cat_id, day, _ in forecast])

    def compute_mae(y_pred) -> float:
        return np.abs(y_true - y_pred).mean()

    forecast_mae = compute_mae([predicted for _, _, predicted in forecast])
    assert forecast_mae <= 1.05 * compute_mae(
        [visit_counts[cat_id, at(-4).date()] for cat_id, _, _ in forecast]
    )
    assert forecast_mae <= 0.8 * compute_mae(np.median(y_true))


def test_identity_model_is_at_least_as_accurate_as_bands_on_held_out_tags(
    spark, large_fleet
):
    predictions_pdf = cat_identity_model(spark, large_fleet).toPandas()
    tags_pdf = query_local_readings(
        """SELECT account_id, device_id, ts, t.cat_id AS tagged, o.cat_id AS by_band
        FROM (
            SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
            FROM reading_tags SEMI JOIN cats USING (account_id, cat_id)) t
        JOIN (SELECT account_id, device_id, ts, min(weight) AS weight FROM weights GROUP BY ALL)
            USING (account_id, device_id, ts)
        LEFT JOIN owners o USING (account_id, weight)""",
        large_fleet,
    )
    eval_pdf = predictions_pdf.merge(tags_pdf, validate="one_to_many")
    assert len(eval_pdf) >= 200 and predictions_pdf.cat_id.notna().all()
    assert (eval_pdf.cat_id == eval_pdf.tagged).mean() >= max(
        0.8, (eval_pdf.by_band == eval_pdf.tagged).mean()
    )


def test_identity_model_distinguishes_same_weight_cats_by_device(spark, fleet):
    log = [
        weight(at(day), 10, device=cat_id) for cat_id in (1, 2) for day in (-9, -8, 0)
    ]
    tags = [
        reading | {"tag_id": n, "cat_id": reading["device_id"]}
        for n, reading in enumerate(log)
    ]
    untagged = [
        weight(at(0), 10, account=2),
        weight(at(0, "01:00"), "n/a"),
        weight(at(0, "02:00"), 77, device=3),
    ]
    folder = fleet(
        activity_log=log + untagged,
        reading_tags=tags,
        cats=[make_cat(1), make_cat(2), make_cat(3, account=2)],
    )
    assert collect_sorted_rows(
        cat_identity_model(spark, folder), "device_id", "cat_id"
    ) == [(1, 1), (2, 2), (3, 2)]


@pytest.mark.parametrize("n_cats", [32, 33, 100])
def test_identity_model_distinguishes_same_weight_cats_by_hour_for_any_cat_count(
    spark, fleet, n_cats
):
    habits = {1: ("07:00", 10), 2: ("19:00", 10)}
    habits |= {
        n: (f"12:{n // 60:02}:{n % 60:02}", 12 + n) for n in range(3, n_cats + 1)
    }
    tags = [
        weight(at(day, time), pounds) | {"cat_id": n}
        for n, (time, pounds) in habits.items()
        for day in (-9, -8)
    ]
    log = [*tags, weight(at(0, "07:10"), 10), weight(at(0, "18:50"), 10)]
    folder = fleet(
        activity_log=log,
        reading_tags=tags,
        cats=[make_cat(n, pounds=habits[n][1]) for n in habits],
    )
    assert [
        cat_id
        for _, cat_id in collect_sorted_rows(
            cat_identity_model(spark, folder), "ts", "cat_id"
        )
    ] == [1, 2]


def test_forecast_weights_full_history_including_zero_visit_days(spark, fleet):
    log = [
        weight(at(day), 10)
        for day in range(-63, -3)
        for _ in range(5 if day < -31 else 1)
    ]
    folder = fleet(
        activity_log=[*log, *[weight(at(-6), 4)] * 9],
        cats=[make_cat(1), make_cat(2, pounds=4)],
    )
    for decay, expected in [(1, 5), (0.85, 1)]:
        forecast_df = visit_count_forecast(spark, folder, horizon_days=1, decay=decay)
        assert collect_sorted_rows(forecast_df, "cat_id", "expected_visits") == [
            (1, expected),
            (2, 0),
        ]


def test_illness_risk_detects_weight_loss_over_two_month_history(spark, fleet):
    log = [
        weight(at(day), 10 + (n % 2 == 0 and day < -25), account=n)
        for n in range(8)
        for day in range(-60, 0)
    ]
    checks = [
        {"cat_id": n, "checked_on": at(-2 * (n < 6)).date(), "unwell": n % 2 == 0}
        for n in range(8)
    ]
    folder = fleet(
        cats=[make_cat(n, account=n) for n in range(8)],
        vet_checks=checks,
        activity_log=log,
    )
    (_, weight_loss_risk), (_, stable_weight_risk) = collect_sorted_rows(
        illness_risk_model(spark, folder), "cat_id", "risk"
    )
    assert stable_weight_risk < 0.2 < 0.8 < weight_loss_risk


def test_habit_clusters_are_compact_and_assign_cats_to_nearest_centroid(
    spark, small_fleet
):
    clusters_pdf = (
        habit_clusters(spark, small_fleet).toPandas().set_index("cat_id").sort_index()
    )
    readings_pdf = query_local_readings(
        "SELECT cat_id, hour(local_ts) AS hour FROM local_readings", small_fleet
    )
    counts_pdf = pd.crosstab(readings_pdf.cat_id, readings_pdf.hour).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    assert clusters_pdf.n_readings.to_dict() == counts_pdf.sum(axis=1).to_dict()

    profiles_pdf = counts_pdf.div(clusters_pdf.n_readings, axis=0)
    centroids = profiles_pdf.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id]
    )
    assert (clusters_pdf.distance**2).sum() <= 0.8 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95


def test_discovers_unregistered_cats_despite_noisy_readings(spark, fleet):
    rng = random.Random(7)
    days = [at(day) for day in range(-14, 0)]
    log = [
        weight(ts, round(rng.gauss(pounds, 0.12), 2))
        for ts in days * 3
        for pounds in (6.5, 10, 50)
    ]
    log += [weight(ts, round(rng.uniform(1, 40), 2)) for ts in days] + [
        weight(at(0), 985),
        weight(at(0), "n/a"),
    ]
    discovered_df = discover_cats(
        spark, fleet(activity_log=log, cats=[make_cat(1), make_cat(2, pounds=20)])
    )
    assert collect_sorted_rows(
        discovered_df, "avg_weight", "n_cats_found", "listed_cat_id"
    ) == [
        (pytest.approx(6.5, abs=0.1), 3, None),
        (pytest.approx(10, abs=0.1), 3, 1),
        (pytest.approx(50, abs=0.1), 3, None),
    ]


def test_unusual_day_model_flags_only_injected_anomalies(spark, fleet):
    rng, log = random.Random(8), []
    baseline = {"pounds": 10, "seconds": 60, "hours": (7, 8, 19)}
    anomalies = {
        (0, -55): {"pounds": 9.2},
        (1, -9): {"seconds": 260},
        (1, 0): {"seconds": 25 * 60},
        (2, -4): {"hours": ()},
        (3, -7): {"pounds": 9.775, "seconds": 80},
    }
    for cat_id in range(20):
        for day in range(-59, 1):
            profile = baseline | anomalies.get((cat_id, day), {})
            add_noise = (cat_id, day) not in anomalies
            for hour in profile["hours"]:
                seconds = profile["seconds"] + add_noise * rng.randint(-3, 3)
                pounds = rng.gauss(profile["pounds"], add_noise * 0.03)
                log += visit(
                    at(day) + timedelta(hours=hour),
                    seconds,
                    round(pounds, 3),
                    account=cat_id,
                )
    clock_reset_readings = [
        weight(at(-200) + timedelta(hours=hour), 10, account=3)
        for hour in baseline["hours"]
    ]
    log += [weight(at(-3), 10, account=20), *clock_reset_readings]
    folder = fleet(activity_log=log, cats=[make_cat(n, account=n) for n in range(21)])
    unusual_df = unusual_day_model(spark, folder).where("unusual")
    assert collect_sorted_rows(
        unusual_df.where("only_in_combination"), "cat_id", "day"
    ) == [(3, at(-7).date())]
    assert collect_sorted_rows(
        unusual_df.where("not only_in_combination"), "cat_id", "day", "main_signal"
    ) == [
        (0, at(-55).date(), "weight"),
        (1, at(-9).date(), "duration"),
        (1, at(0).date(), "duration"),
        (2, at(-4).date(), "usage"),
    ]
