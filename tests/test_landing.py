"""Test landing zone ingestion of JSON entries and responses. All payloads are synthetic, many deliberately corrupt."""

import json
import os

from boxwatch.plans.ingest import landing_ingest
from boxwatch.sources.landing import LandedResponses, summarize_responses
from tests.building import at
from tests.comparing import collect_sorted_rows, values
from tests.crashing import run_with_crashes


def payload(
    ts="2025-03-21T10:00:00Z", action_kind="text", action="hello", **extra_fields
) -> str:
    return json.dumps(
        extra_fields | {"action": action, "ts": ts, "action_kind": action_kind}
    )


def lines(payloads) -> list[dict]:
    return [
        {"line_id": n, "account_id": 1, "device_id": 1, "payload": text}
        for n, text in enumerate(payloads)
    ]


EXPECTED_STATUS_BY_PAYLOAD = {
    payload(): "ok",
    payload(action="", extra={"ts": 1}): "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    payload()[:-1]: "malformed",
    payload() + " and more": "malformed",
    f"{payload()},{payload()}": "malformed",
    f"[{payload()}]": "malformed",
    payload().replace('"', "'"): "malformed",
    "{}": "bad_ts",
    payload(ts=20250321): "bad_ts",
    payload(ts="2025-03-21T10:00:00"): "bad_ts",
    payload(ts="2025-02-30T10:00:00Z"): "bad_ts",
    payload(ts="2025-03-21T24:00:00+01:00"): "bad_ts",
    payload(ts="2025-03-21T10:00:00.1234567Z"): "bad_ts",
    payload(action_kind="Text"): "bad_kind",
    payload(action=None): "no_action",
    payload(action=12): "no_action",
    payload(action={"a": "b"}): "no_action",
}


def test_each_line_gets_one_validation_status_across_restarts(spark, fleet, home):
    folder = fleet(landing_lines=lines(EXPECTED_STATUS_BY_PAYLOAD))
    validated_df = run_with_crashes(lambda: landing_ingest(spark, folder, home))
    assert collect_sorted_rows(validated_df, "line_id", "verdict") == list(
        enumerate(EXPECTED_STATUS_BY_PAYLOAD.values())
    )


def test_parses_utc_offsets_and_json_escapes(spark, fleet):
    timestamps = [
        "2025-03-21T15:30:00.25+05:30",
        "2025-03-20T11:00:00.250000-23:00",
        "2025-03-21T10:00:00.25Z",
    ]
    folder = fleet(
        landing_lines=lines(payload(ts, action=' "é"\n') for ts in timestamps)
    )
    assert (
        collect_sorted_rows(landing_ingest(spark, folder), "ts", "action")
        == [(at(0, "10:00:00.25"), ' "é"\n')] * 3
    )


def test_loads_files_once_regardless_of_age_and_quarantines_corrupt_lines(
    spark, tmp_path, home
):
    def build_response(fetch_id, activities) -> str:
        return json.dumps(
            {
                "fetch_id": fetch_id,
                "fetched_at": "2025-03-21T12:00:00Z",
                "activities": activities,
            }
        )

    landing_dir = tmp_path / "landing"
    responses = LandedResponses(spark, home)
    landing_dir.mkdir()
    entries = [{"ts": "2025-03-21T11:00:00.000001+01:00", "action": "🐈"}, None]
    (landing_dir / "first.json").write_text(
        "\n".join(
            [build_response(1, entries), build_response(2, None), '{"fetch_id": ']
        )
    )
    responses.load(str(landing_dir))
    (landing_dir / "second.json").write_text(build_response(3, []))
    os.utime(landing_dir / "second.json", (at(-400).timestamp(),) * 2)
    responses.load(str(landing_dir))
    responses.load(str(landing_dir))
    assert collect_sorted_rows(
        summarize_responses(responses.read()),
        "fetch_id",
        "n_entries",
        "first_ts",
        "action_chars",
    ) == [
        (1, 2, at(0, "10:00:00.000001"), 1),
        (2, None, None, 0),
        (3, 0, None, 0),
    ]
    assert values(responses.damaged_lines(), "damaged_line") == ['{"fetch_id": ']
