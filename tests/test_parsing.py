"""Test parsing raw entries into typed events and rejected records."""

import random
import re

from boxwatch.operators import parsing
from boxwatch.plans.ingest import parse_activity, parse_rejects
from boxwatch.sources.statuses import create_status_codes_df
from boxwatch.sources.tables import Tables
from tests.building import at, entry, status
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic entries, some deliberately malformed, mapped to their expected event type and value.
PARSE_CASES = {
    ("text", "Pet Weight Recorded: 11.37 lbs"): ("Pet Weight Recorded", 11.37),
    ("text", "Pet Weight Recorded: 7. lbs"): ("Pet Weight Recorded", 7.0),
    ("text", "Pet Weight Recorded: -3.5lbs"): ("Pet Weight Recorded", 3.5),
    ("text", "Pet Weight Recorded: 9,85 lbs"): ("Pet Weight Recorded", 85.0),
    ("text", "Pet Weight Recorded: 4.5 kg"): ("Pet Weight Recorded", None),
    ("text", "Pet Weight Recorded: ٩ lbs"): ("Pet Weight Recorded", None),
    ("text", "Clean Cycles: 312"): ("Clean Cycles", 312.0),
    ("text", "Clean Cycles: 312\n"): ("Clean Cycles", 312.0),
    ("text", "Clean Cycles: 312\r\n"): ("Clean Cycles", None),
    ("status", "CAT_DETECTED"): ("Cat Detected", None),
    ("status", "CLEAN_CYCLE"): ("Clean Cycle In Progress", None),
}
REJECTION_CASES = {
    ("text", "Cat Detected"): "unknown_text",
    ("text", " Pet Weight Recorded: 9 lbs"): "unknown_text",
    ("text", ""): "unknown_text",
    ("text", None): "no_action",
    ("status", "cat_detected"): "unknown_status",
    ("status", "Clean Cycles: 1"): "unknown_status",
    ("Status", "READY"): "bad_kind",
    (None, None): "bad_kind",
}


def test_every_entry_is_parsed_or_rejected(spark, fleet):
    log = [
        entry(at(0), kind, action) for kind, action in PARSE_CASES | REJECTION_CASES
    ] + [status(None, "READY")]
    folder = fleet(activity_log=log)
    events = collect_sorted_rows(
        parse_activity(spark, folder), "raw", "event_type", "value"
    )
    rejects = collect_sorted_rows(
        parse_rejects(spark, folder), "action_kind", "action", "reason"
    )
    assert events == sorted(
        (action, *event) for (_, action), event in PARSE_CASES.items()
    )
    assert {
        (kind, action): reason for kind, action, reason in rejects
    } == REJECTION_CASES | {("status", "READY"): "no_ts"}


def test_extracted_numbers_match_reference_regexes(spark, fleet):
    reference_patterns = {
        "Pet Weight Recorded": r"([0-9]+\.?[0-9]*)\s*lbs",
        "Clean Cycles": r"([0-9]+)$",
    }
    rng, expected = random.Random(1), {}
    for prefix, pattern in reference_patterns.items():
        for _ in range(2000):
            text = prefix + "".join(
                rng.choices(
                    ["1", "20", ".", ",", " ", "\n", "lbs", "x"], k=rng.randrange(9)
                )
            )
            match = re.search(pattern, text, re.ASCII)
            expected[text] = match and float(match[1])
    tables = Tables(
        spark, fleet(activity_log=[entry(at(0), "text", text) for text in expected])
    )
    assert (
        dict(
            collect_sorted_rows(
                parsing.get_typed_events(tables.activity_log, tables.status_codes),
                "raw",
                "value",
            )
        )
        == expected
    )


def test_extracts_weight_after_very_long_digit_sequence(spark, fleet):
    long_text = "Pet Weight Recorded " + "7" * 1_000_000 + " then 9.5 lbs"
    log_df = Tables(
        spark, fleet(activity_log=[entry(at(0), "text", long_text)])
    ).activity_log
    assert collect_sorted_rows(parsing.weights(log_df), "weight") == [(9.5,)]


def test_falls_back_to_built_in_status_codes_when_table_is_missing(spark, tiny_fleet):
    assert_same_rows(Tables(spark).status_codes, Tables(spark, tiny_fleet).status_codes)
    assert create_status_codes_df(spark).count() == 26
