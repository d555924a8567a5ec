"""Short ways to write down input rows. All of them are made up for the tests."""

from datetime import UTC, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwatch.plans.periods import RUN_DATE
from boxwatch.settings import DEFAULT_CYCLE_DELAY
from boxwatch.sources import schemas
from boxwatch.sources.statuses import create_status_codes_df


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write every input table as Parquet. Columns omitted from a row are null."""
    data_dir.mkdir()
    for table_name in schemas.TABLES.keys() - {"status_codes"}:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    pq.write_table(
        create_status_codes_df(spark).toArrow(), data_dir / "status_codes.parquet"
    )
    return str(data_dir)


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def at(day: int, clock: str = "00:00") -> datetime:
    """Return the UTC timestamp at time `clock`, offset by `day` days from the run date."""
    return datetime.combine(
        RUN_DATE + timedelta(days=day), time.fromisoformat(clock), UTC
    )


def entry(ts, kind, action, account=1, device=1, fetched_at=None) -> dict:
    device_key = {"account_id": account, "device_id": device}
    return device_key | {
        "ts": ts,
        "action_kind": kind,
        "action": action,
        "fetched_at": fetched_at or ts or at(0),
    }


def status(ts, code, **entry_kwargs) -> dict:
    return entry(ts, "status", code, **entry_kwargs)


def weight(ts, pounds, **entry_kwargs) -> dict:
    return entry(ts, "text", f"Pet Weight Recorded: {pounds} lbs", **entry_kwargs)


def visit(
    start_time: datetime, duration_s: int, pounds: float = 10.0, **entry_kwargs
) -> list[dict]:
    """Build the log entries for a visit lasting `duration_s` seconds, assuming the default cycle delay."""
    end_time = start_time + timedelta(minutes=DEFAULT_CYCLE_DELAY, seconds=duration_s)
    return [
        status(start_time, "CAT_DETECTED", **entry_kwargs),
        weight(start_time + timedelta(seconds=1), pounds, **entry_kwargs),
        status(end_time, "CLEAN_CYCLE_COMPLETE", **entry_kwargs),
    ]


def make_cat(cat_id, cat_name="Tom", pounds=10.0, reach=1.0, account=1) -> dict:
    return {
        "cat_id": cat_id,
        "account_id": account,
        "cat_name": cat_name,
        "avg_weight": pounds,
        "weight_range": reach,
    }


def make_edit(
    edit_id: int, edited_at: datetime, new_entry: dict, removed: bool = False
) -> dict:
    return new_entry | {"edit_id": edit_id, "edited_at": edited_at, "removed": removed}


def fetch(fetch_id, fetched_at, entries, account=1, device=1) -> dict:
    device_key = {"account_id": account, "device_id": device}
    return device_key | {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "activities": entries,
    }


def alert(
    alert_id, run_at, cat_name="Tom", rule="rule", details="details", account=1
) -> dict:
    run_fields = {
        "account_id": account,
        "run_at": run_at,
        "run_mode": "daily",
        "alert_date": run_at.date(),
    }
    return run_fields | {
        "alert_id": alert_id,
        "cat_name": cat_name,
        "rule_triggered": rule,
        "details": details,
    }
