"""Resolution of the effective detection settings for each cat."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, create_map, lit, regexp_extract, when

from boxwatch.functions.clock import days_before, utc_midnight
from boxwatch.operators.joins import lookup_join
from boxwatch.settings import DEFAULTS, WINDOW_PATTERN, WINDOW_UNIT_SECONDS, Settings


def resolve_settings(accounts: DataFrame, defaults: Settings = DEFAULTS) -> DataFrame:
    """Flatten `detections` into one column per setting, using defaults for missing or invalid values.

    `invalid_fields` lists the invalid settings so they can be reported to the owner.
    """
    overrides = col("detections")
    default_values = asdict(defaults)
    setting_columns = [
        when(_is_valid(name), overrides[name]).otherwise(value).alias(name)
        for name, value in default_values.items()
    ]
    invalid_fields = [when(~_is_valid(name), name) for name in sorted(default_values)]
    return accounts.select(
        "*", *setting_columns, concat_ws(",", *invalid_fields).alias("invalid_fields")
    ).drop("detections")


def window_seconds(column_name: str) -> Column:
    """Convert a column of valid spike window strings to seconds."""
    amount, unit = (
        regexp_extract(column_name, WINDOW_PATTERN, group) for group in (1, 2)
    )
    return (
        amount.cast("long")
        * create_map(
            [lit(item) for pair in WINDOW_UNIT_SECONDS.items() for item in pair]
        )[unit]
    )


class Policy:
    """Applies the same settings to every cat."""

    def __init__(self, settings: Settings = DEFAULTS):
        self.longest_lookback = settings.lookback_days
        self._settings = settings

    def attach(self, df: DataFrame, many_per_cat: bool = False) -> DataFrame:
        """Add one column per setting to a DataFrame with a `cat_id`.

        Existing partitioning by cat is preserved, unless `many_per_cat` is set to signal possible skew.
        """
        return df.withColumns(
            {name: lit(value) for name, value in asdict(self._settings).items()}
        )

    def recent(self, entries: DataFrame, run_date: date) -> DataFrame:
        """Filter out entries older than the lookback window for `run_date`."""
        return entries.filter(_is_within_days(run_date, self.longest_lookback))


class OwnerPolicy(Policy):
    """Applies each account's valid overrides to its cats, falling back to the defaults."""

    def __init__(
        self, cats: DataFrame, accounts: DataFrame, defaults: Settings = DEFAULTS
    ):
        super().__init__(defaults)
        overrides = accounts.select("account_id", "detections").filter(
            col("detections").isNotNull()
        )
        has_extended_lookback = col("lookback_days") > defaults.lookback_days
        self._far_sighted = resolve_settings(overrides, defaults).filter(
            has_extended_lookback
        )
        self.longest_lookback = (
            self._far_sighted.agg(F.max("lookback_days")).first()[0]
            or defaults.lookback_days
        )
        cat_overrides = lookup_join(
            cats.select("cat_id", "account_id"), overrides, ["account_id"], "left"
        )
        self._per_cat = resolve_settings(cat_overrides, defaults).drop(
            "account_id", "invalid_fields"
        )

    def attach(self, df: DataFrame, many_per_cat: bool = False) -> DataFrame:
        if many_per_cat:
            return lookup_join(df, self._per_cat, ["cat_id"])
        return df.join(self._per_cat, "cat_id")

    def recent(self, entries: DataFrame, run_date: date) -> DataFrame:
        """Keep entries older than the default lookback only for the few accounts that extend it."""
        entries = super().recent(entries, run_date)
        in_default_lookback = _is_within_days(run_date, self._settings.lookback_days)
        older_entries = entries.filter(~in_default_lookback).join(
            self._far_sighted, "account_id", "left_semi"
        )
        return entries.filter(in_default_lookback).unionByName(older_entries)


def _is_within_days(run_date: date, days: int) -> Column:
    return col("ts") >= utc_midnight(days_before(run_date, days))


def _is_valid(name: str) -> Column:
    """Check whether the owner's value for a setting is valid; null if it is unset."""
    value = col("detections")[name]
    if name == "spike_window":
        return value.rlike(rf"\A{WINDOW_PATTERN}\z")
    return (value > 0) & (value < float("inf"))
