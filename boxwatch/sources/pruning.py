"""Partition pruning for date-partitioned tables, based on the dates in another DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, unix_date

# Above this many distinct dates, fall back to a full scan to keep the IN list small.
_MAX_DATES = 1000


def date_pruning_filter(
    date_col: Column, dates: DataFrame, days_around: int = 0
) -> Column:
    """Build a predicate matching nulls and dates within `days_around` days of those in a single-column DataFrame.

    This lets an incremental batch that covers a few days skip years of history. The predicate may
    match more rows than requested, so use it only as a read optimization.
    """
    epoch_days = (
        dates.select(unix_date(dates[0]))
        .dropna()
        .distinct()
        .limit(_MAX_DATES + 1)
        .collect()
    )
    if len(epoch_days) > _MAX_DATES:
        return lit(True)
    days_to_read = {
        day + offset
        for (day,) in epoch_days
        for offset in range(-days_around, days_around + 1)
    }
    return date_col.isNull() | date_col.isin(
        [expr(f"date_from_unix_date({day})") for day in sorted(days_to_read)]
    )
