"""Attribute weight readings to an account's cats.

A box reports weights without identifying the cat. Each cat has a band around its average weight, and a
reading is assigned to the cat whose band contains it. Where bands overlap, the cat configured last
takes precedence.

Overlaps are resolved once per roster, by splitting each account's bands into disjoint intervals with
one cat each. A reading then matches at most one interval, so the join needs no deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    isnan,
    lead,
    least,
    length,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from boxwatch.functions.stats import next_double
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import weights

# Intervals are binned by weight (`cell`) for the range join. The first and last bins are open-ended,
# so that even an extremely wide band spans only a few bins.
_CELL_POUNDS = 2.0
_LAST_CELL = 20.0

_ACCOUNT_KEY = ("account_id",)


def with_band(cats: DataFrame) -> DataFrame:
    """Add the band bounds `low` and `high`. Both are null for a missing weight or a negative range."""
    is_valid, bounds = _band_expressions()
    return cats.withColumns(
        {name: when(is_valid, bound) for name, bound in bounds.items()}
    )


def get_valid_bands(cats: DataFrame) -> DataFrame:
    """Return the cats that have a valid band, with its bounds `low` and `high`."""
    is_valid, bounds = _band_expressions()
    return cats.filter(is_valid).withColumns(bounds)


def build_band_intervals(
    cats: DataFrame, carry: Sequence[str] = (), roster: Sequence[str] = _ACCOUNT_KEY
) -> DataFrame:
    """Build disjoint intervals [`piece_from`, `piece_until`) per roster and `cell`, each assigned one `cat_id`.

    `roster` lists the key columns of a roster, and `carry` lists extra columns to keep from the assigned
    cat. Identical bands are deduplicated first. Sweeping a cell's n distinct endpoints then takes
    O(n log n) time, regardless of how the bands overlap.
    """
    distinct_bands = (
        get_valid_bands(cats)
        .groupBy(*roster, "low", "high")
        .agg(
            F.max("cat_id").alias("cat_id"),
            *[max_by(name, "cat_id").alias(name) for name in carry]
        )
    )
    cell_keys = [*roster, "cell"]
    endpoint_window = Window.partitionBy(*cell_keys).orderBy("piece_from")
    endpoints = (
        distinct_bands.withColumn(
            "cell", explode(sequence(_weight_cell("low"), _weight_cell("high")))
        )
        .withColumn("piece_from", explode(array("low", next_double("high"))))
        .withColumn("place", dense_rank().over(endpoint_window) - 1)
    )
    return (
        _resolve_band_overlaps(endpoints, cell_keys, struct("cat_id", *carry))
        .withColumn("piece_until", lead("piece_from").over(endpoint_window))
        .filter(col("winner").isNotNull())
        .select(*cell_keys, "piece_from", "piece_until", "winner.*")
    )


def assign_cat_ids(
    readings: DataFrame,
    cats: DataFrame,
    carry: Sequence[str] = (),
    keep_unmatched: bool = False,
    roster: Sequence[str] = _ACCOUNT_KEY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the `cat_id` that matches each row's `weight`, along with that cat's `carry` columns."""
    # NaN matches no interval and, unlike null, needs no check before the join.
    weight = coalesce("weight", lit(float("nan")))
    matched = lookup_join(
        readings.withColumn("cell", _weight_cell("weight")),
        build_band_intervals(cats, carry, roster),
        [*roster, "cell"],
        "left" if keep_unmatched else "inner",
        where=(col("piece_from") <= weight) & (weight < col("piece_until")),
        hot_keys=hot_keys,
    )
    return matched.drop("cell", "piece_from", "piece_until")


def get_cat_readings(
    entries: DataFrame, cats: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract the weight readings that match a cat from raw log entries. Each counts as one visit."""
    hot_accounts = None if entries.isStreaming else HotKeys(entries, list(_ACCOUNT_KEY))
    return assign_cat_ids(weights(entries), cats, carry, hot_keys=hot_accounts)


def get_assignable_cats(cats: DataFrame) -> DataFrame:
    """Return the `cat_id` of each cat to which at least one weight would be assigned.

    Overlaps are resolved only within a cell, so an interval counts only if it intersects its own cell.
    """
    cell = col("cell")
    intersects_cell = (_weight_cell("piece_from") <= cell) & (
        (cell == 0) | (col("piece_until") > cell * _CELL_POUNDS)
    )
    return (
        build_band_intervals(cats).filter(intersects_cell).select("cat_id").distinct()
    )


def _band_expressions() -> tuple[Column, dict[str, Column]]:
    avg_weight = col("avg_weight")
    tolerance = col("weight_range")
    low = avg_weight - tolerance
    high = avg_weight + tolerance
    return avg_weight.isNotNull() & (tolerance >= 0) & ~isnan(low) & ~isnan(high), {
        "low": low,
        "high": high,
    }


def _weight_cell(weight_col: str) -> Column:
    """Return the weight's bin index. It is non-nullable, so Spark does not reparse the text for a null check."""
    cell = greatest(least(col(weight_col) / _CELL_POUNDS, lit(_LAST_CELL)), lit(0.0))
    return coalesce(cell.cast("int"), lit(0))


def _resolve_band_overlaps(
    endpoints: DataFrame, cell_keys: list[str], cat_struct: Column
) -> DataFrame:
    """For each endpoint, find the greatest `cat_struct` whose band covers the interval up to the next endpoint.

    Endpoint ranks are recursively bisected into blocks, and each band crosses the midpoint of an enclosing
    block at exactly one level. At that level it covers everything from either endpoint to the midpoint,
    so a running maximum towards the midpoint finds the greatest cat per level.
    """
    opposite_rank = F.sum("place").over(Window.partitionBy(*cell_keys, "cat_id")) - col(
        "place"
    )
    half_block = expr("shiftright(place, level)")
    is_lower_half = half_block % 2 == 0
    inclusive_window = Window.partitionBy(*cell_keys, "level", half_block).orderBy(
        when(is_lower_half, 1).otherwise(-1) * col("place")
    )
    max_crossing_cat = F.max(
        when(expr("shiftright(differing_bits, level) = 1"), cat_struct)
    )
    exclusive_window = inclusive_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        endpoints.withColumn(
            "last_place", F.max("place").over(Window.partitionBy(*cell_keys))
        )
        .withColumn("differing_bits", opposite_rank.bitwiseXOR(col("place")))
        .withColumn("level", explode(sequence(lit(0), length(F.bin("last_place")) - 1)))
        .withColumn(
            "winner",
            when(is_lower_half, max_crossing_cat.over(inclusive_window)).otherwise(
                max_crossing_cat.over(exclusive_window)
            ),
        )
        .groupBy(*cell_keys, "piece_from")
        .agg(F.max("winner").alias("winner"))
    )
