"""Identify cats where weight bands overlap or fail to match, using a model trained on owner-tagged readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    exp,
    explode,
    lit,
    log,
    median,
    nanvl,
    rint,
    sin,
    struct,
    zeroifnull,
)

from boxwatch.functions.clock import days_before, utc_midnight
from boxwatch.models.features import time_of_day_angle
from boxwatch.operators.bands import assign_cat_ids
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import DEVICE_KEYS, weights
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

_WEIGHING_KEY = [*DEVICE_KEYS, "ts"]

# Standard deviations, in pounds, of scale noise and of a cat's weight drift since tagging.
_SCALE_NOISE = 0.13
_DRIFT = 0.9
# Odds of a drifted weight and of a spurious reading, relative to a normal reading.
_DRIFT_ODDS = 0.02
_MISREAD_ODDS = 0.001
# Shrinkage constant: a cat's time-of-day preference gets half weight at this number of tags.
_MIN_TAGS_FOR_TIMING = 8
# Weight bucket width in pounds. A cat is a candidate for readings in its own bucket and the two adjacent ones.
_CELL_POUNDS = 3 * _DRIFT


def cat_identity_model(
    spark: SparkSession, data_dir: str, cutoff: date = days_before(RUN_DATE, 6)
) -> DataFrame:
    """Predict the cat for each weighing from `cutoff` onwards, for accounts with tagged weighings before it.

    Uses naive Bayes over weight, device and time of day. Rather than scoring every cat in the account,
    candidates are limited to cats of similar weight tagged on the same device, the device's most
    tagged cat, and the cat matched by weight alone.
    """
    tables = Tables(spark, data_dir)
    cutoff_ts = utc_midnight(cutoff)
    tags = tables.reading_tags.filter(col("ts") < cutoff_ts).join(
        tables.cats, ["account_id", "cat_id"], "left_semi"
    )
    tagged = tags.join(
        _extract_weighings(tables.activity_log.filter(col("ts") < cutoff_ts)),
        _WEIGHING_KEY,
    )
    examples = materialize(tagged, "tagged-weighings")
    profiles = materialize(_build_cat_profiles(examples, tables.cats), "cat-profiles")

    fallback_cats = profiles.groupBy("account_id").agg(
        F.max(struct("n_tags", "cat_id"))["cat_id"].alias("favourite")
    )
    to_score = lookup_join(
        _extract_weighings(tables.activity_log.filter(col("ts") >= cutoff_ts)),
        fallback_cats,
        ["account_id"],
    )
    to_score = materialize(to_score, "asked-weighings")
    learned_bands = profiles.withColumns(
        {"avg_weight": col("centre"), "weight_range": lit(3 * _SCALE_NOISE)}
    )
    band_matches = assign_cat_ids(
        to_score, learned_bands, keep_unmatched=True
    ).withColumns({"cat_id": coalesce("cat_id", "favourite"), "n_on_box": lit(0)})
    tag_counts = examples.groupBy(*DEVICE_KEYS, "cat_id").agg(
        count("*").alias("n_on_box")
    )
    top_device_cats = (
        tag_counts.groupBy(*DEVICE_KEYS)
        .agg(F.max(struct("n_on_box", "cat_id")).alias("main"))
        .select(*DEVICE_KEYS, "main.*")
    )
    buckets = explode(
        array([_weight_cell("centre") + offset for offset in (-1, 0, 1)])
    ).alias("cell")
    cat_buckets = tag_counts.join(profiles.select("cat_id", buckets), "cat_id")
    bucket_matches = lookup_join(
        to_score.withColumn("cell", _weight_cell("weight")),
        cat_buckets,
        [*DEVICE_KEYS, "cell"],
    ).drop("cell")
    candidates = bucket_matches.unionByName(
        lookup_join(to_score, top_device_cats, DEVICE_KEYS)
    ).unionByName(band_matches)
    return (
        lookup_join(candidates, profiles.drop("account_id"), ["cat_id"])
        .groupBy(*_WEIGHING_KEY)
        .agg(F.max(struct(_log_odds(), "cat_id"))["cat_id"].alias("cat_id"))
    )


def _extract_weighings(entries: DataFrame) -> DataFrame:
    return (
        weights(entries)
        .groupBy(*_WEIGHING_KEY)
        .agg(F.min("weight").alias("weight"))
        .dropna(subset="weight")
    )


def _weight_cell(weight_col: str) -> Column:
    return rint(col(weight_col) / _CELL_POUNDS)


def _build_cat_profiles(examples: DataFrame, cats: DataFrame) -> DataFrame:
    """Compute the tag count, median weight and time-of-day preference of each cat in accounts that have tags.

    The configured weight counts as one extra observation, so untagged cats also get a profile.
    """
    configured_cats = cats.join(examples, "account_id", "left_semi").withColumn(
        "weight", nanvl("avg_weight", lit(None))
    )
    n_tags = count("ts")
    angle = time_of_day_angle("ts")
    return (
        examples.unionByName(configured_cats, allowMissingColumns=True)
        .groupBy("account_id", "cat_id")
        .agg(
            n_tags.alias("n_tags"),
            median("weight").alias("centre"),
            *[
                F.round(
                    zeroifnull(F.sum(trig_fn(angle))) / (n_tags + _MIN_TAGS_FOR_TIMING),
                    6,
                ).alias(name)
                for name, trig_fn in (("time_x", cos), ("time_y", sin))
            ],
        )
    )


def _log_odds() -> Column:
    def gaussian_kernel(sigma: float) -> Column:
        return zeroifnull(exp(-F.pow((col("weight") - col("centre")) / sigma, 2) / 2))

    angle = time_of_day_angle("ts")
    weight_score = log(
        gaussian_kernel(_SCALE_NOISE)
        + _DRIFT_ODDS * gaussian_kernel(_DRIFT)
        + _MISREAD_ODDS
    )
    device_score = log(col("n_on_box") + 0.5)
    time_score = 2 * (col("time_x") * cos(angle) + col("time_y") * sin(angle))
    return weight_score + device_score + time_score
