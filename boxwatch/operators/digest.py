"""Aggregate alerts into one readable digest per run, and render digests as e-mails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    when,
)

from boxwatch.functions.mime import build_plain_text_email
from boxwatch.functions.text import concat_ordered, strip_whitespace

# Message templates: the subject, the per-cat block, and the prefix of each alert line.
_SUBJECT = "Litter box alert: %s (%s total)"
_BLOCK = "%s (%s %s):\n%s"
_BULLET = "  - "


def digests(alerts: DataFrame, keys: list[str], sort_key: Column) -> DataFrame:
    """Build one digest per key, with `n_alerts`, a `subject` listing the cats, and a `body` with a block per cat.

    `sort_key` orders each cat's alerts, and cats are ordered by their first alert. A message is a single
    value, so all its lines must be collected in one task; blocks are pre-aggregated per cat.
    """
    details = when(col("details") != "", concat(lit(": "), "details"))
    line = concat_ws("", lit(_BULLET), coalesce("rule_triggered", lit("None")), details)
    alerts_by_cat = alerts.groupBy(*keys, "cat_name").agg(
        count("*").alias("n"),
        F.min(sort_key).alias("first"),
        concat_ordered(line, sort_key, "\n").alias("lines"),
    )
    noun = when(col("n") == 1, "alert").otherwise("alerts")
    block = format_string(_BLOCK, "cat_name", "n", noun, "lines")
    cat_names = concat_ordered("cat_name", "cat_name", ", ")
    return alerts_by_cat.groupBy(*keys).agg(
        F.sum("n").alias("n_alerts"),
        format_string(_SUBJECT, cat_names, F.sum("n")).alias("subject"),
        strip_whitespace(concat_ordered(block, "first", "\n\n")).alias("body"),
    )


def with_email_addresses(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's `sender` and `recipient`, which are null for an unknown account."""
    return messages.join(
        accounts.select("account_id", "sender", "recipient"), "account_id", "left"
    )


def render_emails(addressed_digests: DataFrame) -> DataFrame:
    """Keep the digests that have both addresses, and add the complete e-mail as `message`."""
    sender = col("sender")
    recipient = col("recipient")
    deliverable = addressed_digests.filter((sender != "") & (recipient != ""))
    return deliverable.withColumn(
        "message",
        build_plain_text_email(sender, recipient, col("subject"), col("body")),
    )
