"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "key",
    "count",
    "place",
    "size",
    "label",
    "spans",
    "score",
    "n_words",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉTÉ été 猫 🐈 nul\x00byte",
    "x" * 5000,
    "tie tie tie tie tie tie tie",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then append edge-case texts, a duplicate row, a duplicate ID and rows with null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, "no id at all"),
        (None, None),
    ]


def generate_random_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate random words containing only letters."""
    return [word(rng.randrange(vocab_size)) for _ in range(n_words)]


def word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


def split(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text) if lower else text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_min_reachable_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
