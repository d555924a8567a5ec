"""Detect benchmark questions and answers in training text using an Aho-Corasick automaton.

Both inputs are normalised to lower-case, single-spaced words, and each document is scanned once without
a shuffle. The automaton indexes half-window seeds, spaced so that every window of every item contains one.
This keeps its size proportional to the benchmark. The windows around each seed match are verified word
for word, and hits are mapped back to offsets in the original text using the word boundaries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxwatch.llm.batches import Columns, with_text_results
from boxwatch.llm.words import (
    NO_PUNCTUATION,
    Words,
    to_code_point_offsets,
    merge_ranges,
    encode_utf8,
)
from boxwatch.sources.scratch import materialize

_HITS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_RESULTS = f"n_words long, hits {_HITS}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    part_bytes: int = 1 << 22,
) -> DataFrame:
    """Annotate each document with the spans that match `window` consecutive words of a benchmark item.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lower-cased. Each of `item_text_cols`
    (e.g. question and answer) is matched separately; an item text shorter than `window` is a single window.
    A benchmark with up to `part_bytes` of text is broadcast and uses about 80 times that much memory per task.
    A larger one is split into partitions of roughly that size, with one scan each and the same result.

    Adds `n_words`, `n_hit`, `item_ids` (sorted strings) and `hits` (merged, end-exclusive ranges, as both word
    indices and code point offsets). Null texts and items are treated as empty. Items with a null id produce
    hits but are omitted from `item_ids`, which is deduplicated. All input rows, including duplicates, are
    preserved, except that existing columns with the same names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = explode(array([col(name).cast("string") for name in item_text_cols]))
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"), texts.alias("text")
    )
    rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    for partition_idx, partition in enumerate(_parts(items, part_bytes)):
        scan = _Matcher(partition.distinct().toArrow(), window).scan
        if partition_idx:
            previous = materialize(rows, "contamination").withColumnsRenamed(
                {"hits": "old", "item_ids": "old_ids"}
            )
            rows = with_text_results(previous, "text", _RESULTS, scan)
            merged = {
                "hits": _merge_hits(concat("old", "hits")),
                "item_ids": array_union("old_ids", "item_ids"),
            }
            rows = rows.withColumns(merged).drop("old", "old_ids")
        else:
            rows = with_text_results(rows, "text", _RESULTS, scan)
    n_hit = aggregate(
        "hits",
        lit(0).cast("long"),
        lambda acc, hit: acc + hit["end_word"] - hit["first_word"],
    )
    row = col("row").withField("n_words", col("n_words")).withField("n_hit", n_hit)
    row = row.withField("item_ids", sort_array("item_ids")).withField(
        "hits", col("hits")
    )
    return rows.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark hits, unchanged. `options` are passed to `find_contamination`."""
    rows = docs.select(struct("*").alias("original"), col(text_col).alias("text"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter(size("hits") == 0)
        .select("original.*")
    )


def _parts(items: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    n_parts = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / part_bytes
        ),
    )
    for part in range(n_parts):
        yield items.filter(F.length("text") > 0).filter(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        )


class _Matcher:
    """Match benchmark windows using an automaton of seeds, each padded with a space on both sides.

    Bytes are decoded as Latin-1 so that the automaton's offsets are byte offsets.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Words(encode_utf8(items["text"]), NO_PUNCTUATION)
        normalized, offsets = words.single_spaced()
        self._item_ids = defaultdict(list)
        seeds = defaultdict(set)
        for item_id, begin, end in zip(
            items["item_id"].to_pylist(),
            words.bounds.tolist(),
            words.bounds[1:].tolist(),
        ):
            if not (length := min(window, end - begin)):
                continue
            for start in range(begin, end - length + 1):
                self._item_ids[
                    normalized[offsets[start] : offsets[start + length]]
                ].append(item_id)
            slack = length // 2 if length == window else 0
            for start in range(begin, end - length + slack + 1, slack + 1):
                seeds[normalized[offsets[start] : offsets[start + length - slack]]].add(
                    (length, slack)
                )
        self._automaton = ahocorasick.Automaton()
        for seed, window_params in seeds.items():
            self._automaton.add_word(" " + seed.decode("latin-1"), tuple(window_params))
        self._automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> Columns:
        words = Words(texts, NO_PUNCTUATION)
        normalized, offsets = words.single_spaced()
        hits = [[] for _ in texts]
        item_ids = [[] for _ in texts]
        for row, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            if matches := self._windows(normalized, offsets[begin : end + 1]):
                hit_starts, hit_ends = merge_ranges(*np.array(list(matches)).T)
                byte_offsets = np.append(
                    words.starts[begin + hit_starts], words.ends[begin + hit_ends - 1]
                )
                char_offsets = to_code_point_offsets(
                    texts[row], byte_offsets - words.text_starts[row]
                )
                hits[row] = list(
                    zip(
                        hit_starts.tolist(),
                        hit_ends.tolist(),
                        char_offsets,
                        char_offsets[len(hit_starts) :],
                    )
                )
                item_ids[row] = sorted(
                    {
                        item
                        for ngram in set(matches.values())
                        for item in self._item_ids[ngram]
                    }
                    - {None}
                )
        return words.counts, hits, item_ids

    def _windows(
        self, normalized: bytes, offsets: np.ndarray
    ) -> dict[tuple[int, int], bytes]:
        """Return the benchmark windows found in the text whose words start at `offsets`, keyed by word index range."""
        matches = {}
        text = " " + normalized[offsets[0] : offsets[-1]].decode("latin-1")
        for end_offset, window_params in (
            self._automaton.iter(text) if self._item_ids else ()
        ):
            seed_end = int(np.searchsorted(offsets, offsets[0] + end_offset))
            for length, slack in window_params:
                for end in range(
                    max(seed_end, length), min(seed_end + slack + 1, len(offsets))
                ):
                    if (
                        ngram := normalized[offsets[end - length] : offsets[end]]
                    ) in self._item_ids:
                        matches[end - length, end] = ngram
        return matches


def _merge_hits(hits: Column) -> Column:
    """Merge overlapping or adjacent hits."""

    def merge_hit(merged: Column, hit: Column) -> Column:
        last = get(merged, size(merged) - 1)
        extended_hit = last.withField(
            "end_word", greatest(last["end_word"], hit["end_word"])
        )
        extended_hit = extended_hit.withField("end", greatest(last["end"], hit["end"]))
        updated_hits = array_append(F.slice(merged, 1, size(merged) - 1), extended_hit)
        return when(hit["first_word"] <= last["end_word"], updated_hits).otherwise(
            array_append(merged, hit)
        )

    return aggregate(sort_array(hits), array().cast(_HITS), merge_hit)
