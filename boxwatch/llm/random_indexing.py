"""Word vectors built by random indexing (Kanerva et al., 2000), and pooled document features.

Every word has a fixed, sparse random index vector. A word's embedding is the sum of the index vectors
of its context words over the whole corpus. Integer addition is order-independent, so each task builds
a fixed-size table of partial sums and Spark aggregates them. Words are hashed to table rows (slots).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    map_partitions,
    matrix_to_list_array,
    text_batches,
)
from boxwatch.llm.rows import text_or_empty
from boxwatch.llm.words import (
    NO_PUNCTUATION,
    NgramHashes,
    Words,
    make_translation_table,
    sizes_to_offsets,
    owners,
    concat_ranges,
    sums,
    segmented_value_counts,
)

_ONLY_PUNCTUATION = make_translation_table(
    rb"[^\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]", lower=False
)
_N_SCALARS = 4


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one L2-normalised row per hash slot. Unused slots are all zeros."""

    table: np.ndarray

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return one feature row per text: the mean and standard deviation of its token vectors, plus four scalars.

        Pooling discards length and order, so the scalars capture the log length, the fraction of distinct
        tokens, the fraction of distinct trigrams, and the fraction of tokens that repeat the previous token.
        """
        hashes, bounds = _hash_tokens(texts)
        n_tokens = np.diff(bounds)
        width = self.table.shape[1]
        slots, counts, slot_bounds = segmented_value_counts(
            _slots(hashes, len(self.table)), bounds
        )
        frequencies = (counts / np.repeat(n_tokens, np.diff(slot_bounds))).astype(
            np.float32
        )
        features = np.zeros((len(texts), 2 * width + _N_SCALARS), np.float32)
        for row, start, end in zip(features, slot_bounds, slot_bounds[1:]):
            vectors = self.table[slots[start:end]]
            row[:width], row[width:-_N_SCALARS] = (
                frequencies[start:end] @ vectors,
                frequencies[start:end] @ vectors**2,
            )
        features[:, width:-_N_SCALARS] = np.sqrt(
            np.maximum(features[:, width:-_N_SCALARS] - features[:, :width] ** 2, 0)
        )
        n_trigrams = np.maximum(n_tokens - 2, 0)
        starts = concat_ranges(bounds[:-1], n_trigrams)
        trigram_bounds = segmented_value_counts(
            NgramHashes(hashes).of(starts, starts + 3), sizes_to_offsets(n_trigrams)
        )[2]
        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[bounds[bounds < len(hashes)]] = False
        features[:, -4] = np.log1p(n_tokens)
        features[:, -3] = np.diff(slot_bounds) / np.maximum(n_tokens, 1)
        features[:, -2] = np.diff(trigram_bounds) / np.maximum(n_trigrams, 1)
        features[:, -1] = sums(repeats_previous, bounds) / np.maximum(n_tokens, 1)
        return features


def fit_word_vectors(
    docs: DataFrame,
    n_slots: int = 1 << 14,
    width: int = 64,
    reach: int = 2,
    text_col: str = "text",
) -> WordVectors:
    """Fit word vectors by summing, over all texts, the index vectors within `reach` positions of each token.

    Tokens are lower-cased words and runs of punctuation. A null text has no tokens.
    """
    sum_partition = partial(_context_sums, n_slots=n_slots, width=width, reach=reach)
    partial_sums = map_partitions(
        docs.select(text_or_empty(text_col).alias("text")),
        "slot int, sums array<long>",
        sum_partition,
    )
    elementwise_sum = array([F.sum(col("sums")[dim]) for dim in range(width)])
    totals = partial_sums.groupBy("slot").agg(elementwise_sum.alias("sums")).toArrow()
    table = np.zeros((n_slots, width))
    table[totals["slot"].to_numpy()] = flatten_list_column(totals["sums"])[0].reshape(
        -1, width
    )
    return WordVectors(
        (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
            np.float32
        )
    )


def _context_sums(
    batches: Iterator[pa.RecordBatch], n_slots: int, width: int, reach: int
) -> Iterator[Columns]:
    """Sum the context index vectors per slot for one partition.

    Each index vector has one +1 and one -1, in dimensions derived from the token's hash.
    """
    table = np.zeros(n_slots * width, np.int64)
    for _, texts in text_batches(batches):
        hashes, bounds = _hash_tokens(texts)
        row_offsets = _slots(hashes, n_slots) * width
        text_indices = owners(np.diff(bounds))
        dims_by_sign = {1: _slots(hashes << 24, width), -1: _slots(hashes << 44, width)}
        for distance in range(1, reach + 1):
            same_text = (text_indices[:-distance] == text_indices[distance:]).astype(
                np.int64
            )
            for sign, dims in dims_by_sign.items():
                np.add.at(
                    table, row_offsets[:-distance] + dims[distance:], sign * same_text
                )
                np.add.at(
                    table, row_offsets[distance:] + dims[:-distance], sign * same_text
                )
    table = table.reshape(n_slots, width)
    nonzero_slots = np.flatnonzero(table.any(axis=1))
    yield nonzero_slots, matrix_to_list_array(table[nonzero_slots])


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, NO_PUNCTUATION)
    punctuation = Words(texts, _ONLY_PUNCTUATION)
    hashes = np.insert(
        words.hashes(),
        np.searchsorted(words.starts, punctuation.starts),
        punctuation.hashes(),
    )
    return hashes, words.bounds + punctuation.bounds


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map hashes uniformly to `n_slots` slots using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
