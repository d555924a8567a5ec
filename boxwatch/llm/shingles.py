"""Word n-gram shingles, and a cheap count of the shingles each document shares with others."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from boxwatch.llm.batches import Columns, map_partitions, text_batches
from boxwatch.llm.words import (
    LOWER_CASE,
    NgramHashes,
    Words,
    is_run_start,
    sizes_to_offsets,
    concat_ranges,
    segmented_value_counts,
)

_SHINGLES_PER_PARTITION = 1 << 20

# Extra fingerprint bits beyond those needed to enumerate all shingles.
_SPARE_BITS = 12
_MIN_BITS = 39


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct lower-cased word n-grams, and the offsets of each text's set.

    A text with fewer than n words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words(texts, LOWER_CASE)
    sizes = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    hashes = NgramHashes(words.hashes()).of(
        starts, starts + np.repeat(np.minimum(words.counts, n), sizes)
    )
    distinct_hashes, _, offsets = segmented_value_counts(
        hashes, sizes_to_offsets(sizes)
    )
    return distinct_hashes, offsets


def count_shared(texts: DataFrame, n: int, shingle_counts: DataFrame) -> DataFrame:
    """Return `n_shared` per `doc`: an upper bound on the number of its shingles that also occur in another row.

    `shingle_counts` holds each row's `doc` and `n_shingles`. Subtracting the shingles that occur only once
    avoids joining widely shared passages back to their documents. Documents with no shared shingles are omitted.
    Fingerprint collisions can only make a unique shingle look shared, with probability at most 1 in 4,000.
    """
    n_shingles = shingle_counts.agg(F.sum("n_shingles")).first()[0] or 0
    n_bits = min(max(_MIN_BITS, n_shingles.bit_length() + _SPARE_BITS), 64)
    n_partitions = n_shingles // _SHINGLES_PER_PARTITION + 1

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one row per distinct fingerprint in a batch, with a null `doc` if it repeats within the batch."""
        for batch, batch_texts in text_batches(batches):
            hashes, offsets = shingle_sets(batch_texts, n)
            order = np.argsort(hashes)
            fingerprints = (hashes[order] >> 64 - n_bits).view(np.int64)
            starts = np.flatnonzero(is_run_start(fingerprints))
            doc_keys = np.repeat(batch["doc"].to_numpy(), np.diff(offsets))[
                order[starts]
            ]
            yield fingerprints[starts], pa.array(
                doc_keys, mask=np.diff(starts, append=len(order)) > 1
            )

    # Most shingles in a task are distinct, so map-side aggregation would only waste memory.
    singletons = (
        map_partitions(
            texts.select("doc", "text"), "fingerprint long, doc long", build_postings
        )
        .repartition(n_partitions, "fingerprint")
        .groupBy("fingerprint")
        .agg(count("*").alias("n"), F.min("doc").alias("doc"))
        .filter((col("n") == 1) & col("doc").isNotNull())
    )
    signed_counts = shingle_counts.select("doc", "n_shingles").union(
        singletons.select("doc", lit(-1))
    )
    return (
        signed_counts.groupBy("doc")
        .agg(F.sum("n_shingles").alias("n_shared"))
        .filter(col("n_shared") > 0)
    )
