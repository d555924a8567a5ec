"""Substring deduplication: remove long repeated passages by compacting a sparse de Bruijn graph of the corpus.

1. Word k-mers are the graph's edges. Only minimizers (the k-mer with the lowest hash in each window) are
   kept, so identical windows select the same edge and about one k-mer in twelve is shuffled.
2. An edge that occurs once is dropped, along with its windows. A repeated edge is non-branching (`straight`)
   if all its occurrences have the same predecessor and successor edges, with the same words in between.
3. This flag is joined back to the occurrences, and consecutive non-branching edges are compacted into
   paths. Such a path has the same extent wherever any of its edges occurs.
4. The words at each path's source offsets are read and hashed: once for a whole non-branching path, and
   per window where the graph branches. A span is removed only if its digest occurs at least twice.

Aggregates are combined map-side and joined back with a salt, so skew is handled no matter how many
documents contain a passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, get, sort_array, struct
from xxhash import xxh3_128_digest

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    map_partitions,
    text_batches,
)
from boxwatch.llm.rows import (
    KEY,
    KEY_SCHEMA,
    shuffle_hash_join,
    select_keyed_texts,
    with_key_aggregates,
)
from boxwatch.llm.words import (
    PRESERVE_CASE,
    NgramHashes,
    Words,
    decode_utf8,
    is_run_start,
    merge_ranges,
    mix64,
    owners,
    concat_ranges,
)
from boxwatch.sources.scratch import Workspace

_EDGES = f"{KEY_SCHEMA}, kmer long, context long, first int, last int"
_SPANS = f"{KEY_SCHEMA}, high long, low long, seen int, start int, end int"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"

_VERIFIED_TOGETHER = 2 << 20


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    kmer: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII whitespace and
    compared verbatim. `kmer` affects only performance.

    Returns each row's id, `n_words`, `n_removed`, the `removed` word index ranges (end exclusive) and
    `kept_text`, joined by single spaces. A null text has no words, and a text shorter than `window` keeps all
    its words. Duplicate rows count as repeats. Null ids are preserved and other columns are ignored.
    """
    if window < 1 or kmer < 1:
        raise ValueError("window and kmer must be at least 1")
    texts = select_keyed_texts(docs, id_col, text_col)
    edges = map_partitions(
        texts.drop("doc_id"),
        _EDGES,
        partial(_build_edges, window=window, k=min(kmer, window)),
    )
    with Workspace(docs.sparkSession, "substring_dedup") as workspace:
        paths = workspace.step(_find_repeated_paths(edges))
        # Materialize the spans: they depend on which texts share a batch, and shuffle read order is nondeterministic.
        spans = workspace.step(
            map_partitions(
                shuffle_hash_join(texts, paths, KEY),
                _SPANS,
                partial(_digests, window=window),
            )
        )
        verified = workspace.result(_verify_spans(spans))
    deduplicated = map_partitions(
        shuffle_hash_join(texts, verified, KEY, "left"), _RESULT, _remove_spans
    )
    return deduplicated.withColumnRenamed("doc_id", id_col)


def _find_repeated_paths(edges: DataFrame) -> DataFrame:
    """Return, per document, the first and last window of each compacted path and whether it is non-branching."""
    aggregates = [
        count("*").alias("n"),
        (F.min("context") == F.max("context")).alias("straight"),
    ]
    repeated = with_key_aggregates(
        edges, ["kmer"], aggregates, spread_by="doc", only=col("n") > 1
    )
    walks = repeated.groupBy(KEY).agg(
        sort_array(collect_set(struct("first", "last", "straight"))).alias("walk")
    )

    def is_same_path(left: Column, right: Column) -> Column:
        return (
            left["straight"] & right["straight"] & (left["last"] + 1 == right["first"])
        ).eqNullSafe(True)

    heads = F.filter("walk", lambda edge, i: ~is_same_path(get("walk", i - 1), edge))
    tails = F.filter("walk", lambda edge, i: ~is_same_path(edge, get("walk", i + 1)))
    paths = walks.select(*KEY, heads.alias("heads"), tails.alias("tails"))
    return paths.select(*KEY, "heads.first", "tails.last", "heads.straight")


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Return, per document, the starts and ends of spans whose digest occurs at least twice."""
    duplicates = with_key_aggregates(
        spans,
        ["high", "low"],
        [F.sum("seen").alias("n")],
        spread_by="doc",
        only=col("n") > 1,
    )
    per_doc = duplicates.groupBy(KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return per_doc.select(*KEY, "spans.start", "spans.end")


def _build_edges(
    batches: Iterator[pa.RecordBatch], window: int, k: int
) -> Iterator[Columns]:
    """Yield one row per run of consecutive windows that share the same minimizer occurrence.

    The context hash also covers the windows just before and after the run, so it determines both adjacent edges.
    """
    for batch, texts in text_batches(batches):
        words = Words(texts, PRESERVE_CASE)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            continue
        ngram_hashes = NgramHashes(words.hashes())
        positions = np.arange(len(words) - k + 1)
        kmers = ngram_hashes.of(positions, positions + k)
        minimizers = _leftmost_minima(kmers, window - k + 1)[window_starts]
        run_starts = np.flatnonzero(is_run_start(minimizers))
        first = window_starts[run_starts]
        last = window_starts[np.append(run_starts[1:], len(window_starts)) - 1]
        doc_idx = np.searchsorted(words.bounds, first, side="right") - 1
        doc_start = words.bounds[doc_idx]
        doc_end = words.bounds[doc_idx + 1]
        context_start = np.maximum(first - 1, doc_start)
        context_end = np.minimum(last + window + 1, doc_end)
        context = ngram_hashes.of(context_start, context_end) + mix64(
            (minimizers[run_starts] - context_start).view(np.uint64)
        )
        yield _locate_ranges(
            batch,
            words,
            [kmers[minimizers[run_starts]].view(np.int64), context.view(np.int64)],
            first,
            last,
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, comparing their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32).astype(np.int64)


def _digests(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Yield one span per distinct digest in a batch, with its count in that batch as `seen`.

    Spans repeated within the batch are already verified. They are also emitted as merged ranges with synthetic keys.
    """
    for batch, texts in text_batches(batches, _VERIFIED_TOGETHER):
        words = Words(texts, PRESERVE_CASE)
        normalized, byte_offsets = words.single_spaced()
        (first, offsets), (last, _), (non_branching, _) = (
            flatten_list_column(batch[name]) for name in ("first", "last", "straight")
        )
        n_spans = np.where(non_branching, 1, last - first + 1)
        path_idx = owners(n_spans)
        starts = concat_ranges(first, n_spans)
        doc_start = words.bounds[owners(np.diff(offsets))[path_idx]]
        starts, ends = (
            doc_start + starts,
            doc_start
            + np.where(non_branching[path_idx], last[path_idx], starts)
            + window,
        )
        byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
        digests = pa.array(
            (xxh3_128_digest(normalized[start:end]) for start, end in byte_ranges),
            pa.binary(16),
        )
        encoded = digests.dictionary_encode()
        digest_ids = encoded.indices.to_numpy()
        _, first_idx, counts = np.unique(
            digest_ids, return_index=True, return_counts=True
        )
        high, low = (
            np.frombuffer(encoded.dictionary.buffers()[1], np.int64, 2 * len(counts))
            .reshape(-1, 2)
            .T
        )
        yield _locate_ranges(
            batch, words, [high, low, counts], starts[first_idx], ends[first_idx]
        )
        # Exclude the last word while merging, so ranges from different documents are never adjacent.
        starts, ends = merge_ranges(
            starts[counts[digest_ids] > 1], ends[counts[digest_ids] > 1] - 1
        )
        yield _locate_ranges(
            batch, words, [starts, ends, np.full(len(starts), 2)], starts, ends + 1
        )


def _locate_ranges(
    batch: pa.RecordBatch,
    words: Words,
    columns: Columns,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Return each range's document key, then `columns`, then its document-relative start and end word indices."""
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    return (
        *batch.select(KEY).take(doc_idx).columns,
        *columns,
        starts - words.bounds[doc_idx],
        ends - words.bounds[doc_idx],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, texts in text_batches(batches):
        words = Words(texts, PRESERVE_CASE)
        normalized, byte_offsets = words.single_spaced()
        (starts, offsets), (ends, _) = flatten_list_column(
            batch["start"]
        ), flatten_list_column(batch["end"])
        removed, kept_texts = [], []
        for doc_start, n_words, low, high in zip(
            words.bounds, words.counts, offsets, offsets[1:]
        ):
            spans = (
                list(zip(*merge_ranges(starts[low:high], ends[low:high])))
                if low < high
                else []
            )
            boundaries = byte_offsets[
                doc_start
                + np.array([0, *(pos for span in spans for pos in span), n_words])
            ].tolist()
            removed.append(spans)
            kept_texts.append(
                decode_utf8(
                    b"".join(
                        normalized[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    )[:-1]
                )
            )
        yield batch["doc_id"], words.counts, [
            sum(end - start for start, end in spans) for spans in removed
        ], removed, kept_texts
