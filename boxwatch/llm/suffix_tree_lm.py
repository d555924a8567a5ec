"""A language model for scoring documents: a probabilistic suffix tree over words (Ron et al., 1996).

The root is the add-one smoothed unigram distribution. Every other node is a context of up to `max_depth`
words, with an entry for each word that follows it at least five times, regardless of corpus size.
Contexts grow by one word per pass over the corpus, and are retained if a likelihood-ratio test distinguishes
their next-word distribution from that of the context one word shorter. A word is scored using the longest
retained context that precedes it.

Counting, pruning and smoothing run on DataFrames. The result is one gain per n-gram, and a text's score is
its unigram score plus the gains of all its n-grams. The most frequent n-grams are broadcast and the rest are
shuffled to their partition of the tree, with the same result. Words and n-grams are keyed by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log10,
    log2,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    lists,
    map_partitions,
    text_batches,
)
from boxwatch.llm.counting import count_keys
from boxwatch.llm.rows import shuffle_hash_join, text_or_empty
from boxwatch.llm.words import (
    LOWER_CASE,
    KeyIndex,
    Words,
    is_run_start,
    mix64,
    sizes_to_offsets,
    owners,
    sums,
    segmented_value_counts,
)
from boxwatch.sources.scratch import Workspace

# End-of-text token. It doubles as the start token, providing the context of the first word.
_END = 0
_FEWEST_OCCURRENCES = 5

# Broadcast size limits for n-grams and the Bloom filter. They affect shuffle volume, never the tree's contents.
_BROADCAST_RUNS = 1 << 20
_SIEVE_SLOTS = 1 << 21

_SIEVE_SHIFTS = (0, 6, 12)

# Approximate number of n-grams a task aggregates at once, and the number of leading key bits that define a key range.
_TALLIED_RUNS = 1 << 20
_RANGE_BITS = 12

# Rows per block. In the shuffle, a text is identified by its position in a block, which fits in two bytes.
_BLOCK_ROWS = 1 << 15

_TALLIES = "key_range int, context array<long>, suffix array<long>, n array<int>"
_COMMON_SCORES = """
    doc_id long, n_tokens long, n_common long, logs double, gains double, key array<long>, times array<int>"""
_TREE = "key_range int, key array<long>, log array<double>, gain array<double>"
_WANTED = (
    "block long, key_range int, key array<long>, place array<short>, times array<int>"
)
_FOUND = "block long, place array<short>, n_seen array<int>, logs array<long>, gains array<long>"
_RARE_SCORES = "row long, n_seen long, rare_logs double, rare_gains double"


class _BloomFilter:
    """A Bloom filter over a DataFrame's `key` column. The false positive rate grows as the filter fills."""

    def __init__(self, df: DataFrame):
        self.n_keys = df.count()
        self._slots = np.zeros(
            min(1 << (self.n_keys // 4).bit_length(), _SIEVE_SLOTS), np.int64
        )
        slot = shiftright("key", 32).bitwiseAND(len(self._slots) - 1).alias("slot")
        bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _SIEVE_SHIFTS
            )
        )
        slot_masks = df.groupBy(slot).agg(bit_or(bits).alias("bits")).toArrow()
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots[keys >> 32 & len(self._slots) - 1]
        is_match = 1
        for shift in _SIEVE_SHIFTS:
            is_match &= slots >> (keys >> shift & 63)
        return is_match.astype(bool)


@dataclass(frozen=True)
class _FrequentNgrams:
    """The broadcast part of the tree: the most frequent n-grams (`runs`) and their values.

    `sieve` is a Bloom filter over all n-grams. The value arrays end with a 0 sentinel for lookup misses.
    """

    depth: int
    sieve: _BloomFilter
    runs: KeyIndex
    logs: np.ndarray
    gains: np.ndarray

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count, the keys of all n-grams that may be in the tree, and their per-text offsets.

        The tree is suffix-closed, so the search at each token stops at the first n-gram the Bloom filter rejects.
        """
        tokens, offsets = _hash_tokens(texts)
        positions = np.arange(1, len(tokens) + 1)
        levels = []
        for keys, is_valid in _iter_ngrams(tokens, offsets, self.depth):
            positions = positions.compress(
                is_valid[positions] & self.sieve.passes(keys[positions])
            )
            levels.append((positions, keys[positions]))
        positions, keys = map(np.concatenate, zip(*levels))
        order = np.argsort(positions, kind="stable")
        return (
            np.diff(offsets),
            keys[order],
            np.searchsorted(positions[order], offsets + 1),
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    Attributes:
        runs: every training token, and every longer n-gram that has a `gain`, as `key` with its count `n`.
            `log` is log10(n + 1) for a token, and 0 for a longer n-gram.
        n_tokens, n_distinct: the total and distinct training token counts.
    """

    runs: DataFrame
    n_tokens: int
    n_distinct: int
    common: _FrequentNgrams
    n_retained: tuple[int, ...]

    def n_contexts(self) -> list[int]:
        """Return the number of retained contexts of each length, starting at 1."""
        return list(self.n_retained)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

        `base_score` is the unigram log10 probability. `score` is the log10 probability under the full tree,
        from which `perplexity` is derived. Texts are split on ASCII whitespace with A-Z lower-cased, and an
        end token is appended; a null text has only that token. All unknown words map to one out-of-vocabulary
        token. Duplicate rows and null ids are scored normally, and other columns are ignored.
        """
        texts = docs.select(
            col(id_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        frequent_scores = map_partitions(
            texts, _COMMON_SCORES, partial(_score_frequent_ngrams, common=self.common)
        )
        with Workspace(docs.sparkSession, "suffix_tree_scores") as workspace:
            frequent_scores = workspace.result(
                frequent_scores.withColumn("row", monotonically_increasing_id())
            )
        rare_scores = _score_rare_ngrams(
            frequent_scores.select("row", "key", "times"), self.runs
        )
        logs = col("logs") + zeroifnull("rare_logs")
        base_score = logs - col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        score = base_score + col("gains") + zeroifnull("rare_gains")
        return frequent_scores.join(rare_scores, "row", "left").select(
            col("doc_id").alias(id_col),
            "n_tokens",
            (col("n_common") + zeroifnull("n_seen")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    *,
    prior_weight: float = 20.0,
    text_col: str = "text",
) -> SuffixTreeModel:
    """Count n-grams over all texts and fit the tree.

    Each context's distribution is smoothed with `prior_weight` pseudo-counts from its suffix's distribution.
    Words too rare after the context share the remaining probability mass in the suffix's proportions. Duplicate
    rows are all counted. An empty corpus yields an empty vocabulary, and every text gets probability 1.
    """
    if max_depth < 0 or prior_weight <= 0:
        raise ValueError(
            "max_depth must not be negative, and prior_weight must be above 0"
        )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with Workspace(docs.sparkSession, "suffix_tree") as workspace:
        vocabulary = workspace.step(
            count_keys(texts, lambda batch: _hash_tokens(batch)[0])
        )
        n_distinct, n_tokens = vocabulary.agg(
            count("*"), zeroifnull(F.sum("n"))
        ).first()
        is_frequent = col("n") >= _FEWEST_OCCURRENCES
        parent_level = vocabulary.filter(is_frequent).withColumn(
            "total", lit(n_tokens).cast("long")
        )
        levels = []
        while (
            len(levels) < max_depth
            and (bloom_filter := _BloomFilter(parent_level)).n_keys
        ):
            ngram_counts = workspace.step(
                _count_ngrams(texts, len(levels), bloom_filter)
            )
            levels.append(
                parent_level := workspace.step(
                    _with_context_counts(ngram_counts, parent_level)
                )
            )
        retained = _prune_contexts(levels, n_tokens, workspace)
        unigrams = vocabulary.selectExpr(
            "key", "n", "log10(n + 1) AS log", "0D AS gain"
        )
        root = unigrams.filter(is_frequent).select(
            "key", ((col("n") + 1) / (n_tokens + n_distinct + 1)).alias("own")
        )
        gain_dfs = [
            unigrams.filter(is_frequent),
            *_compute_gains(levels, retained, root, prior_weight, workspace),
        ]
        by_ngram = reduce(DataFrame.unionByName, gain_dfs).groupBy("key")
        aggregated = by_ngram.agg(
            F.max("n").alias("n"),
            F.max("log").alias("log"),
            F.sum("gain").alias("gain"),
        )
        # Most words are too rare to be part of a longer n-gram, so they need no further shuffle.
        ngrams = workspace.result(aggregated.unionByName(unigrams.filter(~is_frequent)))
        n_retained = tuple(contexts.count() for contexts in retained)
    return SuffixTreeModel(
        ngrams,
        n_tokens,
        n_distinct,
        _collect_frequent_ngrams(ngrams, len(levels)),
        n_retained,
    )


def _count_ngrams(texts: DataFrame, depth: int, frequent: _BloomFilter) -> DataFrame:
    """Count the frequent n-grams at `depth` + 1, returning `key`, `context`, `suffix` and the count `n`.

    The context is the n-gram without its last token, and the suffix is the n-gram without its first. Few n-grams
    repeat within a task, so they are shuffled as arrays and exploded only for the final aggregation.
    """
    get_candidates = partial(_generate_candidates, depth=depth, frequent=frequent)
    partial_counts = map_partitions(
        texts,
        _TALLIES,
        lambda batches: starmap(
            _count_distinct_ngrams, _coalesce_batches(get_candidates(batches))
        ),
    )
    ngrams = partial_counts.repartition("key_range").select(
        "key_range", inline(arrays_zip("context", "suffix", "n"))
    )
    counts = (
        ngrams.groupBy("key_range", "context", "suffix")
        .agg(F.sum("n").alias("n"))
        .drop("key_range")
    )
    entries = counts.filter(col("n") >= _FEWEST_OCCURRENCES)
    return map_partitions(
        entries, "key long, context long, suffix long, n long", _with_keys
    )


def _with_context_counts(ngram_counts: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Add each entry's context count (`total`), and its suffix's counts and context (`shorter`)."""
    suffix_context = "context" if "context" in parent_level.columns else "bigint(NULL)"
    suffixes = parent_level.selectExpr(
        "key AS suffix",
        "n AS suffix_n",
        "total AS suffix_total",
        f"{suffix_context} AS shorter",
    )
    with_totals = shuffle_hash_join(
        ngram_counts,
        parent_level.selectExpr("key AS context", "n AS total"),
        ["context"],
    )
    return shuffle_hash_join(with_totals, suffixes, ["suffix"])


def _prune_contexts(
    levels: list[DataFrame], n_tokens: int, workspace: Workspace
) -> list[DataFrame]:
    """Return the contexts of each length that diverge from their suffix, or are the suffix of one that does.

    A context diverges if its count times the Kullback-Leibler divergence exceeds the Bayesian information
    criterion (BIC) penalty for its entries.
    """
    entries_log_ratio = _deterministic_sum(
        "n * ln(n / total / (suffix_n / suffix_total))", "decimal(28, 12)"
    )
    residual_mass = greatest(1 - F.sum("n") / F.max("total"), lit(1e-12))
    expected_residual = greatest(
        1 - F.sum("suffix_n") / F.max("suffix_total"), lit(1e-12)
    )
    log_likelihood_ratio = entries_log_ratio + F.max("total") * residual_mass * log(
        residual_mass / expected_residual
    )
    retained = []
    for entries in reversed(levels):
        diverges = log_likelihood_ratio > count("*") * math.log(n_tokens) / 2
        contexts = entries.groupBy("context").agg(
            F.max("shorter").alias("shorter"), diverges.alias("kept")
        )
        if retained:
            required_suffixes = retained[0].selectExpr(
                "shorter AS context", "true AS kept"
            )
            contexts = contexts.unionByName(
                required_suffixes, allowMissingColumns=True
            ).groupBy("context")
            contexts = contexts.agg(
                F.max("shorter").alias("shorter"), F.max("kept").alias("kept")
            )
        retained.insert(0, workspace.step(contexts.filter("kept").drop("kept")))
    return retained


def _compute_gains(
    levels: list[DataFrame],
    retained: list[DataFrame],
    probs: DataFrame,
    prior_weight: float,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield log10 probability ratios relative to the next shorter context, for each retained context and its entries.

    A context's gain is its log backoff weight, for words without an entry. An entry's gain is its log ratio minus
    that weight. Summed over a text, the gains give the log ratio between the longest retained contexts and the root.
    """
    smoothed_prob = (col("n") + prior_weight * col("inherited")) / (
        col("total") + prior_weight
    )
    parent_residual = greatest(
        1 - _deterministic_sum("inherited", "decimal(28, 26)"), lit(1e-15)
    )
    backoff = log10(
        ((F.max("total") - F.sum("n")) / parent_residual + prior_weight)
        / (F.max("total") + prior_weight)
    )
    for entries, contexts in zip(levels, retained):
        retained_entries = shuffle_hash_join(
            entries, contexts.select("context"), ["context"]
        )
        retained_entries = shuffle_hash_join(
            retained_entries,
            probs.selectExpr("key AS suffix", "own AS inherited"),
            ["suffix"],
        )
        probs = workspace.step(
            retained_entries.select(
                "key", "context", "n", "total", "inherited", smoothed_prob.alias("own")
            )
        )
        backoffs = workspace.step(
            probs.groupBy("context").agg(
                F.max("total").alias("total"), backoff.alias("backoff")
            )
        )
        yield backoffs.selectExpr(
            "context AS key", "total AS n", "0D AS log", "backoff AS gain"
        )
        smoothed = shuffle_hash_join(probs, backoffs.drop("total"), ["context"])
        yield smoothed.selectExpr(
            "key", "n", "0D AS log", "log10(own / inherited) - backoff AS gain"
        )


def _collect_frequent_ngrams(runs: DataFrame, depth: int) -> _FrequentNgrams:
    """Collect the most frequent n-grams to the driver, taking whole log-count buckets to avoid a global sort."""
    bucket = floor(8 * log2("n"))
    histogram = (
        runs.groupBy(bucket.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    excluded_buckets = histogram["band"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > _BROADCAST_RUNS
    ]
    table = (
        runs.filter(bucket > int(excluded_buckets.max(initial=-1)))
        .select("key", "log", "gain")
        .toArrow()
    )
    values = (np.append(table[name].to_numpy(), 0) for name in ("log", "gain"))
    return _FrequentNgrams(
        depth, _BloomFilter(runs), KeyIndex(table["key"].to_numpy()), *values
    )


def _score_rare_ngrams(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum, per `row`, the scores of the n-grams in `key`, weighted by their counts in `times`.

    The larger the tree, the more n-grams miss the broadcast, so they are never exploded into rows: each batch
    sends at most one array to each key range and gets back per-text sums. Within a range, the tree's n-grams
    sort before the lookup requests, so a task holds one range in memory and streams the requests against it.
    """
    tree = map_partitions(
        runs.select("key", "log", "gain"), _TREE, _partition_tree_by_range
    )
    combined = tree.unionByName(
        map_partitions(texts, _WANTED, _wanted), allowMissingColumns=True
    )
    combined = combined.repartition("key_range").sortWithinPartitions(
        "key_range", col("block").isNotNull()
    )
    partial_sums = map_partitions(
        combined,
        _FOUND,
        lambda batches: starmap(
            _sum_by_row, _coalesce_batches(_lookup_ngrams(batches))
        ),
    )
    return partial_sums.groupBy("block").applyInArrow(_block_totals, _RARE_SCORES)


def _deterministic_sum(values: str, decimal_type: str) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(expr(values).cast(decimal_type)).cast("double")


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, LOWER_CASE)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END
    ), sizes_to_offsets(words.counts + 1)


def _ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(mix64(~contexts.view(np.uint64)) + suffixes.view(np.uint64)).view(
        np.int64
    )


def _iter_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each depth from 0, the key of the n-gram ending at each position and whether it lies in one text.

    Positions index the concatenated token stream, with an end token prepended.
    """
    keys = np.append(np.int64(_END), tokens)
    is_valid = np.ones(len(keys), bool)
    yield keys, is_valid
    for parent_depth in range(depth):
        keys = np.append(keys[:1], _ngram_keys(keys[:-1], keys[1:]))
        is_valid = np.append(False, _is_extensible(is_valid, offsets, parent_depth))
        yield keys, is_valid


def _is_extensible(is_valid: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Check whether the n-grams of this depth ending before and at each token are both valid and in the same text."""
    both_valid = is_valid[:-1] & is_valid[1:]
    if depth:
        both_valid[offsets[:-1]] = False
    return both_valid


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], depth: int, frequent: _BloomFilter
) -> Iterator[Columns]:
    """Yield candidate (context, suffix) pairs. An n-gram can be frequent only if both are (Apriori pruning)."""
    for _, texts in text_batches(batches):
        tokens, offsets = _hash_tokens(texts)
        *_, (keys, is_valid) = _iter_ngrams(tokens, offsets, depth)
        positions = np.flatnonzero(
            _is_extensible(is_valid & frequent.passes(keys), offsets, depth)
        )
        yield keys[positions], keys[positions + 1]


def _coalesce_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Concatenate consecutive batches, flushing once `_TALLIED_RUNS` n-grams are buffered or the input ends."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= _TALLIED_RUNS:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _count_distinct_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> Columns:
    """Return the distinct n-grams and their counts, as arrays per key range."""
    keys = _ngram_keys(contexts, suffixes)
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    distinct_idx = order[starts]
    counts = np.diff(starts, append=len(keys))
    return _listed(
        keys[distinct_idx] >> (64 - _RANGE_BITS),
        contexts[distinct_idx],
        suffixes[distinct_idx],
        counts,
    )


def _listed(groups: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return the distinct values of the sorted `groups`, and each column collected into one array per group."""
    starts = np.flatnonzero(is_run_start(groups))
    return groups[starts], *(
        lists(column, np.append(starts, len(groups))) for column in columns
    )


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield _ngram_keys(
            batch["context"].to_numpy(), batch["suffix"].to_numpy()
        ), *batch.columns


def _score_frequent_ngrams(
    batches: Iterator[pa.RecordBatch], common: _FrequentNgrams
) -> Iterator[Columns]:
    """Yield each text's sums over the broadcast n-grams, plus arrays of its remaining n-grams and their counts."""
    for batch, texts in text_batches(batches):
        n_tokens, keys, offsets = common.find(texts)
        indices = common.runs.of(keys)
        logs = common.logs[indices]
        totals = [
            sums(values, offsets) for values in (logs > 0, logs, common.gains[indices])
        ]
        misses = np.flatnonzero(indices < 0)
        rare_keys, counts, offsets = segmented_value_counts(
            keys[misses], np.searchsorted(misses, offsets)
        )
        yield batch["doc_id"], n_tokens, *totals, lists(rare_keys, offsets), lists(
            counts, offsets
        )


def _split_by_group(batch: pa.RecordBatch, groups: np.ndarray) -> list[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same `groups` value."""
    starts = np.flatnonzero(is_run_start(groups)).tolist()
    return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]


def _partition_tree_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for keys, logs, gains in _coalesce_batches(
        [column.to_numpy() for column in batch.columns] for batch in batches
    ):
        yield _partition_by_range(keys, logs, gains)


def _partition_by_range(keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return the distinct key ranges, with the keys and each column collected into one array per range."""
    order = np.argsort(keys)
    keys = keys[order]
    return _listed(
        keys >> (64 - _RANGE_BITS), keys, *(column[order] for column in columns)
    )


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build lookup requests by regrouping each batch's per-text n-gram arrays by block and key range."""
    for batch in batches:
        for texts in _split_by_group(batch, batch["row"].to_numpy() // _BLOCK_ROWS):
            blocks, positions = np.divmod(texts["row"].to_numpy(), _BLOCK_ROWS)
            (keys, offsets), (counts, _) = flatten_list_column(
                texts["key"]
            ), flatten_list_column(texts["times"])
            key_ranges, *columns = _partition_by_range(
                keys, positions.astype(np.int16).repeat(np.diff(offsets)), counts
            )
            yield np.full(len(key_ranges), blocks[0]), key_ranges, *columns


def _lookup_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Look up the requested n-grams. In each key range, the tree's rows come first and have a null `block`."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_by_group(batch, batch["key_range"].to_numpy())
    )
    for _, range_chunks in groupby(chunks, lambda chunk: chunk["key_range"][0].as_py()):
        tree_chunks = []
        for chunk in range_chunks:
            if n_tree_rows := chunk["block"].null_count:
                tree_chunks.append(chunk[:n_tree_rows])
            if tree_chunks and n_tree_rows < len(chunk):
                yield _values(chunk[n_tree_rows:], pa.Table.from_batches(tree_chunks))


def _values(requests: pa.RecordBatch, runs: pa.Table) -> Columns:
    """Return each requested n-gram's row id and contribution: known token count, and log and gain scaled by 1e9.

    Fixed-point integers make the sums independent of order. N-grams missing from the tree contribute zero.
    """
    (keys, offsets), (positions, _), (counts, _) = (
        flatten_list_column(requests[name]) for name in ("key", "place", "times")
    )
    indices = pc.index_in(keys, pc.list_flatten(runs["key"])).fill_null(-1).to_numpy()
    logs, gains = (
        np.append(flatten_list_column(runs[name])[0], 0)[indices]
        for name in ("log", "gain")
    )
    row_ids = (
        requests["block"].to_numpy()[owners(np.diff(offsets))] * _BLOCK_ROWS + positions
    )
    return (
        row_ids,
        counts * (logs > 0),
        *(np.rint(counts * values * 1e9).astype(np.int64) for values in (logs, gains)),
    )


def _sum_by_row(rows: np.ndarray, *columns: np.ndarray) -> Columns:
    """Sum each column by row id, returning the row positions and sums as arrays per block."""
    order = np.argsort(rows)
    starts = np.flatnonzero(is_run_start(rows[order]))
    totals = (np.add.reduceat(column[order], starts) for column in columns)
    return _listed(*np.divmod(rows[order[starts]], _BLOCK_ROWS), *totals)


def _block_totals(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((3, _BLOCK_ROWS), np.int64)
    for batch in batches:
        positions, _ = flatten_list_column(batch["place"])
        for total, name in zip(totals, ("n_seen", "logs", "gains")):
            np.add.at(
                total, positions, flatten_list_column(batch[name])[0].astype(np.int64)
            )
    positions = np.flatnonzero(totals.any(axis=0))
    row_ids, (n_seen, logs, gains) = (
        key[0].as_py() * _BLOCK_ROWS + positions,
        totals[:, positions],
    )
    yield pa.record_batch(
        {
            "row": row_ids,
            "n_seen": n_seen,
            "rare_logs": logs / 1e9,
            "rare_gains": gains / 1e9,
        }
    )
