"""Cluster near-duplicate documents using an exact similarity join on word n-grams.

The join uses prefix filtering based on PPJoin+ (Xiao et al., 2008). N-grams are sorted by ascending
frequency, and two sets can only be similar if their prefixes overlap. N-grams that occur once sort first
and cannot match, so they are only counted. Most texts have an entirely unique prefix and are pruned
before the join. Identical texts are deduplicated into a single node.

Only connected components are needed, so texts already in the same component are never compared. Texts
that share a prefix n-gram are first compared with a single leader, which merges a large near-duplicate
cluster in linear time. The join then covers all remaining cross-component pairs, so no cluster stays split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    lists,
    map_partitions,
    text_batches,
    with_text_results,
)
from boxwatch.llm.components import connected_components, with_roots
from boxwatch.llm.rows import (
    KEY,
    shuffle_hash_join,
    key_columns,
    select_keyed_texts,
    deduplicate_by_key,
    with_key_aggregates,
)
from boxwatch.llm.shingles import count_shared, shingle_sets
from boxwatch.operators.joins import lookup_join
from boxwatch.sources.scratch import Workspace

# Run more leader rounds while the estimated join size exceeds both limits and each round at least halves it.
_MATCHES_PER_ENTRY = 2
_MATCHES_PER_SALT = 200_000
_SUFFIX_PARTS = 64


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their sets of `ngram`-word shingles have a Jaccard index of at least `percent` / 100."""

    ngram: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.ngram < 1 or not 0 < self.percent <= 100:
            raise ValueError("ngram must be at least 1, and percent from 1 to 100")

    def suffices(self, overlap, size, other_size):
        """Return whether `overlap` meets the threshold for sets of the given sizes. Accepts numbers or Columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def covers(self, overlap, size):
        """Return whether a set of `size` n-grams could meet the threshold while sharing only `overlap` of them."""
        return 100 * overlap >= self.percent * size


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (the minimum id in its connected component).

    Text is tokenised on ASCII whitespace, with A-Z lower-cased, and n-grams are compared by hash.
    A text shorter than an n-gram forms a single shingle. Null and blank texts never match. Duplicate rows
    match like any identical texts, and each produces an output row. Rows with a null id match normally;
    their `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    members = _assign_components(docs, similarity, id_col, text_col)
    return members.select(col("doc_id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are also deduplicated, even if the text is blank.
    """
    retained_keys = (
        _assign_components(docs, similarity, id_col, text_col)
        .filter("stays")
        .select(KEY)
        .distinct()
    )
    rows = deduplicate_by_key(
        docs.select(*key_columns(id_col, text_col), struct("*").alias("row")),
        _checksum("row"),
    )
    return shuffle_hash_join(rows, retained_keys, KEY, "left_semi").select("row.*")


def _checksum(column: str) -> Column:
    return xxhash64(col(column).cast("string"))


def _assign_components(
    docs: DataFrame, similarity: Similarity, id_col: str, text_col: str
) -> DataFrame:
    texts = select_keyed_texts(docs, id_col, text_col)
    with Workspace(docs.sparkSession, "jaccard_join") as workspace:
        doc_stats = with_text_results(
            texts,
            "text",
            "n_shingles long",
            partial(_count_shingles, n=similarity.ngram),
        )
        doc_stats = workspace.result(
            doc_stats.withColumn("digest", unhex(sha2("text", 256))).drop("text")
        )
        nodes = workspace.step(_build_candidate_nodes(texts, doc_stats, similarity))
        sets = workspace.step(
            _build_frequency_ordered_sets(texts, nodes, similarity, workspace)
        )
        labeled_nodes = with_roots(
            nodes, _PrefixJoin(sets, similarity, workspace).components()
        )
        components = with_key_aggregates(
            labeled_nodes,
            ["root"],
            [F.min("first").alias("earliest")],
            spread_by="node",
        )
        components = workspace.result(
            components.select("digest", col("earliest").alias("first"))
        )
    is_first_row = (col("first.doc") == col("doc")) & (
        col("first.variant") == col("variant")
    )
    return doc_stats.join(components, "digest", "left").select(
        "doc_id",
        *KEY,
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce(is_first_row, lit(True)).alias("stays"),
    )


def _build_candidate_nodes(
    texts: DataFrame, doc_stats: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a node and its `first` row for each distinct text with enough shared n-grams to possibly match."""
    shared_counts = count_shared(texts, similarity.ngram, doc_stats)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *KEY, "doc_id")
    return (
        doc_stats.join(shared_counts, "doc")
        .filter(
            (col("n_shingles") > 0)
            & similarity.covers(col("n_shared"), col("n_shingles"))
        )
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(F.min(sort_key).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_frequency_ordered_sets(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return each node's `size` and the n-grams it shares with other nodes, as a sorted `grams` array.

    Each gram is packed into a long: the n-gram's log frequency in the top byte and its hash in the rest.
    """
    node_texts = shuffle_hash_join(
        deduplicate_by_key(texts, "doc_id"),
        nodes.select("node", "first.doc", "first.variant"),
        KEY,
    )
    shingle_fn = partial(_shingle_nodes, n=similarity.ngram)
    shingled = workspace.step(
        map_partitions(
            node_texts.select("node", "text"),
            "node long, shingles array<long>",
            shingle_fn,
        )
    )
    postings = shingled.select("node", explode("shingles").alias("shingle"))
    repeated = with_key_aggregates(
        postings,
        ["shingle"],
        [count("*").alias("n")],
        spread_by="node",
        only=col("n") > 1,
    )
    log_frequency = least(floor(4 * log2("n")), lit(127))
    gram = shiftleft(log_frequency, 56).bitwiseOR(shiftrightunsigned("shingle", 8))
    sets = repeated.groupBy("node").agg(sort_array(collect_list(gram)).alias("grams"))
    sets = shuffle_hash_join(sets, nodes.select("node", "size"), ["node"])
    return sets.filter(similarity.covers(F.size("grams").cast("long"), col("size")))


class _PrefixJoin:
    """Similarity self-join on `sets` using prefix filtering.

    A prefix entry holds a `gram`, its `node`, the component `root` and `left`, the gram count from that gram onward.
    A pair's first common gram must fall within a shorter prefix of the smaller set; those entries are `indexed`.
    """

    def __init__(self, sets: DataFrame, similarity: Similarity, workspace: Workspace):
        self._sets = sets
        self._similarity = similarity
        self._work = workspace
        self._verdicts: DataFrame | None = None

    def components(self) -> DataFrame:
        entries = self._prefixes().withColumn("root", col("node"))
        prev_join_size = float("inf")
        while True:
            followers, pairs = self._against_leaders(entries)
            components = self._verify(pairs)
            entries = self._work.step(
                self._unsettled(with_roots(followers, components))
            )
            n_entries, join_size = entries.agg(
                count("*"), F.sum(col("matches") / col("n"))
            ).first()
            if not n_entries:
                return components
            if (
                join_size <= max(_MATCHES_PER_ENTRY * n_entries, _MATCHES_PER_SALT)
                or join_size > prev_join_size / 2
            ):
                return self._verify(self._across_groups(entries))
            entries = entries.select("gram", "node", "root", "size", "left", "indexed")
            prev_join_size = join_size

    def _prefixes(self) -> DataFrame:
        size = col("size")
        n_shared = F.size("grams").cast("long")
        prefix_length = n_shared - ceil(size * self._similarity.percent / 100) + 1
        prefix = posexplode(F.slice("grams", 1, prefix_length.cast("int"))).alias(
            "place", "gram"
        )
        entries = self._sets.select("node", "size", n_shared.alias("shared"), prefix)
        n_remaining = col("shared") - col("place")
        is_indexed = self._similarity.suffices(n_remaining, size, size)
        return entries.select(
            "gram",
            "node",
            "size",
            n_remaining.alias("left"),
            is_indexed.alias("indexed"),
        )

    def _against_leaders(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Pair each gram's leader (most representative set) with its other sets. Return their entries and the pairs."""
        sort_key = struct(
            (col("left") / col("size")).alias("share"), "node", "size", "left", "root"
        )
        leader = F.max(when(col("indexed"), sort_key)).alias("other")
        with_leader = with_key_aggregates(entries, ["gram"], [leader], spread_by="node")
        followers = self._work.step(
            with_leader.filter(col("node") != col("other.node"))
        )
        return followers.drop("other", "root"), followers.filter(self._may_link())

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return entries that could still merge components, with each gram's count, join size and `main` component."""
        component_stats = entries.groupBy("gram", "root").agg(
            count("*").alias("n"),
            count_if("indexed").cast("double").alias("n_indexed"),
            F.min(when(col("indexed"), col("size"))).alias("smallest"),
        )
        gram_stats = component_stats.groupBy("gram").agg(
            F.sum("n").alias("n"),
            (
                F.sum("n") * F.sum("n_indexed") - F.sum(col("n") * col("n_indexed"))
            ).alias("matches"),
            F.max(struct("n", "root"))["root"].alias("main"),
            F.min("smallest").alias("smallest"),
        )
        unresolved = lookup_join(
            entries, gram_stats.filter(col("matches") > 0), ["gram"]
        )
        return unresolved.filter(
            self._similarity.suffices(col("left"), col("size"), col("smallest"))
        )

    def _across_groups(self, entries: DataFrame) -> DataFrame:
        """Self-join entries on `gram`, salting hot keys and skipping pairs within each gram's largest component."""
        in_main = col("root") == col("main")
        n_salts = ceil(col("matches") / _MATCHES_PER_SALT)
        n_salts = least(n_salts, ceil(sqrt("n")))
        index = entries.filter("indexed").select(
            "gram",
            in_main.alias("side"),
            explode(sequence(lit(0).cast("long"), n_salts - 1)).alias("salt"),
            struct("node", "size", "left", "root").alias("other"),
        )
        sides = explode(array_distinct(array(lit(False), ~in_main))).alias("side")
        salt = pmod(xxhash64("node"), n_salts).alias("salt")
        probes = entries.select("gram", sides, salt, "node", "size", "left", "root")
        is_larger = struct("size", "node") > struct("other.size", "other.node")
        candidates = probes.join(index, ["gram", "side", "salt"])
        return candidates.filter(is_larger & self._may_link())

    def _may_link(self) -> Column:
        """Check that an entry and `other` are in different components and pass the length and positional filters."""
        sizes = col("size"), col("other.size")
        length_filter = self._similarity.covers(least(*sizes), greatest(*sizes))
        positional_filter = self._similarity.suffices(
            least("left", "other.left"), *sizes
        )
        return (col("root") != col("other.root")) & length_filter & positional_filter

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Verify any unchecked candidate pairs and return the connected components of all matches so far."""
        pairs = candidates.select(
            least("node", "other.node").alias("a"),
            greatest("node", "other.node").alias("b"),
        )
        pairs = pairs.distinct()
        if self._verdicts is not None:
            pairs = pairs.join(self._verdicts, ["a", "b"], "left_anti")
        for side in "ab":
            pairs = pairs.join(
                self._sets.select("node", "size", "grams").toDF(
                    side, f"size_{side}", f"grams_{side}"
                ),
                side,
            )
        verify_fn = partial(_verdicts, similarity=self._similarity)
        results = self._work.step(
            map_partitions(pairs, "a long, b long, linked boolean", verify_fn)
        )
        self._verdicts = (
            results if self._verdicts is None else self._verdicts.union(results)
        )
        return connected_components(self._verdicts.filter("linked"), self._work)


def _count_shingles(texts: list[bytes], n: int) -> Columns:
    return [np.diff(shingle_sets(texts, n)[1])]


def _shingle_nodes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[Columns]:
    for rows, texts in text_batches(batches):
        shingles, bounds = shingle_sets(texts, n)
        yield rows["node"], lists(shingles.view(np.int64), bounds)


def _verdicts(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[Columns]:
    for pairs in batches:
        grams = [
            np.split(values, bounds[1:])
            for values, bounds in (
                flatten_list_column(pairs[f"grams_{side}"]) for side in "ab"
            )
        ]
        size_pairs = zip(pairs["size_a"].to_pylist(), pairs["size_b"].to_pylist())
        linked = [
            similarity.suffices(_overlap_bound(a, b), *sizes)
            and similarity.suffices(_intersection_size(a, b), *sizes)
            for a, b, sizes in zip(*grams, size_pairs)
        ]
        yield pairs["a"], pairs["b"], linked


def _overlap_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Upper-bound the overlap (suffix filter): partition both sets at the same pivots and sum the smaller sizes."""
    splits = np.arange(0, len(a), -(-len(a) // _SUFFIX_PARTS))
    return int(
        np.minimum(
            np.diff(splits, append=len(a)),
            np.diff(np.searchsorted(b, a[splits]), append=len(b)),
        ).sum()
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a))
