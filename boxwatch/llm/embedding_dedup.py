"""Cluster near-duplicate vectors using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance, and the vector is added to the posting
lists of the first few. Two vectors in the same list are a candidate pair if their signatures share enough
pivots. Each pair is verified by double-precision cosine similarity in the first list that contains both.

Identical vectors are deduplicated before indexing and weighted by their count. A pivot's ball contains the
vectors within half the threshold angle of it. These all match by the triangle inequality and are counted in
aggregate, so a large near-duplicate cluster takes linear time. Long posting lists are split into blocks.
Each task compares two blocks and returns link counts and a spanning forest instead of individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from boxwatch.llm.batches import (
    Columns,
    flatten_list_column,
    map_partitions,
    matrix_to_list_array,
)
from boxwatch.llm.components import connected_components, to_star_edges, with_roots
from boxwatch.llm.rows import hash_fraction, is_sample_candidate, with_key_aggregates
from boxwatch.llm.words import owners, concat_ranges
from boxwatch.operators.joins import lookup_join
from boxwatch.sources.scratch import Workspace

_SCORES_IN_MEMORY = 1 << 21
_NO_BALL = -1


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. The defaults give over 98% recall at a cosine similarity of 0.95, and more above it.

    Attributes:
        n_described: number of nearest pivots in a vector's signature.
        n_posted: number of signature pivots used to assign the vector to posting lists.
        pivots_per_list: number of pivots in a posting list's key. With 2 and `n_posted=6`, a vector is in 15
            lists, but lists stay short up to billions of vectors. With 1, they grow as sqrt(vector count).
        min_shared: minimum number of pivots that the signatures of a candidate pair must share.
        max_pivot_values: maximum size of the pivot sample, in total vector elements.
        block_size: approximate number of vectors per posting list block.
    """

    n_described: int = 12
    n_posted: int = 4
    pivots_per_list: int = 1
    min_shared: int = 3
    max_pivot_values: int = 1 << 22
    block_size: int = 512

    def __post_init__(self):
        if (
            not 1 <= self.pivots_per_list <= min(2, self.n_posted)
            or self.n_posted > self.n_described
        ):
            raise ValueError(
                "a list is named by 1 or 2 of the posted pivots, and those are among the described"
            )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking the index's candidate pairs with a cosine similarity of at least `threshold`.

    Returns each row's id, `n_links`, `component_id` (the minimum id in its connected component) and `kept`
    (whether the row has that id). Null, empty and zero vectors, and those with null or non-finite elements,
    never match; nor do vectors of different dimensions. Duplicate rows match like any identical vectors. Rows
    with a null id match normally but are kept only if all ids in the component are null. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col(vector_col)
    digest = when(_is_valid_vector(vector), unhex(sha2(vector.cast("string"), 256)))
    rows = vectors.select(
        col(id_col).cast("long").alias("id"),
        digest.alias("digest"),
        vector.alias("vector"),
    )
    with Workspace(vectors.sparkSession, "embedding_dedup") as workspace:
        by_digest = rows.filter(col("digest").isNotNull()).groupBy("digest")
        nodes = by_digest.agg(
            first("vector").alias("vector"),
            count("*").alias("weight"),
            F.min("id").alias("id"),
        )
        nodes = workspace.step(nodes.withColumn("node", monotonically_increasing_id()))
        index_fn = partial(
            _index_vectors,
            pivots=_select_pivots(nodes, threshold, index),
            threshold=threshold,
            index=index,
        )
        vector_type = nodes.schema["vector"].dataType.simpleString()
        schema = f"node long, weight long, vector {vector_type}, pivots array<int>, lists array<long>, ball int"
        indexed = workspace.step(map_partitions(nodes, schema, index_fn))
        block_links = _find_block_links(
            indexed,
            workspace.step(_find_multi_block_lists(indexed, index)),
            threshold,
            index,
        )
        links = workspace.step(block_links.unionByName(_links_in_balls(indexed)))
        forest = links.select(col("node").alias("a"), col("root").alias("b"))
        labeled_nodes = with_roots(
            nodes.drop("vector"), connected_components(forest, workspace)
        )
        n_links = (zeroifnull("n_others") + col("weight") - 1).alias("n_links")
        components = workspace.result(
            with_key_aggregates(
                labeled_nodes,
                ["root"],
                [F.min("id").alias("component_id")],
                spread_by="node",
            )
            .join(
                links.groupBy("node").agg(F.sum("n_others").alias("n_others")),
                "node",
                "left",
            )
            .select("digest", n_links, "component_id")
        )
    component_id = coalesce("component_id", "id")
    return rows.join(components, "digest", "left").select(
        col("id").alias(id_col),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _select_pivots(nodes: DataFrame, threshold: float, index: PivotIndex) -> np.ndarray:
    """Sample pivots from vectors of the most common dimension, dropping any too similar to an earlier sample.

    Otherwise a large near-duplicate cluster would supply many pivots, giving its members different signatures.
    """
    width_counts = nodes.groupBy(size("vector").alias("width")).count()
    width, n_nodes = width_counts.orderBy(desc("count"), "width").first() or (1, 0)
    if not n_nodes:
        return np.ones((1, 1))
    target_size = math.sqrt(n_nodes) * (8 if index.pivots_per_list == 1 else 0.5)
    sample_size = max(1, min(math.ceil(target_size), index.max_pivot_values // width))
    eligible = nodes.filter(
        (size("vector") == width) & is_sample_candidate("digest", sample_size, n_nodes)
    )
    sample = (
        eligible.orderBy(hash_fraction("digest"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    candidates = _normalize_vectors(sample["vector"], width)
    max_similarity = np.clip(2 * threshold**2 - 1, 0.5, 0.99)
    pivots = []
    chunk_size = max(1, _SCORES_IN_MEMORY // len(candidates))
    for start in range(0, len(candidates), chunk_size):
        chunk = candidates[start : start + chunk_size]
        too_similar = np.tril(
            chunk @ candidates[: start + chunk_size].T > max_similarity, start - 1
        )
        pivots.append(chunk[~too_similar.any(axis=1)])
    return np.concatenate(pivots)


def _index_vectors(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    threshold: float,
    index: PivotIndex,
) -> Iterator[Columns]:
    """Yield batches of vectors with their pivot signatures, posting list ids and ball ids."""
    signature_size = min(index.n_described, len(pivots))
    chunk_size = max(1, _SCORES_IN_MEMORY // len(pivots))
    negated_pivots = -pivots.T.astype(np.float32)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12
    for batch in batches:
        for rows in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = _normalize_vectors(rows["vector"], pivots.shape[1])
            distances = unit_vectors.astype(np.float32) @ negated_pivots
            nearest = np.argpartition(distances, signature_size - 1, axis=1)[
                :, :signature_size
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
            )
            nearest = np.take_along_axis(nearest, order, axis=1)
            posting_pivots = np.sort(nearest[:, : index.n_posted]).T
            list_keys = combinations(
                posting_pivots, min(index.pivots_per_list, len(posting_pivots))
            )
            list_ids = np.column_stack(
                [key[0] * len(pivots) + key[-1] for key in list_keys]
            )
            in_ball = np.vecdot(unit_vectors, pivots[nearest[:, 0]]) > half_angle_cosine
            in_ball &= rows["vector"].value_lengths().to_numpy() == pivots.shape[1]
            ball = np.where(in_ball, nearest[:, 0], _NO_BALL)
            yield rows["node"], rows["weight"], rows["vector"], matrix_to_list_array(
                nearest
            ), matrix_to_list_array(list_ids), ball


def _links_in_balls(indexed: DataFrame) -> DataFrame:
    aggregates = [F.sum("weight").alias("total"), F.min("node").alias("root")]
    members = with_key_aggregates(
        indexed.filter(col("ball") != _NO_BALL), ["ball"], aggregates, spread_by="node"
    )
    return members.select(
        "node", (col("total") - col("weight")).alias("n_others"), "root"
    )


def _find_multi_block_lists(indexed: DataFrame, index: PivotIndex) -> DataFrame:
    """Return each multi-block posting list with its largest (`main`) ball and block counts for it and the rest."""
    ball_counts = (
        indexed.select("ball", explode("lists").alias("list"))
        .groupBy("list", "ball")
        .count()
    )
    largest_ball = F.max(when(col("ball") != _NO_BALL, struct("count", "ball")))
    list_sizes = ball_counts.groupBy("list").agg(
        F.sum("count").alias("n"), largest_ball.alias("main")
    )
    n_main = zeroifnull("main.count")
    return list_sizes.filter(col("n") > index.block_size).select(
        "list",
        col("main.ball").alias("main"),
        ceil(n_main / index.block_size).alias("main_blocks"),
        ceil((col("n") - n_main) / index.block_size).alias("rest_blocks"),
    )


def _find_block_links(
    indexed: DataFrame, long_lists: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per block pair, each matched `node`, the total weight of its matches (`n_others`) and a local `root`.

    The main ball's blocks are numbered last and are never compared with each other.
    """
    postings = indexed.withColumn("list", explode("lists")).withColumn(
        "width", size("vector")
    )
    in_main = col("ball") == col("main")
    n_rest = col("rest_blocks")
    n_main = col("main_blocks")
    block = when(in_main, n_rest + pmod(xxhash64("node"), n_main)).otherwise(
        pmod(xxhash64("node"), n_rest)
    )
    n_block_pairs = when(in_main, n_rest).otherwise(n_rest + n_main)
    tiles = (
        lookup_join(postings, long_lists, ["list"], "left")
        .fillna({"rest_blocks": 1, "main_blocks": 0})
        .withColumn("block", block)
        .withColumn(
            "other",
            explode(
                when(
                    n_block_pairs > 0, sequence(lit(0).cast("long"), n_block_pairs - 1)
                )
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("main", "main_blocks", "rest_blocks", "other")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            _compare_blocks(tile, threshold, index), names=["node", "n_others", "root"]
        )

    return tiles.groupBy("list", "width", "low", "high").applyInArrow(
        compare_tile, "node long, n_others long, root long"
    )


def _compare_blocks(
    tile: pa.Table, threshold: float, index: PivotIndex
) -> list[np.ndarray]:
    current_list_id, width, low, high = (
        tile[name][0].as_py() for name in ("list", "width", "low", "high")
    )
    nodes, weights, blocks, balls = (
        tile[name].to_numpy() for name in ("node", "weight", "block", "ball")
    )
    signatures, list_ids = (
        flatten_list_column(tile[name])[0].reshape(len(nodes), -1)
        for name in ("pivots", "lists")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_candidate = _count_shared(signatures, left, right) >= min(
        index.min_shared, signatures.shape[1]
    )
    is_candidate &= (
        _count_shared(np.where(list_ids < current_list_id, list_ids, -1), left, right)
        == 0
    )
    is_candidate &= (balls[left, None] != balls[right]) | (balls[right] == _NO_BALL)
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    unit_vectors = _normalize_vectors(tile["vector"], width)
    a, b = np.nonzero(
        is_candidate[np.ix_(row_mask, col_mask)]
        & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    a, b = left[a], right[b]
    n_others = (
        np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
    ).astype(np.int64)
    members, root_indices = to_star_edges(a, b)
    roots = nodes.copy()
    roots[members] = nodes[root_indices]
    return [column[n_others > 0] for column in (nodes, n_others, roots)]


def _count_shared(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the ids shared by each pair of distinct rows from `left` and `right`, ignoring the sentinel -1."""
    unique_ids, inverse, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(ids), len(unique_ids)), bool)
    np.put_along_axis(membership, inverse.reshape(ids.shape), True, axis=1)
    membership = membership[:, (unique_ids >= 0) & (counts > 1)].astype(np.float32)
    return membership[left] @ membership[right].T


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise the vectors. Other dimensions are zero-padded or folded to `width`, for pivot lookup only."""
    values, bounds = flatten_list_column(vectors)
    sizes = np.diff(bounds)
    # Scale by the maximum absolute value to avoid overflow or underflow when squaring.
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), bounds[:-1]), sizes
    ).astype(float)
    flat_indices = owners(sizes) * width + concat_ranges(0, sizes) % width
    matrix = np.bincount(flat_indices, values, len(sizes) * width).reshape(-1, width)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
