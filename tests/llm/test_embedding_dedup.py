"""Test the pivot index against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, randn

from boxwatch.llm.embedding_dedup import PivotIndex, near_duplicate_vectors
from tests.llm.corpus import bag, get_min_reachable_ids


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in ("id", "node", "vector", "digest", "kept")}
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_match_brute_force_when_lists_are_split_into_blocks(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 32))
    near_duplicates = centroids[
        np.append(np.zeros(200, int), rng.integers(0, 150, 200))
    ] + rng.normal(0, 0.08, (400, 32))
    vectors = rng.permutation(
        np.vstack([centroids, near_duplicates, near_duplicates[::5], 3 * centroids[:9]])
    )
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = get_min_reachable_ids(
        list(range(len(vectors))), zip(*np.nonzero(adjacency))
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        index=PivotIndex(block_size=60),
    )
    assert bag(result) == bag(
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    )


@pytest.mark.parametrize(
    "index",
    [PivotIndex(), PivotIndex(n_posted=6, pivots_per_list=2)],
    ids=["single", "pairs"],
)
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, index):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = l2_normalise(
        orthogonal - base * np.sum(orthogonal * base, axis=1, keepdims=True)
    )
    cosines = np.repeat([0.950001, 0.949999], 2000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())), index=index
    )
    result = result.orderBy("vec_id").collect()
    assert np.mean([row.n_links for row in result[:2000]]) > 0.98
    assert not any(row.n_links for row in result[2000:4000])


def test_counts_large_near_duplicate_group_without_pairwise_comparison(spark):
    noisy_embedding = array(
        [lit(float(axis % 3)) + randn(axis) / 50 for axis in range(16)]
    )
    result = near_duplicate_vectors(
        spark.range(100_000).select(
            col("id").alias("vec_id"), noisy_embedding.alias("embedding")
        )
    )
    assert bag(result.groupBy("n_links", "component_id").count()) == bag(
        [(99_999, 0, 100_000)]
    )


def test_leaves_invalid_vectors_unmatched_and_preserves_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(21, [1.0, 2.0, 0.0]), (22, [1.0, 2.0, 0.01]), (23, [1e-300, 2e-300])]
    matched = [(20, 3, 20, True)] * 2 + [
        (None, 3, 20, False),
        (23, 3, 20, False),
        (21, 1, 21, True),
        (22, 1, 21, False),
    ]
    unmatched = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None]
    ]
    assert bag(near_duplicate_vectors(create_embeddings_df(spark, rows))) == bag(
        matched + unmatched
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_vectors(create_embeddings_df(spark, []), threshold=0)
