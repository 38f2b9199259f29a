"""Embedding deduplication meets its recall target and never matches pairs below the threshold."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.embedding_dedup import TILE_ROWS, find_near_duplicate_vectors
from holdfast.llm.multi_index import MultiIndex, normalised
from holdfast.sources.tables import small_table
from tests.llm.corpora import by_id, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalised(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def run_deduplication(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    vectors_df = small_table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    rows = sorted(find_near_duplicate_vectors(vectors_df, **options).collect())
    assert [row.vec_id for row in rows] == list(range(len(vectors)))
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return np.array([row.n_links for row in rows]), np.array(
        [row.component_id for row in rows]
    )


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalised(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("probes", [1, 5, 49])
def test_cells_are_probed_in_distance_order(probes):
    rng = np.random.default_rng(1)
    vectors = normalised(rng.normal(size=(300, 9)))
    index = replace(MultiIndex.fit(vectors, 7, rng), probes=probes)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(index.cells(vectors), distances.argsort(axis=1)[:, :probes])


@pytest.mark.side_by_side
def test_recall_and_precision_near_threshold(strained):
    rng = np.random.default_rng(2)
    unit_vectors = normalised(rng.normal(size=(2500, 64)))
    above = make_vectors_at_cosine(unit_vectors[:1500], 0.9501, rng)
    below = make_vectors_at_cosine(unit_vectors[1500:], 0.9499, rng)
    vectors = np.concatenate([unit_vectors, 3 * above, below])
    link_counts, component_ids = run_deduplication(strained, vectors, sample_rows=1000)
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.97 * expected.sum()
    assert np.array_equal(
        component_ids,
        np.where(link_counts > 0, np.arange(5000) % 2500, np.arange(5000)),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("spread", [0.004, 0.04])
def test_handles_multi_tile_cluster_chain_and_exact_duplicates(strained, spread):
    rng = np.random.default_rng(3)
    cluster = np.eye(16)[0] + spread * rng.normal(size=(5 * TILE_ROWS, 16))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(16)[1] + np.sin(angles) * np.eye(16)[2]
    vectors = np.concatenate([cluster, chain, chain[:3], cluster[:50]])
    link_counts, component_ids = run_deduplication(
        strained, vectors, recall=1.0, sample_rows=32
    )
    assert np.array_equal(link_counts, exact_adjacency_matrix(vectors).sum(axis=1))
    assert component_ids.tolist() == [0] * len(cluster) + [len(cluster)] * 15 + [0] * 50


@pytest.mark.side_by_side
def test_vectors_are_matched_within_same_dimension(spark):
    vectors_2d = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]
    vectors_3d = [[1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]]
    vectors_df = small_table(
        spark, list(enumerate(vectors_2d + vectors_3d)), VECTORS_SCHEMA
    )
    rows = sorted(find_near_duplicate_vectors(vectors_df).collect())
    assert [row.n_links for row in rows] == [1, 1, 0, 0, 0, 2, 2, 2, 0]
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5, 5, 5, 8]


@pytest.mark.side_by_side
def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [0.0] * 3,
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1.0, 1.0]), (20, [1.0, 1.0]), (21, [1e300, 1e300]), (22, [1.0, 1.0])]
    rows += [(23, [-1.0, 0.0]), (None, [-1.0, 0.0]), (24, [1.0] * 3), (25, [1.0] * 3)]
    vectors_df = small_table(spark, rows, VECTORS_SCHEMA).withColumns(
        {"kept": lit(7), "node": lit(7)}
    )
    actual = {
        row[0]: row[1:]
        for row in by_id(find_near_duplicate_vectors(vectors_df)).values()
    }
    expected_linked = {20: (2, 20, True), 21: (2, 20, False), 22: (2, 20, False)}
    expected_linked |= {24: (1, 24, True), 25: (1, 24, False)}
    assert actual == {n: (0, n, True) for n in [*range(14), 23]} | expected_linked
    assert (
        find_near_duplicate_vectors(vectors_df.where("vec_id < 6"))
        .where("kept")
        .count()
        == 6
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_sample_vectors_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    expected = exact_adjacency_matrix(np.array([row["embedding"] for row in rows])).sum(
        axis=1
    )
    actual = by_id(jobs.embedding_dedup(spark, sample_dir))
    assert [actual[row["vec_id"]].n_links for row in rows] == expected.tolist()
