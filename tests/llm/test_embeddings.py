import math

import numpy as np
import pytest

from stemhouse.llm import embeddings
from stemhouse.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from stemhouse.llm.multi_index import MultiIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.plain_groups import reference_components

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_near_duplicate_vectors(
    seed: int, n_clusters: int, cluster_size: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_clusters, 64)).repeat(cluster_size, axis=0)
    return (points + noise * rng.normal(size=points.shape)).astype(np.float32)


def brute_force_adjacency(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def search(spark, scratch, points: np.ndarray, labels: np.ndarray, **options) -> list:
    rows = list(zip(range(len(points)), points.tolist(), labels.tolist()))
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    return sorted(
        find_near_duplicate_vectors(vectors, scratch, SearchConfig(**options)).collect()
    )


def test_cells_are_probed_in_distance_order():
    points = make_near_duplicate_vectors(1, 300, 1, 0) / 8.0
    index = MultiIndex.fit(points.astype(float), centroids=9, resolution=0.01)
    rows, cells = index.visit(points, slack=0.1)
    for row, (first, second) in enumerate(zip(*index.detours(points))):
        excess_distances = (first[:, None] + second).ravel()
        assert list(cells[rows == row]) == list(
            np.argsort(excess_distances)[: (excess_distances <= 0.1).sum()]
        )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_recall_against_brute_force_near_threshold(spark, scratch, recall):
    points = make_near_duplicate_vectors(2, 1000, 4, 0.14)
    labels = np.arange(4000) // 4 % 3
    expected = brute_force_adjacency(points, labels).sum(axis=1)
    actual = search(spark, scratch, points, labels, recall=recall, sample_size=2500)
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= expected).all() and 3000 < expected.sum() < 9000
    assert n_links.sum() >= (recall - 0.01) * expected.sum()


@pytest.mark.parametrize(
    "noise", [0.01, 0.11, 0.15], ids=["all core", "half core", "no core"]
)
def test_near_duplicate_cluster_links_are_counted_exactly_once(spark, scratch, noise):
    points = np.r_[
        make_near_duplicate_vectors(3, 1, 300, noise),
        make_near_duplicate_vectors(4, 200, 3, 0.02),
    ]
    labels = np.arange(900) % 2
    adjacency = brute_force_adjacency(points, labels)
    component_by_id = {
        i: min(group)
        for group in reference_components(np.argwhere(adjacency).tolist())
        for i in group
    }
    component_ids = [component_by_id.get(i, i) for i in range(900)]
    expected = [
        (i, adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]
    assert_same_rows(search(spark, scratch, points, labels, block_rows=20), expected)


def test_dense_cluster_skips_pairwise_verification(spark, scratch, monkeypatch):
    monkeypatch.setattr(embeddings, "_verify", None)
    actual = search(
        spark,
        scratch,
        make_near_duplicate_vectors(5, 1, 2000, 0.01),
        np.zeros(2000, int),
    )
    assert {(row.n_links, row.component_id) for row in actual} == {(1999, 0)}


def test_edge_case_vectors(spark, scratch):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(i, 0, i, True) for i in range(12)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    expected += [(i, 0, i, True) for i in (20, 21, 22)]
    rows += [(30, [1.0, 0.0], 1), (30, [1.0, -0.0], 1)]
    rows += [(31, [3e38, 1e37], 1), (None, [1e-40, 0.0], 1)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [
        (40, [1.0, 0.0, 0.0], 1),
        (41, [1.0, 0.0, 0.1], 1),
        (42, [1.0, 0.0, 9.0], 1),
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "node", "copies", "kept"
    )
    assert_same_rows(find_near_duplicate_vectors(vectors, scratch), expected)


def test_single_one_dimensional_vector(spark, scratch):
    vectors = spark.createDataFrame([(1, [2.0], 1)], VECTORS_SCHEMA)
    assert_same_rows(find_near_duplicate_vectors(vectors, scratch), [(1, 0, 1, True)])
