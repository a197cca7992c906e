import numpy as np
import pytest

from candlemill.llm import neighbours
from candlemill.llm.router import partition_graph, build_neighbour_graph
from tests.building import INF, NAN, make_df
from tests.comparing import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 12))[np.arange(count) % 16] + 0.3 * rng.normal(
        size=(count, 12)
    )
    return points.astype(np.float32)


def brute_force_neighbours(vectors: np.ndarray, query_ids: range, k: int):
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


@pytest.fixture(scope="module")
def vectors():
    points = generate_clustered_vectors(1500)
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    return make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)


@pytest.fixture(scope="module")
def index(table):
    return neighbours.build_index(table, sample_rows=900)


def test_graph_partitions_are_balanced_and_preserve_clusters():
    points = generate_clustered_vectors(800)
    graph = build_neighbour_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True), 10
    )
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 111
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_probing_all_partitions_in_small_blocks_matches_brute_force(
    monkeypatch, index, table, vectors
):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 100)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 30)
    monkeypatch.setattr(neighbours, "MERGED_QUERIES", 20)
    actual_df = neighbours.search(
        index, table.filter("vec_id % 20 = 0"), 20, index.router.partitions
    )
    assert sum(index.sizes) == len(vectors)
    assert_same_rows(
        actual_df.drop("partition"),
        brute_force_neighbours(vectors, range(0, 1500, 20), 20),
    )


def test_estimated_probe_count_gives_high_recall_on_held_out_queries(
    index, table, vectors
):
    n_probes = neighbours.estimate_probes_for_recall(
        index, table.filter("vec_id % 10 = 1"), 10, 0.96
    )
    actual = neighbours.search(
        index, table.filter("vec_id % 10 = 0"), 10, n_probes
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 1500, 10), 10
        )
    }
    assert n_probes <= index.router.partitions / 2
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_search_skips_invalid_rows_and_returns_all_valid_neighbours(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 2.0]),
        (3, [-1.0, -1.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0]]
    table = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    table = table.selectExpr("*", "'x' AS partition", "1 AS score")
    actual_df = neighbours.find_nearest_neighbours(
        table, table.filter("vec_id NOT IN (1, 2, 3)"), k=20
    )
    assert_same_rows(
        actual_df.drop("partition"), [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -3.0)]
    )
