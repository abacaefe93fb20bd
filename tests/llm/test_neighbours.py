"""Test nearest-neighbour graph construction and search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, size

from pitchlake.llm.neighbour_graph import NeighbourGraph, build_graph
from pitchlake.llm.neighbour_search import search
from tests.support.build import make_df
from tests.support.compare import collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    nearest = np.argsort(-scores, kind="stable")[:, :k]
    return {
        (query_id, neighbour_id)
        for query_id, row in zip(query_ids, nearest)
        for neighbour_id in row
    }


def test_graph_and_search_have_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8, 16))[rng.integers(8, size=1800)]
    vectors += rng.normal(size=vectors.shape)
    vectors[1::3] = vectors[1]
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype("f4")
        .astype("f8")
    )
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    graph = build_graph(df, degree=12, block_nodes=400)

    edges = set(collect_sorted(graph.nodes, "node", "explode(links)"))
    expected = exact_neighbours(vectors, range(0, 1800, 3), 5)
    assert len(edges & expected) >= 0.9 * len(expected)
    assert (
        graph.nodes.where(size("links").between(12, 48)).count() == graph.size == 1800
    )

    queries = df.where("vec_id % 20 = 0")
    small_task_options = {"block_nodes": 500, "block_queries": 40, "task_requests": 50}
    result = search(graph, queries, k=10, beam=48, **small_task_options).collect()
    expected = exact_neighbours(vectors, range(0, 1800, 20), 10)
    assert len(result) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in result} & expected) >= 0.9 * len(
        expected
    )
    for row in result:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )


def test_graph_keeps_refining_nodes_linked_only_to_hubs(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:80] *= 100
    vectors = vectors.astype("f4").astype("f8")
    graph = build_graph(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), degree=6
    )
    edges = set(collect_sorted(graph.nodes, "node", "explode(links)"))
    expected = exact_neighbours(vectors, range(80, 2000), 6)
    assert len(edges & expected) >= 0.95 * len(expected)


def test_search_widens_beam_when_too_narrow(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(4000, 24))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype("f4")
        .astype("f8")
    )
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result = search(
        build_graph(df, degree=8), df.where("vec_id % 10 = 0"), k=20, beam=21
    )
    expected = exact_neighbours(vectors, range(0, 4000, 10), 20)
    assert len(
        set(collect_sorted(result, "query_id", "vec_id")) & expected
    ) >= 0.9 * len(expected)
    assert "No beam reaches" not in caplog.text


def test_search_finds_neighbours_without_incoming_edges(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype("f4").astype("f8")
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    nodes = df.toDF("node", "vector").withColumn("links", array().cast("array<long>"))
    queries = df.where("vec_id % 20 = 0")
    result = search(
        NeighbourGraph(nodes, 600, 8), queries, block_nodes=200, task_requests=20
    )
    expected = exact_neighbours(vectors, range(0, 600, 20), 20)
    assert collect_sorted(result, "query_id", "vec_id") == sorted(expected)


def test_small_table_search_is_exhaustive_and_skips_invalid_vectors(spark):
    valid_rows = [
        (-3, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (1, [0, 9]),
        (2, [1]),
        (3, [-1, 4]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5, 5])],
    )
    df = df.selectExpr("*", "1 AS node", "2 AS score", "3 AS vector")
    queries = make_df(spark, VECTOR_SCHEMA, [(1, [2, 0]), (99, [0, 1]), (12, [0, 0])])
    assert collect_sorted(search(build_graph(df), queries)) == [
        (1, 1, -3, 2.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, -2.0),
        (99, 1, 3, 4.0),
        (99, 2, -3, 0.0),
        (99, 3, 1, 0.0),
        (99, 4, 2, 0.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, vectors):
    df = make_df(spark, VECTOR_SCHEMA, vectors)
    assert search(build_graph(df), df).collect() == []
