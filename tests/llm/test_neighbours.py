from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carveout.llm import neighbours
from carveout.llm.centroids import CentroidGraph, l2_normalize
from carveout.llm.neighbours import build_index

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = np.cumsum(np.array([vectors[n] for n in ids]) * vectors[query_id], axis=1)[
        :, -1
    ]
    return sorted(zip(ids, scores.tolist()), key=lambda hit: (-hit[1], hit[0]))[:k]


def hits_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    hits = defaultdict(list)
    for row in sorted(result_df.collect()):
        hits[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


def clustered(rng: np.random.Generator, num_rows: int) -> np.ndarray:
    centres = rng.normal(size=(12, 24))[rng.zipf(1.6, num_rows) % 12]
    return centres + 0.4 * rng.normal(size=(num_rows, 24))


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = l2_normalize(clustered(np.random.default_rng(0), 8000)).astype(np.float32)
    graph = CentroidGraph.fit(points, 400)
    list_ids, is_assigned = graph.assign(points)
    assert np.mean(list_ids[:, 0] == (points @ graph.centroids.T).argmax(axis=1)) > 0.97
    assert np.bincount(list_ids[:, 0]).max() <= 3 * 8000 / 400
    assert is_assigned[:, 0].all() and 1 < is_assigned.sum(axis=1).mean() < 8


@pytest.mark.parametrize("shape", ["uniform", "clustered with unequal lengths"])
def test_recall_against_brute_force(frame, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 64)
    rng = np.random.default_rng(1)
    if shape == "uniform":
        matrix = l2_normalize(rng.normal(size=(2500, 24)))
    else:
        matrix = clustered(rng, 2500) * rng.lognormal(0, 0.5, (2500, 1))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = frame(vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, max_training_vectors=1500)
    assert index.postings.count() == 2500
    hits = hits_by_query(index.search(vectors_df.filter(F.col("vec_id") % 8 == 0), 10))
    true_positives = 0
    for query_id in range(0, 2500, 8):
        exact_hits = brute_force(vectors, query_id, 2500)
        assert len(hits[query_id]) == 10
        assert hits[query_id] == [hit for hit in exact_hits if hit in hits[query_id]]
        true_positives += len(set(hits[query_id]) & set(exact_hits[:10]))
    assert true_positives / (10 * len(hits)) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    matrix = l2_normalize(np.random.default_rng(2).normal(size=(600, 8))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = frame(vectors.items(), VECTOR_SCHEMA)
    hits = hits_by_query(
        build_index(vectors_df).search(vectors_df.filter("vec_id % 3 = 0"), 5)
    )
    assert hits == {
        query_id: brute_force(vectors, query_id, 5) for query_id in range(0, 600, 3)
    }


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    frame, cluttered
):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-3.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        valid_rows[0],
        (2, [9.0, 9.0]),
    ]
    vectors_df = cluttered(frame(valid_rows + edge_case_rows, VECTOR_SCHEMA))
    assert hits_by_query(build_index(vectors_df).search(vectors_df)) == {
        1: [(2, 0.0), (3, -3.0)],
        2: [(3, 2.0), (1, 0.0)],
        3: [(2, 2.0), (1, -3.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_empty_result_when_there_are_no_neighbours(frame, rows):
    result_df = build_index(frame(rows, VECTOR_SCHEMA)).search(
        frame(rows, VECTOR_SCHEMA)
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert result_df.collect() == []
