import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepivot.llm import neighbours
from pagepivot.llm.neighbours import (
    SearchParams,
    NeighbourIndex,
    find_nearest_neighbours,
)
from pagepivot.llm.polytopes import CrossPolytopeHash, hadamard_transform
from pagepivot.llm.queries import embedding_neighbours
from tests.llm.support import table
from tests.support import read_table, to_sorted_tuples

INPUT_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict, query_ids, k) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = []
        for vec_id, vector in vectors.items():
            score = 0.0
            for a, b in zip(vectors[query_id], vector):
                score += a * b
            scored.append((-score, vec_id))
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (row & col).bit_count() for col in range(16)] for row in range(16)]
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / 4)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    hasher = CrossPolytopeHash.draw(dimensions=8, bits=6, tables=3, seed=1)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    all_probes = hasher.probes(vectors, 1_000)
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(3 * 64)).all()
    assert (all_probes[:, :, :1] == hasher.probes(vectors * 7, 1)).all()
    assert (all_probes[:, :, :9] == hasher.probes(vectors, 9)).all()


def test_recall_against_brute_force_with_skewed_vectors_in_split_cells(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(2_400, 24)) * rng.uniform(0.8, 1.2, (2_400, 1))).astype(
        "f4"
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    is_query = F.expr("vec_id % 20 = 0")

    index = NeighbourIndex.build(
        table(spark, INPUT_SCHEMA, vectors.items()), tables=8, bucket_rows=8
    )
    monkeypatch.setattr(neighbours, "TILE_VALUES", 32 * 64)
    search_params = index.effort_for_recall(is_query, 10, sample_queries=40)
    actual = to_sorted_tuples(index.search(is_query, 10, search_params))

    expected = brute_force_knn(vectors, range(0, 2_400, 20), 10)
    probes = search_params.probes_for(
        np.ravel(to_sorted_tuples(index.rows.select("band")))
    )
    assert probes.mean() / index.hasher.tables < index.hasher.buckets / 4
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    true_positives = {(q, *hit) for q, _, *hit in actual} & {
        (q, *hit) for q, _, *hit in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)
    assert [row for row in actual if row[0] == 60] == [
        row for row in expected if row[0] == 60
    ]


def test_deduplicates_candidate_pairs_across_routes_and_tables(spark):
    points = np.random.default_rng(0).normal(size=(300, 8)).astype("f4").tolist()
    embeddings = table(spark, INPUT_SCHEMA, enumerate(points))
    index = NeighbourIndex.build(embeddings, tables=4, bucket_rows=4, cell_rows=40)
    exhaustive_params = SearchParams(
        routes=4, cells=index.router.buckets, probes=4 * index.hasher.buckets
    )
    assert index.products(F.expr("vec_id < 10"), exhaustive_params) == 10 * 300


@pytest.mark.parametrize("spread, share_of_brute_force", [(0, 0.5), (0.5, 0.2)])
def test_held_out_recall_and_cost_with_equal_and_varying_norms(
    spark, spread, share_of_brute_force
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8_000, 32))
    points *= (
        rng.lognormal(0, spread, (8_000, 1)) / np.linalg.norm(points, axis=1)[:, None]
    )
    index = NeighbourIndex.build(
        table(spark, INPUT_SCHEMA, enumerate(points.tolist())), cell_rows=500
    )
    is_query = F.expr("vec_id < 100")
    search_params = index.effort_for_recall(~is_query, 20)

    scores = points[:100] @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in enumerate(scores)
        for vec_id in np.argsort(row)[-20:]
    }
    actual = to_sorted_tuples(
        index.search(is_query, 20, search_params), "query_id", "vec_id"
    )
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)
    assert index.products(is_query, search_params) < share_of_brute_force * scores.size


def test_embedding_neighbours_recall_on_corpus(spark, corpus):
    rows = (
        (row["vec_id"], row["embedding"]) for row in read_table(corpus, "embeddings")
    )
    vectors = {
        n: vector
        for n, vector in rows
        if vector and np.abs(np.float64(vector)).sum() > 0
    }
    expected = brute_force_knn(vectors, sorted(n for n in vectors if n % 20 == 0), 20)
    actual = to_sorted_tuples(
        embedding_neighbours(spark, corpus), "query_id", "rank", "vec_id", "score"
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    true_positives = {(q, *hit) for q, _, *hit in actual} & {
        (q, *hit) for q, _, *hit in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)


def test_ignores_invalid_vectors_and_expands_search_when_fewer_than_k_results(spark):
    valid = {n: [float(n % 3 - 1), 1.0, n / 4] for n in range(12)} | {
        20: [2.0],
        21: [2.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid.items(), (3, valid[3]), (None, [1.0]), *enumerate(invalid, 40)]
    embeddings = table(spark, INPUT_SCHEMA, rows).withColumns(
        {"vector": F.lit(1), "score": F.lit("x")}
    )
    index = NeighbourIndex.build(embeddings, tables=1, bucket_rows=2, cell_rows=4)
    result = index.search(F.expr("vec_id % 20 = 0"), k=20, effort=SearchParams())
    assert to_sorted_tuples(result) == brute_force_knn(valid, [0, 20], 20)


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        table(spark, INPUT_SCHEMA, []), F.lit(True), 5
    ).isEmpty()


def test_rejects_invalid_k(spark):
    with pytest.raises(ValueError):
        find_nearest_neighbours(table(spark, INPUT_SCHEMA, []), F.lit(True), 0)
