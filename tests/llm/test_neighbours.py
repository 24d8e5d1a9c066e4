import math
from collections import Counter

import numpy as np
import pytest

from claimwright.llm import multi_index, neighbours
from claimwright.llm.multi_index import Layout, Partition
from claimwright.llm.neighbours import build_index
from claimwright.llm.queries import nearest_embeddings, read_corpus_table
from claimwright.operators import joins
from claimwright.sources.tables import create_small_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows, vectors, query_ids, k):
    """Validate each query's ranks, ordering and scores, then return recall against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    n_hits = 0
    assert len(rows) == k * len(query_ids)
    rows = sorted(rows)
    for i, query_id in enumerate(sorted(query_ids)):
        scores = dict(zip(ids.tolist(), (matrix @ vectors[query_id]).tolist()))
        del scores[query_id]
        query_rows = rows[i * k : (i + 1) * k]
        assert [(row.query_id, row.rank) for row in query_rows] == [
            (query_id, rank) for rank in range(1, k + 1)
        ]
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        assert len({row.vec_id for row in query_rows}) == k
        n_hits += len(
            {row.vec_id for row in query_rows}
            & set(sorted(scores, key=scores.get)[-k:])
        )
    return n_hits / len(rows)


def make_clustered_vectors(n_rows, cluster_rows=50):
    rng = np.random.default_rng(n_rows)
    centers = rng.standard_normal((n_rows // cluster_rows, 64))
    matrix = rng.permutation(
        centers.repeat(cluster_rows, axis=0)
    ) + 0.2 * rng.standard_normal((n_rows, 64))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "layout", [Layout(64, 4, 0, 16), Layout(64, 4, 3, 13), Layout(128, 11, 2, 9)]
)
@pytest.mark.parametrize("probe_cost", [0, 16])
def test_probing_retrieves_each_code_within_radius_once(
    monkeypatch, layout, probe_cost
):
    monkeypatch.setattr(multi_index, "PROBE_COST", probe_cost)
    bits = (
        np.random.default_rng(0).random((2_000, layout.code_bits))
        < np.linspace(0.02, 0.5, 2_000)[:, None]
    )
    codes = np.packbits(bits, axis=1).view(np.uint64)
    partition_ids = layout.addresses(codes)[0]
    rows = {
        part_id: np.flatnonzero((partition_ids == part_id).any(axis=1))
        for part_id in np.unique(partition_ids).tolist()
    }
    partitions = {
        part_id: Partition(layout, part_id, codes[row_indices])
        for part_id, row_indices in rows.items()
    }
    for query, radius in zip(range(0, 2_000, 50), [*range(38), 60, layout.code_bits]):
        code = codes[[query]]
        radii = np.array([radius])
        matches = []
        for part_id in partitions.keys() & next(layout.visits(code, radii)).tolist():
            matches += rows[part_id][
                next(partitions[part_id].probe(code, radii, radii))[0]
            ].tolist()
        assert (
            sorted(matches)
            == np.flatnonzero((bits != bits[query]).sum(axis=1) <= radius).tolist()
        )


def test_query_probes_small_fraction_of_large_index():
    layout = Layout.for_rows(10**10, 128, neighbours.PARTITION_ROWS)
    [probed_partitions] = layout.visits(np.zeros((1, 2), np.uint64), np.array([11]))
    assert len(probed_partitions) < 0.001 * (layout.n_tables << layout.prefix_bits)


def test_query_meets_target_recall(spark, medium_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in read_corpus_table(spark, medium_dir, "embeddings").collect()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, medium_dir).collect(), vectors, query_ids, 20
        )
        >= 0.95
    )


def test_search_cost_on_clustered_vectors_is_subquadratic(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 1_000)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    metrics = {
        name: spark.sparkContext.accumulator(0)
        for name in ("codes compared", "bytes moved")
    }
    original_hamming = multi_index.hamming
    original_map_tiles = neighbours.map_tiles

    def hamming_spy(codes, code):
        metrics["codes compared"].add(len(codes))
        return original_hamming(codes, code)

    def map_tiles_spy(left, right, key, function, schema):
        def process_and_count_bytes(left_tile, right_tile):
            result = function(left_tile, right_tile)
            metrics["bytes moved"].add(
                left_tile.nbytes + right_tile.nbytes + result.nbytes
            )
            return result

        return original_map_tiles(left, right, key, process_and_count_bytes, schema)

    def measure_search_cost(n_rows):
        matrix = make_clustered_vectors(n_rows)
        baseline = Counter({name: metric.value for name, metric in metrics.items()})
        vectors_df = create_small_dataframe(
            spark, enumerate(matrix.tolist()), VECTORS_SCHEMA
        )
        results = (
            build_index(vectors_df)
            .search(vectors_df.filter("vec_id % 20 = 0"), 20)
            .collect()
        )
        assert (
            validate_and_compute_recall(
                results, dict(enumerate(matrix)), range(0, n_rows, 20), 20
            )
            >= 0.95
        )
        return (
            Counter({name: metric.value for name, metric in metrics.items()}) - baseline
        )

    monkeypatch.setattr(multi_index, "hamming", hamming_spy)
    monkeypatch.setattr(neighbours, "map_tiles", map_tiles_spy)
    small_cost = measure_search_cost(2_000)
    large_cost = measure_search_cost(8_000)
    assert all(0 < large_cost[name] < 7 * small_cost[name] for name in metrics), (
        small_cost,
        large_cost,
    )
    assert large_cost["codes compared"] < 0.1 * 400 * 8_000


def test_maintains_recall_when_index_is_much_larger_than_sample(spark):
    matrix = make_clustered_vectors(20_000, cluster_rows=1)
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), VECTORS_SCHEMA
    )
    results = (
        build_index(vectors_df, max_sample_rows=200)
        .search(vectors_df.filter("vec_id % 40 = 0"), 10)
        .collect()
    )
    assert (
        validate_and_compute_recall(
            results, dict(enumerate(matrix)), range(0, 20_000, 40), 10
        )
        >= 0.96
    )


def test_maintains_recall_across_tiles_with_dense_cluster_and_varying_norms(
    spark, monkeypatch
):
    sizes = {
        "PARTITION_ROWS": 400,
        "SHARD_ROWS": 1_000,
        "TILE_QUERIES": 40,
        "TILE_REQUEST_BYTES": 50_000,
    }
    for name, size in (sizes | {"VISITS_PER_BATCH": 500}).items():
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(0)
    matrix = (rng.standard_normal((3_000, 24)) + 0.5) * rng.lognormal(
        0, 0.4, (3_000, 1)
    )
    matrix[:1_000] = 2 * matrix[0] + 0.05 * matrix[:1_000]
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, max_sample_rows=800)
    queries = vectors_df.filter("vec_id % 50 = 0")
    results = index.search(queries, 10)
    recall = validate_and_compute_recall(
        results.collect(), dict(enumerate(matrix)), range(0, 3_000, 50), 10
    )
    assert recall >= 0.95 and index.recall(results, queries, 10) == pytest.approx(
        recall
    )


@pytest.mark.parametrize("max_broadcast_rows", [250_000, 0])
def test_vectors_are_deduplicated_for_search_and_expanded_in_results(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    n_compared = spark.sparkContext.accumulator(0)
    original_rerank = neighbours._rerank

    def rerank_spy(k, shard, requests):
        n_compared.add(sum(map(len, requests["ids"].to_pylist())) // 8)
        return original_rerank(k, shard, requests)

    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    # Use small integers so that distinct vectors also tie. Duplicate groups range from one row to most of the rows.
    rng = np.random.default_rng(0)
    group_sizes = [2_000, 7, 6, 5, 4, 2, 2, *[1] * 23]
    k = 5
    matrix = rng.permutation(
        rng.choice([-1.0, 1.0], (30, 12)).repeat(group_sizes, axis=0)
    )
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), VECTORS_SCHEMA
    )
    results = (
        build_index(vectors_df)
        .search(vectors_df.filter("vec_id % 5 > 0"), k, target_recall=1)
        .collect()
    )
    scores, expected = matrix @ matrix.T, []
    np.fill_diagonal(scores, -np.inf)
    for query_id in np.flatnonzero(np.arange(len(matrix)) % 5):
        nearest_ids = np.argsort(-scores[query_id], kind="stable")[:k]
        expected += [
            (query_id, rank, vec_id, scores[query_id, vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert sorted(results) == expected
    assert 0 < n_compared.value <= 30 * 30


def test_search_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (7, [3.0, 1.0]),
        (5, [3.0, 1.0]),
        (5, [3.0, 1.0]),
        (2, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = create_small_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS vector", "1 AS code", "1 AS shard", "1 AS score"
    )
    results = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(results.collect()) == [
        (0, 1, 5, 5.0),
        (0, 2, 7, 5.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = build_index(create_small_dataframe(spark, [], VECTORS_SCHEMA))
    assert (
        index.search(
            create_small_dataframe(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA), 3
        ).collect()
        == []
    )
