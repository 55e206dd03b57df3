import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tapelake.errors import ConfigurationError
from tapelake.llm import neighbours, queries, sql
from tests.builders import table, values
from tests.comparison import assert_matches_sql, run_duckdb
from tests.llm.corpora import with_corpus_tables, with_conflicting_columns


def make_vectors_df(rows):
    return table("vec_id bigint, embedding array<double>", rows)


def brute_force_knn(points: np.ndarray, query_ids, k: int = 5) -> list[tuple]:
    results = []
    for query_id in query_ids:
        cosine = (points * points[query_id]).sum(axis=1) / np.linalg.norm(
            points, axis=1
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-cosine, kind="stable")
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


@pytest.fixture
def three_waves(spark, monkeypatch):
    """Disable AQE coalescing so the session's 8 partitions are searched in waves of 2, 2 and 4."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 2)
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("dimensions", [3, 24])
def test_search_without_relaxation_is_exact_across_shards_and_blocks(spark, dimensions):
    points = np.random.default_rng(dimensions).normal(size=(1500, dimensions))
    points[::3] = points[0]
    vectors_df = make_vectors_df(enumerate(points.tolist()))
    result = neighbours.find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 2 = 0"),
        part_components=400 * dimensions,
    )
    assert values(result, "query_id", "rank", "vec_id") == brute_force_knn(
        points, range(0, 1500, 2)
    )


def test_later_waves_emit_only_candidates_that_improve_top_k(three_waves, monkeypatch):
    original_top_per_key = neighbours.top_per_key
    candidate_counts = []

    def spy_top_per_key(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_top_per_key(candidates_df, *args)

    monkeypatch.setattr(neighbours, "top_per_key", spy_top_per_key)
    points = np.random.default_rng(5).normal(size=(1500, 12))
    points[::3] = points[0]
    vectors_df = make_vectors_df(enumerate(points.tolist()))
    query_ids = range(0, 1500, 5)
    result = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0")
    )
    assert values(result, "query_id", "rank", "vec_id") == brute_force_knn(
        points, query_ids
    )
    # Without a pruning threshold, the last wave would rank 5 existing and 20 new rows per query.
    assert len(candidate_counts) == 3 and candidate_counts[-1] < 13 * len(query_ids)


def test_only_vectors_of_equal_dimension_are_compared(spark):
    vectors_df = make_vectors_df(
        [(0, [1.0]), (1, [1.0, 0.0]), (2, [3.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0, 1.0])]
    )
    result = neighbours.find_nearest_neighbours(vectors_df, vectors_df)
    assert values(result, "query_id", "vec_id") == [(0, 2), (1, 3), (2, 0), (3, 1)]


def test_higher_relaxation_trades_recall_for_fewer_comparisons():
    points = np.random.default_rng(1).normal(size=(20_000, 8))
    vectors = neighbours.read_vectors(
        pa.table({"vec_id": range(20_000), "embedding": list(points)})
    )
    tree = neighbours.VantagePointTree(vectors)
    query_ids = np.arange(0, 20_000, 100)
    exact_pairs = {
        (query_id, vec_id) for query_id, _, vec_id in brute_force_knn(points, query_ids)
    }
    comparison_ratios, recalls = [], []
    for relaxation in (1, 1.5, 4):
        nearest = neighbours.Nearest(vectors.take(query_ids), 5)
        tree.search(nearest, relaxation)
        retrieved_pairs = {
            (row["query_id"], row["vec_id"]) for row in nearest.to_batch().to_pylist()
        }
        comparison_ratios.append(nearest.compared / (len(query_ids) * len(points)))
        recalls.append(len(retrieved_pairs & exact_pairs) / len(exact_pairs))
    assert 1 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]
    assert recalls[0] == 1 and recalls[1] > 0.95 and recalls[2] < recalls[1]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [(0, [1, 0]), (0, [1, 0]), (0, [2, 9]), (3, [1e300, 0]), (2, [1e-300, 0])]
    rows += [(4, [-1.0, 0.0]), (5, [1.0, 0.0, 0.0])]
    vectors_df = with_conflicting_columns(make_vectors_df(rows))
    result = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert values(result) == [
        (0, 1, 2, approx(1)),
        (0, 2, 3, approx(1)),
        (0, 3, 4, approx(-1)),
    ]


def test_duplicate_ids_do_not_cause_shard_skew(spark, monkeypatch):
    original_read_vectors = neighbours.read_vectors

    def read_with_row_limit(shard: pa.Table) -> neighbours.Vectors:
        if len(shard) > 100:
            raise MemoryError
        return original_read_vectors(shard)

    monkeypatch.setattr(neighbours, "read_vectors", read_with_row_limit)
    vectors_df = make_vectors_df(
        [(0, [1.0, n]) for n in range(3000)] + [(1, [2.0, 0.0]), (2, [0.0, 1.0])]
    )
    result = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0")
    )
    assert values(result) == [(0, 1, 1, approx(1)), (0, 2, 2, approx(0))]


def test_empty_vector_or_query_table_returns_no_rows(spark):
    nonempty_df = make_vectors_df([(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors_df([])
    for vectors_df, queries_df in (
        (nonempty_df, empty_df),
        (empty_df, nonempty_df),
        (empty_df, empty_df),
    ):
        assert values(neighbours.find_nearest_neighbours(vectors_df, queries_df)) == []
    with pytest.raises(ConfigurationError):
        neighbours.find_nearest_neighbours(nonempty_df, nonempty_df, relaxation=0.5)


def test_query_has_high_recall_against_brute_force(spark, medium_data):
    statement = with_corpus_tables(sql.EXACT_NEIGHBOURS, medium_data)
    assert_matches_sql(
        queries.embedding_neighbours(spark, medium_data, 1), statement, medium_data
    )
    exact_df = spark.createDataFrame(run_duckdb(statement, medium_data))
    assert (
        neighbours.recall(queries.embedding_neighbours(spark, medium_data), exact_df)
        >= 0.9
    )
    assert neighbours.recall(exact_df.filter("rank > 1"), exact_df) == approx(0.8)
