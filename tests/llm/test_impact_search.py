"""Test impact-ordered search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows
from tests.llm.samples import create_padded_df, table
from tests.settings import session_settings
from wordwing.llm import impact_search
from wordwing.plans import shards


def create_search_dfs(spark, vectors):
    vectors_df = create_padded_df(
        spark, "vec_id long, vector array<long>, score string, id string", vectors
    )
    return vectors_df, vectors_df.withColumnRenamed("vec_id", "query_id")


def brute_force_top_k(vectors, queries, k, skip_own):
    hits = []
    for query_id, query in queries.items():
        candidates = [
            item for item in vectors.items() if not (skip_own and item[0] == query_id)
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.usefixtures("in_small_pieces")
@pytest.mark.parametrize(
    "k, skip_own, many", [(10, True, 4), (10, True, 1000), (1, False, 4)]
)
def test_matches_brute_force_on_signed_sparse_tied_ragged_and_large_vectors(
    spark, monkeypatch, k, skip_own, many
):
    monkeypatch.setattr(shards, "MANY_SHARDS", many)
    rng = np.random.default_rng(0)
    base_vectors = rng.integers(-500, 500, (900, 8)).tolist()
    base_vectors += (
        rng.integers(0, 4, (400, 8)) * (rng.random((400, 8)) < 0.3)
    ).tolist()
    base_vectors += [[400] * 8] * 500
    edge_cases = [[], [0] * 8, [-7], [1] * 11, [2**31, 1], [2**31, 2], [-(2**31), 3]]
    vectors = dict(enumerate(base_vectors)) | {
        -30 * n: vector for n, vector in enumerate(edge_cases, 1)
    }
    invalid_rows = [(9000, None), (9030, [1, None]), (None, [999] * 8), (0, vectors[0])]
    vectors_df, queries_df = create_search_dfs(spark, [*vectors.items(), *invalid_rows])

    index = impact_search.build_index(vectors_df)
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 30 == 0}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        hits_df = impact_search.search(
            index, queries_df.filter("query_id % 30 = 0"), k, skip_own
        )
        assert_rows(hits_df, brute_force_top_k(vectors, queries, k, skip_own))


def test_search_terminates_early_on_skewed_impacts(spark):
    matrix = (np.random.default_rng(1).pareto(1.0, (4000, 16)) * 10).astype(
        np.int64
    ) + 1
    index = impact_search.build_index(
        create_search_dfs(spark, enumerate(matrix.tolist()))[0]
    )
    ids = np.array([row.id for row in index.vectors.filter("shard = 0").collect()])
    shard = impact_search.Shard(
        ids, matrix[ids], index.segments.filter("shard = 0").toArrow()
    )
    _, scores, n_read = shard.top(np.ones(16, np.int64), k=3)
    assert scores.tolist() == sorted(matrix[ids].sum(axis=1))[:-4:-1]
    assert n_read < 0.2 * matrix[ids].size


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    components = [0.5, -0.0001, float("nan"), float("inf"), float("-inf"), None]
    embeddings = table(spark, "embeddings", [(1, components), (2, None)])
    quantised_df = embeddings.select(impact_search.quantise("embedding", 1024))
    assert_rows(quantised_df, [([512, -1, None, None, None, None],), (None,)])


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    (vectors_df, queries_df), (empty_vectors_df, empty_queries_df) = create_search_dfs(
        spark, [(1, [2]), (2, [-3])]
    ), create_search_dfs(spark, [])
    index = impact_search.build_index(vectors_df)
    assert_rows(
        impact_search.search(index, queries_df, skip_own=True),
        [(1, 1, 2, -6), (2, 1, 1, -6)],
    )
    assert impact_search.search(index, empty_queries_df).collect() == []
    assert (
        impact_search.search(
            impact_search.build_index(empty_vectors_df), queries_df
        ).collect()
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df, queries_df = create_search_dfs(spark, [(1, [2**40])])
    with pytest.raises(PythonException, match="OverflowError"):
        impact_search.search(
            impact_search.build_index(vectors_df), queries_df
        ).collect()
