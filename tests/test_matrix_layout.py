"""Tests that document vectors and the term matrix preserve locality and minimize shuffling."""

import math
import random

import pytest

from tests.compare import assert_rows
from tests.scans import get_physical_plan
from tests.settings import session_settings
from tests.test_ranked_search import random_zipf_text
from tests.test_term_matrix import DENSE_MATRIX, create_term_matrix
from tests.traffic import traffic
from wordwing.models import latent
from wordwing.models.term_matrix import TermMatrix
from wordwing.operators import index, vectors
from wordwing.plans import limits


def create_synthetic_term_matrix(spark, n_documents, term_id_expr):
    columns = (
        "id as line_id",
        f"array({term_id_expr}) as term_ids",
        "array(1d) as weights",
    )
    return TermMatrix.of(spark.range(0, n_documents, 1, 8).selectExpr(*columns))


def test_building_matrix_does_not_shuffle_vectors(spark):
    with traffic(spark) as shuffle_metrics:
        matrix = create_term_matrix(spark)
    assert (matrix.n_documents, matrix.n_entries) == (
        len(DENSE_MATRIX),
        DENSE_MATRIX.size,
    )
    assert shuffle_metrics["bytes"] < DENSE_MATRIX.nbytes / 10


def test_terms_are_routed_only_to_partitions_that_contain_them(spark):
    routes_df = create_synthetic_term_matrix(
        spark, 4000, "id div 1000 * 50 + id % 50"
    ).routes
    assert_rows(routes_df, [(term, term // 50) for term in range(200)])


def test_fit_does_not_shuffle_one_row_per_document(spark):
    with create_synthetic_term_matrix(spark, 20_000, "id % 2").in_place() as matrix:
        with traffic(spark) as shuffle_metrics:
            coordinates = latent.fit(matrix, 2).coordinates.collect()
    assert [math.hypot(*row.vector) for row in coordinates] == pytest.approx(
        [1] * 20_000
    )
    assert shuffle_metrics["rows"] < 10_000


@pytest.mark.parametrize(
    "settings", [{}, {limits.BROADCAST_BYTES_KEY: "0"}], ids=["small", "large"]
)
def test_unit_vectors_are_exact_without_regrouping_postings(spark, settings):
    rng = random.Random(2)
    texts = ["cat " + random_zipf_text(rng, rng.randrange(12)) for _ in range(300)] + [
        "",
        "the",
    ]
    lines = [(n * 7 - 500, text) for n, text in enumerate(texts)]
    corpus = index.Corpus.of(
        spark.createDataFrame(lines, "line_id bigint, text string")
    )
    postings_df = index.build_weighted_postings(corpus).select(
        "line_id", vectors.term_id(), "tfidf"
    )
    expected = {}
    for line_id, term_id, tfidf in sorted(postings_df.collect()):
        expected.setdefault(line_id, {})[term_id] = tfidf
    with session_settings(spark, settings):
        vectors_df = vectors.build_unit_vectors(corpus)
        rows = sorted(vectors_df.collect())
    assert [row.line_id for row in rows] == list(expected) and len(rows) < 300
    for line_id, term_ids, weights in rows:
        tfidfs = expected[line_id].values()
        assert term_ids == list(expected[line_id])
        assert weights == pytest.approx(
            [w / math.hypot(*tfidfs) for w in tfidfs], abs=1e-15
        )
    assert "collect_list" not in get_physical_plan(vectors_df)
