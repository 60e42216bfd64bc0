"""Tests for document-term matrix multiplication and its shuffle volume."""

import numpy as np
import pytest

from tests.traffic import traffic
from wordwing.models import clusters
from wordwing.models.term_matrix import TermMatrix

DENSE_MATRIX = np.random.default_rng(0).random((1000, 100))


def create_term_matrix(spark):
    rows = [
        (n, list(range(len(row))), row.tolist()) for n, row in enumerate(DENSE_MATRIX)
    ]
    schema = "line_id bigint, term_ids array<bigint>, weights array<double>"
    return TermMatrix.of(spark.createDataFrame(rows, schema))


def collect_as_matrix(vectors_df):
    return np.array([vector for _, vector in sorted(vectors_df.collect())])


def test_sum_weights_by_cluster_does_not_shuffle_matrix(spark):
    assignments_df = spark.range(len(DENSE_MATRIX)).selectExpr(
        "id", "int(id % 2) as cluster"
    )
    with create_term_matrix(spark).in_place() as matrix, traffic(spark) as metrics:
        sums = collect_as_matrix(
            clusters.sum_weights_by_cluster(matrix, assignments_df, 2)
        )
    assert sums.T == pytest.approx(
        np.stack([DENSE_MATRIX[::2].sum(axis=0), DENSE_MATRIX[1::2].sum(axis=0)])
    )
    assert 0 < metrics["bytes"] < DENSE_MATRIX.nbytes / 10
