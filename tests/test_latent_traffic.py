"""Tests for the number of copies of each latent term vector sent through the shuffle."""

import pytest

from tests.settings import session_settings
from tests.test_term_matrix import DENSE_MATRIX, collect_as_matrix, create_term_matrix
from wordwing.models.term_matrix import VECTOR_SCHEMA
from wordwing.plans import limits


def test_blocks_in_same_partition_share_one_copy_of_each_term_vector(spark):
    settings = {
        limits.ROWS_PER_TASK_KEY: "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
    }
    with session_settings(spark, settings):
        matrix = create_term_matrix(spark)
    assert matrix.routes.count() == 5 * DENSE_MATRIX.shape[1]
    assert matrix.blocks.count() >= 25
    term_vectors = DENSE_MATRIX[:3].T
    term_vectors_df = spark.createDataFrame(
        list(enumerate(term_vectors.tolist())), VECTOR_SCHEMA
    )
    product_df = matrix.to_terms(
        term_vectors_df,
        3,
        lambda block, dense: block.transposed_times(block.times(dense)),
    )
    assert collect_as_matrix(product_df) == pytest.approx(
        DENSE_MATRIX.T @ DENSE_MATRIX @ term_vectors
    )
