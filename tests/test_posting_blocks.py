"""Tests for building posting blocks from a forward index with assigned document numbers."""

import random

from tests.compare import assert_rows, collect_sorted_rows
from tests.scans import get_physical_plan
from tests.settings import session_settings
from tests.test_ranked_search import TERMS, random_zipf_text
from wordwing.operators import index, posting_blocks
from wordwing.plans.scratch import materialize
from wordwing.sources.tables import create_single_column_df


def test_builds_complete_blocks_across_arrow_batches_without_shuffle(spark):
    rng = random.Random(4)
    documents = [
        (str(n // 2), random_zipf_text(rng, rng.randrange(12))) for n in range(500)
    ]
    documents_df = spark.createDataFrame(
        documents, "doc_key string, text string"
    ).coalesce(2)
    forward_index_df = materialize(
        posting_blocks.assign_doc_numbers(index.build_forward_index(documents_df))
    )
    expected = collect_sorted_rows(
        posting_blocks.build_for_terms(
            create_single_column_df(spark, "term", TERMS), forward_index_df
        )
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        assert_rows(posting_blocks.build_in_place(forward_index_df), expected)
        assert_rows(posting_blocks.build(forward_index_df.repartition(3)), expected)
    assert "Exchange" not in get_physical_plan(
        posting_blocks.build_in_place(forward_index_df)
    )
