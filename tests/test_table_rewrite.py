"""Tests for bulk rewriting a keyed table in a single pass."""

import pytest

from tests.compare import assert_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.traffic import traffic
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.layouts import Bucketed
from wordwing.sources.tables import create_single_column_df


def test_rewrite_is_atomic_and_shuffles_only_added_rows(spark, tmp_path):
    def create_terms_df(start, end):
        return spark.range(start, end).selectExpr("string(id) as term", "id")

    def rewrite():
        table.rewrite(
            lambda df: df.filter("id % 2 = 0"), create_terms_df(1000, 1003), pass_no=2
        )

    table = KeyedTable(spark, f"{tmp_path}/postings", ["term"])
    table.replace(create_terms_df(0, 1000), Bucketed(8), owner="test", pass_no=1)
    with pytest.raises(SimulatedFailure), stop_before_commit("postings"):
        rewrite()
    assert table.read().count() == 1000
    with traffic(spark) as metrics:
        rewrite()
    assert metrics["rows"] == 3
    assert table.read().count() == 503 and table.notes() == {
        "owner": "test",
        "pass_no": 2,
    }
    result_df = table.read(
        matching=create_single_column_df(spark, "term", ["7", "8", "1001"])
    )
    assert_rows(result_df, [("8", 8), ("1001", 1001)])
