"""Tests for incremental updates, whose cost scales with change size rather than table size."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.settings import session_settings
from wordwing.operators import term_lists
from wordwing.plans.scratch import materialize
from wordwing.sources.keyed_table import KeyedTable

MARCH = date(2008, 3, 1)


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def create_monthly_df(spark, n_rows):
    month = F.make_date(F.lit(2008), F.col("id") % 3 + 1, F.lit(1)).alias("month")
    return (
        spark.range(n_rows)
        .select(month, "id", F.xxhash64("id").alias("value"))
        .coalesce(1)
    )


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["month", "id"], ["month"])
    table.replace(create_monthly_df(spark, 9000))
    return table


def test_key_lookup_prunes_partitions_and_pushes_down_filters_without_shuffle(
    spark, table, capsys
):
    keys_df = spark.createDataFrame(
        [(MARCH, 2), (MARCH, 5), (MARCH, 6)], "month date, id bigint"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = capture_plan(table.read(matching=keys_df), capsys)
    assert "hashpartitioning" not in plan
    assert (
        "PartitionFilters: [isnotnull(month" in plan and "LessThanOrEqual(id,6)" in plan
    )

    table.upsert(keys_df.filter("id = 2").withColumn("value", F.lit(0).cast("bigint")))
    assert table.commit().changes
    matched_df = table.read(matching=keys_df).select("id", F.col("value") == 0)
    assert_rows(matched_df, [(2, True), (5, False)])
    assert table.read(matching=keys_df.limit(0)).isEmpty()


def test_read_after_large_upsert_requires_no_join(spark, table, capsys):
    table.upsert(create_monthly_df(spark, 6000))
    assert "Join" not in capture_plan(table.read(), capsys)
    assert table.read().count() == 9000


def build_term_lists(spark, postings):
    postings_df = spark.createDataFrame(
        postings, "term string, doc_key string, tf double"
    )
    return materialize(term_lists.build(postings_df, ["doc_key"]))


def test_updated_term_lists_match_rebuild_and_are_flagged_only_if_reserve_is_exhausted(
    spark,
):
    rng = random.Random(0)
    before, removed, added = [], [], []
    for n_removed in (1, 20, 21, 45, 60):
        for change_type in ("deleted", "unchanged", "rewritten"):
            postings = [
                (f"{change_type} {n_removed}", f"{n:02}", 1 - n // 3 / 100)
                for n in range(60)
            ]
            before, removed = before + postings, removed + postings[:n_removed]
            for term, key, tf in (
                postings[:n_removed] if change_type != "deleted" else []
            ):
                added.append(
                    (
                        term,
                        key,
                        tf if change_type == "unchanged" else rng.uniform(0.5, 1),
                    )
                )
    after = [posting for posting in before if posting not in removed] + added

    updated_df = term_lists.update_term_lists(
        *(build_term_lists(spark, rows) for rows in (before, removed, added))
    )
    flagged_terms = {row.term for row in updated_df.filter("unsure").collect()}
    assert flagged_terms - {"rewritten 45"} == {"deleted 21", "deleted 45"}
    unflagged_df, rebuilt_df = (
        df.filter(~F.col("term").isin(flagged_terms)).select(
            "term", "df", term_lists.top_entry_values("doc_key")
        )
        for df in (updated_df.filter("df > 0"), build_term_lists(spark, after))
    )
    assert_rows(unflagged_df, collect_sorted_rows(rebuilt_df))
