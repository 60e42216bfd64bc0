"""Tests for the skew-handling utilities and the physical plans of the queries."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from wordwing.plans import ordering, scratch, skew
from wordwing.queries import connections, delays, index, store, words


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_rows(spark):
    """Return 300 skewed rows: 200 with key 0, 90 with unique keys and 10 with a null key."""
    key = F.when(F.col("id") < 200, 0).when(F.col("id") < 290, F.col("id"))
    return spark.range(300).withColumn("key", key)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, hot_rows, how):
    lookup_df = spark.range(0, 250, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.lookup_join(hot_rows, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_sorted_rows(hot_rows.join(lookup_df, "key", how)))
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_huge")
def test_tiled_join_matches_plain_join_and_distributes_hot_key(hot_rows):
    right_df = hot_rows.filter("id % 5 = 0").withColumnRenamed("id", "other")
    joined_df = skew.tiled_join(hot_rows, right_df, ["key"])
    assert_rows(joined_df, collect_sorted_rows(hot_rows.join(right_df, "key")))
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_blocks(spark):
    groups = {"hot": [n % 7 - 3 for n in range(200)], "cold": [5, 6], "last": [1]}
    df = spark.createDataFrame(
        [
            (key, n, value)
            for key, values in groups.items()
            for n, value in enumerate(values)
        ],
        "key string, n int, value int",
    )
    totals_df = ordering.with_running_totals(
        df,
        ["key"],
        ["n"],
        running={"so_far": F.col("value")},
        overall={"size": F.lit(1)},
    )
    expected = [
        (key, n, value, running_total, len(values))
        for key, values in groups.items()
        for n, (value, running_total) in enumerate(zip(values, accumulate(values)))
    ]
    assert_rows(totals_df, expected)
    assert max_partition_fraction(totals_df.filter("so_far is not null")) < 0.3


@pytest.mark.usefixtures("as_if_huge")
def test_split_by_group_size_isolates_only_oversized_groups(hot_rows):
    small_groups_df, large_groups_df = skew.split_by_group_size(
        hot_rows.dropna(), "key"
    )
    assert (small_groups_df.count(), large_groups_df.count()) == (90, 200)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        scratch.new_scratch_path(spark, "table") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_flights_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    plan = capture_plan(connections.two_leg_delay(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(flight_date,2007-06-01)" in plan
    assert "EqualTo(cancelled,0)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 8


def test_store_scan_pushes_down_key_range_and_year_filters(spark, sample_dir, capsys):
    plan = capture_plan(store.store_range_scan(spark, sample_dir), capsys)
    assert "LessThan(row_key,2008-06-01)" in plan
    assert "EqualTo(year_cell,2008)" in plan


@pytest.mark.parametrize(
    "query",
    [
        connections.two_leg_delay,
        connections.two_leg_by_stop,
        connections.hub_connection_totals,
        connections.overnight_connections,
        connections.missed_connections,
        delays.carrier_month_ranking,
        delays.delay_rollup,
    ],
)
def test_aggregate_queries_use_single_scan_and_no_join(
    spark, sample_dir, capsys, query
):
    plan = capture_plan(query(spark, sample_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("query", [index.doc_term_frequencies, words.line_word_tallies])
def test_per_row_counts_tokenize_once_without_aggregation(
    spark, sample_dir, capsys, query
):
    plan = capture_plan(query(spark, sample_dir), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert "Aggregate" not in plan


def test_top_documents_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = capture_plan(index.word_top_docs(spark, sample_dir), capsys)
    assert "row_number(), 20, Partial" in plan
