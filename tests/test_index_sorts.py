"""Tests that sort task size stays bounded for index writes and edits as the index grows."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.settings import session_settings
from tests.test_index_upkeep import assert_postings, edit, create_index
from tests.test_ranked_search import TERMS, random_zipf_text
from wordwing.jobs.editable_index import open_tables, read_index
from wordwing.plans import limits
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.layouts import Bucketed
from wordwing.sources.tables import create_single_column_df

PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def max_group_size(df, key):
    return df.groupBy(key).count().agg(F.max("count")).first()[0]


def test_bucket_count_scales_with_index_size(spark):
    assert [
        Bucketed.for_entries(spark, n).n_buckets for n in (6 * 10**6, 6 * 10**7)
    ] == [12, 120]


def test_buckets_are_written_and_rewritten_in_small_tasks(spark, tmp_path):
    terms_df = spark.range(0, 64_000, 1, 32).selectExpr(
        "sha1(string(id)) as term", "0 as task"
    )
    table = KeyedTable(spark, str(tmp_path), ["term"])
    original_conf = list(map(spark.conf.get, PARTITION_SIZE_KEYS))
    with session_settings(spark, {limits.BYTES_PER_TASK_KEY: "100000"}):
        table.replace(terms_df, Bucketed(2))
        assert max_group_size(table.read(), F.input_file_name()) < 3500
        table.rewrite(
            lambda df: df.withColumn("task", F.spark_partition_id()), terms_df.limit(0)
        )
    assert max_group_size(table.read(), "task") < 3500
    assert list(map(spark.conf.get, PARTITION_SIZE_KEYS)) == original_conf
    keys_df = create_single_column_df(
        spark, "term", [row.term for row in terms_df.take(5)]
    )
    assert table.read().count() == 64_000 and table.read(matching=keys_df).count() == 5


def test_document_range_partitions_scale_with_text_size(spark, tmp_path):
    rng = random.Random(3)
    texts = {str(n): " ".join(rng.choices(TERMS[:5], k=200)) for n in range(1000)}
    with session_settings(spark, {limits.BYTES_PER_TASK_KEY: "70000"}):
        path = create_index(spark, tmp_path, texts)
    by_file = (
        open_tables(spark, path)
        .documents.read()
        .groupBy(F.input_file_name().alias("file"))
    )
    key_ranges = sorted(
        by_file.agg(F.min("doc_key"), F.max("doc_key")).drop("file").collect()
    )
    assert len(key_ranges) >= 12
    assert all(high <= low for (_, high), (low, _) in pairwise(key_ranges))
    assert_postings(spark, path, texts)


def test_bulk_edits_write_top_k_lists_once(spark, tmp_path):
    rng = random.Random(9)
    texts = {str(n): random_zipf_text(rng, 10) for n in range(200)}
    edits = {
        str(n): random_zipf_text(rng, 10) if n % 3 else None for n in range(100, 250)
    }
    path = create_index(spark, tmp_path, texts, postings_only=False)
    edit(spark, tmp_path, 1, edits)
    terms_table = open_tables(spark, path).terms
    assert len(terms_table.unused_folders()) == 1 and not terms_table.commit().changes
    remaining_texts = {key: text for key, text in (texts | edits).items() if text}
    (tmp_path / "anew").mkdir()
    rebuilt_df = read_index(
        spark, create_index(spark, tmp_path / "anew", remaining_texts)
    )
    assert_rows(read_index(spark, path), collect_sorted_rows(rebuilt_df))
