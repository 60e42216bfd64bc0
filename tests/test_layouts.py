"""Tests for keyed table layouts and for file and row group pruning on key lookups."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.scans import get_physical_plan, collect_scan_metrics
from tests.settings import LARGE_SCALE_CONF, session_settings
from wordwing.plans import limits
from wordwing.sources import layouts
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.layouts import Bucketed, Clustered, Layout
from wordwing.sources.tables import create_single_column_df


def create_keyed_df(spark, n_rows):
    """Create an unsorted DataFrame keyed by even numbers formatted as zero-padded strings."""
    key = F.format_string("%06d", F.col("id") * 7919 % n_rows * 2).alias("key")
    return spark.range(n_rows).select(key, F.sha1(key).alias("value"))


def keys(spark, *numbers):
    return create_single_column_df(spark, "key", [f"{number:06}" for number in numbers])


@pytest.mark.parametrize("layout", [Layout(), Clustered(500), Bucketed(4)], ids=repr)
def test_upserts_and_deletes_with_special_characters_in_path(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr("wordwing.sources.keyed_table.MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(spark, f"{tmp_path}/it's 100%+", ["key"])
    table.replace(create_keyed_df(spark, 30_000))
    table.rearrange(layout)
    table.upsert(
        keys(spark, 1, 2).withColumn("value", F.lit("new")),
        deleted=keys(spark, 4, 6, 7),
    )
    table.upsert(
        keys(spark, 4).withColumn("value", F.lit("back")), deleted=keys(spark, 1)
    )
    assert len(table.commit().changes) == 1 and table.read().count() == 29_999
    for max_probes in (10, 2):
        monkeypatch.setattr(layouts, "MAX_PROBES", max_probes)
        result_df = table.read(matching=keys(spark, 1, 2, 4, 6, 7))
        assert_rows(result_df, [("000002", "new"), ("000004", "back")])
    assert table.read(matching=keys(spark)).isEmpty()
    assert_rows(table.keys_upserted_since(1), keys(spark, 1, 2, 4, 6, 7).collect())
    assert_rows(table.rows_upserted_since(3), [("000004", "back")])
    table.replace(create_keyed_df(spark, 10))
    assert layouts.build_layout(**table.commit().layout) == layout


def test_upsert_appends_when_table_has_no_key_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ())
    for batch_df in (
        create_keyed_df(spark, 5000),
        create_keyed_df(spark, 1),
        create_keyed_df(spark, 1),
    ):
        table.upsert(batch_df.coalesce(1))
    assert table.commit().changes and table.read().filter("key = '000000'").count() == 3


def test_clustering_prunes_files_and_row_groups_for_scattered_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_keyed_df(spark, 200_000))
    present = range(10, 400_000, 33_334)
    absent = range(1, 400_000, 1000)
    assert (
        collect_scan_metrics(table.read(matching=keys(spark, *present)))["rows"]
        > 150_000
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.rearrange(Clustered(rows_per_group=1000))
    assert collect_scan_metrics(table.read().filter("value = ''"))["files"] == 8
    assert (
        collect_scan_metrics(table.read(matching=keys(spark, 10, 399_990)))["files"]
        == 2
    )
    result_df = table.read(matching=keys(spark, *present, *absent))
    assert result_df.count() == len(present) == 12
    # Every row group's min/max range covers a lookup key, so any pruning comes from Bloom filters.
    assert collect_scan_metrics(result_df)["rows"] <= 20 * 1000


def test_large_key_lookup_prunes_files_by_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(create_keyed_df(spark, 40_000), Clustered())
    result_df = table.read(matching=keys(spark, *range(3000), 79_998))
    assert collect_scan_metrics(result_df)["files"] == 2 and result_df.count() == 1501


def test_bucketed_lookup_prunes_buckets_and_joins_without_shuffling_table(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_keyed_df(spark, 32_000), Bucketed(16))
    assert collect_scan_metrics(table.read().filter("value = ''"))["files"] == 16
    assert collect_scan_metrics(table.read(matching=keys(spark, 30_000)))["files"] == 1
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = table.read(matching=keys(spark, *range(3000)))
        assert (
            "Bucketed: true" in get_physical_plan(result_df)
            and get_physical_plan(result_df).count("Exchange") == 1
        )
        assert result_df.count() == 1500


@pytest.mark.parametrize("n_keys", [1, 3000])
def test_hot_key_is_read_by_multiple_tasks(spark, tmp_path, n_keys):
    table = KeyedTable(spark, str(tmp_path), ["key", "value"])
    hot_key_df = create_keyed_df(spark, 16_000).withColumn("key", F.lit("000001"))
    table.replace(create_keyed_df(spark, 32_000).union(hot_key_df), Bucketed(16))
    small_task_conf = {
        limits.ROWS_PER_TASK_KEY: "2000",
        "spark.sql.files.maxPartitionBytes": "100k",
    }
    with session_settings(spark, LARGE_SCALE_CONF | small_task_conf):
        result_df = table.read(matching=keys(spark, *range(1, n_keys + 1)))
        assert result_df.count() == 16_000 + n_keys // 2
        assert result_df.rdd.getNumPartitions() > min(n_keys, 16)


@pytest.mark.parametrize("layout", [Clustered(), Bucketed(4)], ids=repr)
def test_lookup_supports_invalid_utf8_keys(spark, tmp_path, layout):
    # The first key is synthetic: a deliberately truncated multi-byte UTF-8 sequence.
    df = spark.sql(
        "SELECT string(raw) AS key, n FROM VALUES (X'C3', 1), (X'C3A9', 2) t(raw, n)"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(df, layout)
    for n in (1, 2):
        assert_rows(
            table.read(matching=df.filter(f"n = {n}").select("key")).select("n"), [(n,)]
        )


@pytest.mark.parametrize("n_scans, most_rows", [(64, 60_000), (1, 200_000)])
def test_large_key_lookup_prunes_row_groups(
    spark, tmp_path, monkeypatch, n_scans, most_rows
):
    monkeypatch.setattr(layouts, "MAX_SCANS", n_scans)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(create_keyed_df(spark, 300_000), Clustered(rows_per_group=100))
    present = range(0, 600_000, 2000)
    absent = range(1, 600_000, 500)
    result_df = table.read(matching=keys(spark, *present, *absent))
    assert collect_scan_metrics(result_df)["rows"] <= most_rows
    assert_rows(result_df.select("key"), keys(spark, *present).collect())


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["few", "too many to list"]
)
@pytest.mark.parametrize("layout", [Layout(), Clustered(500), Bucketed(4)], ids=repr)
def test_prefix_scan_matches_brute_force(
    spark, tmp_path, monkeypatch, layout, settings
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(create_keyed_df(spark, 20_000), layout)
    upsert_keys_df = create_single_column_df(
        spark, "key", ["000102", "000103", "", "é😀", "it's\\%"]
    )
    table.upsert(
        upsert_keys_df.withColumn("value", F.lit("new")),
        deleted=keys(spark, 104, 39_998),
    )
    assert table.commit().changes
    stored_rows = table.read().collect()
    prefixes = [
        "0001",
        "00010",
        "00010",
        "000102",
        "0001020",
        "01",
        "0399",
        "é",
        "it's\\",
        "0_",
    ]
    monkeypatch.setattr(layouts, "MAX_PROBES", 0)
    with session_settings(spark, settings | {limits.ROWS_PER_TASK_KEY: "1000"}):
        result_df = table.read_prefixes(
            create_single_column_df(spark, "prefix", [*prefixes, None])
        )
        expected = [
            (p, *row)
            for p in set(prefixes)
            for row in stored_rows
            if row.key.startswith(p)
        ]
        assert_rows(result_df, expected)


def test_prefix_scan_prunes_files_and_row_groups(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(create_keyed_df(spark, 80_000), Clustered(rows_per_group=1000))

    def scan_prefixes(*prefixes):
        return table.read_prefixes(create_single_column_df(spark, "prefix", prefixes))

    scan_metrics = collect_scan_metrics(scan_prefixes("0031", "1572"))
    assert scan_metrics["files"] == 2 and scan_metrics["rows"] <= 4 * 1000
    assert (
        collect_scan_metrics(scan_prefixes(*(f"{n:05}" for n in range(500))))["files"]
        == 1
    )
    assert (
        scan_prefixes("").count() == 80_000
        and scan_prefixes().isEmpty()
        and scan_prefixes("x").isEmpty()
    )
