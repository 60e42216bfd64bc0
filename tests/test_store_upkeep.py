"""Tests for row key lookups in the flight store and for rolling back loaded files."""

import pytest

from tests.compare import assert_rows, collect_sorted_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import (
    CSV_HEADER,
    append_rows,
    csv_line,
    make_flight,
    stored_row,
    write_text_files,
)
from wordwing import cli
from wordwing.jobs import journal, lookups, store
from wordwing.sources.flight_store import open_store, read_store

INITIAL_STATE = {1: 10, 2: 20, 9: 90}


def rows(delays):
    """Build flight store rows from a mapping of flight number to delay."""
    return [
        stored_row(make_flight(number, delay=delay)) for number, delay in delays.items()
    ]


@pytest.fixture
def store_path(spark, tmp_path):
    store.import_store(
        spark,
        append_rows(tmp_path, "flight_store", rows(INITIAL_STATE)),
        f"{tmp_path}/store",
    )
    return f"{tmp_path}/store"


@pytest.fixture
def delivery(tmp_path_factory):
    def write_delivery(**files):
        records = [
            (name, make_flight(n, delay=d))
            for name, delays in files.items()
            for n, d in delays.items()
        ]
        csv_rows = [
            (n, name, csv_line(record)) for n, (name, record) in enumerate(records)
        ]
        return append_rows(tmp_path_factory.mktemp("delivery"), "flight_csv", csv_rows)

    return write_delivery


def test_lookup_matches_exact_keys_after_upsert_into_clustered_store(
    spark, store_path, delivery
):
    cli.main(["cluster-store", store_path, "--rows-per-group", "100"])
    store.upsert_store(spark, delivery(a={2: 21, 3: 31}), store_path)
    stored_rows = rows({1: 10, 2: 21, 3: 31})
    key = stored_rows[0][0]
    missing_keys = [key.lower(), f"{key} ", key[:-1], "", None]
    result_df = lookups.get_rows(
        spark, store_path, [row[0] for row in stored_rows] + missing_keys
    )
    expected = [(key, True, *values) for key, *values in stored_rows]
    assert_rows(
        result_df, expected + [(key, False, None, None) for key in missing_keys]
    )


def test_prefix_scan_handles_overlapping_and_unmatched_prefixes(
    spark, tmp_path, store_path
):
    stored_rows = rows(INITIAL_STATE)
    day = stored_rows[0][0][:11]
    full_key = stored_rows[0][0]
    cli.main(
        [
            "scan-prefixes",
            store_path,
            day,
            day,
            full_key,
            "19",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    expected = [
        *((day, *row) for row in stored_rows),
        (full_key, *stored_rows[0]),
        ("19", None, None, None),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_record_lookup_does_not_modify_store(spark, tmp_path, store_path):
    # The last line is synthetic and deliberately truncated.
    lines = [
        CSV_HEADER,
        *map(csv_line, (make_flight(1), make_flight(1, dest="X"), make_flight(5))),
        "2008,cut",
    ]
    source = write_text_files(tmp_path / "in", a=lines)
    output = f"{tmp_path}/out"
    result_df = lookups.look_up_records(spark, source, store_path, output)
    assert_rows(
        result_df.select("n_asked", "packed"),
        [(2, rows(INITIAL_STATE)[0][2]), (1, None)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/_rejected").select("line"), [("2008,cut",)]
    )
    assert open_store(spark, store_path).version() == 1


def test_undo_restores_store_as_if_files_were_never_loaded(spark, store_path, delivery):
    first_delivery = delivery(a={1: 11, 3: 31}, b={1: 12, 2: 22, 4: 42, 5: 52})
    journal.load_files(spark, first_delivery, store_path)
    journal.load_files(spark, delivery(c={5: 53}), store_path)
    for _ in range(2):
        undo_df = journal.undo_files(spark, store_path, ("b", "never loaded"))
        outcomes = [row.outcome for row in undo_df.orderBy("row_key").collect()]
        assert outcomes == ["restored", "restored", "deleted", "kept"]
        assert_rows(
            read_store(spark, store_path), rows(INITIAL_STATE | {1: 11, 3: 31, 5: 53})
        )
        assert open_store(spark, store_path).version() == 4
    expected_files = [("a", 2, True), ("b", 4, False), ("c", 1, True)]
    assert_rows(journal.list_loaded_files(spark, store_path), expected_files)
    journal.undo_files(spark, store_path, ("a", "c"))
    assert_rows(read_store(spark, store_path), rows(INITIAL_STATE))
    assert_rows(
        journal.load_files(spark, delivery(b={4: 44}), store_path),
        rows(INITIAL_STATE | {4: 44}),
    )


def test_undo_preserves_writes_from_other_jobs(spark, tmp_path, store_path, delivery):
    totals_path = f"{tmp_path}/totals"
    journal.load_files(spark, delivery(a={1: 11, 2: 21, 3: 31}), store_path)
    store.refresh_totals(spark, delivery(other={1: 17}), store_path, totals_path)
    undo_rows = (
        journal.undo_files(spark, store_path, ("a",)).orderBy("row_key").collect()
    )
    assert [row.outcome for row in undo_rows] == ["kept", "restored", "deleted"]
    incremental_df = store.refresh_totals(spark, delivery(), store_path, totals_path)
    recomputed_df = store.refresh_totals(
        spark, delivery(), store_path, f"{tmp_path}/afresh"
    )
    assert_rows(incremental_df, collect_sorted_rows(recomputed_df))
    assert_rows(read_store(spark, store_path), rows(INITIAL_STATE | {1: 17}))
    store.replace_store(spark, delivery(a={1: 1}), store_path)
    with pytest.raises(FileNotFoundError, match="no journal"):
        journal.undo_files(spark, store_path, ("a",))


def test_failed_undo_leaves_store_unchanged_and_can_be_retried(
    spark, tmp_path, delivery
):
    path = f"{tmp_path}/store"
    journal.load_files(spark, delivery(a={1: 11}, b={1: 12, 2: 22}), path)
    with pytest.raises(SimulatedFailure), stop_before_commit("store"):
        journal.undo_files(spark, path, ("b",))
    assert_rows(read_store(spark, path), rows({1: 12, 2: 22}))
    journal.undo_files(spark, path, ("b",))
    assert_rows(read_store(spark, path), rows({1: 11}))
