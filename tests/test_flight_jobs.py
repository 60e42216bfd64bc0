"""Tests for the raw flight file and flight store jobs, using hand-computed expected results."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import (
    CSV_HEADER,
    append_rows,
    csv_line,
    field_texts,
    make_flight,
    number_lines,
    read_output_lines,
    stored_row,
    write_text_files,
)
from wordwing.jobs import connections, flights, store
from wordwing.sources.delivery import open_quarantine
from wordwing.sources.flight_store import open_store, read_store

# Synthetic CSV line, deliberately truncated.
MALFORMED_LINE = "2008,1,cut"


def delivery(directory, *records):
    return write_text_files(
        directory, flights=[CSV_HEADER, *map(csv_line, records), MALFORMED_LINE]
    )


def read_rejected_values(output_dir, column="line"):
    part_files = sorted((output_dir / "_rejected").glob("part-*"))
    return [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[column].to_pylist()
    ]


def make_trip(day, **overrides):
    """Return two same-day legs that form one trip with a default total delay of 1."""
    first_leg = make_flight(delay=1, flight_date=day) | overrides
    return first_leg, make_flight(origin="AAA", dest="JFK", dep=1100, flight_date=day)


def test_two_leg_delay_requires_departure_strictly_after_arrival(spark, tmp_path):
    source = delivery(
        tmp_path / "in",
        make_flight(origin="ord", dest="aaa", arr=1000, delay="5.7"),
        make_flight(origin="AAA", dest="JFK", dep=1000, delay=9),
        make_flight(origin="AAA", dest="Jfk", dep=1001, delay=3),
        make_flight(origin="AAA", dest="JFK", dep=1002, delay=3, diverted="1.00"),
        make_flight(origin="ORD", dest="JFK", delay=100),
        make_flight(origin="JFK", dest="JFK", dep=1100, delay=100),
    )
    output_dir = tmp_path / "out"
    assert_rows(
        connections.two_leg_delay(spark, source, str(output_dir)), [(1, 8, 8.0, 8)]
    )
    assert read_output_lines(output_dir) == ["1\t8"]
    assert json.loads((output_dir / "_counters.json").read_text()) == {
        "n_pairs": 1,
        "total_delay": 8,
    }
    assert read_rejected_values(output_dir) == [MALFORMED_LINE]


def test_two_leg_date_range_includes_start_and_excludes_end(spark, tmp_path):
    days = [date(2007, 5, 31), date(2007, 6, 1), date(2008, 5, 31), date(2008, 6, 1)]
    invalid_day_trip = make_trip(date(2008, 2, 1), day_of_month=30)
    null_day_trip = make_trip(date(2008, 3, 1), day_of_month=None)
    legs = [leg for day in days for leg in make_trip(day)]
    source = delivery(tmp_path / "in", *legs, *invalid_day_trip, *null_day_trip)
    assert_rows(
        connections.two_leg_delay(spark, source, f"{tmp_path}/a"), [(2, 2, 1.0, 1)]
    )
    other_dest_df = connections.two_leg_delay(
        spark, source, f"{tmp_path}/b", dest="SFO"
    )
    assert_rows(other_dest_df, [(0, 0, None, None)])


def test_two_leg_delay_between_includes_both_bounds_and_counts_null_delays(
    spark, tmp_path
):
    days = [date(2007, 10, day) for day in range(2, 7)]
    source = delivery(
        tmp_path / "in",
        *make_trip(days[0], arr_delay_minutes=7, diverted=2),
        *make_trip(days[1], origin="ord"),
        *make_trip(days[3], arr_delay_minutes="NA"),
        *make_trip(days[4]),
    )
    connections.two_leg_delay_between(
        spark, source, f"{tmp_path}/out", days[0], days[3]
    )
    assert read_output_lines(tmp_path / "out") == ["2\t7\t3"]


def test_first_legs_are_exported_as_55_tab_separated_fields(spark, tmp_path):
    included = make_flight(origin_city_name='The "Field", XY')
    excluded = [
        make_flight(dest="JFK"),
        make_flight(dest=""),
        make_flight(origin="ord"),
        make_flight(cancelled=None),
    ]
    source = delivery(tmp_path / "in", included | {"dep_time": "0800.00"}, *excluded)
    connections.export_first_legs(spark, source, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["\t".join(field_texts(included))]


@pytest.mark.parametrize(
    "numeric_flag, months",
    [(False, "(1, 12),(2, -3),(10, 5)"), (True, "(1, 12),(2, -3)")],
)
def test_monthly_report_matches_between_files_and_store(
    spark, tmp_path, numeric_flag, months
):
    source = delivery(
        tmp_path / "in",
        make_flight(1, delay="10.00"),
        make_flight(2, delay="15.90", flight_month="01"),
        make_flight(3, delay=""),
        make_flight(4, delay=99, cancelled=1),
        make_flight(5, delay=99, flight_year=2007),
        make_flight(6, delay=5, flight_month=10, cancelled="1.00"),
        make_flight(7, delay=-7, flight_month=2),
        make_flight(8, delay=0, flight_month=2),
    )
    flights.carrier_monthly_report(
        spark, source, f"{tmp_path}/a", numeric_flag=numeric_flag
    )
    store.replace_store(spark, source, f"{tmp_path}/store")
    store.store_monthly_report(
        spark, f"{tmp_path}/store", f"{tmp_path}/b", 2008, numeric_flag
    )
    assert (
        read_output_lines(tmp_path / "a")
        == read_output_lines(tmp_path / "b")
        == [f"AIR-AA\t{months}"]
    )


def test_typed_load_appends_only_new_lines(spark, tmp_path):
    source = delivery(tmp_path / "in", make_flight(1), make_flight(1))
    table_path = f"{tmp_path}/typed"
    flights.load_typed(spark, source, table_path)
    write_text_files(
        tmp_path / "in", earlier=[csv_line(make_flight(2, flight_month=2))]
    )
    assert_rows(
        flights.load_typed(spark, source, table_path).select("flight_num"),
        [(1,), (1,), (2,)],
    )
    assert_rows(
        open_quarantine(spark, table_path).read().select("line_id", "line"),
        [(4, MALFORMED_LINE)],
    )
    assert list(tmp_path.glob("typed/data/*/flight_year=2008/flight_month=2"))


def test_typed_load_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path
):
    for month in (1, 2):
        source = delivery(tmp_path / str(month), make_flight(month))
        loaded_df = flights.load_typed(spark, source, f"{tmp_path}/typed")
    assert_rows(loaded_df.select("flight_num"), [(1,), (2,)])


def test_validation_quarantines_all_invalid_lines(spark, tmp_path):
    source = delivery(
        tmp_path / "in", make_flight(), make_flight(delay="NA"), make_flight(origin="")
    )
    flights.validate_files(spark, source, f"{tmp_path}/quarantine")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_id", "verdict"),
        [(1, "header"), (3, "bad_number"), (4, "missing_key"), (5, "field_count")],
    )


def test_deduplication_keeps_entire_latest_record_and_rejects_null_keys(
    spark, tmp_path
):
    correction = make_flight(1, delay=None, received_at=datetime(2008, 2, 1))
    records = [
        correction,
        correction,
        make_flight(2, flight_num=1, delay=5),
        make_flight(3, origin=None),
    ]
    source = append_rows(tmp_path, "flights", records)
    current_df = flights.keep_current_records(spark, source, f"{tmp_path}/out")
    assert len(current_df.columns) == 58
    assert_rows(
        current_df.select("record_id", "arr_delay_minutes", "n_versions"),
        [(1, None, 2)],
    )
    assert read_rejected_values(tmp_path / "out", "record_id") == [3]


@pytest.mark.usefixtures("as_if_huge")
def test_sort_by_carrier_orders_rows_across_part_files(spark, awkward_dir, tmp_path):
    flights.sort_by_carrier(spark, f"{awkward_dir}/flights.parquet", f"{tmp_path}/out")
    part_files = sorted(tmp_path.glob("out/part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [(row["unique_carrier"], row["pos"]) for row in rows]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)


OLD = make_flight(1, delay=10)
UNTOUCHED = make_flight(2, delay=20)
MOVED = make_flight(1, dest="BBB", delay=30, flight_year=2007)
NEW = make_flight(3, delay=40)


@pytest.fixture
def store_path(spark, tmp_path):
    export_path = append_rows(
        tmp_path, "flight_store", [stored_row(OLD), stored_row(UNTOUCHED)]
    )
    store.import_store(spark, export_path, f"{tmp_path}/store")
    return f"{tmp_path}/store"


@pytest.fixture
def corrections(tmp_path):
    return delivery(tmp_path / "in", make_flight(1, delay=11), MOVED, NEW)


def test_replace_store_overwrites_existing_rows(spark, store_path, corrections):
    assert_rows(
        store.replace_store(spark, corrections, store_path),
        map(stored_row, [MOVED, NEW]),
    )


def test_upsert_is_atomic_and_idempotent(spark, store_path, corrections):
    with stop_before_commit("store"), pytest.raises(SimulatedFailure):
        store.upsert_store(spark, corrections, store_path)
    assert_rows(read_store(spark, store_path), map(stored_row, [OLD, UNTOUCHED]))
    for _ in range(2):
        merged_df = store.upsert_store(spark, corrections, store_path)
        assert_rows(merged_df, map(stored_row, [MOVED, UNTOUCHED, NEW]))
    assert_rows(
        read_store(spark, store_path, year=2008), map(stored_row, [UNTOUCHED, NEW])
    )
    assert_rows(
        open_quarantine(spark, store_path).read().select("line"), [(MALFORMED_LINE,)]
    )


def test_read_store_prunes_partitions_by_year(spark, store_path, capsys):
    read_store(spark, store_path, year=2008).explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out


def test_unpack_store_rejects_malformed_rows(spark, tmp_path):
    source = delivery(tmp_path / "in", make_flight(1), make_flight(2, tail_num="a~~b"))
    store.replace_store(spark, source, f"{tmp_path}/store")
    typed_df = store.unpack_store(spark, f"{tmp_path}/store", f"{tmp_path}/out")
    assert_rows(
        typed_df.select("row_key", "flight_year"), [("2008-01-15_AA_ORD_1", 2008)]
    )
    assert read_rejected_values(tmp_path / "out", "row_key") == ["2008-01-15_AA_ORD_2"]


def test_refresh_totals_retracts_replaced_rows_only_once(
    spark, tmp_path, store_path, corrections
):
    def refresh():
        return store.refresh_totals(
            spark, corrections, store_path, f"{tmp_path}/totals"
        )

    assert_rows(refresh(), [("AA", 1, 2, 30, 2, 60)])
    assert_rows(refresh(), [("AA", 1, 2, 60, 2, 60)])
    store.upsert_store(
        spark, delivery(tmp_path / "other", make_flight(4, delay=1)), store_path
    )
    assert_rows(refresh(), [("AA", 1, 3, 61, 3, 61)])


def test_reconciliation_reuses_completed_load_of_same_files(spark, tmp_path):
    source = delivery(tmp_path / "in", make_flight(delay=1), make_flight(delay=4))
    path = f"{tmp_path}/store"
    for _ in range(2):
        assert_rows(
            store.reconcile_report(spark, source, path), [("AA", 1, 2, 2, 1, 4)]
        )
    assert open_store(spark, path).version() == 1
    write_text_files(tmp_path / "in", more=[csv_line(make_flight(delay=7))])
    assert_rows(store.reconcile_report(spark, source, path), [("AA", 1, 3, 4, 1, 7)])


def test_history_handles_replayed_and_out_of_order_batches(spark, tmp_path, store_path):
    updated = make_flight(1, delay=11)
    early_batch = append_rows(
        tmp_path / "early", "flight_csv", number_lines(map(csv_line, [OLD, updated]), 1)
    )
    late_batch = append_rows(
        tmp_path / "late", "flight_csv", number_lines(map(csv_line, [updated, OLD]), 3)
    )
    for source in (late_batch, early_batch, late_batch):
        history_df = store.record_history(
            spark, source, store_path, f"{tmp_path}/history"
        )

    def make_history_row(record, *version_fields):
        key, _, packed = stored_row(record)
        return key, version_fields[0], packed, *version_fields[1:]

    expected = [
        make_history_row(OLD, 1, None, 2),
        make_history_row(updated, 2, 2, 4),
        make_history_row(OLD, 3, 4, None),
    ]
    assert_rows(history_df, [*expected, make_history_row(UNTOUCHED, 1, None, None)])
