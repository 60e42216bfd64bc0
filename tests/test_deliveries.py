"""Tests for incremental loads, validated and strict loads, and scans with user-defined filters."""

import os

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows
from tests.samples import (
    CSV_HEADER,
    append_rows,
    csv_line,
    make_flight,
    number_lines,
    read_output_lines,
    stored_row,
    write_text_files,
)
from wordwing.cli import build_parser
from wordwing.jobs import connections, flights, store
from wordwing.operators.scans import Condition, Scan
from wordwing.sources.delivery import open_quarantine
from wordwing.sources.flight_store import open_store, read_store
from wordwing.streaming.flights import follow_store

# A synthetic CSV line that is deliberately truncated.
MALFORMED_LINE = "2008,1,cut"


def write_flight_files(directory, *records):
    return write_text_files(directory, flights=map(csv_line, records))


def create_store(spark, tmp_path, *records):
    export_path = append_rows(tmp_path, "flight_store", list(map(stored_row, records)))
    store.import_store(spark, export_path, f"{tmp_path}/store")
    return f"{tmp_path}/store"


def test_later_text_delivery_becomes_current_version(spark, tmp_path):
    old = make_flight(delay=11)
    new = make_flight(delay=22)
    first_source = write_flight_files(tmp_path / "z", make_flight(2), old)
    second_source = write_flight_files(tmp_path / "a", new)
    store_path = create_store(spark, tmp_path)
    for source in (first_source, second_source, first_source):
        history_df = store.record_history(
            spark, source, store_path, f"{tmp_path}/history"
        )
    key = stored_row(old)[0]
    assert_rows(
        history_df.filter(history_df.row_key == key),
        [(key, 1, stored_row(old)[2], 2, 3), (key, 2, stored_row(new)[2], 3, None)],
    )


def test_typed_loads_continue_line_ids_and_ingest_modified_files(spark, tmp_path):
    for directory, delay in (("a", 11), ("b", 22), ("a", 33), ("a", 33)):
        source = write_flight_files(tmp_path / directory, make_flight(delay=delay))
        loaded_df = flights.load_typed(spark, source, f"{tmp_path}/typed")
    assert_rows(
        loaded_df.select("line_id", "arr_delay_minutes"), [(1, 11), (2, 22), (3, 33)]
    )


def test_streamed_correction_replaces_row_loaded_from_text(spark, tmp_path):
    path = f"{tmp_path}/store"
    corrected = make_flight(delay=22)
    store.upsert_store(
        spark,
        write_flight_files(tmp_path / "in", make_flight(2), make_flight(delay=11)),
        path,
    )
    stream_source = append_rows(
        tmp_path, "flight_csv", number_lines([csv_line(corrected)])
    )
    follow_store(spark, stream_source, path).awaitTermination()
    assert_rows(read_store(spark, path), map(stored_row, [corrected, make_flight(2)]))


def test_same_size_file_edit_reloads_store(spark, tmp_path):
    for delay in (11, 99):
        source = write_flight_files(tmp_path / "in", make_flight(delay=delay))
        os.utime(source, (0, 0))
        report_df = store.reconcile_report(spark, source, f"{tmp_path}/store")
        assert_rows(report_df, [("AA", 1, 1, delay, 1, delay)])


def test_export_escapes_delimiters_inside_fields(spark, tmp_path):
    source = write_flight_files(
        tmp_path / "in", make_flight(origin_city_name="a\tb\\t")
    )
    legs_df = connections.export_first_legs(spark, source, f"{tmp_path}/out")
    fields = read_output_lines(tmp_path / "out")[0].split("\t")
    assert (len(fields), fields[12]) == (55, r"a\tb\\t")
    assert legs_df.first().origin_city_name == "a\tb\\t"


@pytest.mark.parametrize(
    "job",
    [
        connections.two_leg_delay,
        connections.export_first_legs,
        flights.carrier_monthly_report,
        flights.load_typed,
        store.replace_store,
        store.upsert_store,
    ],
)
def test_strict_job_fails_on_unparseable_value_and_writes_nothing(spark, tmp_path, job):
    source = write_flight_files(
        tmp_path / "in",
        make_flight(),
        make_flight(origin="ZZZ", flight_year=1999, delay="NA"),
    )
    with pytest.raises(PySparkException, match="bad_number: .*flights.txt"):
        job(spark, source, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


@pytest.fixture
def mixed_files(tmp_path):
    valid = [make_flight(1, delay=5), make_flight(2, delay=None, cancelled=1)]
    mostly_invalid = [
        make_flight(1, delay=6),
        make_flight(3, delay="NA"),
        make_flight(4, diverted=None),
    ]
    return write_text_files(
        tmp_path / "in",
        a=[CSV_HEADER, *map(csv_line, valid), MALFORMED_LINE],
        b=map(csv_line, mostly_invalid),
    )


def test_checked_load_accepts_files_up_to_max_bad_share_inclusive(
    spark, tmp_path, mixed_files
):
    path = create_store(spark, tmp_path, make_flight(1))
    for n_added in (1, 0):
        report_df = store.checked_load(spark, mixed_files, path, max_bad_share=0.25)
        expected = [(4, 1, 4, True, n_added, 2 - n_added), (3, 2, 6, False, 0, 0)]
        assert_rows(report_df.drop("file_name"), expected)
    expected_flights = [
        make_flight(1, delay=5),
        make_flight(2, delay=None, cancelled=1),
    ]
    assert_rows(read_store(spark, path), map(stored_row, expected_flights))
    quarantined_df = open_quarantine(spark, path).read().select("line_id", "problem")
    assert_rows(quarantined_df, [(4, "field_count"), (6, "bad_delay"), (7, "bad_flag")])


def test_strict_checked_load_reports_first_invalid_line(spark, tmp_path, mixed_files):
    path = create_store(spark, tmp_path, make_flight(1))
    with pytest.raises(ValueError, match="a.txt, line 4: field_count"):
        store.checked_load(spark, mixed_files, path, strict=True)
    assert open_store(spark, path).version() == 1


def test_scans_compare_strings_lexicographically_and_numbers_numerically(
    spark, tmp_path
):
    delays = {1: "9.90", 2: "15.00", 3: "NA"}
    records = [
        make_flight(record_id, delay=delay) for record_id, delay in delays.items()
    ]
    path = create_store(spark, tmp_path, *records, make_flight(4, tail_num="a~~b"))
    scans = {
        "text": Scan(
            [Condition("arr_delay_minutes", ">", "9")],
            ["arr_delay_minutes", "tail_num"],
        ),
        "number": Scan([Condition("arr_delay_minutes", "!=", 9)], []),
        "none": Scan([Condition("year_cell", "<", 2008)], ["dest"]),
    }
    make_key = "2008-01-15_AA_ORD_{}".format
    assert_rows(
        store.export_scans(spark, path, f"{tmp_path}/out", scans),
        [
            ("text", make_key(1), ["9.90", ""]),
            ("text", make_key(3), ["NA", ""]),
            ("number", make_key(2), []),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/_rejected").first().row_key == make_key(
        4
    )
    with pytest.raises(FileExistsError):
        store.export_scans(spark, path, f"{tmp_path}/out", scans)

    conditions = '[["arr_delay_minutes", ">=", 15]]'
    args = build_parser().parse_args(
        ["scan-store", path, "0", "9", "--conditions", conditions]
    )
    delayed_df = store.scan_store(spark, path, "0", "9", conditions=args.conditions)
    assert_rows(delayed_df.select("row_key"), [(make_key(2),)])


def test_rejects_unknown_fields_and_comparison_operators():
    with pytest.raises(ValueError, match="unknown field 'gate'"):
        Scan([], ["gate"])
    with pytest.raises(ValueError, match="unknown comparison '=='"):
        Condition("origin", "==", "ORD")


def test_change_log_lists_fields_changed_by_latest_record(spark, tmp_path):
    path = create_store(spark, tmp_path, make_flight(1), make_flight(2))
    changed = make_flight(2, dest="BBB", delay=4)
    source = write_flight_files(
        tmp_path / "in",
        make_flight(1, delay=9),
        make_flight(1),
        changed,
        make_flight(3),
    )
    assert_rows(
        store.log_changes(spark, source, path, f"{tmp_path}/log").drop("row_key"),
        [
            (2, "unchanged", []),
            (3, "update", ["dest", "arr_delay_minutes"]),
            (4, "insert", []),
        ],
    )
