"""Tests for the text and CSV readers, output publishing and keyed tables."""

import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import (
    CSV_HEADER,
    csv_line,
    make_flight,
    create_df,
    number_lines,
    write_text_files,
)
from tests.settings import session_settings
from wordwing.sources import files, flight_csv, keyed_table
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import publish_table, write_parquet


@pytest.mark.parametrize("split_bytes", ["150", "1000000"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    contents = {
        name: [f"{name} line {n}" for n in range(1, 41)] for name in ("b", "a", "c d+%")
    }
    source = write_text_files(tmp_path, empty=[], **contents)
    ordered_rows = [
        (f"file:{tmp_path}/{name}.txt", position, line)
        for name in sorted(contents)
        for position, line in enumerate(contents[name], 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_lines(spark, source, numbered=True)
        assert_rows(
            lines_df, [(line_id, *row) for line_id, row in enumerate(ordered_rows, 1)]
        )


def reference_parse_line(line):
    """Parse a CSV line one field at a time and return ``(problem, fields)``."""
    fields, remaining = [], line + ","
    while remaining:
        match = re.match(r'"((?:[^"]|"")*)",|([^",]*),', remaining)
        if not match:
            return "bad_quoting", None
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        remaining = remaining[match.end() :]
    if len(fields) != 55:
        return "field_count" if line else "blank", None
    return "header" if fields[0] == "flight_year" else None, fields


def test_csv_parsing_matches_reference_parser(spark):
    # Fuzz with synthetic lines full of characters that CSV parsers often mishandle.
    rng = random.Random(1)
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "#",
        "\t",
        "\r",
        "é",
        *flight_csv.PARSER_UNSUPPORTED_CHARS,
    ]

    def random_field():
        text = "".join(rng.choices(alphabet, k=rng.randrange(4)))
        return text if rng.random() < 0.4 else '"' + text.replace('"', '""') + '"'

    lines = ["", CSV_HEADER, '"' + 'a""' * 50_000 + '"' + "," * 54, "a," * 50_000]
    lines += [
        f"{random_field()},{random_field()}{',' * 53}{random_field()}"
        for _ in range(3000)
    ]
    parsed_df = flight_csv.parse_lines(
        create_df(spark, "flight_csv", number_lines(lines))
    )
    expected = [
        (line_id, *reference_parse_line(line)) for line_id, line in enumerate(lines, 1)
    ]
    assert_rows(parsed_df.select("line_id", "problem", "fields"), expected)


def test_numbers_are_truncated_and_invalid_values_become_null(spark, tmp_path):
    cases = {"15.90": 15, "-3.70": -3, "0835": 835, "-0.5": 0, "999999999.9": 999999999}
    cases |= dict.fromkeys(
        ["", "NA", "NaN", "1,204", " 7", "+7", "7.", "1e3", "1234567890", "٣"]
    )
    lines = [csv_line(make_flight(delay=text, tail_num=f"[{text}]")) for text in cases]
    typed_df = flight_csv.read_flight_csv(
        spark, write_text_files(tmp_path, f=[CSV_HEADER, "cut", *lines])
    )
    expected = [(f"[{text}]", value) for text, value in cases.items()]
    assert_rows(typed_df.select("tail_num", "arr_delay_minutes"), expected)


def test_only_valid_iso_dates_are_parsed(spark, tmp_path):
    cases = dict.fromkeys(
        ["2007-02-29", "2008-1-05", "2008-01", "2008-01-05 ", "0000-01-01"]
    )
    cases["2008-02-29"] = date(2008, 2, 29)
    lines = [
        csv_line(make_flight(tail_num=text) | {"flight_date": text}) for text in cases
    ]
    typed_df = flight_csv.read_flight_csv(spark, write_text_files(tmp_path, f=lines))
    assert_rows(typed_df.select("tail_num", "flight_date"), cases.items())


@pytest.mark.parametrize(
    "line, problem",
    [("a,b", "field_count"), (csv_line(make_flight(delay="NA")), "bad_number")],
)
def test_strict_mode_fails_on_first_malformed_record(spark, tmp_path, line, problem):
    source = write_text_files(tmp_path, good=[CSV_HEADER, csv_line(make_flight())])
    assert flight_csv.read_flight_csv(spark, source, strict=True).count() == 1
    write_text_files(tmp_path, bad=[line])
    with pytest.raises(PySparkException, match=f"{problem}: .*bad.txt"):
        flight_csv.read_flight_csv(spark, source, strict=True).count()


def test_publish_raises_and_preserves_existing_output(spark, tmp_path):
    output = write_text_files(tmp_path / "out", keep=["precious"])
    with pytest.raises(FileExistsError):
        publish_table(spark.range(3), output)
    assert [path.name for path in Path(output).iterdir()] == ["keep.txt"]


def test_failed_run_leaves_no_output_and_can_be_retried(spark, tmp_path):
    output = tmp_path / "with space" / "out"
    with pytest.raises(SimulatedFailure), files.new_output(
        spark, str(output)
    ) as staging_path:
        write_parquet(spark.range(3), staging_path)
        raise SimulatedFailure
    assert not output.exists()
    assert_rows(publish_table(spark.range(2), str(output)), [(0,), (1,)])


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"], partition_by=["part"])


def rows(spark, *values):
    return spark.createDataFrame(values, "key string, part int, value int")


def test_upsert_replaces_all_rows_for_key_across_partitions(spark, table):
    table.upsert(rows(spark, ("a", 1, 1), ("a", 1, 2), ("b", None, 3)), origin="first")
    table.upsert(rows(spark, ("a", 2, 4)), batch=7)
    assert_rows(table.read(), [("a", 2, 4), ("b", None, 3)])
    assert_rows(table.read().filter("part = 1"), [])
    assert table.read(version=1).count() == 3
    assert table.notes() == {"origin": "first", "batch": 7}
    assert_rows(table.keys_upserted_since(1), [("a",)])

    table.replace(rows(spark, ("c", 1, 5)))
    assert_rows(table.read(), [("c", 1, 5)])
    assert table.keys_upserted_since(1) is None
    # One folder each for the initial rows, the upsert, and the compaction its size triggered.
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize("change_share", [0, 1000])
def test_compacting_change_folders_preserves_rows(
    spark, table, monkeypatch, change_share
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SHARE", change_share)
    expected = {}
    for batch_id, keys in enumerate(["abc", "bd", "de", "af", "eg"]):
        updates = {key: (key, batch_id % 2, batch_id) for key in keys}
        table.upsert(rows(spark, *updates.values()))
        expected |= updates
        assert table.version() == batch_id + 1
        assert len(table.commit().changes) < 3
    assert_rows(table.read(), expected.values())


def test_uncommitted_write_is_not_visible(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1, 1)))
    for write in (table.replace, table.upsert):
        with stop_before_commit("table"), pytest.raises(SimulatedFailure):
            write(rows(spark, ("a", 1, 2)))
    assert_rows(table.read(), [("a", 1, 1)])
