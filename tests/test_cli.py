"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.compare import assert_rows
from tests.samples import csv_line, make_flight, read_output_lines, write_text_files
from wordwing.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_job_runs_once_then_fails_on_existing_output(tmp_path, capsys):
    argv = [
        "count-words",
        write_text_files(tmp_path / "in", a=["b a b"]),
        f"{tmp_path}/out",
    ]
    main(argv)
    assert read_output_lines(tmp_path / "out") == ["a\t1", "b\t2"]
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 1
    assert "exists already" in capsys.readouterr().err


def test_dates_and_options_are_passed_to_job(tmp_path):
    day = date(2009, 3, 4)
    legs = [
        make_flight(1, "SFO", flight_date=day),
        make_flight(2, "AAA", "JFK", 1100, flight_date=day),
    ]
    source = write_text_files(tmp_path / "in", a=map(csv_line, legs))
    output = f"{tmp_path}/out"
    main(
        [
            "two-leg-delay-between",
            source,
            output,
            "2009-03-01",
            "2009-03-04",
            "--origin",
            "SFO",
        ]
    )
    assert read_output_lines(output) == ["1\t0\t0"]


def test_stream_processes_available_files_and_result_can_be_saved(spark, tmp_path):
    source = write_text_files(tmp_path / "in", a=["x"], b=["x"])
    output = f"{tmp_path}/out"
    main(["follow-word-counts", source, output, "--files-per-batch", "1"])
    main(["read-word-counts", output, "--save", f"{tmp_path}/saved"])
    assert_rows(spark.read.parquet(f"{tmp_path}/saved"), [("x", 2)])


def test_queries_are_resolved_by_name(sample_dir, capsys):
    main(["query", "delays.worst_routes", sample_dir])
    assert "avg_others" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "nothing", sample_dir])
    assert "no query 'nothing'" in capsys.readouterr().err
