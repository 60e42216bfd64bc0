"""Tests that streams match batch results despite out-of-order data, failures and replays."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stop_before_commit
from tests.samples import append_rows, make_edge_case_tables, write_text_files
from wordwing.jobs import editable_index
from wordwing.jobs.store import import_store
from wordwing.queries import streams
from wordwing.queries.index import EDITED_INDEX_SQL
from wordwing.streaming import flights, text
from wordwing.streaming.runner import STATE_STORE_PROVIDER_KEY, Pace

TABLES = make_edge_case_tables()


class StreamingCase(NamedTuple):
    source: str
    follow: Callable
    read: Callable
    sql: str
    stopped_at: str


def follow_alerts(spark, source, output, pace):
    saved_searches_path = source.replace("doc_edits", "saved_searches")
    return text.follow_alerts(spark, source, saved_searches_path, output, pace)


def follow_edits(spark, source, output, pace):
    if not Path(output).exists():
        editable_index.create_index(
            spark, source.replace("doc_edits", "doc_lines"), output
        )
    return text.follow_edits(spark, source, output, pace)


def follow_store(spark, source, output, pace):
    import_store(spark, source.replace("flight_csv", "flight_store"), output)
    return flights.follow_store(spark, source, output, pace)


CASES = [
    StreamingCase(
        "text_lines",
        text.follow_word_counts,
        text.read_word_counts,
        streams.STREAMED_WORD_COUNTS_SQL,
        stopped_at="counts",
    ),
    StreamingCase(
        "doc_lines",
        text.follow_index,
        text.read_followed_index,
        streams.STREAMED_INDEX_SQL,
        stopped_at="index",
    ),
    StreamingCase(
        "doc_edits",
        follow_edits,
        editable_index.read_index,
        EDITED_INDEX_SQL,
        stopped_at="terms",
    ),
    StreamingCase(
        "doc_edits",
        follow_alerts,
        text.read_alerts,
        streams.ALERTS_SQL,
        stopped_at="seen",
    ),
    StreamingCase(
        "searches",
        text.follow_search_trends,
        text.read_search_trends,
        streams.SEARCH_TRENDS_SQL,
        stopped_at="trends",
    ),
    StreamingCase(
        "flights",
        flights.follow_carrier_months,
        flights.read_carrier_months,
        streams.CURRENT_CARRIER_MONTHS_SQL,
        stopped_at="current",
    ),
    StreamingCase(
        "flights",
        flights.follow_two_leg_totals,
        flights.read_two_leg_totals,
        streams.DAILY_TWO_LEG_TOTALS_SQL,
        stopped_at="totals",
    ),
    StreamingCase(
        "flights",
        flights.follow_airport_windows,
        flights.read_airport_windows,
        streams.AIRPORT_WINDOWS_SQL,
        stopped_at="seen",
    ),
    StreamingCase(
        "flight_csv",
        follow_store,
        flights.read_followed_store,
        streams.STREAMED_STORE_SQL,
        stopped_at="out",
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.follow.__name__)
def test_stream_is_exactly_once_after_mid_batch_failure(spark, tmp_path, case):
    output = str(tmp_path / "out")
    for name in TABLES.keys() - {case.source}:
        append_rows(tmp_path, name, TABLES[name])

    def append_and_process(chunk_index):
        source = append_rows(tmp_path, case.source, TABLES[case.source][chunk_index::3])
        case.follow(
            spark, source, output, pace=Pace(files_per_batch=1)
        ).awaitTermination()

    append_and_process(2)
    with stop_before_commit(case.stopped_at), pytest.raises(StreamingQueryException):
        append_and_process(0)
    append_and_process(1)
    assert_matches_sql(case.read(spark, output), tmp_path, case.sql)


def test_running_stream_updates_table_as_text_files_arrive(spark, tmp_path):
    source = write_text_files(tmp_path / "in", first=["a b a"])
    output = str(tmp_path / "out")
    query = text.follow_word_counts(
        spark, source, output, Pace(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert_rows(text.read_word_counts(spark, output), [("a", 2), ("b", 1)])
        write_text_files(tmp_path, second=["b c"])
        (tmp_path / "second.txt").rename(tmp_path / "in" / "second.txt")
        query.processAllAvailable()
        query.processAllAvailable()
        assert_rows(
            text.read_word_counts(spark, output), [("a", 2), ("b", 2), ("c", 1)]
        )
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_late_reports_are_written_to_side_output(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/flights.parquet"
    output = str(tmp_path / "out")
    flights.follow_airport_windows(spark, source, output).awaitTermination()
    late_rows = flights.read_late_reports(spark, output).collect()
    total_late = sum(
        row.n_late for row in flights.read_airport_windows(spark, output).collect()
    )
    assert total_late == 3 * len(late_rows) > 0
    assert all(
        (row.received_at - row.planned_at).total_seconds() > 48 * 3600
        for row in late_rows
    )
