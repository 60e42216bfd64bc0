"""Check the stream-stream event join against the batch join, with restarts and late events."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import stop_before_commit
from tests.samples import append_rows, make_edge_case_tables
from tests.settings import session_settings
from wordwing.queries.streams import UNBOUNDED_WATERMARK_DELAY, EVENT_PAIRS_SQL
from wordwing.streaming import events
from wordwing.streaming.runner import Pace


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that appends a file of events and runs the job on all available data.

    The session time zone is set far from UTC.
    """

    def append_and_run(rows, watermark_delay, **options):
        source = append_rows(tmp_path, "events", rows)
        output = f"{tmp_path}/out"
        query = events.follow_event_pairs(
            spark, source, source, output, watermark_delay, **options
        )
        query.awaitTermination()
        return query.lastProgress

    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield append_and_run


def test_matches_batch_join_after_restart(spark, tmp_path, deliver):
    rows = make_edge_case_tables()["events"]
    deliver(rows[0::3], UNBOUNDED_WATERMARK_DELAY)
    with pytest.raises(StreamingQueryException), stop_before_commit("late"):
        deliver(rows[1::3], UNBOUNDED_WATERMARK_DELAY)
    deliver(rows[2::3], UNBOUNDED_WATERMARK_DELAY, pace=Pace(files_per_batch=1))
    assert_matches_sql(
        events.read_event_pairs(spark, f"{tmp_path}/out"), tmp_path, EVENT_PAIRS_SQL
    )
    assert events.read_late_events(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(ValueError, match="began with 4 lanes"):
        deliver([], UNBOUNDED_WATERMARK_DELAY, lanes=2)


def test_expired_days_are_evicted_from_state_and_late_events_are_reported(
    spark, tmp_path, deliver
):
    def make_view_and_purchase(event_id, user_id, day, hour):
        ts = datetime(2024, 1, day, hour)
        return [
            (event_id, ts, user_id, "view", 1.0),
            (-event_id, ts, user_id, "purchase", 2.0),
        ]

    def run_and_count_state_rows(rows):
        return deliver(rows, "6 hours", lanes=1).stateOperators[0].numRowsTotal

    assert (
        run_and_count_state_rows(
            make_view_and_purchase(1, 7, 1, 10) + make_view_and_purchase(2, 8, 2, 5)
        )
        == 4
    )
    assert (
        run_and_count_state_rows(
            make_view_and_purchase(3, 7, 1, 9) + make_view_and_purchase(4, 8, 2, 6)
        )
        == 4
    )
    late_events = make_view_and_purchase(5, 7, 1, 8) + make_view_and_purchase(
        6, 7, 1, 23
    )
    assert (
        run_and_count_state_rows(late_events + make_view_and_purchase(7, 8, 2, 0)) == 6
    )
    pairs_df = events.read_event_pairs(spark, f"{tmp_path}/out").select(
        "view_id", "purchase_id"
    )
    assert_rows(pairs_df, [(3, -1), (2, -4), (7, -2), (7, -4)])
    assert_rows(events.read_late_events(spark, f"{tmp_path}/out"), late_events)


def test_every_event_is_fully_joined_or_reported_late(spark, tmp_path, deliver):
    rng = random.Random(8)

    def make_event(event_id):
        ts = datetime(2024, 1, 1) + timedelta(
            days=event_id // 60, hours=rng.uniform(-72, 24)
        )
        return event_id, ts, rng.randrange(2), rng.choice(["view", "purchase"]), 1.0

    rows = list(map(make_event, range(300)))
    for start in range(0, 240, 60):
        append_rows(tmp_path, "events", rows[start : start + 60])
    deliver(rows[240:], "2 hours", pace=Pace(files_per_batch=1))
    late_events = collect_sorted_rows(events.read_late_events(spark, f"{tmp_path}/out"))
    append_rows(
        tmp_path / "in_time", "events", [row for row in rows if row not in late_events]
    )
    pairs_df = events.read_event_pairs(spark, f"{tmp_path}/out")
    assert len(late_events) > 10
    assert_matches_sql(pairs_df, tmp_path / "in_time", EVENT_PAIRS_SQL)
