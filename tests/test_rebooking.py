"""Tests for rebooking cancelled flights on days with many flights, cancellations and ties."""

import random
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tests.samples import append_rows, make_flight
from tests.settings import session_settings
from tests.traffic import traffic
from wordwing.plans import limits
from wordwing.queries import connections

N_FLIGHTS = 3000


@pytest.fixture
def busy_dir(tmp_path):
    rng = random.Random(7)

    def make_random_flight(number, day, cancelled):
        return make_flight(
            number,
            *(f"A{n}" for n in rng.sample(range(20), 2)),
            flight_date=date(2008, 1, day),
            cancelled=int(cancelled),
            crs_dep_time=f"{rng.randrange(25):02}00",
            dep_delay=rng.choice([-120, 0, 0, 1, 600, None]),
            actual_elapsed_time=rng.choice([0, 60, 60, 120, 400]),
            crs_elapsed_time=rng.choice([60, None]),
        )

    flights = [
        make_random_flight(n, 1 + (n % 10 == 0), rng.random() < 0.2)
        for n in range(N_FLIGHTS)
    ]
    append_rows(
        tmp_path,
        "flights",
        [*flights, make_random_flight(-1, 3, True), make_random_flight(-2, 4, False)],
    )
    return str(tmp_path)


def check_replacements(spark, data_dir):
    result_df = connections.cancelled_flight_rebooking(spark, data_dir)
    assert_matches_sql(result_df, data_dir, connections.REPLACEMENTS_SQL)


def test_rebooking_does_not_shuffle_candidate_pairs(spark, busy_dir):
    with traffic(spark) as shuffle_metrics:
        check_replacements(spark, busy_dir)
    assert shuffle_metrics["rows"] < 3 * N_FLIGHTS


def test_rebooking_matches_sql_when_one_day_exceeds_task_row_limit(spark, busy_dir):
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "1000"}):
        check_replacements(spark, busy_dir)
