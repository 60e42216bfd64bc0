"""Tests that bulk trip requests are answered without an aggregate per market and day."""

from datetime import date, timedelta
from itertools import product

from tests.compare import assert_matches_sql
from tests.samples import append_rows, make_flight
from tests.traffic import traffic
from wordwing.queries import connections


def test_trips_are_aggregated_by_period_before_shuffle(spark, tmp_path):
    days = [date(2008, 1, 1) + timedelta(n) for n in range(20)]
    origins, dests = ([f"{prefix}{n}" for n in range(50)] for prefix in "AB")
    legs = [(origin, "HUB", 800, 900) for origin in origins]
    legs += [("HUB", dest, 1000, 1100) for dest in dests]
    schedule = enumerate(product(legs, days))
    append_rows(
        tmp_path,
        "flights",
        [make_flight(n, *leg, n % 7, flight_date=d) for n, (leg, d) in schedule],
    )
    requests = [(*market, None, None) for market in product(origins, dests)]
    requests += [
        ("A0", "B0", *period) for period in product([None, *days[1::2]], repeat=2)
    ]
    append_rows(
        tmp_path, "trip_requests", [(n, *request) for n, request in enumerate(requests)]
    )
    with traffic(spark) as metrics:
        result_df = connections.trip_request_delays(spark, str(tmp_path))
        assert_matches_sql(result_df, str(tmp_path), connections.TRIP_REQUESTS_SQL)
    assert metrics["rows"] < len(origins) * len(dests) * len(days)
