"""Hand-computed boundary cases for connections, delay chains and replacement flights."""

from datetime import date, datetime

from tests.compare import assert_rows
from tests.samples import make_flight, create_df
from wordwing.operators import (
    connections,
    delays,
    layovers,
    markets,
    planned_connections,
    rebooking,
)

DAY = date(2008, 1, 15)
NEXT_DAY = date(2008, 1, 16)


def make_scheduled_flight(
    record_id, origin, dest, scheduled_dep, minutes=60, **overrides
):
    """Build a flight that departs at its scheduled hhmm time and takes its scheduled duration."""
    time_fields = {
        "crs_elapsed_time": minutes,
        "actual_elapsed_time": minutes,
        "dep_delay": 0,
    }
    return make_flight(
        record_id, origin, dest, crs_dep_time=scheduled_dep, **time_fields | overrides
    )


def test_three_leg_trips_require_strictly_later_departures_and_four_airports(spark):
    flights = [
        make_flight(1, "ORD", "AAA", arr=900, delay=1),
        make_flight(2, "AAA", "BBB", dep=900, arr=1000, delay=1000),
        make_flight(3, "AAA", "BBB", dep=901, arr=1000, delay=10),
        make_flight(4, "AAA", "ORD", dep=901, arr=1000),
        make_flight(5, "BBB", "JFK", dep=1000, delay=1000),
        make_flight(6, "BBB", "JFK", dep=1001, delay=100),
        make_flight(7, "BBB", "jfk", dep=1002, delay=200),
        make_flight(8, "ORD", "JFK", dep=1100),
    ]
    totals_df = connections.aggregate_three_leg_trips(
        create_df(spark, "flights", flights)
    )
    assert_rows(totals_df, [(date(2008, 1, 1), 2, 111 + 211, 161.0)])


def test_next_connection_is_earliest_with_ties_broken_by_lowest_id(spark):
    onward_legs = [(3, 1000), (5, 1001), (4, 1001), (4, 1001), (6, 1200)]
    flights = [make_flight(1, arr=1000, delay=10), make_flight(2, arr=1200)]
    flights += [
        make_flight(n, "AAA", "JFK", dep=dep_time, delay=n)
        for n, dep_time in onward_legs
    ]
    assert_rows(
        connections.find_next_connections(
            connections.get_market_legs(create_df(spark, "flights", flights))
        ),
        [(1, DAY, "aaa", 3, 4, 1001, 14), (2, DAY, "aaa", 0, None, None, None)],
    )


def test_layover_bounds_of_30_and_720_minutes_are_inclusive(spark):
    flights = [
        make_scheduled_flight(1, "ORD", "AAA", "1900", delay=1),
        make_scheduled_flight(2, "AAA", "JFK", "2029", delay=1000),
        make_scheduled_flight(3, "AAA", "JFK", "2025", dep_delay=5, delay=10),
        make_scheduled_flight(4, "AAA", "JFK", "0800", flight_date=NEXT_DAY, delay=100),
        make_scheduled_flight(
            5, "AAA", "JFK", "0801", flight_date=NEXT_DAY, delay=1000
        ),
    ]
    legs_df = connections.get_market_legs(create_df(spark, "flights", flights))
    assert_rows(
        layovers.aggregate_connections_within_layover(legs_df),
        [("aaa", 2, 1, 112, 375.0)],
    )


def test_planned_layover_bounds_of_30_and_180_minutes_are_inclusive(spark):
    flights = [
        make_scheduled_flight(1, "ORD", "AAA", "2100", arr_delay=1),
        make_scheduled_flight(2, "AAA", "BBB", "2229"),
        make_scheduled_flight(3, "AAA", "BBB", "2230"),
        make_scheduled_flight(4, "AAA", "BBB", "2230", dep_delay=1),
        make_scheduled_flight(
            5, "AAA", "BBB", "0100", flight_date=NEXT_DAY, cancelled=1
        ),
        make_scheduled_flight(6, "AAA", "BBB", "0101", flight_date=NEXT_DAY),
        make_scheduled_flight(7, "AAA", "ORD", "2300"),
        make_scheduled_flight(8, "AAA", "BBB", "2300", unique_carrier="BB"),
    ]
    totals_df = planned_connections.totals(create_df(spark, "flights", flights))
    assert_rows(totals_df, [("aaa", "AA", 3, 1, 1)])


def test_requests_with_unbounded_empty_and_reversed_date_ranges(spark):
    flights = [make_flight(1, delay=3), make_flight(2, "AAA", "JFK", dep=1100, delay=4)]
    matching_ranges = [(None, None), (DAY, NEXT_DAY), (DAY, None)]
    unmatched_ranges = [(None, DAY), (DAY, DAY), (NEXT_DAY, DAY)]
    requests = [
        (n, "ord", "JFK", *date_range)
        for n, date_range in enumerate(matching_ranges + unmatched_ranges)
    ]
    requests += [(6, None, "JFK", None, None), (7, "ORD", "ORD", None, None)]
    totals_df = markets.compute_request_totals(
        create_df(spark, "flights", flights),
        create_df(spark, "trip_requests", requests),
    )
    assert_rows(
        totals_df, [(n, 1, 7, 7.0) if n < 3 else (n, 0, 0, None) for n in range(8)]
    )


def test_delay_chain_ends_at_on_time_flight_or_route_gap(spark):
    legs = ["AB15", "BC20", "CD14", "DE30", "FG40", "GH50"]
    flights = [
        make_scheduled_flight(
            n, leg[0], leg[1], f"{n:02}00", tail_num="T", delay=int(leg[2:])
        )
        for n, leg in enumerate(legs)
    ]
    assert_rows(
        delays.find_delay_chains(create_df(spark, "flights", flights)),
        [(0, "T", DAY, "a", "c", 2, 35), (4, "T", DAY, "f", "h", 2, 90)],
    )


def test_replacements_are_ranked_by_arrival_then_leg_count_then_id(spark):
    flights = [
        *(
            make_scheduled_flight(n, "A", "Z", dep_time, cancelled=1)
            for n, dep_time in enumerate(["0800", "0831", "1101"], 1)
        ),
        make_scheduled_flight(11, "A", "S", "0830", 30),
        make_scheduled_flight(10, "a", "S", "0800"),
        make_scheduled_flight(12, "S", "Z", "0900"),
        make_scheduled_flight(13, "S", "Z", "0901"),
        make_scheduled_flight(14, "A", "S", "1000", 30),
        make_scheduled_flight(15, "S", "Z", "1100"),
        make_scheduled_flight(16, "A", "Z", "1100"),
        make_scheduled_flight(17, "A", "Z", "0800", 10),
        make_scheduled_flight(
            18,
            "A",
            "Z",
            "0800",
            flight_num=17,
            diverted=1,
            received_at=datetime(2008, 2, 1),
        ),
    ]
    assert_rows(
        rebooking.find_replacement_flights(create_df(spark, "flights", flights)),
        [(1, 10, 13, 61), (2, 16, None, 149), (3, None, None, None)],
    )
