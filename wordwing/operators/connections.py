"""Same-day connections between flights.

Two flights connect if they share ``flight_date`` and the second departs from the first's
destination, the ``stop``, with ``dep_time`` strictly greater than the first's ``arr_time``. Times
are compared as hhmm integers, so an arrival after midnight counts as early; see ``layovers`` for
analyses based on actual timestamps.

The number of pairs is quadratic in the traffic, so aggregations never enumerate them. Flights are
pre-aggregated to a timeline with one row per date, stop and clock time, and a running sum gives the
earlier arrivals for each departure. Window size is bounded by the minutes in a day, however busy
the airport.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordwing.functions.clock import month_start
from wordwing.functions.numeric import (
    all_not_null,
    zero_if_null,
    sum_or_zero,
    sums,
    integer_divide,
)
from wordwing.operators.flights import ORD_TO_JFK, Market, flown
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import salted_join, tiled_join

STOP_DAY_KEY = ("flight_date", "stop")
STOP_TIME_KEY = (*STOP_DAY_KEY, "time")


def tag_legs(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Return the flights that can start (``leg`` 1) or end (``leg`` 2) a trip with one ``stop``.

    Airport codes are compared case-sensitively. Direct flights are excluded.
    """
    from_origin = F.col("origin") == origin
    to_dest = F.col("dest") == dest
    return flights.filter(from_origin != to_dest).withColumns(
        {
            "leg": F.when(from_origin, 1).otherwise(2),
            "stop": F.when(from_origin, F.col("dest")).otherwise(F.col("origin")),
        }
    )


def get_market_legs(flights: DataFrame, market: Market = ORD_TO_JFK) -> DataFrame:
    """Return the tagged legs flown in a market's period, ignoring the case of airport codes."""
    return tag_legs(flown(flights, market), *market.codes)


def to_leg_movements(legs: DataFrame) -> DataFrame:
    """Add each leg's direction (``arriving``) and ``time`` at its stop."""
    arriving = F.col("leg") == 1
    time = F.when(arriving, F.col("arr_time")).otherwise(F.col("dep_time"))
    return legs.withColumns({"arriving": arriving, "time": time})


def to_hub_movements(flights: DataFrame) -> DataFrame:
    """Unpivot each flight between two different airports into an arrival and a departure row.

    ``far_end`` is the airport at the other end of the flight.
    """
    movements = F.stack(
        F.lit(2),
        *(F.lit(True), "dest", "arr_time", "origin"),
        *(F.lit(False), "origin", "dep_time", "dest"),
    )
    valid_flights = flights.filter(F.col("origin") != F.col("dest"))
    return valid_flights.select(
        "*", movements.alias("arriving", "stop", "time", "far_end")
    )


def build_timeline(movements: DataFrame) -> DataFrame:
    """Aggregate arrivals (``in``) and departures (``out``) per date, stop and time.

    For each direction, ``n`` counts the flights, ``timed`` counts those with a non-null delay, and
    ``delay`` sums their delays. Also supports streaming DataFrames.
    """
    measures = []
    for direction, condition in (
        ("in", F.col("arriving")),
        ("out", ~F.col("arriving")),
    ):
        delay = F.when(condition, F.col("arr_delay_minutes"))
        measures += [
            F.count_if(condition).alias(f"n_{direction}"),
            F.count(delay).alias(f"timed_{direction}"),
            sum_or_zero(delay).alias(f"delay_{direction}"),
        ]
    return movements.filter(all_not_null("time")).groupBy(*STOP_TIME_KEY).agg(*measures)


def _preceding_window(time_order: Column) -> WindowSpec:
    """Return a window over the rows of a stop's daily timeline strictly before the current row."""
    day_window = Window.partitionBy(*STOP_DAY_KEY).orderBy(time_order)
    return day_window.rowsBetween(Window.unboundedPreceding, -1)


def aggregate_connections(timeline: DataFrame, *by: Column | str) -> DataFrame:
    """Compute ``n_pairs`` and ``total_delay`` for each group that has connections on a timeline.

    A pair with either delay missing is counted but adds no delay. Without ``by``, returns one row.
    """
    n_in, timed_in, delay_in = (
        F.sum(name).over(_preceding_window(F.col("time")))
        for name in ("n_in", "timed_in", "delay_in")
    )
    pairs = timeline.withColumns(
        {
            "n_pairs": n_in * F.col("n_out"),
            "total_delay": delay_in * F.col("timed_out")
            + timed_in * F.col("delay_out"),
        }
    )
    return (
        pairs.filter(F.col("n_pairs") > 0)
        .groupBy(*by)
        .agg(*(sum_or_zero(name).alias(name) for name in ("n_pairs", "total_delay")))
    )


def with_avg_delay(totals: DataFrame, count_col: str = "n_pairs") -> DataFrame:
    """Add ``avg_delay``, the exact mean; null if the count is zero."""
    return totals.withColumn("avg_delay", F.try_divide("total_delay", count_col))


def with_truncated_avg_delay(totals: DataFrame) -> DataFrame:
    """Add ``avg_whole``, the mean truncated to whole minutes; null if there are no pairs."""
    return totals.withColumn("avg_whole", integer_divide("total_delay", "n_pairs"))


def two_leg_totals(legs: DataFrame, *by: Column | str) -> DataFrame:
    """Count two-leg trips and sum their delay, overall or per group."""
    return aggregate_connections(build_timeline(to_leg_movements(legs)), *by)


def rank_stopovers(legs: DataFrame) -> DataFrame:
    """Rank stopover airports within each month by ascending average two-leg delay."""
    rank_window = Window.partitionBy("month_start").orderBy("avg_delay", "stop")
    totals = with_avg_delay(two_leg_totals(legs, month_start(), "stop"))
    return totals.withColumn("rank", F.row_number().over(rank_window))


def aggregate_hub_connections(flights: DataFrame) -> DataFrame:
    """Aggregate connections per airport and month, across all origins and destinations."""
    return with_avg_delay(
        aggregate_connections(
            build_timeline(to_hub_movements(flown(flights))), "stop", month_start()
        )
    )


def build_two_leg_trips(legs: DataFrame) -> DataFrame:
    """Return every two-leg trip with its legs' record ids and their combined ``delay``."""
    first_legs, second_legs = (
        legs.filter(F.col("leg") == leg).select(
            *STOP_DAY_KEY,
            time_col,
            F.col("record_id").alias(f"{prefix}_id"),
            F.col("arr_delay_minutes").cast("bigint").alias(f"{prefix}_delay"),
        )
        for leg, prefix, time_col in (
            (1, "first", "arr_time"),
            (2, "second", "dep_time"),
        )
    )
    trips = tiled_join(first_legs, second_legs, STOP_DAY_KEY).filter(
        F.col("dep_time") > F.col("arr_time")
    )
    delay = F.col("first_delay") + F.col("second_delay")
    return trips.select("first_id", "second_id", *STOP_DAY_KEY, delay.alias("delay"))


def find_next_connections(legs: DataFrame) -> DataFrame:
    """For each first leg, count the connecting second legs and find the earliest one.

    Duplicate records count once. The result depends only on date, stop and arrival time, so it is
    computed on the timeline and then joined back to the first legs.
    """
    movements = materialize(
        to_leg_movements(legs)
        .select(*STOP_TIME_KEY, "arriving", "record_id", "arr_delay_minutes")
        .distinct()
    )
    is_departure = ~F.col("arriving")
    departure = F.when(is_departure, F.struct("time", "record_id", "arr_delay_minutes"))
    following_window = _preceding_window(F.col("time").desc())
    next_departures = (
        movements.groupBy(*STOP_TIME_KEY)
        .agg(
            F.count_if("arriving").alias("n_rows"),
            F.count_if(is_departure).alias("n_options"),
            F.min(departure).alias("next"),
        )
        .filter(all_not_null("time"))
        .withColumns(
            {
                "n_options": F.sum("n_options").over(following_window),
                "next": F.min("next").over(following_window),
            }
        )
        .filter(F.col("n_rows") > 0)
        .drop("n_rows")
    )
    delay = F.col("arr_delay_minutes").cast("bigint") + F.col("next.arr_delay_minutes")
    return salted_join(
        movements.filter("arriving"), next_departures, STOP_TIME_KEY, "left"
    ).select(
        F.col("record_id").alias("first_id"),
        *STOP_DAY_KEY,
        zero_if_null("n_options").alias("n_options"),
        F.col("next.record_id").alias("second_id"),
        F.col("next.time").alias("second_dep_time"),
        delay.alias("delay"),
    )


def aggregate_three_leg_trips(
    flights: DataFrame, market: Market = ORD_TO_JFK
) -> DataFrame:
    """Count trips via two different stops and sum their delay, per month.

    The number of trips through a middle leg is the number of earlier first legs times the number
    of later last legs. Both counts come from the timeline.
    """
    origin, dest = F.col("origin"), F.col("dest")
    middle_legs = (
        flown(flights, market)
        .filter(
            ~origin.isin(*market.codes) & ~dest.isin(*market.codes) & (origin != dest)
        )
        .filter(all_not_null("dep_time", "arr_time"))
        .groupBy("flight_date", "origin", "dep_time", "dest", "arr_time")
        .agg(F.count("*").alias("n"), F.sum("arr_delay_minutes").alias("delay"))
    )
    timeline = build_timeline(to_leg_movements(get_market_legs(flights, market)))
    departure_keys = ["flight_date", "origin", "dep_time"]
    arrival_keys = ["flight_date", "dest", "arr_time"]
    inbound = _cumulative_leg_totals(
        timeline, middle_legs.select(*departure_keys), "in", F.col("time")
    )
    outbound = _cumulative_leg_totals(
        timeline, middle_legs.select(*arrival_keys), "out", F.col("time").desc()
    )

    n_in = F.col("n_in")
    n = F.col("n")
    n_out = F.col("n_out")
    delay = F.col("delay_in") * n * n_out + n_in * (
        F.col("delay") * n_out + n * F.col("delay_out")
    )
    totals = (
        middle_legs.join(inbound.hint("merge"), departure_keys)
        .join(outbound.hint("merge"), arrival_keys)
        .withColumns({"n_trips": n_in * n * n_out, "total_delay": delay})
        .groupBy(month_start())
        .agg(*sums("n_trips", "total_delay"))
    )
    return with_avg_delay(totals, "n_trips")


def _cumulative_leg_totals(
    timeline: DataFrame, probes: DataFrame, direction: str, time_order: Column
) -> DataFrame:
    """Sum one direction's flights and delay strictly before each probe in ``time_order``.

    ``probes`` has date, airport and time columns, in that order.
    """
    measures = [f"n_{direction}", f"delay_{direction}"]
    return (
        timeline.unionByName(probes.toDF(*STOP_TIME_KEY), allowMissingColumns=True)
        .groupBy(*STOP_TIME_KEY)
        .agg(*sums(*measures))
        .withColumns(
            {name: F.sum(name).over(_preceding_window(time_order)) for name in measures}
        )
        .filter(F.col(measures[0]) > 0)
        .toDF(*probes.columns, *measures)
    )
