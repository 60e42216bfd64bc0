"""Multi-leg itinerary analysis: fewest legs, earliest arrival and delay by leg count.

Each query runs on independent flight graphs, one per day or month. Flights are first reduced to
distinct hops (edges). A graph that fits in one task is solved there with NumPy in a single pass.
Larger graphs use iterative joins, one iteration per leg, with a checkpoint after each.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.arrays import encode_node_ids
from wordwing.functions.clock import month_start
from wordwing.functions.numeric import sums
from wordwing.operators.flights import ORD_TO_JFK, Market, flown
from wordwing.plans import limits
from wordwing.plans.scratch import in_join_order, materialize, materialize_and_measure
from wordwing.plans.skew import salted_join, split_by_group_size, tiled_join

UNREACHABLE = np.iinfo(np.int64).max
# Hops that share this key depart together, so they connect from the same inbound trips.
DEPARTURE_KEY = ["flight_date", "origin", "dep_time"]


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute all-pairs shortest path lengths, in legs, over each month's route graph."""
    routes = flown(flights).select(month_start(), "origin", "dest")
    small_groups, large_groups = split_by_group_size(
        routes.filter(F.col("origin") != F.col("dest")).distinct(), "month_start"
    )
    leg_counts = small_groups.groupBy("month_start").applyInArrow(
        _fewest_legs_in_task, "month_start date, origin string, dest string, n_legs int"
    )
    return (
        leg_counts
        if large_groups is None
        else leg_counts.unionByName(_fewest_legs_by_joins(large_groups))
    )


def _fewest_legs_in_task(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    airports, origins, dests = encode_node_ids(
        pa.Table.from_batches(batches), "origin", "dest"
    )
    for source in np.unique(origins):
        leg_counts = np.full(len(airports), -1, np.int32)
        frontier = np.array([source])
        for n_legs in count():
            leg_counts[frontier] = n_legs
            frontier = dests[(leg_counts[origins] == n_legs) & (leg_counts[dests] < 0)]
            if not frontier.size:
                break
        reachable = np.flatnonzero(leg_counts > 0)
        yield pa.record_batch(
            {
                "month_start": pa.repeat(key[0], len(reachable)),
                "origin": pa.repeat(airports[source], len(reachable)),
                "dest": airports.take(reachable),
                "n_legs": leg_counts[reachable],
            }
        )


def _fewest_legs_by_joins(routes: DataFrame) -> DataFrame:
    next_legs = routes.withColumnRenamed("origin", "stop")
    shortest_paths = routes.withColumn("n_legs", F.lit(1))
    for n_legs in count(1):
        frontier = shortest_paths.filter(F.col("n_legs") == n_legs).withColumnRenamed(
            "dest", "stop"
        )
        if frontier.isEmpty():
            return shortest_paths
        extended_paths = tiled_join(frontier, next_legs, ["month_start", "stop"]).drop(
            "stop"
        )
        extended_paths = extended_paths.filter(F.col("origin") != F.col("dest"))
        shortest_paths = materialize(
            shortest_paths.unionByName(
                extended_paths.withColumn("n_legs", F.lit(n_legs + 1))
            )
            .groupBy("month_start", "origin", "dest")
            .agg(F.min("n_legs").alias("n_legs"))
        )


def _filter_same_day_flights(flights: DataFrame, source: str) -> DataFrame:
    """Keep flights that arrive on their departure day, excluding those bound for ``source``."""
    return flights.filter(
        (F.col("arr_time") > F.col("dep_time")) & (F.col("dest") != source)
    )


def find_earliest_arrivals(
    flights: DataFrame, origin: str = ORD_TO_JFK.origin
) -> DataFrame:
    """Find each airport's earliest arrival from ``origin`` per day, and the fewest legs achieving it.

    Arriving earlier never rules out a connection, so each iteration only needs to track the
    earliest arrival time at every airport.
    """
    source = origin.lower()
    hops = (
        _filter_same_day_flights(flown(flights), source)
        .groupBy("flight_date", "origin", "dest", "dep_time")
        .agg(F.min("arr_time").alias("arr_time"))
    )
    small_groups, large_groups = split_by_group_size(hops, "flight_date")
    arrivals = small_groups.groupBy("flight_date").applyInArrow(
        lambda key, day_hops: _earliest_arrivals_in_task(key[0], day_hops, source),
        "flight_date date, airport string, arr_time int, n_legs int",
    )
    return (
        arrivals
        if large_groups is None
        else arrivals.unionByName(_earliest_arrivals_by_joins(large_groups, source))
    )


def _earliest_arrivals_in_task(
    flight_date: pa.Scalar, hops: pa.Table, source: str
) -> pa.Table:
    airports, origins, dests = encode_node_ids(hops, "origin", "dest")
    dep_times = hops["dep_time"].to_numpy()
    arr_times = hops["arr_time"].to_numpy()
    earliest = np.full(len(airports), UNREACHABLE)
    leg_counts = np.zeros(len(airports), np.int32)
    is_feasible = origins == airports.index(source).as_py()
    for n_legs in count(1):
        prev_earliest = earliest.copy()
        np.minimum.at(earliest, dests[is_feasible], arr_times[is_feasible])
        if (earliest == prev_earliest).all():
            break
        leg_counts[earliest < prev_earliest] = n_legs
        is_feasible = dep_times > earliest[origins]
    reachable = np.flatnonzero(leg_counts)
    return pa.table(
        {
            "flight_date": pa.repeat(flight_date, len(reachable)),
            "airport": airports.take(reachable),
            "arr_time": earliest[reachable].astype(np.int32),
            "n_legs": leg_counts[reachable],
        }
    )


def _earliest_arrivals_by_joins(hops: DataFrame, source: str) -> DataFrame:
    feasible_hops = hops.filter(F.col("origin") == source)
    earliest = None
    for n_legs in count(1):
        arrivals = feasible_hops.select(
            "flight_date",
            F.col("dest").alias("airport"),
            "arr_time",
            F.lit(n_legs).alias("n_legs"),
        )
        earliest = materialize(
            (arrivals if earliest is None else arrivals.union(earliest))
            .groupBy("flight_date", "airport")
            .agg(F.min(F.struct("arr_time", "n_legs")).alias("best"))
            .select("flight_date", "airport", "best.*")
        )
        improved = earliest.filter(F.col("n_legs") == n_legs).drop("n_legs")
        if improved.isEmpty():
            return earliest
        frontier = improved.toDF("flight_date", "origin", "ready")
        candidate_hops = salted_join(hops, frontier, ["flight_date", "origin"])
        feasible_hops = candidate_hops.filter(F.col("dep_time") > F.col("ready"))


def aggregate_delay_by_leg_count(
    flights: DataFrame, market: Market = ORD_TO_JFK
) -> DataFrame:
    """Compute a market's ``n_trips`` and their mean and minimum delay per day and leg count.

    A trip ends on first reaching the destination and never returns to the origin. There can be far
    too many trips to enumerate, so each hop tracks only their count, total delay and minimum delay.
    """
    source, target = market.codes
    hops = (
        _filter_same_day_flights(flown(flights, market), source)
        .filter(F.col("origin") != target)
        .groupBy("flight_date", "origin", "dest", "dep_time", "arr_time")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.sum("arr_delay_minutes").cast("double").alias("total"),
            F.min("arr_delay_minutes").cast("double").alias("least"),
        )
    )
    small_groups, large_groups = split_by_group_size(hops, "flight_date")
    trips = small_groups.groupBy("flight_date").applyInArrow(
        lambda key, day_hops: _aggregate_trips_in_task(
            key[0], day_hops, source, target
        ),
        "flight_date date, n_legs int, n double, total double, least double",
    )
    if large_groups is not None:
        trips = trips.unionByName(
            _aggregate_trips_by_joins(large_groups, source, target)
        )
    return trips.filter(F.col("n") > 0).select(
        "flight_date",
        "n_legs",
        F.col("n").alias("n_trips"),
        (F.col("total") / F.col("n")).alias("avg_delay"),
        F.col("least").cast("bigint").alias("min_delay"),
    )


def _assign_arrival_slots(
    hops: pa.Table, origins: np.ndarray, dests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map hops to slots, the 1-based dense ranks of each airport's arrival times.

    Returns each hop's arrival slot, and the last slot at its origin strictly before it departs.
    """
    dep_times = hops["dep_time"].to_numpy()
    arr_times = hops["arr_time"].to_numpy()
    # Pack airport and time into one sort key; an int32 time stays within half a stride.
    stride = 2**33
    arrival_keys = np.unique(dests * stride + arr_times)

    def find_slot(airport: np.ndarray, time: np.ndarray, side: str) -> np.ndarray:
        airport_offset = np.searchsorted(arrival_keys, airport * stride - stride // 2)
        return (
            np.searchsorted(arrival_keys, airport * stride + time, side)
            - airport_offset
        )

    return find_slot(dests, arr_times, "right"), find_slot(origins, dep_times, "left")


def _aggregate_trips_in_task(
    flight_date: pa.Scalar, hops: pa.Table, source: str, target: str
) -> pa.Table:
    airports, origins, dests = encode_node_ids(hops, "origin", "dest")
    hop_n, hop_total, hop_min = (
        hops[name].to_numpy() for name in ("n", "total", "least")
    )
    arr_slots, dep_slots = _assign_arrival_slots(hops, origins, dests)

    def aggregate_inbound(
        values: np.ndarray, ufunc: np.ufunc, identity: float
    ) -> np.ndarray:
        """For each hop, reduce ``values`` over the hops arriving at its origin before it departs."""
        slot_values = np.full((len(airports), arr_slots.max() + 1), identity)
        ufunc.at(slot_values, (dests, arr_slots), values)
        return ufunc.accumulate(slot_values, axis=1)[origins, dep_slots]

    is_first_leg = origins == airports.index(source).as_py()
    is_last_leg = dests == airports.index(target).as_py()
    n_trips = hop_n * is_first_leg
    total_delay = hop_total * is_first_leg
    min_delay = np.where(is_first_leg, hop_min, np.inf)
    completed = []
    while n_trips.any():
        completed.append(
            (
                n_trips[is_last_leg].sum(),
                total_delay[is_last_leg].sum(),
                min_delay[is_last_leg].min(initial=np.inf),
            )
        )
        n_inbound = aggregate_inbound(n_trips, np.add, 0.0)
        n_trips = n_inbound * hop_n
        total_delay = (
            aggregate_inbound(total_delay, np.add, 0.0) * hop_n + n_inbound * hop_total
        )
        min_delay = aggregate_inbound(min_delay, np.minimum, np.inf) + hop_min
    columns = dict(zip(("n", "total", "least"), np.reshape(completed, (-1, 3)).T))
    n_legs = np.arange(1, len(completed) + 1, dtype=np.int32)
    return pa.table(
        {
            "flight_date": pa.repeat(flight_date, len(completed)),
            "n_legs": n_legs,
            **columns,
        }
    )


def _trip_aggregates() -> list[Column]:
    return [*sums("n", "total"), F.min("least").alias("least")]


def _aggregate_trips_by_joins(hops: DataFrame, source: str, target: str) -> DataFrame:
    """Aggregate trips with iterative joins, partitioning the hops by departure key only once.

    Each iteration reads only the hops that depart after its earliest arrival.
    """
    frontier = hops.filter(F.col("origin") == source)
    completed = []
    with in_join_order(
        hops, DEPARTURE_KEY, limits.task_count(hops.sparkSession)
    ) as partitioned_hops:
        departure_keys = materialize(partitioned_hops.select(*DEPARTURE_KEY).distinct())
        for n_legs in count(1):
            arrivals, metrics = materialize_and_measure(
                frontier.groupBy("flight_date", "dest", "arr_time").agg(
                    *_trip_aggregates()
                ),
                rows=F.count("*"),
                earliest=F.min("arr_time"),
            )
            completed.append(
                arrivals.filter(F.col("dest") == target).withColumn(
                    "n_legs", F.lit(n_legs)
                )
            )
            if not metrics["rows"]:
                break
            departs_later = F.col("dep_time") > metrics["earliest"]
            frontier = _extend_trips(
                arrivals,
                departure_keys.filter(departs_later),
                partitioned_hops.filter(departs_later),
            )
    return (
        reduce(DataFrame.union, completed)
        .groupBy("flight_date", "n_legs")
        .agg(*_trip_aggregates())
    )


def _extend_trips(
    arrivals: DataFrame, departure_keys: DataFrame, hops: DataFrame
) -> DataFrame:
    """Extend trips by one leg, joining each hop to the totals of earlier ``arrivals`` at its origin."""
    airport_day_window = Window.partitionBy("flight_date", "origin").orderBy("dep_time")
    preceding_window = airport_day_window.rowsBetween(Window.unboundedPreceding, -1)
    inbound_totals = (
        arrivals.withColumnsRenamed({"dest": "origin", "arr_time": "dep_time"})
        .unionByName(departure_keys, allowMissingColumns=True)
        .repartition("flight_date", "origin")
        .groupBy(*DEPARTURE_KEY)
        .agg(*_trip_aggregates())
        .select(
            *DEPARTURE_KEY,
            F.sum("n").over(preceding_window).alias("n_before"),
            F.sum("total").over(preceding_window).alias("total_before"),
            F.min("least").over(preceding_window).alias("least_before"),
        )
        .filter(F.col("n_before") > 0)
    )
    return hops.join(inbound_totals.hint("merge"), DEPARTURE_KEY).withColumns(
        {
            "n": F.col("n_before") * F.col("n"),
            "total": F.col("total_before") * F.col("n")
            + F.col("n_before") * F.col("total"),
            "least": F.col("least_before") + F.col("least"),
        }
    )
