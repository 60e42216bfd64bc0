"""Find the best same-day replacement for each cancelled flight, direct or with one stop.

The best option departing at or after a given minute is a running minimum per route and day, in
descending order of departure time. It is used both to pick the second leg for each first leg and
to pick the replacement for each cancelled flight, so pairs of legs are never enumerated.

A day that fits in one task is solved there without shuffling any options. Larger days are solved
with joins, which distribute the work across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.arrays import encode_node_ids, concat_ranges, batch_slices
from wordwing.functions.clock import minute_of_day
from wordwing.functions.numeric import all_not_null
from wordwing.operators.flights import (
    RECENCY_COLUMNS,
    is_operated_as_planned,
    lowercase_airport_codes,
)
from wordwing.plans.ordering import latest_per_key
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import fan_out_join, lookup_join, split_by_group_size
from wordwing.sources.schemas import FLIGHT_KEY_COLUMNS

ROUTE_DAY_KEYS = ["flight_date", "origin", "dest"]
# Approximate number of candidate first legs that a task evaluates per batch.
MAX_OPTIONS_PER_BATCH = 200_000
# Greater than any minute that can result from a report's 32-bit delay and duration.
MINUTE_SENTINEL = 2**34


def find_replacement_flights(flights: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``second_id`` of each cancelled flight's best replacement.

    A replacement departs no earlier than the cancelled flight's scheduled departure, and its second
    leg departs strictly after the first arrives. Options are ranked by earliest arrival, then fewest
    legs, then lowest IDs. ``extra_minutes`` is the delay relative to the original scheduled arrival.
    Only each flight's latest report is used.
    """
    reports = _current_reports_with_times(flights).filter(
        (F.col("cancelled") == 1) | all_not_null("lands")
    )
    small_days, large_days = split_by_group_size(reports, "flight_date")
    replacements = small_days.groupBy("flight_date").applyInArrow(
        _find_replacements_for_day,
        "record_id bigint, first_id bigint, second_id bigint, extra_minutes bigint",
    )
    return (
        replacements
        if large_days is None
        else replacements.union(_find_replacements_with_joins(large_days))
    )


class _Timetable:
    """One day's legs, indexed by arrival time, then ID. Index ``none`` is a sentinel for no leg."""

    def __init__(self, origins: np.ndarray, dests: np.ndarray, legs: pa.Table):
        dep_times, arr_times, ids = (
            legs[name].to_numpy().astype(np.int64)
            for name in ("leaves", "lands", "record_id")
        )
        self.none, self.dests = len(legs), dests
        self.lands = np.append(arr_times, MINUTE_SENTINEL)
        self.ids = np.append(ids, 0)
        self.by_origin = np.argsort(_encode_sort_key(origins, dep_times))
        self.at_origin = _encode_sort_key(origins, dep_times)[self.by_origin]
        routes, route_idx = np.unique_inverse(origins << 32 | dests)
        by_route = np.argsort(_encode_sort_key(route_idx, dep_times))
        self._routes = np.append(routes, 2**62)
        self._on_route = _encode_sort_key(route_idx, dep_times)[by_route]
        suffix_min = np.minimum.accumulate(
            (route_idx[by_route] << 32 | by_route)[::-1]
        )[::-1]
        self._best = np.append(suffix_min, -1)

    def best(
        self, origins: np.ndarray, dests: np.ndarray, ready_times: np.ndarray
    ) -> np.ndarray:
        """Return the index of the best leg on each route departing at or after its ready time."""
        route_keys = origins << 32 | dests
        route_idx = np.searchsorted(self._routes, route_keys)
        candidates = self._best[
            np.searchsorted(self._on_route, _encode_sort_key(route_idx, ready_times))
        ]
        is_match = (self._routes[route_idx] == route_keys) & (
            candidates >> 32 == route_idx
        )
        return np.where(is_match, candidates & 0xFFFFFFFF, self.none)


def _encode_sort_key(group_id: np.ndarray, minute: np.ndarray) -> np.ndarray:
    """Encode a composite integer key that sorts by airport or route ID, then by minute."""
    return group_id * (4 * MINUTE_SENTINEL) + minute


def _find_replacements_for_day(reports: pa.Table) -> pa.Table:
    """Find one day's replacements in memory.

    Only first legs that depart before the best direct flight arrives are considered.
    """
    reports = reports.sort_by([("lands", "ascending"), ("record_id", "ascending")])
    _, origins, dests = encode_node_ids(reports, "origin", "dest")
    n_legs = len(reports) - reports["lands"].null_count
    legs = _Timetable(origins[:n_legs], dests[:n_legs], reports.slice(0, n_legs))
    cancelled = reports.slice(n_legs)
    origins = origins[n_legs:]
    dests = dests[n_legs:]
    ready_times = cancelled["planned"].to_numpy().astype(np.int64)

    first = legs.best(origins, dests, ready_times)
    second = np.full(len(ready_times), legs.none)
    arr_times = legs.lands[first]
    starts, ends = np.searchsorted(
        legs.at_origin, _encode_sort_key(origins, np.stack([ready_times, arr_times]))
    )
    n_options = ends - starts
    for batch in batch_slices(n_options, MAX_OPTIONS_PER_BATCH):
        flight_idx = np.repeat(np.arange(batch.start, batch.stop), n_options[batch])
        leg1 = legs.by_origin[concat_ranges(starts[batch], n_options[batch])]
        leg2 = legs.best(legs.dests[leg1], dests[flight_idx], legs.lands[leg1] + 1)
        is_earlier = legs.lands[leg2] < arr_times[flight_idx]
        flight_idx = flight_idx[is_earlier]
        leg1 = leg1[is_earlier]
        leg2 = leg2[is_earlier]
        order = np.lexsort([legs.ids[leg1], legs.lands[leg2], flight_idx])
        best = order[np.unique(flight_idx[order], return_index=True)[1]]
        improved = flight_idx[best]
        first[improved], second[improved], arr_times[improved] = (
            leg1[best],
            leg2[best],
            legs.lands[leg2[best]],
        )

    scheduled_duration = cancelled["crs_elapsed_time"]
    null_mask = (first == legs.none) | scheduled_duration.is_null().to_numpy()
    extra_minutes = arr_times - ready_times - scheduled_duration.fill_null(0).to_numpy()
    return pa.table(
        {
            "record_id": cancelled["record_id"],
            "first_id": pa.array(legs.ids[first], mask=first == legs.none),
            "second_id": pa.array(legs.ids[second], mask=second == legs.none),
            "extra_minutes": pa.array(extra_minutes, mask=null_mask),
        }
    )


def _find_replacements_with_joins(reports: DataFrame) -> DataFrame:
    cancelled = reports.filter("cancelled = 1").withColumnRenamed("planned", "ready")
    legs = materialize(
        reports.filter(all_not_null("lands"))
        .groupBy(*ROUTE_DAY_KEYS, "leaves", "lands")
        .agg(F.min("record_id").alias("leg_id"))
    )
    direct = legs.select(
        *ROUTE_DAY_KEYS,
        "leaves",
        _option_struct("lands", 1, F.lit(None).cast("bigint")),
    )
    options = direct.unionByName(_build_one_stop_options(legs, direct, cancelled))
    return _with_best_option(cancelled, options).select(
        "record_id",
        "best.first_id",
        "best.second_id",
        (F.col("best.lands") - F.col("ready") - F.col("crs_elapsed_time")).alias(
            "extra_minutes"
        ),
    )


def _current_reports_with_times(flights: DataFrame) -> DataFrame:
    """Return each flight's latest report with its scheduled departure and, if flown, actual times."""
    latest = lowercase_airport_codes(
        latest_per_key(
            flights.filter(all_not_null(*FLIGHT_KEY_COLUMNS)),
            FLIGHT_KEY_COLUMNS,
            RECENCY_COLUMNS,
        )
    )
    dep_minute = F.col("planned") + F.col("dep_delay")
    duration = F.col("actual_elapsed_time")
    return (
        latest.withColumn("planned", minute_of_day("crs_dep_time"))
        .filter((F.col("origin") != F.col("dest")) & all_not_null("planned"))
        .select(
            *ROUTE_DAY_KEYS,
            "record_id",
            "cancelled",
            "planned",
            "crs_elapsed_time",
            dep_minute.alias("leaves"),
            F.when(
                is_operated_as_planned() & (duration > 0), dep_minute + duration
            ).alias("lands"),
        )
    )


def _option_struct(arrival_col: str, n_legs: int, second_id: Column) -> Column:
    """Build an ``option`` struct with ``leg_id`` as its first leg. Better options sort first."""
    return F.struct(
        F.col(arrival_col).alias("lands"),
        F.lit(n_legs).alias("n_legs"),
        F.col("leg_id").alias("first_id"),
        second_id.alias("second_id"),
    ).alias("option")


def _build_one_stop_options(
    legs: DataFrame, direct: DataFrame, cancelled: DataFrame
) -> DataFrame:
    """Pair each candidate first leg with its best second leg, for routes with a cancellation."""
    first_legs = legs.withColumnsRenamed({"origin": "start", "dest": "origin"})
    cancelled_routes = cancelled.select(
        "flight_date", F.col("origin").alias("start"), "dest"
    ).distinct()
    stops = first_legs.select("flight_date", "start", "origin").distinct()
    one_stop_routes = fan_out_join(
        stops, cancelled_routes, ["flight_date", "start"]
    ).join(legs.select(*ROUTE_DAY_KEYS).distinct(), ROUTE_DAY_KEYS, "left_semi")
    candidates = fan_out_join(
        first_legs, one_stop_routes, ["flight_date", "start", "origin"]
    )
    itineraries = _with_best_option(
        candidates.withColumn("ready", F.col("lands") + 1), direct
    )
    return itineraries.filter(all_not_null("best")).select(
        "flight_date",
        F.col("start").alias("origin"),
        "dest",
        "leaves",
        _option_struct("best.lands", 2, F.col("best.first_id")),
    )


def _with_best_option(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Add the ``best`` option on each request's route departing at or after its ``ready`` minute."""
    join_keys = [*ROUTE_DAY_KEYS, "ready"]
    request_keys = requests.select(*join_keys, F.lit(True).alias("asked"))
    by_time_desc = Window.partitionBy(*ROUTE_DAY_KEYS).orderBy(F.col("ready").desc())
    best_options = (
        options.withColumnRenamed("leaves", "ready")
        .unionByName(request_keys, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("option").alias("option"), F.count("asked").alias("n_asked"))
        .select(*join_keys, "n_asked", F.min("option").over(by_time_desc).alias("best"))
        .filter(F.col("n_asked") > 0)
    )
    return lookup_join(requests, best_options, join_keys, "left", counted_in="n_asked")
