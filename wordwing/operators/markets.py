"""Aggregate connections by attributes of each leg: its other airport, carrier or delay.

A single running sum per stop is not enough here, so each arrival group has its own, and each
departure minute is range-joined to their current values. The cost is the number of distinct
departures times the number of groups. Both plateau as traffic grows, unlike the number of pairs.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import (
    all_not_null,
    zero_if_null,
    sum_or_zero,
    sums,
    integer_divide,
)
from wordwing.operators.connections import (
    STOP_DAY_KEY,
    STOP_TIME_KEY,
    to_hub_movements,
    to_leg_movements,
    with_avg_delay,
)
from wordwing.operators.flights import (
    ORD_TO_JFK,
    Market,
    flown,
    lowercase_airport_codes,
)
from wordwing.plans import limits
from wordwing.plans.ordering import histogram_percentiles
from wordwing.plans.scratch import materialize_and_measure
from wordwing.plans.skew import count_rows_per_key, lookup_join, salted_join

LAST_CLOCK_TIME = 2400
# Each stop-day is split into time buckets of about this many movements, which are joined separately.
MOVEMENTS_PER_BUCKET = 256
# Sentinel day numbers for open-ended date ranges.
OPEN_START, OPEN_END = -(2**31), 2**31 - 1


def _time_bucket(time: Column) -> Column:
    """Return the bucket index, which is non-decreasing in ``time`` even for invalid clock times."""
    clamped_time = F.least(F.greatest(time, F.lit(0)), F.lit(LAST_CLOCK_TIME))
    return zero_if_null(integer_divide(clamped_time, "span_width"))


def _with_bucket_width(movements: DataFrame) -> DataFrame:
    """Add the bucket width ``span_width``: narrower on busier days, null if one bucket is enough."""
    hot_keys = count_rows_per_key(movements, STOP_DAY_KEY).where(
        F.col("n_rows") > MOVEMENTS_PER_BUCKET
    )
    bucket_width = F.ceil(
        LAST_CLOCK_TIME * MOVEMENTS_PER_BUCKET / F.col("n_rows")
    ).alias("span_width")
    return lookup_join(
        movements, hot_keys.select(*STOP_DAY_KEY, bucket_width), STOP_DAY_KEY, "left"
    )


def aggregate_connections_by_group(
    movements: DataFrame,
    first_leg_keys: Mapping[str, str],
    second_leg_keys: Mapping[str, str],
) -> DataFrame:
    """Compute partial sums ``n_pairs`` and ``total_delay`` per date, stop and both legs' group keys.

    The key mappings go from output column names to source columns in ``movements``. A group can
    span several rows, so the caller must do the final aggregation.
    """
    required_columns = dict.fromkeys(
        ["arr_delay_minutes", *first_leg_keys.values(), *second_leg_keys.values()]
    )
    movements = _with_bucket_width(
        movements.where(all_not_null("time")).select(
            *STOP_TIME_KEY, "arriving", *required_columns
        )
    )
    arrivals, departures = (
        movements.where(condition)
        .groupBy(
            *STOP_TIME_KEY,
            "span_width",
            *(F.col(leg_keys[name]).alias(name) for name in leg_keys),
        )
        .agg(F.count("*").alias("n"), F.sum("arr_delay_minutes").alias("delay"))
        for condition, leg_keys in (
            (F.col("arriving"), first_leg_keys),
            (~F.col("arriving"), second_leg_keys),
        )
    )

    # A group's running sums are valid from one arrival (exclusive) to its next (inclusive).
    arrival_window = Window.partitionBy(*STOP_DAY_KEY, *first_leg_keys).orderBy("time")
    last_bucket = _time_bucket(F.coalesce("until", F.lit(LAST_CLOCK_TIME)))
    arrival_intervals = arrivals.withColumns(
        {
            "until": F.lead("time").over(arrival_window),
            "n_in": F.sum("n").over(arrival_window),
            "delay_in": F.sum("delay").over(arrival_window),
        }
    ).select(
        *STOP_DAY_KEY,
        *first_leg_keys,
        F.col("time").alias("since"),
        "until",
        "n_in",
        "delay_in",
        F.explode(F.sequence(_time_bucket(F.col("time")), last_bucket)).alias("span"),
    )

    time = F.col("time")
    n_out = F.col("n")
    n_in = F.col("n_in")
    return (
        departures.withColumn("span", _time_bucket(time))
        .join(arrival_intervals.hint("merge"), [*STOP_DAY_KEY, "span"])
        .where((time > F.col("since")) & (time <= F.coalesce("until", time)))
        .select(
            *STOP_DAY_KEY,
            *first_leg_keys,
            *second_leg_keys,
            (n_in * n_out).alias("n_pairs"),
            (F.col("delay_in") * n_out + n_in * F.col("delay")).alias("total_delay"),
        )
    )


def _aggregate_market_connections(flights: DataFrame) -> DataFrame:
    """Compute partial sums per ``origin`` and ``dest`` for trips over three distinct airports."""
    trips = aggregate_connections_by_group(
        to_hub_movements(flights), {"origin": "far_end"}, {"dest": "far_end"}
    )
    return trips.where(F.col("origin") != F.col("dest")).drop("stop")


def summarize_all_markets(flights: DataFrame, period: Market = ORD_TO_JFK) -> DataFrame:
    """Compare two-leg and direct-flight delay for every airport pair within a date range."""
    period_flights = flown(flights, period)
    connecting = (
        _aggregate_market_connections(period_flights)
        .groupBy("origin", "dest")
        .agg(*sums("n_pairs", "total_delay"))
    )
    direct = period_flights.groupBy("origin", "dest").agg(
        F.count("*").alias("n_direct"), F.avg("arr_delay_minutes").alias("avg_direct")
    )
    return (
        with_avg_delay(connecting)
        .join(direct, ["origin", "dest"], "left")
        .fillna({"n_direct": 0})
    )


def _assign_next_boundary(
    trips: DataFrame, boundaries: DataFrame, market_key: list[str]
) -> DataFrame:
    """Keep trips between two of their market's ``boundaries`` and add the next boundary's ``day``.

    Uses binary search over the market's distinct boundary days, whose count the calendar bounds.
    """
    boundary_days, metrics = materialize_and_measure(
        boundaries.where(all_not_null(*market_key))
        .groupBy(*market_key)
        .agg(F.sort_array(F.collect_set("day")).alias("days")),
        most=F.max(F.size("days")),
    )
    day = F.unix_date("flight_date")
    boundary_index = F.col("n_passed")
    in_range = (day >= F.get("days", 0)) & (day < F.get("days", F.size("days") - 1))
    trips = (
        lookup_join(trips, boundary_days, market_key)
        .where(in_range)
        .withColumn("n_passed", F.lit(0))
    )
    for power in reversed(range(metrics["most"].bit_length())):
        step = F.when(
            F.get("days", boundary_index + (2**power - 1)) <= day, 2**power
        ).otherwise(0)
        trips = trips.withColumn("n_passed", boundary_index + step)
    return trips.select(
        *market_key,
        F.get("days", boundary_index).alias("day"),
        "n_pairs",
        "total_delay",
    )


def compute_request_totals(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute two-leg totals for every request, each with its own airports and date range.

    A range's totals are its market's running totals at the end minus those at the start, so a
    request costs two lookups regardless of its length. Trips are pre-aggregated between consecutive
    boundaries, so there are at most two sums per request, however many markets and days have trips.
    """
    market_key = ["origin", "dest"]
    start_day = F.coalesce(F.unix_date("start_date"), F.lit(OPEN_START))
    end_day = F.greatest(
        start_day, F.coalesce(F.unix_date("end_date"), F.lit(OPEN_END))
    )
    signed_boundaries = F.stack(
        F.lit(2), start_day, F.lit(-1), end_day, F.lit(1)
    ).alias("day", "sign")
    boundaries = lowercase_airport_codes(requests).select(
        "request_id", *market_key, signed_boundaries
    )

    trips = _assign_next_boundary(
        _aggregate_market_connections(flown(flights)), boundaries, market_key
    )
    cumulative_window = Window.partitionBy(*market_key).orderBy("day")
    measures = ("n_pairs", "total_delay")
    running_totals = (
        trips.unionByName(boundaries.drop("request_id"), allowMissingColumns=True)
        .groupBy(*market_key, "day")
        .agg(*sums(*measures), F.count("sign").alias("n_ends"))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .where(F.col("n_ends") > 0)
    )
    return with_avg_delay(
        salted_join(boundaries, running_totals, [*market_key, "day"], "left")
        .groupBy("request_id")
        .agg(
            *(sum_or_zero(F.col("sign") * F.col(name)).alias(name) for name in measures)
        )
    )


def _delay_histogram(connections: DataFrame, *keys: str) -> DataFrame:
    combined_delay = F.col("first_delay").cast("bigint") + F.col("second_delay")
    return connections.groupBy(*keys, combined_delay.alias("delay")).agg(
        F.sum("n_pairs").alias("n")
    )


def carrier_percentiles(legs: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum two-leg delay per carrier pair."""
    first_leg_keys, second_leg_keys = (
        {f"{leg}_carrier": "unique_carrier", f"{leg}_delay": "arr_delay_minutes"}
        for leg in ("first", "second")
    )
    movements = to_leg_movements(legs.where(all_not_null("unique_carrier")))
    carrier_columns = ["first_carrier", "second_carrier"]
    histogram = _delay_histogram(
        aggregate_connections_by_group(movements, first_leg_keys, second_leg_keys),
        *carrier_columns,
    )
    max_delay = F.max("delay").alias("max_delay")
    percentiles = histogram_percentiles(
        histogram, carrier_columns, "delay", [50, 90], max_delay
    )
    return percentiles.withColumnRenamed("n", "n_pairs")


def hub_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of combined delay over each airport's connections.

    Delays are whole minutes, so a histogram is a compact, lossless summary. Each stop-day is
    reduced to counts per minute and delay, and its histogram comes from a single matrix product.
    """
    n_tasks = limits.tasks_for(flights.sparkSession, 2 * flights.count())
    histogram = (
        to_hub_movements(flown(flights))
        .where(all_not_null("time"))
        .groupBy(
            *STOP_TIME_KEY,
            "arriving",
            F.col("arr_delay_minutes").cast("bigint").alias("delay"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("task", F.pmod(F.hash(*STOP_DAY_KEY), F.lit(n_tasks)))
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInPandas(_build_stop_histograms, "stop string, delay bigint, n bigint")
        .groupBy("stop", "delay")
        .agg(*sums("n"))
    )
    return histogram_percentiles(histogram, ["stop"], "delay", [50, 90])


def _build_stop_histograms(cells: pd.DataFrame) -> pd.DataFrame:
    """Count connections by combined delay for each stop-day in a batch of complete stop-days."""
    counts = cells[["time", "delay", "n"]].to_numpy(np.int64)
    is_arrival = cells.arriving.to_numpy()
    group_indices = list(cells.groupby(list(STOP_DAY_KEY)).indices.values())
    histograms = [
        _build_day_histogram(counts[indices], is_arrival[indices])
        for indices in group_indices
    ]
    row_indices = np.repeat(
        [indices[0] for indices in group_indices],
        [len(delays) for delays, _ in histograms],
    )
    delay, n = np.concatenate(histograms, axis=1)
    return pd.DataFrame(
        {"stop": cells.stop.to_numpy()[row_indices], "delay": delay, "n": n}
    )


def _build_day_histogram(
    counts: np.ndarray, is_arrival: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined delays and their counts, given rows of (time, delay, count)."""
    arrivals = counts[is_arrival]
    departures = counts[~is_arrival]
    dep_times = np.unique(departures[:, 0])

    def build_count_matrix(
        movements: np.ndarray, side: str
    ) -> tuple[np.ndarray, np.ndarray]:
        delays, column_indices = np.unique(movements[:, 1], return_inverse=True)
        matrix = np.zeros((len(dep_times) + 1, len(delays)), np.int64)
        np.add.at(
            matrix,
            (np.searchsorted(dep_times, movements[:, 0], side), column_indices),
            movements[:, 2],
        )
        return delays, matrix

    (first_delays, arr_counts), (second_delays, dep_counts) = build_count_matrix(
        arrivals, "right"
    ), build_count_matrix(departures, "left")
    pair_counts = np.einsum("ta,td->ad", arr_counts.cumsum(axis=0), dep_counts)
    delays, bin_indices = np.unique(
        np.add.outer(first_delays, second_delays)[pair_counts > 0], return_inverse=True
    )
    totals = np.zeros(len(delays), np.int64)
    np.add.at(totals, bin_indices, pair_counts[pair_counts > 0])
    return delays, totals
