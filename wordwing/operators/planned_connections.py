"""Counts of planned, disrupted and missed connections between flights of the same carrier.

A connection is planned if the scheduled layover falls within a given range and the outbound flight
does not return to the inbound flight's origin. It is kept unless either flight is cancelled or
diverted. A kept connection is missed if delays leave too little time to transfer.

A miss depends on both scheduled and actual times, so a single running sum cannot detect it.
Flights are instead aggregated into cells: counts per scheduled and actual minute. The number of
cells per carrier, stop and day is bounded, so each group is counted in NumPy without enumerating
flight pairs.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import prefix_sums, sum_weights_above
from wordwing.functions.clock import MINUTES_PER_DAY, epoch_minute
from wordwing.functions.evaluation import evaluate_once
from wordwing.functions.numeric import all_not_null, zero_if_null, sums
from wordwing.operators.flights import lowercase_airport_codes
from wordwing.operators.layovers import MIN_TRANSFER_MINUTES, explode_by_day
from wordwing.plans import limits

PLANNED_LAYOVER_RANGE = (MIN_TRANSFER_MINUTES, 180)
# A group with a null far_end covers all flights. Otherwise it covers flights from and to that
# airport, whose connections are round trips and are subtracted from the total.
GROUP_KEY = ["stop", "unique_carrier", "far_end", "day"]
COUNTS = ["n_planned", "n_kept", "n_missed"]
# A flight is in two groups per endpoint; an arrival late in the day is also in the next day's.
ROWS_PER_FLIGHT = 5


def _to_planned_movements(flights: DataFrame) -> DataFrame:
    """Split each flight into an arrival and a departure, with a scheduled ``minute`` and ``slip``.

    ``minute + slip`` is the actual departure time or, for an arrival, the earliest time its
    passengers can board another flight.
    """
    scheduled = (
        lowercase_airport_codes(flights)
        .withColumn(
            "leaves", evaluate_once(epoch_minute("flight_date", "crs_dep_time"))
        )
        .where(
            all_not_null(
                "unique_carrier", "origin", "dest", "crs_elapsed_time", "leaves"
            )
        )
    )
    arr_minute = F.col("leaves") + F.col("crs_elapsed_time")
    arr_delay, dep_delay = (
        zero_if_null(name).cast("bigint") for name in ("arr_delay", "dep_delay")
    )
    movements = F.stack(
        F.lit(2),
        *(F.lit(True), "dest", "origin", arr_minute, arr_delay + MIN_TRANSFER_MINUTES),
        *(F.lit(False), "origin", "dest", "leaves", dep_delay),
    ).alias("arriving", "stop", "far_end", "minute", "slip")
    is_operated = ~(F.col("cancelled").eqNullSafe(1) | F.col("diverted").eqNullSafe(1))
    return scheduled.select("unique_carrier", is_operated.alias("kept"), movements)


def _count_units(cells: pd.DataFrame, waits: Sequence[tuple[int, int]]) -> pd.DataFrame:
    """Count connections per group and layover range for a batch of complete groups."""
    group_id = cells.groupby(GROUP_KEY, dropna=False, sort=False).ngroup()
    # Offset the groups along one time axis so that no layover window spans two groups.
    stride = MINUTES_PER_DAY + max(max_wait for _, max_wait in waits)
    position = group_id * stride + cells.minute
    actual_minute = cells.minute + cells.slip
    cells = cells.assign(
        unit=group_id, place=position, actual=actual_minute - actual_minute.min()
    )
    arrivals = cells[cells.arriving].sort_values("place")
    departures = cells[~cells.arriving]

    results = []
    for min_wait, max_wait in waits:
        window = [departures.place - max_wait, departures.place - min_wait + 1]
        bounds = np.searchsorted(arrivals.place.to_numpy(), window)
        has_inbound = bounds[0] < bounds[1]
        outbound, bounds = departures[has_inbound], bounds[:, has_inbound]
        n_inbound, n_kept = (
            np.ptp(prefix_sums(arrivals[name])[bounds], axis=0)
            for name in ("n", "kept")
        )
        n_late = sum_weights_above(
            arrivals.actual.to_numpy(),
            arrivals.kept.to_numpy(),
            bounds,
            outbound.actual.to_numpy(),
        )
        pair_counts = [
            outbound.n * n_inbound,
            outbound.kept * n_kept,
            outbound.kept * n_late,
        ]
        counts = (
            pd.concat(pair_counts, axis=1, keys=COUNTS).groupby(outbound.unit).sum()
        )
        group_keys = outbound.drop_duplicates("unit").set_index("unit")[GROUP_KEY]
        results.append(group_keys.join(counts).assign(shortest=min_wait))
    return pd.concat(results)


def count_daily_connections(
    flights: DataFrame, waits: Sequence[tuple[int, int]] = (PLANNED_LAYOVER_RANGE,)
) -> DataFrame:
    """Return partial ``n_planned``, ``n_kept`` and ``n_missed`` counts for the caller to sum.

    Counts are per stop, carrier, departure ``day`` and layover range in ``waits``, identified by
    its lower bound, ``shortest``. Rows that subtract round trips have negative counts.

    Few flights share a cell, so cells are aggregated after repartitioning into tasks of bounded
    size. Each task then processes its groups in small batches.
    """
    lookahead = F.when(
        F.col("arriving"), max(max_wait for _, max_wait in waits)
    ).otherwise(0)
    spark = flights.sparkSession
    n_rows = ROWS_PER_FLIGHT * flights.count()
    n_tasks = limits.tasks_for(spark, n_rows)
    cell_key = [*GROUP_KEY, "arriving", "minute", "slip"]
    partial_counts = (
        explode_by_day(_to_planned_movements(flights), lookahead)
        .withColumn("far_end", F.explode(F.array(F.lit(None), "far_end")))
        .repartition(n_tasks, *cell_key)
        .groupBy(*cell_key)
        .agg(F.count("*").alias("n"), F.count_if("kept").alias("kept"))
        .withColumn(
            "batch",
            F.pmod(
                F.hash(*GROUP_KEY), F.lit(limits.batch_count_for_rows(spark, n_rows))
            ),
        )
        .repartitionById(n_tasks, "batch")
        .groupBy("batch")
        .applyInPandas(
            lambda cells: _count_units(cells, waits),
            "stop string, unique_carrier string, far_end string, day int, shortest int, "
            + ", ".join(f"{name} bigint" for name in COUNTS),
        )
    )
    sign = F.when(F.col("far_end").isNull(), 1).otherwise(-1)
    signed_counts = {name: sign * F.col(name) for name in COUNTS}
    return partial_counts.withColumns(
        {**signed_counts, "day": F.date_from_unix_date("day")}
    ).drop("far_end")


def totals(flights: DataFrame) -> DataFrame:
    """Count planned, disrupted and missed connections per stop and carrier."""
    return (
        count_daily_connections(flights)
        .withColumn("n_disrupted", F.col("n_planned") - F.col("n_kept"))
        .groupBy("stop", "unique_carrier")
        .agg(*sums("n_planned", "n_disrupted", "n_missed"))
        .where(F.col("n_planned") > 0)
    )
