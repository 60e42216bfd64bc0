"""Change point detection for sustained shifts in a carrier's average arrival delay.

Flights are first aggregated by carrier and date, so each carrier's task has one row per day
regardless of flight volume. The optimal segmentation is found exactly, by dynamic programming that
prunes change points which can no longer be optimal (PELT; Killick et al., 2012).
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null
from wordwing.plans import limits

_PERIODS_SCHEMA = (
    "unique_carrier string, period_no bigint, first_date date, last_date date,"
    " n_flights bigint, avg_delay double"
)


def segment_delay_periods(
    flights: DataFrame, min_days: int = 7, strictness: float = 2.0
) -> DataFrame:
    """Segment each carrier's dates into numbered periods with flight counts and average delays.

    A period has at least ``min_days`` dates with flights, unless the carrier has fewer. Its cost is
    the sum of squared deviations from its mean delay, plus a penalty of ``strictness`` * v * ln(n)
    for a carrier with n flights and delay variance v. The minimum-cost segmentation is returned,
    with ties broken by fewest periods, then earliest change points. All non-cancelled records with
    a carrier, a date and a delay are included.
    """
    if min_days < 1 or strictness < 0:
        raise ValueError(
            "min_days must be at least 1, and strictness cannot be negative"
        )
    delay = F.col("arr_delay_minutes").cast("bigint")
    has_required_fields = all_not_null(
        "unique_carrier", "flight_date", "arr_delay_minutes"
    )
    daily_stats = (
        flights.filter((F.col("cancelled") == 0) & has_required_fields)
        .groupBy("unique_carrier", "flight_date")
        .agg(
            F.count("*").alias("n"),
            F.sum(delay).alias("total"),
            F.sum((delay * delay).cast("decimal(19,0)")).alias("squares"),
        )
        .repartition(limits.task_count(flights.sparkSession), "unique_carrier")
    )

    def segment_group(carrier_stats: pa.Table) -> pa.Table:
        return _segment_carrier(
            carrier_stats.sort_by("flight_date"), min_days, strictness
        )

    periods = daily_stats.groupBy("unique_carrier").applyInArrow(
        segment_group, _PERIODS_SCHEMA
    )
    return periods.withColumn("period_no", F.col("period_no").cast("int"))


def _segment_carrier(
    daily_stats: pa.Table, min_days: int, strictness: float
) -> pa.Table:
    counts, totals = (
        [0, *accumulate(daily_stats[name].to_pylist())] for name in ("n", "total")
    )
    n = counts[-1]
    sum_squares = sum(map(int, daily_stats["squares"].to_pylist()))
    variance = (n * sum_squares - totals[-1] ** 2) / n**2
    penalty = strictness * variance * math.log(n)
    boundaries = (
        find_change_points(counts, totals, penalty, min_days)
        if variance
        else [0, len(daily_stats)]
    )
    dates = daily_stats["flight_date"]
    carrier = daily_stats["unique_carrier"][0]
    sizes, sums = (
        np.diff([prefix_sums[i] for i in boundaries])
        for prefix_sums in (counts, totals)
    )
    return pa.table(
        {
            "unique_carrier": pa.repeat(carrier, len(sizes)),
            "period_no": np.arange(1, len(boundaries)),
            "first_date": dates.take(boundaries[:-1]),
            "last_date": dates.take(np.subtract(boundaries[1:], 1)),
            "n_flights": sizes,
            "avg_delay": sums / sizes,
        }
    )


def find_change_points(
    counts: list[int], totals: list[int], penalty: float, min_days: int
) -> list[int]:
    """Return the start index of each period, followed by the end index of the last one.

    ``counts`` and ``totals`` are prefix sums. The total sum of squares is the same for every
    segmentation, so a period's cost reduces to ``penalty - total**2 / count``. Candidate ends are
    shortlisted in floating point and then compared as exact fractions, so that rounding errors
    never break a tie.
    """
    n_days = len(counts) - 1
    if n_days < 2 * min_days:
        return [0, n_days]
    sizes = np.array(counts)
    sums = np.array(totals) - sizes * (totals[-1] // counts[-1])
    tolerance = 1e-9 * (
        np.sum(np.diff(sums).astype(float) ** 2 / np.diff(sizes)) + penalty
    )
    # Optimal solution for the suffix at each start: (cost, number of periods, first period's end).
    best = {n_days: (Fraction(0), 0, None)}
    approx_costs = np.zeros(n_days + 1)
    ends, prune_at = np.array([n_days]), np.full(n_days + 1, -1)

    def evaluate_exact(start: int, end: int) -> tuple[Fraction, int, int]:
        explained = Fraction(
            int(sums[end] - sums[start]) ** 2, counts[end] - counts[start]
        )
        return best[end][0] + Fraction(penalty) - explained, best[end][1] + 1, end

    for start in range(n_days - min_days, -1, -1):
        if start + 2 * min_days <= n_days:
            ends = np.append(ends[prune_at[ends] < start], start + min_days)
        explained = (sums[ends] - sums[start]).astype(float) ** 2 / (
            sizes[ends] - sizes[start]
        )
        costs = approx_costs[ends] + penalty - explained
        best[start] = min(
            evaluate_exact(start, int(end))
            for end in ends[costs <= costs.min() + tolerance]
        )
        approx_costs[start] = best[start][0]
        # Ends worse by more than the penalty are dominated by a split here, once min_days allows it.
        dominated = ends[costs - penalty > approx_costs[start] + tolerance]
        prune_at[dominated] = np.maximum(prune_at[dominated], start - min_days)

    boundaries = [0]
    while boundaries[-1] < n_days:
        boundaries.append(best[boundaries[-1]][2])
    return boundaries
