"""Estimate the probability of missing a connection due to delay, by airport and planned layover.

An airport's miss rate for a layover is shrunk towards a prior: the network-wide rate for that
layover, scaled by the airport's overall ratio of observed to expected misses. Estimates for busy
airports are therefore driven by their own data, while low-traffic airports stay close to the prior.
Cancelled and diverted flights are excluded, since no layover protects against them.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import sum_or_zero, sums
from wordwing.operators import planned_connections

# Bucket edges for planned layovers, in minutes. The last edge is exclusive and caps them at a day.
LAYOVER_BOUNDS = (30, 45, 60, 90, 120, 150, 181, 240, 360, 720, 1441)
# Pseudo-count: at this many observed connections, the expected rate gets half the weight.
PRIOR_CONNECTIONS = 100
# Pseudo-count: at this many expected misses, an airport's overall factor is shrunk halfway to 1.
PRIOR_MISSES = 20
COUNTS = ("n_learned", "missed_learned", "n_held_out", "missed_held_out")


def _count_connections(
    flights: DataFrame, cutoff: date, layovers: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count connections and misses per stop and layover, before ``cutoff`` and on or after it."""
    is_train = F.col("day") < F.lit(cutoff)
    count_exprs = [
        F.when(in_split, F.col(name))
        for in_split in (is_train, ~is_train)
        for name in ("n_kept", "n_missed")
    ]
    observed_counts = (
        planned_connections.count_daily_connections(flights, layovers)
        .groupBy("stop", "shortest")
        .agg(*(F.sum(expr).alias(name) for name, expr in zip(COUNTS, count_exprs)))
    )
    layover_buckets = F.inline(
        F.array(
            *(
                F.struct(F.lit(shortest), F.lit(longest))
                for shortest, longest in layovers
            )
        )
    ).alias("layover_from", "layover_to")
    matches_bucket = F.col("shortest") == F.col("layover_from")
    return (
        observed_counts.select("*", layover_buckets)
        .groupBy("stop", "layover_from", "layover_to")
        .agg(
            *(
                sum_or_zero(F.when(matches_bucket, F.col(name))).alias(name)
                for name in COUNTS
            )
        )
    )


def fit(
    flights: DataFrame,
    cutoff: date,
    safe_risk: float = 0.05,
    layover_bounds: Sequence[int] = LAYOVER_BOUNDS,
) -> DataFrame:
    """Estimate ``p_missed`` per stop and layover from the connections before ``cutoff``.

    The risk is monotonically non-increasing in layover length. ``safe_layover`` is the stop's
    shortest layover with a risk of at most ``safe_risk``, or null if there is none. Connections on
    or after ``cutoff`` are held out and only counted.
    """
    layovers = [(start, end - 1) for start, end in pairwise(layover_bounds)]
    if not layovers or any(
        not 0 <= shortest <= longest for shortest, longest in layovers
    ):
        raise ValueError(
            f"layover bounds must be two or more rising minutes, got {layover_bounds}"
        )
    n = F.col("n_learned")
    missed = F.col("missed_learned")
    layover_window = Window.partitionBy("layover_from")
    stop_window = Window.partitionBy("stop")
    network_rate = (F.sum(missed).over(layover_window) + 0.5) / (
        F.sum(n).over(layover_window) + 1
    )
    expected_misses = F.sum(n * F.col("network_rate")).over(stop_window)
    airport_factor = (F.sum(missed).over(stop_window) + PRIOR_MISSES) / (
        expected_misses + PRIOR_MISSES
    )
    expected_rate = F.least(F.col("network_rate") * airport_factor, F.lit(1.0))
    smoothed_rate = (missed + PRIOR_CONNECTIONS * expected_rate) / (
        n + PRIOR_CONNECTIONS
    )
    layover_if_safe = F.when(F.col("p_missed") <= safe_risk, F.col("layover_from"))
    return (
        _count_connections(flights, cutoff, layovers)
        .withColumn("network_rate", network_rate)
        .withColumn("rate", smoothed_rate)
        .withColumn(
            "p_missed",
            F.max("rate").over(stop_window.orderBy(F.col("layover_from").desc())),
        )
        .withColumn("safe_layover", F.min(layover_if_safe).over(stop_window))
        .select(
            "stop", "layover_from", "layover_to", "p_missed", "safe_layover", *COUNTS
        )
    )


def quality(model: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: observed and expected misses, and the Brier score.

    ``brier_flat`` is the score of a baseline that predicts the overall training miss rate for
    every connection.
    """
    p = F.col("p_missed")
    n = F.col("n_held_out")
    missed = F.col("missed_held_out")
    totals = model.agg(
        *sums(*COUNTS),
        F.sum(n * p).alias("expected_missed"),
        F.sum(missed * (1 - p) ** 2 + (n - missed) * p**2).alias("squared_error"),
    )
    base_rate = F.try_divide("missed_learned", "n_learned")
    return totals.select(
        n,
        missed,
        "expected_missed",
        F.try_divide("squared_error", n).alias("brier_score"),
        F.try_divide(
            missed * (1 - base_rate) ** 2 + (n - missed) * base_rate**2, n
        ).alias("brier_flat"),
    )
