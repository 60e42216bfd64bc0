"""Estimate each carrier's effect on monthly delay, controlling for airports and dates.

Delays are modelled as the monthly mean plus carrier, origin-day and destination-day effects, fitted
by ridge regression. Each airport effect applies to a single day, so it can be eliminated from that
day's normal equations (a Schur complement), leaving a few values per pair of carriers. These are
summed by month and the reduced system is solved directly, without iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import encode_node_ids
from wordwing.functions.clock import month_start
from wordwing.functions.numeric import sums
from wordwing.operators.flights import flown
from wordwing.plans import limits

# ``weight`` is an entry of the reduced Gram matrix. The other four are stored on the diagonal, where
# ``other`` is the carrier itself: its flight count and total delay, before and after elimination.
MEASURES = ("weight", "n", "total", "n_left", "total_left")


def compute_adjusted_delays(flights: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return ``n_flights``, ``avg_delay`` and ``adjusted_delay`` per month and carrier.

    The adjusted delay is the monthly mean plus the carrier effect. ``penalty`` is the L2
    regularization strength.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    measures_schema = ", ".join(f"{name} double" for name in MEASURES)
    return (
        flown(flights)
        .filter(F.col("unique_carrier").isNotNull())
        .groupBy("flight_date", "unique_carrier", "origin", "dest")
        .agg(F.count("*").alias("n"), F.sum("arr_delay_minutes").alias("total"))
        .repartition(limits.task_count(flights.sparkSession), "flight_date")
        .groupBy("flight_date")
        .applyInArrow(
            lambda routes: _eliminate_airports(routes, penalty),
            f"flight_date date, unique_carrier string, other string, {measures_schema}",
        )
        .groupBy(month_start(), "unique_carrier", "other")
        .agg(*sums(*MEASURES))
        .groupBy("month_start")
        .applyInArrow(
            lambda entries: _solve_month(entries, penalty),
            "month_start date, unique_carrier string, n_flights bigint, avg_delay double,"
            " adjusted_delay double",
        )
    )


def _eliminate_airports(routes: pa.Table, penalty: float) -> pa.Table:
    """Build one day's normal equations and reduce them to the carrier effects."""
    factors = [
        routes[name].combine_chunks().dictionary_encode()
        for name in ("unique_carrier", "origin", "dest")
    ]
    *offsets, n_effects = np.cumsum(
        [0, *(len(factor.dictionary) for factor in factors)]
    )
    effect_ids = np.stack(
        [offset + factor.indices.to_numpy() for offset, factor in zip(offsets, factors)]
    )
    route_totals = np.column_stack([routes["n"], routes["total"]]).astype(float)
    gram = np.zeros((n_effects, n_effects))
    rhs = np.zeros((n_effects, 2))
    np.add.at(gram, (effect_ids[:, None], effect_ids[None, :]), route_totals[:, 0])
    np.add.at(rhs, effect_ids, route_totals)

    carriers, k = factors[0].dictionary, offsets[1]
    multipliers = np.linalg.solve(
        gram[k:, k:] + penalty * np.eye(n_effects - k), gram[k:, :k]
    ).T
    schur_complement = gram[:k, :k] - multipliers @ gram[k:, :k]
    carrier_totals = np.hstack([rhs[:k], rhs[:k] - multipliers @ rhs[k:]])
    rows, columns = np.divmod(np.arange(k * k), k)
    return pa.table(
        {
            "flight_date": pa.repeat(routes["flight_date"][0], k * k),
            "unique_carrier": carriers.take(rows),
            "other": carriers.take(columns),
            **dict(
                zip(
                    MEASURES,
                    [
                        schur_complement.ravel(),
                        *(carrier_totals[rows].T * (rows == columns)),
                    ],
                )
            ),
        }
    )


def _solve_month(entries: pa.Table, penalty: float) -> pa.Table:
    carriers, rows, columns = encode_node_ids(entries, "unique_carrier", "other")
    gram = penalty * np.eye(len(carriers))
    gram[rows, columns] += entries["weight"].to_numpy()
    n, total, n_reduced, total_reduced = (
        np.bincount(rows, entries[name]) for name in MEASURES[1:]
    )
    mean = total.sum() / n.sum()
    return pa.table(
        {
            "month_start": pa.repeat(entries["month_start"][0], len(carriers)),
            "unique_carrier": carriers,
            "n_flights": n.astype(np.int64),
            "avg_delay": total / n,
            "adjusted_delay": mean
            + np.linalg.solve(gram, total_reduced - mean * n_reduced),
        }
    )
