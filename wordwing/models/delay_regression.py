"""Per-carrier ridge regression of arrival delay, from single-pass sufficient statistics."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null
from wordwing.operators.flights import is_operated_as_planned

# Maps each predictor column to the name of its coefficient.
SLOPES = {
    "dep_delay": "b_dep_delay",
    "taxi_out": "b_taxi_out",
    "distance_miles": "b_distance",
}
TARGET = "arr_delay"


def fit_per_carrier(
    flights: DataFrame, penalty: float = 1.0, min_flights: int = 30
) -> DataFrame:
    """Return ``n``, ``intercept``, the three slopes and ``rmse`` per carrier with enough flights.

    The fit minimizes the squared errors plus ``penalty`` times the squared slopes. The sums are
    exact integers and each carrier's four normal equations are solved in rational arithmetic, so
    constant or collinear predictors cause no loss of precision.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    variables = [F.lit(1), *map(F.col, SLOPES), F.col(TARGET)]
    product_sums = [
        F.sum((a.cast("bigint") * b).cast("decimal(20,0)"))
        for a, b in combinations_with_replacement(variables, 2)
    ]
    fit_schema = ", ".join(
        f"{name} double" for name in ("intercept", *SLOPES.values(), "rmse")
    )
    solve_udf = F.udf(
        lambda sums: _solve_ridge(sums, penalty), fit_schema, useArrow=True
    )
    return (
        flights.filter(
            is_operated_as_planned() & all_not_null("unique_carrier", TARGET, *SLOPES)
        )
        .groupBy("unique_carrier")
        .agg(F.count("*").alias("n"), F.array(*product_sums).alias("sums"))
        .filter(F.col("n") >= min_flights)
        .withColumn("fit", solve_udf("sums"))
        .select("unique_carrier", "n", "fit.*")
    )


def _solve_ridge(product_sums: list, penalty: float) -> tuple[float, ...]:
    """Compute the intercept, slopes and RMSE from the upper triangle of the moment matrix."""
    n_unknowns = len(SLOPES) + 1
    moments = np.zeros((n_unknowns + 1, n_unknowns + 1), object)
    upper_indices = np.triu_indices_from(moments)
    moments[upper_indices] = moments.T[upper_indices] = [
        Fraction(value) for value in product_sums
    ]

    # Gauss-Jordan elimination. The normal equations are positive definite, so no pivot is zero.
    equations = moments[:n_unknowns].copy()
    equations[range(1, n_unknowns), range(1, n_unknowns)] += Fraction(penalty)
    for pivot in range(n_unknowns):
        pivot_row = equations[pivot] / equations[pivot, pivot]
        equations = equations - np.outer(equations[:, pivot], pivot_row)
        equations[pivot] = pivot_row
    coefficients = equations[:, -1]

    residual_coefs = np.append(coefficients, -1)
    return *map(float, coefficients), math.sqrt(
        residual_coefs @ moments @ residual_coefs / moments[0, 0]
    )
