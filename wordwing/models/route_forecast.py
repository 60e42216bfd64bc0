"""Forecast each route's daily delay by simple exponential smoothing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.operators.flights import flown
from wordwing.plans import limits

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.8)


def forecast_routes(
    flights: DataFrame, alphas: Sequence[float] = ALPHAS, min_days: int = 10
) -> DataFrame:
    """Return each route's smoothing factor ``alpha`` with the lowest ``rmse``, and its ``forecast``.

    A route's series has one value per day flown, so the date range bounds the collected array.
    """
    sorted_delays = F.sort_array(F.collect_list(F.struct("flight_date", "delay")))
    series = (
        flown(flights)
        .groupBy("origin", "dest", "flight_date")
        .agg(F.avg("arr_delay_minutes").alias("delay"))
        .repartition(limits.task_count(flights.sparkSession), "origin", "dest")
        .groupBy("origin", "dest")
        .agg(sorted_delays["delay"].alias("series"))
        .withColumn("n_days", F.size("series"))
        .filter(F.col("n_days") >= max(min_days, 2))
    )
    best_fit = F.array_min(
        F.transform(F.lit([float(alpha) for alpha in alphas]), _exponential_smoothing)
    )
    return series.withColumn("best", evaluate_once(best_fit)).select(
        "origin", "dest", "n_days", "best.alpha", "best.rmse", "best.forecast"
    )


def _exponential_smoothing(alpha: Column) -> Column:
    """Smooth ``series`` with ``alpha``. Results sort by RMSE rounded to six decimals, then alpha."""

    def update(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return F.struct(
            (state["level"] + alpha * error).alias("level"),
            (state["squares"] + error * error).alias("squares"),
        )

    def finish(state: Column) -> Column:
        rmse = F.sqrt(state["squares"] / (F.col("n_days") - 1))
        return F.struct(
            F.round(rmse, 6).alias("compared"),
            alpha.alias("alpha"),
            rmse.alias("rmse"),
            state["level"].alias("forecast"),
        )

    # The level is initialized to the first value, so the first error is 0.
    initial_state = F.struct(
        F.get("series", 0).alias("level"), F.lit(0.0).alias("squares")
    )
    return F.aggregate("series", initial_state, update, finish)
