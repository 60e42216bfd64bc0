"""Aggregate connections by actual flight times within layover limits, including overnight ones.

Flights are pre-aggregated to one row per stop and minute, and each departure minute sums the
arrivals in its lookback range. Windows are partitioned by day, with the end of the previous day
replicated into each, so a partition never holds more than a couple of days' minutes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordwing.functions.clock import MINUTES_PER_DAY, epoch_minute
from wordwing.functions.numeric import all_not_null, zero_if_null, sum_or_zero

# Minimum connection time between two flights.
MIN_TRANSFER_MINUTES = 30


def explode_by_day(df: DataFrame, overlap_minutes: Column | int) -> DataFrame:
    """Add ``day`` and replicate each row into every later day starting within ``overlap_minutes``.

    ``minute`` becomes an offset from the start of ``day``, and is negative for replicated rows.
    """
    minute = F.col("minute")
    first_day, last_day = (
        F.floor(bound / MINUTES_PER_DAY) for bound in (minute, minute + overlap_minutes)
    )
    exploded = df.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    return exploded.withColumn("minute", minute - F.col("day") * MINUTES_PER_DAY)


def _range_sum(
    value: Column | str, window: WindowSpec, min_lag: int, max_lag: int
) -> Column:
    """Sum ``value`` from ``min_lag`` to ``max_lag`` minutes back, by subtracting two running sums."""
    sum_through_end, sum_before_start = (
        zero_if_null(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -lag))
        )
        for lag in (min_lag, max_lag + 1)
    )
    return sum_through_end - sum_before_start


def aggregate_connections_within_layover(
    legs: DataFrame, min_layover: int = MIN_TRANSFER_MINUTES, max_layover: int = 720
) -> DataFrame:
    """Aggregate, per stop, the two-leg trips on any dates whose actual layover is within the limits.

    Pairs are counted twice: among all legs and among legs with the same flight date. The
    difference is the number of trips across dates.
    """
    is_arrival = F.col("leg") == 1
    delay = F.col("arr_delay_minutes")
    departure_minute = epoch_minute("flight_date", "crs_dep_time") + F.col("dep_delay")
    minute_totals = (
        legs.withColumn(
            "minute",
            departure_minute + is_arrival.cast("int") * F.col("actual_elapsed_time"),
        )
        .filter(all_not_null("minute"))
        .withColumn("on_date", F.explode(F.array(F.lit(None), "flight_date")))
        .groupBy("stop", "on_date", "minute")
        .agg(
            F.count_if(is_arrival).alias("n_in"),
            sum_or_zero(F.when(is_arrival, delay)).alias("delay_in"),
            F.count_if(~is_arrival).alias("n_out"),
            sum_or_zero(F.when(~is_arrival, delay)).alias("delay_out"),
        )
    )

    day_window = Window.partitionBy("stop", "on_date", "day").orderBy("minute")
    minute, n_out = F.col("minute"), F.col("n_out")
    n_in, delay_in, arrival_minute_sum = (
        _range_sum(value, day_window, min_layover, max_layover)
        for value in ("n_in", "delay_in", minute * F.col("n_in"))
    )
    pair_totals = explode_by_day(minute_totals, max_layover).withColumns(
        {
            "n": n_in * n_out,
            "delay": delay_in * n_out + n_in * F.col("delay_out"),
            "wait": (n_in * minute - arrival_minute_sum).cast("double") * n_out,
        }
    )
    is_all_dates = F.col("on_date").isNull()
    n_pairs, total_delay, total_layover = (
        F.sum(F.when(is_all_dates, F.col(name))) for name in ("n", "delay", "wait")
    )
    return (
        pair_totals.filter((minute >= 0) & (F.col("n") > 0))
        .groupBy("stop")
        .agg(
            n_pairs.alias("n_pairs"),
            (n_pairs - sum_or_zero(F.when(~is_all_dates, F.col("n")))).alias(
                "n_across_dates"
            ),
            total_delay.alias("total_delay"),
            (total_layover / n_pairs).alias("avg_layover"),
        )
    )
