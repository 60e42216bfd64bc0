"""Delay reports by carrier, route, airport and aircraft, built from typed flight records.

Window functions run over pre-aggregated rows, so partition sizes are bounded by the calendar or
the number of carriers rather than by the number of flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.clock import month_start
from wordwing.functions.numeric import all_not_null, sums, integer_divide
from wordwing.operators.flights import (
    LATE_THRESHOLD_MINUTES,
    RECENCY_COLUMNS,
    REPORT_YEAR,
    airline_name,
    is_operated_as_planned,
    flown,
    lowercase_airport_codes,
)
from wordwing.plans.ordering import (
    histogram_percentiles,
    latest_per_key,
    with_running_totals,
    top_per_group,
)

# Columns that break down an arrival delay by cause.
CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)


def _delay_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_flights"),
        F.sum("arr_delay_minutes").alias("total_delay"),
    ]


def _avg_delay() -> Column:
    return F.col("total_delay") / F.col("n_flights")


def _filter_operated(flights: DataFrame) -> DataFrame:
    """Keep flights that were not cancelled and have a non-null carrier, year, month and delay."""
    has_required_fields = all_not_null(
        "unique_carrier", "flight_year", "flight_month", "arr_delay_minutes"
    )
    return flights.filter((F.col("cancelled") == 0) & has_required_fields)


def carrier_months(flights: DataFrame) -> DataFrame:
    """Compute the exact, truncated and rounded-up mean delay per carrier, year and month."""
    by_month = _filter_operated(flights).groupBy(
        "unique_carrier", "flight_year", "flight_month"
    )
    truncated_avg = integer_divide("total_delay", "n_flights")
    has_remainder = F.col("total_delay") % F.col("n_flights") > 0
    return by_month.agg(*_delay_aggregates()).withColumns(
        {
            "avg_delay": _avg_delay(),
            "avg_whole": truncated_avg,
            "avg_up": truncated_avg + has_remainder.cast("int"),
        }
    )


def compute_running_delays(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return a year's records with ``pos`` and ``running_delay`` per carrier, ordered by month."""
    records = (
        _filter_operated(flights)
        .filter(F.col("flight_year") == year)
        .select("record_id", "unique_carrier", "flight_month", "arr_delay_minutes")
        .distinct()
    )
    measures = {"pos": F.lit(1), "running_delay": F.col("arr_delay_minutes")}
    return with_running_totals(
        records, ["unique_carrier"], ["flight_month", "record_id"], measures
    )


def punctuality_rollup(flights: DataFrame) -> DataFrame:
    """Compute punctuality per airline and month, with yearly subtotals and ``ALL`` totals for both.

    Flights are pre-aggregated to one row per aircraft and month. Only those rows are exploded for
    the subtotals, and their grain keeps the distinct aircraft count exact.
    """
    delay = F.when(is_operated_as_planned(), F.col("arr_delay_minutes"))
    per_aircraft = (
        flights.filter(all_not_null("flight_date", "unique_carrier"))
        .groupBy("unique_carrier", month_start(), "tail_num")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.count_if(F.col("diverted") == 1).alias("n_diverted"),
            F.count(delay).alias("n_timed"),
            F.sum(delay).alias("total_delay"),
            F.count_if(delay < LATE_THRESHOLD_MINUTES).alias("n_on_time"),
        )
    )
    periods = [F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")]
    return (
        per_aircraft.withColumn("period", F.explode(F.array(*periods, F.lit("ALL"))))
        .withColumn(
            "airline", F.explode(F.array(airline_name("unique_carrier"), F.lit("ALL")))
        )
        .groupBy("airline", "period")
        .agg(
            *sums("n_flights", "n_cancelled", "n_diverted"),
            F.count_distinct("tail_num").alias("n_aircraft"),
            *sums("n_timed"),
            F.try_divide(F.sum("total_delay"), F.sum("n_timed")).alias("avg_delay"),
            F.try_divide(F.sum("n_on_time"), F.sum("n_timed")).alias("on_time_share"),
        )
    )


def rank_carriers_by_month(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rank carriers by monthly mean delay, with exact percentiles and the prior year's mean."""
    keys = ["unique_carrier", "flight_year", "flight_month"]
    histogram = (
        _filter_operated(flights)
        .filter(F.col("flight_year").between(year - 1, year))
        .groupBy(*keys, "arr_delay_minutes")
        .agg(F.count("*").alias("n"))
    )
    mean = (F.sum(F.col("arr_delay_minutes") * F.col("n")) / F.sum("n")).alias(
        "avg_delay"
    )
    monthly_stats = histogram_percentiles(
        histogram, keys, "arr_delay_minutes", [50, 90], mean
    )
    yoy_window = Window.partitionBy("unique_carrier", "flight_month").orderBy(
        "flight_year"
    )
    rank_window = Window.partitionBy("flight_month").orderBy("avg_delay")
    return (
        monthly_stats.withColumn("avg_year_before", F.lag("avg_delay").over(yoy_window))
        .filter(F.col("flight_year") == year)
        .select(
            "unique_carrier",
            "flight_month",
            F.col("n").alias("n_flights"),
            "avg_delay",
            "p50",
            "p90",
            F.rank().over(rank_window).alias("rank"),
            "avg_year_before",
        )
    )


def cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each carrier's monthly delay minutes by ``cause``, with each cause's ``share``."""
    month_window = Window.partitionBy("unique_carrier", "month_start")
    return (
        flights.filter(
            (F.col("cancelled") == 0) & all_not_null("unique_carrier", "flight_date")
        )
        .filter(F.greatest(*CAUSES) > 0)
        .unpivot(["unique_carrier", month_start()], list(CAUSES), "cause", "minutes")
        .filter(F.col("minutes") > 0)
        .groupBy("unique_carrier", "month_start", "cause")
        .agg(F.count("*").alias("n_flights"), F.sum("minutes").alias("delay_minutes"))
        .withColumn(
            "share", F.col("delay_minutes") / F.sum("delay_minutes").over(month_window)
        )
    )


def worst_routes(flights: DataFrame, k: int = 10, min_flights: int = 5) -> DataFrame:
    """Return each carrier's ``k`` most delayed routes, with the other carriers' mean on each."""
    route_window = Window.partitionBy("origin", "dest")
    other_carriers_delay, other_carriers_flights = (
        F.sum(name).over(route_window) - F.col(name)
        for name in ("total_delay", "n_flights")
    )
    routes = (
        flown(flights)
        .filter(all_not_null("unique_carrier"))
        .groupBy("unique_carrier", "origin", "dest")
        .agg(*_delay_aggregates())
        .withColumn("avg_delay", _avg_delay())
        .withColumn(
            "avg_others", F.try_divide(other_carriers_delay, other_carriers_flights)
        )
        .filter(F.col("n_flights") >= min_flights)
    )
    order = [F.col("avg_delay").desc(), "origin", "dest"]
    return top_per_group(routes, ["unique_carrier"], order, k).select(
        "unique_carrier",
        "rank",
        "origin",
        "dest",
        "n_flights",
        "avg_delay",
        "avg_others",
    )


def rolling_airport_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute the daily and the rolling ``days``-day mean arrival delay per origin and date."""
    date_window = Window.partitionBy("origin").orderBy(F.unix_date("flight_date"))
    rolling_window = date_window.rangeBetween(1 - days, 0)
    daily = flown(flights).groupBy("origin", "flight_date").agg(*_delay_aggregates())
    rolling_count = F.sum("n_flights").over(rolling_window)
    return daily.select(
        "origin",
        "flight_date",
        "n_flights",
        _avg_delay().alias("avg_delay"),
        rolling_count.alias("n_week"),
        (F.sum("total_delay").over(rolling_window) / rolling_count).alias("avg_week"),
    )


def origin_quantiles(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 delay per origin and year, with a rank error of 1/``accuracy``."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "arr_delay_minutes", [p / 100 for p in percentiles], accuracy
    )
    return (
        flown(flights)
        .groupBy("origin", F.year("flight_date").alias("flight_year"))
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive late flights by the same aircraft on the same day.

    Each flight must depart from the previous one's destination. Records are deduplicated by
    scheduled departure time, so an aircraft has at most 10,000 rows per day.
    """
    day_keys = ["tail_num", "flight_date"]
    has_valid_schedule = all_not_null(*day_keys, "origin", "dest") & F.col(
        "crs_dep_time"
    ).rlike(r"\A[0-9]{4}\z")
    legs = latest_per_key(
        lowercase_airport_codes(flights.filter(has_valid_schedule)),
        [*day_keys, "crs_dep_time"],
        RECENCY_COLUMNS,
    )

    schedule_window = Window.partitionBy(*day_keys).orderBy("crs_dep_time")
    is_late = is_operated_as_planned() & (
        F.col("arr_delay_minutes") >= LATE_THRESHOLD_MINUTES
    )
    prev_late_dest = F.lag(F.when(is_late, F.col("dest"))).over(schedule_window)
    return (
        legs.withColumn("starts_chain", ~prev_late_dest.eqNullSafe(F.col("origin")))
        .filter(is_late)
        .withColumn("chain", F.count_if("starts_chain").over(schedule_window))
        .groupBy(*day_keys, "chain")
        .agg(
            F.min_by("record_id", "crs_dep_time").alias("first_record_id"),
            F.min_by("origin", "crs_dep_time").alias("start_airport"),
            F.max_by("dest", "crs_dep_time").alias("end_airport"),
            F.count("*").cast("int").alias("n_legs"),
            F.sum("arr_delay_minutes").alias("total_delay"),
        )
        .filter(F.col("n_legs") >= 2)
        .select(
            "first_record_id",
            *day_keys,
            "start_airport",
            "end_airport",
            "n_legs",
            "total_delay",
        )
    )
