"""Connection queries over ``flights``. Trips run from ORD to JFK, June 2007 to May 2008."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.operators import (
    connections,
    layovers,
    markets,
    planned_connections,
    rebooking,
)
from wordwing.queries.delays import FLOWN_CTE, read_flights
from wordwing.sources.tables import read_table

PAIRS_CTE = f"""{FLOWN_CTE},
season AS (FROM flown WHERE flight_date >= '2007-06-01' AND flight_date < '2008-06-01'),
legs AS (
    SELECT *, 1 AS leg, dest AS stop FROM season WHERE origin = 'ord' AND dest <> 'jfk'
    UNION ALL
    SELECT *, 2, origin FROM season WHERE origin <> 'ord' AND dest = 'jfk'
),
pairs AS (
    SELECT a.flight_date, a.month_start, a.origin, a.dest AS stop, b.dest,
           a.record_id AS first_id, b.record_id AS second_id, b.dep_time AS second_dep_time,
           b.arr_time, a.unique_carrier AS first_carrier, b.unique_carrier AS second_carrier,
           a.delay + b.delay AS delay
    FROM flown a JOIN flown b
      ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.dep_time > a.arr_time
    WHERE a.origin <> a.dest AND b.origin <> b.dest
),
season_pairs AS (FROM pairs WHERE flight_date >= '2007-06-01' AND flight_date < '2008-06-01'),
trips AS (FROM season_pairs WHERE origin = 'ord' AND dest = 'jfk')"""

PAIR_TOTALS = """
count(*) AS n_pairs, sum(delay)::BIGINT AS total_delay, sum(delay) / count(*) AS avg_delay"""

PLANNED_MINUTE = """
CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{2}[0-5][0-9]') AND crs_dep_time <= '2400'
     THEN (flight_date - DATE '1970-01-01') * 1440
          + try_cast(crs_dep_time[1:2] AS BIGINT) * 60 + try_cast(crs_dep_time[3:4] AS BIGINT)
END"""


def _read_market_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.get_market_legs(read_flights(spark, data_dir))


def tagged_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate first and second legs, each with its stopover airport."""
    flight_columns = ("origin", "dest", "dep_time", "arr_time", "arr_delay_minutes")
    return _read_market_legs(spark, data_dir).select(
        "record_id", "leg", "flight_date", "stop", *flight_columns
    )


TAGGED_LEGS_SQL = f"""
WITH {PAIRS_CTE}
SELECT record_id, leg, flight_date, stop, origin, dest, dep_time, arr_time, arr_delay_minutes
FROM legs
"""


def two_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-leg trips in the typed records and compute their total and average delay."""
    totals = connections.two_leg_totals(_read_market_legs(spark, data_dir))
    return connections.with_truncated_avg_delay(connections.with_avg_delay(totals))


TWO_LEG_TOTALS_SQL = f"""
WITH {PAIRS_CTE}
SELECT count(*) AS n_pairs, coalesce(sum(delay), 0)::BIGINT AS total_delay,
       avg(delay) AS avg_delay, trunc(avg_delay)::BIGINT AS avg_whole
FROM trips
"""


def two_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every same-day two-leg trip with its combined delay."""
    return connections.build_two_leg_trips(_read_market_legs(spark, data_dir))


TWO_LEG_PAIRS_SQL = f"""
WITH {PAIRS_CTE} SELECT first_id, second_id, flight_date, stop, delay FROM trips
"""


def two_leg_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stopover airports by average two-leg delay within each month."""
    return connections.rank_stopovers(_read_market_legs(spark, data_dir))


STOPS_RANKED_SQL = f"""
WITH {PAIRS_CTE}
SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY avg_delay, stop))::INT AS rank
FROM (SELECT month_start, stop, {PAIR_TOTALS} FROM trips GROUP BY ALL)
"""


def two_leg_carrier_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact two-leg delay percentiles for each pair of carriers."""
    return markets.carrier_percentiles(_read_market_legs(spark, data_dir))


CARRIER_PERCENTILES_SQL = f"""
WITH {PAIRS_CTE}
SELECT first_carrier, second_carrier, n_pairs, delays[(n_pairs * 50 + 99) // 100] AS p50,
       delays[(n_pairs * 90 + 99) // 100] AS p90, delays[n_pairs] AS max_delay
FROM (SELECT first_carrier, second_carrier, count(*) AS n_pairs, list_sort(list(delay)) AS delays
      FROM trips WHERE first_carrier IS NOT NULL AND second_carrier IS NOT NULL GROUP BY ALL)
"""


def two_leg_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two-leg and direct flight delays for every origin and destination pair."""
    return markets.summarize_all_markets(read_flights(spark, data_dir))


ALL_MARKETS_SQL = f"""
WITH {PAIRS_CTE},
direct AS (SELECT origin, dest, count(*) AS n, avg(delay) AS avg_direct FROM season GROUP BY ALL)
SELECT origin, dest, n_pairs, total_delay, avg_delay, coalesce(n, 0) AS n_direct, avg_direct
FROM (SELECT origin, dest, {PAIR_TOTALS} FROM season_pairs WHERE origin <> dest GROUP BY ALL)
LEFT JOIN direct USING (origin, dest)
"""


def trip_request_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-leg totals for every row of ``trip_requests``."""
    requests = read_table(spark, data_dir, "trip_requests")
    return markets.compute_request_totals(read_flights(spark, data_dir), requests)


TRIP_REQUESTS_SQL = f"""
WITH {PAIRS_CTE}
SELECT request_id, count(delay) AS n_pairs, coalesce(sum(delay), 0)::BIGINT AS total_delay,
       avg(delay) AS avg_delay
FROM trip_requests r LEFT JOIN (FROM pairs WHERE origin <> dest) p
  ON p.origin = lower(r.origin) AND p.dest = lower(r.dest)
 AND flight_date >= coalesce(start_date, '-infinity')
 AND flight_date < coalesce(end_date, 'infinity')
GROUP BY request_id
"""


def hub_connection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all same-day connections and their delay by airport and month."""
    return connections.aggregate_hub_connections(read_flights(spark, data_dir))


HUB_TOTALS_SQL = (
    f"WITH {PAIRS_CTE} SELECT stop, month_start, {PAIR_TOTALS} FROM pairs GROUP BY ALL"
)


def approx_connection_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile of combined connection delay per airport."""
    return markets.hub_percentiles(read_flights(spark, data_dir))


HUB_PERCENTILES_SQL = f"""
WITH {PAIRS_CTE}
SELECT stop, n, delays[(n * 50 + 99) // 100] AS p50, delays[(n * 90 + 99) // 100] AS p90
FROM (SELECT stop, count(*) AS n, list_sort(list(delay)) AS delays FROM pairs GROUP BY stop)
"""


def next_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest onward flight for each first leg, or nulls if there is none."""
    return connections.find_next_connections(_read_market_legs(spark, data_dir))


NEXT_CONNECTIONS_SQL = f"""
WITH {PAIRS_CTE}
SELECT first_id, flight_date, stop, count(second_id) OVER (PARTITION BY first_id) AS n_options,
       second_id, second_dep_time, delay
FROM (SELECT DISTINCT record_id AS first_id, flight_date, stop FROM legs WHERE leg = 1)
LEFT JOIN (SELECT DISTINCT first_id, second_id, second_dep_time, delay FROM trips) USING (first_id)
QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY second_dep_time, second_id) = 1
"""


def three_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate same-day three-leg trips and their delay by month."""
    return connections.aggregate_three_leg_trips(read_flights(spark, data_dir))


THREE_LEG_TOTALS_SQL = f"""
WITH {PAIRS_CTE}
SELECT p.month_start, count(*) AS n_trips, sum(p.delay + c.delay)::BIGINT AS total_delay,
       total_delay / n_trips AS avg_delay
FROM season_pairs p JOIN flown c
  ON p.flight_date = c.flight_date AND p.dest = c.origin AND c.dep_time > p.arr_time
WHERE p.origin = 'ord' AND p.stop <> 'jfk' AND p.dest NOT IN ('ord', 'jfk') AND c.dest = 'jfk'
GROUP BY p.month_start
"""


def overnight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate two-leg trips with a 30-720 minute actual layover by stop, including overnight."""
    return layovers.aggregate_connections_within_layover(
        _read_market_legs(spark, data_dir)
    )


TIMED_CONNECTIONS_SQL = f"""
WITH {PAIRS_CTE},
timed AS (
    SELECT *, {PLANNED_MINUTE} + dep_delay AS leaves, leaves + actual_elapsed_time AS lands
    FROM legs WHERE actual_elapsed_time IS NOT NULL
)
SELECT a.stop, count(*) AS n_pairs,
       count(*) FILTER (a.flight_date <> b.flight_date) AS n_across_dates,
       sum(a.delay + b.delay)::BIGINT AS total_delay, avg(b.leaves - a.lands) AS avg_layover
FROM timed a JOIN timed b ON a.stop = b.stop AND b.leaves - a.lands BETWEEN 30 AND 720
WHERE a.leg = 1 AND b.leg = 2 GROUP BY a.stop
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned, disrupted and missed connections per airport and carrier."""
    return planned_connections.totals(read_flights(spark, data_dir))


PLANNED_CONNECTIONS_CTE = f"""
planned AS (
    SELECT unique_carrier, lower(origin) AS origin, lower(dest) AS dest,
           {PLANNED_MINUTE} AS leaves, leaves + crs_elapsed_time AS lands,
           (cancelled = 1 OR diverted = 1) IS TRUE AS disrupted,
           coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay
    FROM flights WHERE crs_elapsed_time IS NOT NULL
),
connections AS (
    SELECT a.dest AS stop, a.unique_carrier, b.leaves, b.leaves - a.lands AS wait,
           a.disrupted OR b.disrupted AS broken,
           NOT broken AND wait + b.dep_delay - a.arr_delay < 30 AS missed
    FROM planned a JOIN planned b
      ON a.unique_carrier = b.unique_carrier AND a.dest = b.origin AND a.origin <> b.dest
     AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
)"""

MISSED_CONNECTIONS_SQL = f"""
WITH {PLANNED_CONNECTIONS_CTE}
SELECT stop, unique_carrier, count(*) AS n_planned, count(*) FILTER (broken) AS n_disrupted,
       count(*) FILTER (missed) AS n_missed
FROM connections GROUP BY ALL
"""


def cancelled_flight_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cancelled flight's best same-day replacement and how much later it arrives."""
    return rebooking.find_replacement_flights(read_flights(spark, data_dir))


REPLACEMENTS_SQL = f"""
WITH latest AS (
    FROM flights
    WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL AND origin IS NOT NULL
      AND flight_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_date, unique_carrier, origin, flight_num
                               ORDER BY received_at DESC, record_id DESC) = 1
),
timed AS (
    SELECT * REPLACE (lower(origin) AS origin, lower(dest) AS dest), {PLANNED_MINUTE} AS planned
    FROM latest WHERE lower(origin) <> lower(dest) AND planned IS NOT NULL
),
legs AS (
    SELECT *, planned + dep_delay AS leaves, leaves + actual_elapsed_time AS lands FROM timed
    WHERE cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND actual_elapsed_time > 0
),
options AS (
    SELECT flight_date, origin, dest, leaves, lands, record_id AS first_id, NULL AS second_id
    FROM legs
    UNION ALL
    SELECT a.flight_date, a.origin, b.dest, a.leaves, b.lands, a.record_id, b.record_id
    FROM legs a JOIN legs b
      ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.leaves > a.lands
)
SELECT record_id, first_id, second_id, lands - planned - crs_elapsed_time AS extra_minutes
FROM timed c LEFT JOIN options o
  ON c.flight_date = o.flight_date AND c.origin = o.origin AND c.dest = o.dest AND leaves >= planned
WHERE cancelled = 1
QUALIFY row_number() OVER (PARTITION BY record_id
                           ORDER BY lands, second_id IS NOT NULL, first_id, second_id) = 1
"""
