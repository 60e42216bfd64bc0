"""Delay and data quality reports over ``flights``."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.jobs import flights as jobs
from wordwing.operators import delays, quality
from wordwing.plans.scratch import new_scratch_path
from wordwing.sources.schemas import FLIGHT_KEY_COLUMNS
from wordwing.sources.tables import read_table, table_path

FLOWN_CTE = """
flown AS (
    SELECT * REPLACE (lower(origin) AS origin, lower(dest) AS dest),
           date_trunc('month', flight_date)::DATE AS month_start,
           arr_delay_minutes::BIGINT AS delay
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND origin IS NOT NULL
      AND dest IS NOT NULL AND arr_delay_minutes IS NOT NULL
)"""

OPERATED_CTE = """
operated AS (
    FROM flights
    WHERE cancelled = 0 AND unique_carrier IS NOT NULL AND flight_year IS NOT NULL
      AND flight_month IS NOT NULL AND arr_delay_minutes IS NOT NULL
)"""


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed flight records."""
    return read_table(spark, data_dir, "flights")


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per carrier that fail consistency checks or reference an unknown airport."""
    airports = read_table(spark, data_dir, "airports")
    return quality.audit_consistency(read_flights(spark, data_dir), airports)


CONSISTENCY_AUDIT_SQL = """
WITH checked AS (
    SELECT 'AIR-' || coalesce(unique_carrier, '') AS airline, record_id,
           (year(flight_date) = flight_year AND month(flight_date) = flight_month
            AND day(flight_date) = day_of_month) IS NOT TRUE AS date_parts,
           (lower(origin) IN (SELECT lower(airport) FROM airports)
            AND lower(dest) IN (SELECT lower(airport) FROM airports)) IS NOT TRUE
               AS unknown_airport,
           dep_time NOT BETWEEN 0 AND 2400 OR dep_time % 100 > 59
               OR arr_time NOT BETWEEN 0 AND 2400 OR arr_time % 100 > 59 AS bad_clock,
           (cancelled IN (0, 1) AND diverted IN (0, 1)) IS NOT TRUE AS bad_flag,
           cancelled = 1 AND arr_delay_minutes IS NOT NULL AS cancelled_with_delay,
           cancelled = 0 AND diverted = 0 AND arr_delay_minutes IS NULL AS flown_without_delay,
           arr_delay IS NOT NULL AND arr_delay_minutes <> greatest(arr_delay, 0) AS delay_mismatch
    FROM flights
)
SELECT airline, rule, count(*) AS n_rows, min(record_id) AS first_record_id
FROM checked
UNPIVOT (broken FOR rule IN (date_parts, unknown_airport, bad_clock, bad_flag,
                             cancelled_with_delay, flown_without_delay, delay_mismatch))
WHERE broken GROUP BY ALL
"""


def latest_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each flight, read back from the current records table."""
    output_path = new_scratch_path(spark, "current_records")
    latest_records = jobs.keep_current_records(
        spark, table_path(data_dir, "flights"), output_path
    )
    outcome_columns = ("dest", "cancelled", "arr_delay_minutes")
    return latest_records.select(
        *FLIGHT_KEY_COLUMNS, "record_id", "received_at", *outcome_columns, "n_versions"
    )


CURRENT_RECORDS_SQL = """
SELECT flight_date, unique_carrier, origin, flight_num, record_id, received_at, dest, cancelled,
       arr_delay_minutes, count(DISTINCT record_id) OVER flight AS n_versions
FROM flights
WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL AND origin IS NOT NULL
  AND flight_num IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, unique_carrier, origin, flight_num)
QUALIFY row_number() OVER (flight ORDER BY received_at DESC, record_id DESC) = 1
"""


def carrier_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrival delay by carrier, year and month."""
    return delays.carrier_months(read_flights(spark, data_dir))


CARRIER_MONTHS_SQL = f"""
WITH {OPERATED_CTE}
SELECT unique_carrier, flight_year, flight_month, count(*) AS n_flights,
       sum(arr_delay_minutes)::BIGINT AS total_delay, total_delay / n_flights AS avg_delay,
       trunc(avg_delay)::BIGINT AS avg_whole, ceil(avg_delay)::BIGINT AS avg_up
FROM operated GROUP BY unique_carrier, flight_year, flight_month
"""


def carrier_sorted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's 2008 flights in month order, read back from the sorted table."""
    output_path = new_scratch_path(spark, "by_carrier")
    return jobs.sort_by_carrier(spark, table_path(data_dir, "flights"), output_path)


CARRIER_SEQUENCE_SQL = f"""
WITH {OPERATED_CTE}
SELECT *, row_number() OVER in_order AS pos,
       (sum(arr_delay_minutes) OVER in_order)::BIGINT AS running_delay
FROM (SELECT DISTINCT record_id, unique_carrier, flight_month, arr_delay_minutes
      FROM operated WHERE flight_year = 2008)
WINDOW in_order AS (PARTITION BY unique_carrier ORDER BY flight_month, record_id)
"""


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality, cancellations and diversions by carrier and month, with subtotals."""
    return delays.punctuality_rollup(read_flights(spark, data_dir))


PUNCTUALITY_ROLLUP_SQL = """
WITH dated AS (
    SELECT *, strftime(flight_date, '%Y') AS y, strftime(flight_date, '%Y-%m') AS ym,
           if(cancelled = 0 AND diverted = 0, arr_delay_minutes, NULL) AS delay
    FROM flights WHERE flight_date IS NOT NULL AND unique_carrier IS NOT NULL
)
SELECT coalesce('AIR-' || unique_carrier, 'ALL') AS airline, coalesce(ym, y, 'ALL') AS period,
       count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (diverted = 1) AS n_diverted, count(DISTINCT tail_num) AS n_aircraft,
       count(delay) AS n_timed, avg(delay) AS avg_delay, avg((delay < 15)::INT) AS on_time_share
FROM dated GROUP BY ROLLUP (unique_carrier), ROLLUP (y, ym) HAVING count(*) > 0
"""


def carrier_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by average delay within each month of 2008."""
    return delays.rank_carriers_by_month(read_flights(spark, data_dir))


MONTHLY_RANKING_SQL = f"""
WITH {OPERATED_CTE},
months AS (
    SELECT unique_carrier, flight_year, flight_month, count(*) AS n,
           sum(arr_delay_minutes) / count(*) AS mean, list_sort(list(arr_delay_minutes)) AS delays
    FROM operated GROUP BY ALL
)
SELECT unique_carrier, flight_month, m.n AS n_flights, m.mean AS avg_delay,
       m.delays[(m.n * 50 + 99) // 100] AS p50, m.delays[(m.n * 90 + 99) // 100] AS p90,
       (rank() OVER (PARTITION BY flight_month ORDER BY m.mean))::INT AS rank,
       earlier.mean AS avg_year_before
FROM (FROM months WHERE flight_year = 2008) m
LEFT JOIN (FROM months WHERE flight_year = 2007) earlier USING (unique_carrier, flight_month)
"""


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five delay causes."""
    return delays.cause_shares(read_flights(spark, data_dir))


CAUSE_SHARES_SQL = f"""
WITH causes AS (
    SELECT unique_carrier, date_trunc('month', flight_date)::DATE AS month_start, cause,
           count(*) AS n_flights, sum(amount)::BIGINT AS delay_minutes
    FROM flights UNPIVOT (amount FOR cause IN ({", ".join(delays.CAUSES)}))
    WHERE cancelled = 0 AND unique_carrier IS NOT NULL AND flight_date IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT *,
       delay_minutes / sum(delay_minutes) OVER (PARTITION BY unique_carrier, month_start) AS share
FROM causes
"""


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten most delayed routes, with other carriers' average delay on them."""
    return delays.worst_routes(read_flights(spark, data_dir))


WORST_ROUTES_SQL = f"""
WITH {FLOWN_CTE},
routes AS (
    SELECT unique_carrier, origin, dest, count(*) AS n_flights, sum(delay) / count(*) AS avg_delay
    FROM flown WHERE unique_carrier IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT unique_carrier,
       (row_number() OVER (PARTITION BY unique_carrier ORDER BY avg_delay DESC, origin, dest))::INT
           AS rank,
       origin, dest, n_flights, avg_delay,
       (SELECT avg(delay) FROM flown f WHERE f.origin = r.origin AND f.dest = r.dest
                                         AND f.unique_carrier <> r.unique_carrier) AS avg_others
FROM routes r QUALIFY rank <= 10
"""


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and seven-day rolling average arrival delay per origin airport."""
    return delays.rolling_airport_delay(read_flights(spark, data_dir))


ROLLING_DELAY_SQL = f"""
WITH {FLOWN_CTE}
SELECT DISTINCT origin, flight_date,
       count(*) OVER one_day AS n_flights, avg(delay) OVER one_day AS avg_delay,
       count(*) OVER one_week AS n_week, avg(delay) OVER one_week AS avg_week
FROM flown
WINDOW one_day AS (PARTITION BY origin, flight_date),
       one_week AS (PARTITION BY origin ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive late flights per aircraft, with the airport where each began."""
    return delays.find_delay_chains(read_flights(spark, data_dir))


DELAY_CHAINS_SQL = """
WITH legs AS (
    SELECT record_id, tail_num, flight_date, crs_dep_time, lower(origin) AS origin,
           lower(dest) AS dest, arr_delay_minutes,
           (cancelled = 0 AND diverted = 0 AND arr_delay_minutes >= 15) IS TRUE AS late
    FROM flights
    WHERE flight_date IS NOT NULL AND tail_num IS NOT NULL AND origin IS NOT NULL
      AND dest IS NOT NULL AND regexp_full_match(crs_dep_time, '[0-9]{4}')
    QUALIFY row_number() OVER (PARTITION BY tail_num, flight_date, crs_dep_time
                               ORDER BY received_at DESC, record_id DESC) = 1
),
marked AS (
    SELECT *, (lag(late) OVER w AND lag(dest) OVER w = origin) IS NOT TRUE AS starts
    FROM legs WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time)
),
chained AS (
    SELECT *, sum(starts::INT) OVER w AS chain
    FROM marked WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time)
)
SELECT arg_min(record_id, crs_dep_time) AS first_record_id, tail_num, flight_date,
       arg_min(origin, crs_dep_time) AS start_airport, arg_max(dest, crs_dep_time) AS end_airport,
       count(*)::INT AS n_legs, sum(arr_delay_minutes)::BIGINT AS total_delay
FROM chained WHERE late GROUP BY tail_num, flight_date, chain HAVING count(*) >= 2
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of arrival delay per origin airport and year."""
    return delays.origin_quantiles(read_flights(spark, data_dir))
