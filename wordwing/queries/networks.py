"""Path and PageRank queries over the flight network and the term adjacency graph."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.operators import index, itineraries, pagerank
from wordwing.queries.delays import FLOWN_CTE, read_flights
from wordwing.queries.index import read_dump_documents


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leg count per airport pair over each month's operated routes."""
    return itineraries.fewest_legs(read_flights(spark, data_dir))


FEWEST_LEGS_SQL = f"""
WITH RECURSIVE {FLOWN_CTE},
routes AS (SELECT DISTINCT month_start, origin, dest FROM flown),
chains(month_start, origin, dest, n_legs) USING KEY (month_start, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT c.month_start, c.origin, r.dest, c.n_legs + 1
    FROM chains c JOIN routes r ON r.month_start = c.month_start AND r.origin = c.dest
    ANTI JOIN recurring.chains k
      ON k.month_start = c.month_start AND k.origin = c.origin AND k.dest = r.dest
)
FROM chains WHERE origin <> dest
"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival time at each airport reachable from ORD, per day."""
    return itineraries.find_earliest_arrivals(read_flights(spark, data_dir))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE {FLOWN_CTE},
daytime AS (FROM flown WHERE arr_time > dep_time),
reached(flight_date, airport, arr_time, n_legs) AS (
    SELECT flight_date, dest, arr_time, 1 FROM daytime WHERE origin = 'ord'
    UNION
    SELECT f.flight_date, f.dest, f.arr_time, r.n_legs + 1
    FROM reached r JOIN daytime f
      ON f.flight_date = r.flight_date AND f.origin = r.airport AND f.dep_time > r.arr_time
)
FROM reached WHERE airport <> 'ord'
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY arr_time, n_legs) = 1
"""


def any_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ORD-to-JFK itineraries of any length and their delays by day and leg count."""
    return itineraries.aggregate_delay_by_leg_count(read_flights(spark, data_dir))


DELAY_BY_LEGS_SQL = f"""
WITH RECURSIVE {FLOWN_CTE},
daytime AS (
    FROM flown
    WHERE arr_time > dep_time AND dest <> 'ord' AND origin <> 'jfk'
      AND flight_date >= '2007-06-01' AND flight_date < '2008-06-01'
),
journeys(flight_date, airport, arr_time, n_legs, delay) AS (
    SELECT flight_date, dest, arr_time, 1, delay FROM daytime WHERE origin = 'ord'
    UNION ALL
    SELECT f.flight_date, f.dest, f.arr_time, j.n_legs + 1, j.delay + f.delay
    FROM journeys j JOIN daytime f
      ON f.flight_date = j.flight_date AND f.origin = j.airport AND f.dep_time > j.arr_time
)
SELECT flight_date, n_legs, count(*)::DOUBLE AS n_trips, avg(delay) AS avg_delay,
       min(delay) AS min_delay
FROM journeys WHERE airport = 'jfk' GROUP BY ALL
"""


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in each month's flight network."""
    return pagerank.compute_airport_pagerank(read_flights(spark, data_dir))


def term_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's PageRank in the term adjacency graph built from bigrams."""
    return pagerank.compute_term_pagerank(
        index.count_bigrams(read_dump_documents(spark, data_dir))
    )
