"""Queries that run a streaming job until it has consumed its input table, then read its output."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.jobs import editable_index
from wordwing.plans.scratch import new_scratch_path
from wordwing.queries.connections import PAIRS_CTE, PLANNED_MINUTE
from wordwing.queries.delays import CURRENT_RECORDS_SQL
from wordwing.queries.index import INDEX_CTE, TOKENIZE_SQL, dump_path
from wordwing.queries.store import STORE_CTE, create_seeded_store
from wordwing.queries.words import WORD_COUNTS_SQL
from wordwing.sources.tables import table_path
from wordwing.streaming import events, flights, text


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``text_lines`` and return the word counts."""
    output = new_scratch_path(spark, "word_counts")
    text.follow_word_counts(
        spark, table_path(data_dir, "text_lines"), output
    ).awaitTermination()
    return text.read_word_counts(spark, output)


STREAMED_WORD_COUNTS_SQL = WORD_COUNTS_SQL


def stream_index_top_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``doc_lines`` and return the index of the top 20 documents per term."""
    output = new_scratch_path(spark, "index")
    text.follow_index(
        spark, table_path(data_dir, "doc_lines"), output
    ).awaitTermination()
    return text.read_followed_index(spark, output)


STREAMED_INDEX_SQL = f"""
WITH {INDEX_CTE}
SELECT term, df, idf, list(line_id ORDER BY rank) AS top_line_ids
FROM weights WHERE rank <= 20 GROUP BY ALL
"""


def stream_index_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the document dump, apply all of ``doc_edits`` as a stream and return the index."""
    index_path = new_scratch_path(spark, "editable_index")
    editable_index.create_index(spark, dump_path(data_dir), index_path)
    text.follow_edits(
        spark, table_path(data_dir, "doc_edits"), index_path
    ).awaitTermination()
    return editable_index.read_index(spark, index_path)


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``doc_edits`` and return the alerts raised for the saved searches."""
    output = new_scratch_path(spark, "alerts")
    edits_path = table_path(data_dir, "doc_edits")
    searches_path = table_path(data_dir, "saved_searches")
    text.follow_alerts(spark, edits_path, searches_path, output).awaitTermination()
    return text.read_alerts(spark, output)


ALERTS_SQL = f"""
WITH edits AS (
    SELECT edit_id, doc_key, edited_at, {TOKENIZE_SQL} AS held
    FROM (SELECT DISTINCT *, body AS text FROM doc_edits)
),
saved AS (
    SELECT saved_id, {TOKENIZE_SQL} AS wanted FROM (SELECT *, phrase AS text FROM saved_searches)
)
SELECT edit_id, saved_id, doc_key, edited_at
FROM edits JOIN saved ON len(wanted) > 0 AND list_has_all(held, wanted)
"""


def stream_search_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole search log and return the top ten terms per six-hour window."""
    output = new_scratch_path(spark, "trends")
    text.follow_search_trends(
        spark, table_path(data_dir, "searches"), output
    ).awaitTermination()
    return text.read_search_trends(spark, output)


SEARCH_TRENDS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT search_id, time_bucket(INTERVAL 6 HOURS, searched_at) AS window_start,
           unnest({TOKENIZE_SQL}) AS term
    FROM (SELECT *, phrase AS text FROM searches)
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, term))::INT AS rank, term, n
FROM (SELECT window_start, term, count(*) AS n FROM asked GROUP BY ALL) QUALIFY rank <= 10
"""


def stream_carrier_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``flights``, with duplicates and corrections, and return monthly delay per carrier."""
    output = new_scratch_path(spark, "carrier_months")
    flights.follow_carrier_months(
        spark, table_path(data_dir, "flights"), output
    ).awaitTermination()
    return flights.read_carrier_months(spark, output)


CURRENT_CARRIER_MONTHS_SQL = f"""
SELECT unique_carrier, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS n_flights,
       sum(arr_delay_minutes)::BIGINT AS total_delay,
       trunc(total_delay / n_flights)::BIGINT AS avg_whole
FROM ({CURRENT_RECORDS_SQL}) WHERE cancelled = 0 AND arr_delay_minutes IS NOT NULL
GROUP BY unique_carrier, month_start
"""


def stream_two_leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``flights`` and return daily totals for two-leg trips from ORD to JFK."""
    output = new_scratch_path(spark, "two_leg_totals")
    flights.follow_two_leg_totals(
        spark, table_path(data_dir, "flights"), output
    ).awaitTermination()
    return flights.read_two_leg_totals(spark, output)


DAILY_TWO_LEG_TOTALS_SQL = f"""
WITH {PAIRS_CTE}
SELECT flight_date, count(*) AS n_pairs, sum(delay)::BIGINT AS total_delay
FROM (SELECT DISTINCT flight_date, first_id, second_id, delay FROM trips) GROUP BY flight_date
"""


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``flights`` and return departure delay per airport in sliding three-hour windows."""
    output = new_scratch_path(spark, "airport_windows")
    source = table_path(data_dir, "flights")
    flights.follow_airport_windows(spark, source, output).awaitTermination()
    return flights.read_airport_windows(spark, output)


AIRPORT_WINDOWS_SQL = f"""
WITH reports AS (
    SELECT DISTINCT record_id, lower(origin) AS origin, cancelled, dep_delay_minutes,
           TIMESTAMP '1970-01-01' + to_minutes({PLANNED_MINUTE}) AS planned_at,
           received_at > planned_at + INTERVAL 48 HOURS AS late
    FROM flights WHERE origin IS NOT NULL AND planned_at IS NOT NULL
)
SELECT origin, window_start, count(*) FILTER (NOT late) AS n_flights,
       count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT late AND cancelled = 1) AS n_cancelled,
       avg(dep_delay_minutes) FILTER (NOT late) AS avg_dep_delay
FROM (SELECT *, date_trunc('hour', planned_at) - to_hours(unnest([0, 1, 2])) AS window_start
      FROM reports)
GROUP BY ALL
"""


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``flight_csv`` into a seeded flight store and return the store's rows."""
    store_path = create_seeded_store(spark, data_dir)
    flights.follow_store(
        spark, table_path(data_dir, "flight_csv"), store_path
    ).awaitTermination()
    return flights.read_followed_store(spark, store_path)


STREAMED_STORE_SQL = f"WITH {STORE_CTE} FROM upserted"


# Longer than the full calendar range, so the watermark never drops an event as late.
UNBOUNDED_WATERMARK_DELAY = "4000000 days"


def stream_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of ``events`` and join each view to the user's later same-day purchases."""
    source = table_path(data_dir, "events")
    output = new_scratch_path(spark, "event_pairs")
    events.follow_event_pairs(
        spark, source, source, output, UNBOUNDED_WATERMARK_DELAY
    ).awaitTermination()
    return events.read_event_pairs(spark, output)


EVENT_PAIRS_SQL = """
SELECT v.user_id, v.event_id AS view_id, p.event_id AS purchase_id,
       v.ts AS view_ts, p.ts AS purchase_ts, v.value + p.value AS pair_value
FROM events v JOIN events p ON p.user_id = v.user_id AND p.ts::DATE = v.ts::DATE AND p.ts > v.ts
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
"""
