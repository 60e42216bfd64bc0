"""Validation, load and report queries over the raw lines in ``flight_csv``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wordwing.functions.fields import NUMBER_FIELDS
from wordwing.jobs import connections as connection_jobs
from wordwing.jobs import flights as flight_jobs
from wordwing.operators import quality
from wordwing.plans.scratch import new_scratch_path
from wordwing.sources import flight_csv
from wordwing.sources.lines import read_lines
from wordwing.sources.schemas import FLIGHT_FIELDS
from wordwing.sources.tables import table_path

# SQL templates that cast the string expression {0} to each data type.
INTEGER_PART_SQL = "if(regexp_full_match({0}, '-?[0-9]{{1,9}}([.][0-9]+)?'), split_part({0}, '.', 1), NULL)"
CAST_SQL_BY_TYPE = {
    "string": "nullif({0}, '')",
    "int": f"{INTEGER_PART_SQL}::INT",
    "bigint": f"{INTEGER_PART_SQL}::BIGINT",
    "date": (
        "if(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '0001',"
        " try_cast({0} AS DATE), NULL)"
    ),
}
RAW_FIELDS_SQL = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(FLIGHT_FIELDS, 1)
)
TYPED_FIELDS_SQL = ", ".join(
    f"{CAST_SQL_BY_TYPE[dtype].format(f'fields[{n}]')} AS {name}"
    for n, (name, dtype) in enumerate(FLIGHT_FIELDS.items(), 1)
)
CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

RECORDS_CTE = f"""
split_lines AS (
    SELECT *, regexp_full_match(line, '(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*') AS well_quoted,
           list_transform(regexp_extract_all(line || ',', '({CSV_FIELD_PATTERN}),', 1),
                          lambda t: if(t[1] = '"', replace(t[2:-2], '""', '"'), t)) AS fields
    FROM flight_csv
),
records AS (
    SELECT line_id, fields, {RAW_FIELDS_SQL} FROM split_lines
    WHERE well_quoted AND len(fields) = 55 AND fields[1] <> 'flight_year'
),
typed AS (SELECT line_id, {TYPED_FIELDS_SQL} FROM records)"""

REPORT_LINES_SQL = f"""
SELECT 'AIR-' || carrier AS airline,
       string_agg('(' || month || ', ' || average || ')', ',' ORDER BY month) AS months
FROM (SELECT carrier, month, trunc(sum(delay) / count(*))::BIGINT AS average
      FROM (SELECT carrier, {CAST_SQL_BY_TYPE["int"].format("flight_month")} AS month,
                   {CAST_SQL_BY_TYPE["int"].format("arr_delay_minutes")} AS delay
            FROM reported)
      WHERE carrier IS NOT NULL AND month IS NOT NULL AND delay IS NOT NULL GROUP BY ALL)
GROUP BY carrier"""


def csv_path(data_dir: str) -> str:
    """Return the path of the raw flight CSV data."""
    return table_path(data_dir, "flight_csv")


def flight_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw lines and count them by file and validation result."""
    return flight_jobs.validate_files(
        spark, csv_path(data_dir), new_scratch_path(spark, "quarantine")
    )


LINE_VERDICTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_name,
       CASE WHEN line = '' THEN 'blank'
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(fields) <> 55 THEN 'field_count'
            WHEN flight_year = 'flight_year' THEN 'header'
            WHEN len(list_filter([{", ".join(NUMBER_FIELDS)}],
                                 lambda t: t <> '' AND {CAST_SQL_BY_TYPE["int"].format("t")} IS NULL)) > 0
                THEN 'bad_number'
            WHEN {CAST_SQL_BY_TYPE["date"].format("flight_date")} IS NULL THEN 'bad_date'
            WHEN '' IN (unique_carrier, origin, flight_num) THEN 'missing_key'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM (SELECT *, {RAW_FIELDS_SQL} FROM split_lines) GROUP BY file_name, verdict
"""


def flight_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 55 fields: empty, distinct and unparseable value counts, and maximum length."""
    return quality.profile_fields(
        flight_csv.records(read_lines(spark, csv_path(data_dir)))
    )


FIELD_PROFILE_SQL = f"""
WITH {RECORDS_CTE},
layout AS (
    SELECT unnest({list(FLIGHT_FIELDS)}) AS field, unnest(range(1, 56))::INT AS field_no,
           unnest({list(FLIGHT_FIELDS.values())}) AS kind
),
texts AS (SELECT unnest(fields) AS t, generate_subscripts(fields, 1) AS field_no FROM records)
SELECT field, layout.field_no, count(*) FILTER (t = '') AS n_empty,
       count(DISTINCT nullif(t, '')) AS n_distinct,
       count(*) FILTER (t <> '' AND CASE kind WHEN 'string' THEN false
                                    WHEN 'date' THEN {CAST_SQL_BY_TYPE["date"].format("t")} IS NULL
                                    ELSE {CAST_SQL_BY_TYPE["int"].format("t")} IS NULL END) AS n_unreadable,
       coalesce(max(length(t)), 0)::INT AS max_length
FROM layout LEFT JOIN texts USING (field_no) GROUP BY field, layout.field_no
"""


def flight_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV records into a typed, partitioned table and read it back."""
    return flight_jobs.load_typed(
        spark, csv_path(data_dir), new_scratch_path(spark, "typed_flights")
    )


TYPED_RECORDS_SQL = f"WITH {RECORDS_CTE} FROM typed"


def carrier_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of each carrier's average arrival delay per month of 2008."""
    output_path = new_scratch_path(spark, "monthly_report")
    return flight_jobs.carrier_monthly_report(spark, csv_path(data_dir), output_path)


MONTHLY_REPORT_SQL = f"""
WITH {RECORDS_CTE},
reported AS (
    SELECT unique_carrier AS carrier, flight_month, arr_delay_minutes FROM records
    WHERE flight_year = '2008' AND cancelled <> '1'
)
{REPORT_LINES_SQL}
"""


def two_leg_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate same-day two-leg trips from ORD to JFK and their delay, June 2007 to May 2008."""
    return connection_jobs.two_leg_delay(
        spark, csv_path(data_dir), new_scratch_path(spark, "two_leg")
    )


TWO_LEG_DELAY_SQL = f"""
WITH {RECORDS_CTE},
used AS (
    SELECT r.flight_date, lower(t.origin) AS origin, lower(t.dest) AS dest, t.dep_time, t.arr_time,
           t.arr_delay_minutes::BIGINT AS delay
    FROM typed t JOIN records r USING (line_id)
    WHERE t.cancelled = 0 AND t.diverted = 0 AND t.arr_delay_minutes IS NOT NULL
      AND r.flight_date <> ''
      AND try(make_date(t.flight_year, t.flight_month, t.day_of_month))
          BETWEEN '2007-06-01' AND '2008-05-31'
)
SELECT count(*) AS n_pairs, coalesce(sum(a.delay + b.delay), 0)::BIGINT AS total_delay,
       total_delay / nullif(n_pairs, 0) AS avg_delay, trunc(avg_delay)::BIGINT AS avg_whole
FROM used a JOIN used b
  ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.dep_time > a.arr_time
WHERE a.origin = 'ord' AND b.dest = 'jfk' AND a.dest NOT IN ('ord', 'jfk')
"""


def two_leg_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate two-leg trips from ORD to JFK (case-sensitive) for 2 to 5 October 2007."""
    return connection_jobs.two_leg_delay_between(
        spark,
        csv_path(data_dir),
        new_scratch_path(spark, "two_leg_range"),
        first_day=date(2007, 10, 2),
        last_day=date(2007, 10, 5),
    )


TWO_LEG_DATE_RANGE_SQL = f"""
WITH {RECORDS_CTE},
used AS (
    FROM typed
    WHERE cancelled <> 1 AND diverted <> 1 AND flight_date BETWEEN '2007-10-02' AND '2007-10-05'
)
SELECT count(*) AS n_pairs,
       coalesce(sum(a.arr_delay_minutes + b.arr_delay_minutes), 0)::BIGINT AS total_delay,
       trunc(total_delay / nullif(n_pairs, 0))::BIGINT AS avg_whole
FROM used a JOIN used b
  ON a.flight_date = b.flight_date AND a.dest = b.origin AND b.dep_time > a.arr_time
WHERE a.origin = 'ORD' AND b.dest = 'JFK' AND a.dest NOT IN ('ORD', 'JFK')
"""


def first_leg_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the completed ORD departures that could start a two-leg trip to JFK."""
    output_path = new_scratch_path(spark, "first_legs")
    return connection_jobs.export_first_legs(spark, csv_path(data_dir), output_path)


FIRST_LEGS_SQL = f"""
WITH {RECORDS_CTE}
FROM typed WHERE cancelled <> 1 AND diverted <> 1 AND origin = 'ORD' AND dest <> 'JFK'
"""
