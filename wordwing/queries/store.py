"""Load and reporting queries for the keyed flight store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.jobs import journal, lookups
from wordwing.jobs import store as jobs
from wordwing.operators import store
from wordwing.operators.scans import Condition, Scan
from wordwing.plans.scratch import new_scratch_path
from wordwing.queries.flight_files import (
    RAW_FIELDS_SQL,
    RECORDS_CTE,
    REPORT_LINES_SQL,
    TYPED_FIELDS_SQL,
    CAST_SQL_BY_TYPE,
    csv_path,
)
from wordwing.sources import flight_csv
from wordwing.sources.lines import read_lines
from wordwing.sources.schemas import FLIGHT_FIELDS
from wordwing.sources.tables import read_table, table_path

SPLIT_PACKED_SQL = r"string_split(regexp_replace(packed, '~\z', ''), '~~')"

STORE_CTE = f"""{RECORDS_CTE},
writes AS (
    SELECT concat_ws('_', flight_date, unique_carrier, origin, flight_num) AS row_key,
           flight_year AS year_cell, array_to_string(fields, '~~') || '~' AS packed,
           line_id, fields, dest
    FROM records
),
winners AS (FROM writes QUALIFY line_id = max(line_id) OVER (PARTITION BY row_key)),
upserted AS (
    SELECT row_key, year_cell, packed, line_id FROM winners
    UNION ALL
    SELECT row_key, year_cell, packed, NULL FROM flight_store ANTI JOIN winners USING (row_key)
),
unpacked AS (
    SELECT *, {RAW_FIELDS_SQL} FROM (SELECT *, {SPLIT_PACKED_SQL} AS fields FROM flight_store)
    WHERE len(fields) = 55
)"""

QUALIFYING_CTE = f"""
qualifying AS (
    SELECT side, fields[7] AS carrier, {CAST_SQL_BY_TYPE["int"].format("fields[3]")} AS flight_month,
           {CAST_SQL_BY_TYPE["int"].format("fields[38]")} AS delay
    FROM sides
    WHERE len(fields) = 55 AND fields[1] = '2008' AND fields[42] <> '1'
      AND flight_month IS NOT NULL AND delay IS NOT NULL
)"""


def _export_path(data_dir: str) -> str:
    return table_path(data_dir, "flight_store")


def create_seeded_store(spark: SparkSession, data_dir: str) -> str:
    """Create a store seeded with the rows of ``flight_store`` and return its path."""
    store_path = new_scratch_path(spark, "store")
    jobs.import_store(spark, _export_path(data_dir), store_path)
    return store_path


def store_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the input files and return its rows."""
    return jobs.replace_store(
        spark, csv_path(data_dir), new_scratch_path(spark, "store")
    )


REPLACED_STORE_SQL = f"WITH {STORE_CTE} SELECT row_key, year_cell, packed FROM winners"


def store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files into the existing store and return its rows."""
    return jobs.upsert_store(
        spark, csv_path(data_dir), create_seeded_store(spark, data_dir)
    )


UPSERTED_STORE_SQL = f"WITH {STORE_CTE} SELECT row_key, year_cell, packed FROM upserted"


def store_checked_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files, rejecting any with over 1% invalid lines, and return per-file stats."""
    return jobs.checked_load(
        spark, csv_path(data_dir), create_seeded_store(spark, data_dir)
    )


CHECKED_LOAD_SQL = f"""
WITH {RECORDS_CTE},
judged AS (
    SELECT line_id, file_name, fields[1] = 'flight_year' AS is_header,
           concat_ws('_', fields[6], fields[7], fields[12], fields[11]) AS row_key,
           {CAST_SQL_BY_TYPE["int"].format("fields[42]")} AS cancelled,
           {CAST_SQL_BY_TYPE["int"].format("fields[44]")} AS diverted,
           {CAST_SQL_BY_TYPE["int"].format("fields[38]")} AS delay,
           NOT (well_quoted AND len(fields) = 55) OR NOT is_header AND (
               cancelled IS NULL OR diverted IS NULL
               OR cancelled = 0 AND diverted = 0 AND delay IS NULL) AS bad
    FROM split_lines
),
checks AS (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
           min(line_id) FILTER (bad) AS first_bad_line_id, 100 * n_bad <= n_lines AS accepted
    FROM judged GROUP BY file_name
),
winners AS (
    SELECT file_name, row_key IN (SELECT row_key FROM flight_store) AS known
    FROM judged JOIN checks USING (file_name) WHERE accepted AND NOT bad AND NOT is_header
    QUALIFY line_id = max(line_id) OVER (PARTITION BY row_key)
)
SELECT checks.*, count(*) FILTER (NOT known) AS n_added, count(*) FILTER (known) AS n_replaced
FROM checks LEFT JOIN winners USING (file_name) GROUP BY ALL
"""

SCANS = {
    "late": Scan(
        [
            Condition("year_cell", "=", "2008"),
            Condition("origin", "=", "ORD"),
            Condition("cancelled", "!=", 1),
            Condition("arr_delay_minutes", ">=", 15),
        ],
        ["dest", "arr_delay_minutes"],
    ),
    "grounded": Scan(
        [
            Condition("row_key", "<", "2008-06-01"),
            Condition("cancelled", ">", 0),
            Condition("cancellation_code", "!=", ""),
            Condition("distance_miles", "<=", 1000),
        ],
        ["cancellation_code", "tail_num", "origin"],
    ),
    "all": Scan([], ["tail_num"]),
}


def store_filter_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export late flights from ORD, short cancelled flights and all tail numbers in one scan."""
    return jobs.export_scans(
        spark, _export_path(data_dir), new_scratch_path(spark, "scans"), SCANS
    )


EXPORTED_SCANS_SQL = f"""
WITH {STORE_CTE}
SELECT 'late' AS scan_name, row_key, [dest, arr_delay_minutes] AS field_texts FROM unpacked
WHERE year_cell = '2008' AND origin = 'ORD' AND {CAST_SQL_BY_TYPE["int"].format("cancelled")} <> 1
  AND {CAST_SQL_BY_TYPE["int"].format("arr_delay_minutes")} >= 15
UNION ALL
SELECT 'grounded', row_key, [cancellation_code, tail_num, origin] FROM unpacked
WHERE row_key < '2008-06-01' AND {CAST_SQL_BY_TYPE["int"].format("cancelled")} > 0
  AND cancellation_code <> '' AND {CAST_SQL_BY_TYPE["int"].format("distance_miles")} <= 1000
UNION ALL
SELECT 'all', row_key, [tail_num] FROM unpacked
"""


def store_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's average arrival delay per month of 2008 from the store."""
    output_path = new_scratch_path(spark, "monthly_report")
    return jobs.store_monthly_report(spark, _export_path(data_dir), output_path)


STORE_MONTHLY_REPORT_SQL = f"""
WITH {STORE_CTE},
reported AS (
    SELECT string_split(row_key, '_')[2] AS carrier, flight_month, arr_delay_minutes FROM unpacked
    WHERE year_cell = '2008' AND cancelled <> '1'
)
{REPORT_LINES_SQL}
"""


def store_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the store into 55 typed columns and read back the migrated table."""
    return jobs.unpack_store(
        spark, _export_path(data_dir), new_scratch_path(spark, "unpacked")
    )


UNPACKED_STORE_SQL = (
    f"WITH {STORE_CTE} SELECT row_key, {TYPED_FIELDS_SQL} FROM unpacked"
)


def store_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the row key range June 2007 through May 2008 for non-cancelled 2008 flights."""
    return jobs.scan_store(
        spark, _export_path(data_dir), "2007-06-01", "2008-06-01", year=2008
    )


STORE_RANGE_SQL = f"""
WITH {STORE_CTE}
SELECT row_key, string_split(row_key, '_')[2] AS carrier, string_split(row_key, '_')[3] AS origin,
       dest, {CAST_SQL_BY_TYPE["int"].format("fields[38]")} AS arr_delay_minutes
FROM unpacked
WHERE row_key >= '2007-06-01' AND row_key < '2008-06-01' AND year_cell = '2008' AND cancelled <> '1'
"""


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row key collisions, where a load would silently overwrite a different record."""
    lines = read_lines(spark, csv_path(data_dir), numbered=True)
    return store.find_key_collisions(flight_csv.records(lines))


KEY_COLLISIONS_SQL = f"""
WITH {STORE_CTE}
SELECT row_key, count(*) AS n_records, count(DISTINCT fields) AS n_versions,
       count(DISTINCT dest) AS n_dests, max(line_id) AS kept_line_id,
       arg_max(dest, line_id) AS kept_dest
FROM writes GROUP BY row_key HAVING n_versions > 1
"""


def store_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming row key as an insert, an update or unchanged against the store."""
    output_path = new_scratch_path(spark, "change_log")
    return jobs.log_changes(
        spark, csv_path(data_dir), _export_path(data_dir), output_path
    )


CHANGE_LOG_SQL = f"""
WITH {STORE_CTE},
compared AS (
    SELECT row_key, line_id, fields, old_fields,
           CASE WHEN s.packed IS NULL THEN 'insert'
                WHEN s.packed = w.packed AND s.year_cell = w.year_cell THEN 'unchanged'
                ELSE 'update' END AS change_kind
    FROM winners w
    LEFT JOIN (SELECT *, {SPLIT_PACKED_SQL} AS old_fields FROM flight_store) s USING (row_key)
)
SELECT row_key, line_id, change_kind,
       list_filter({list(FLIGHT_FIELDS)}, lambda name, i: change_kind = 'update'
                   AND (len(old_fields) <> 55 OR old_fields[i] <> fields[i])) AS changed_fields
FROM compared
"""


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each row key to the history table (SCD Type 2) and read it back."""
    history_path = new_scratch_path(spark, "history")
    return jobs.record_history(
        spark, csv_path(data_dir), _export_path(data_dir), history_path
    )


VERSION_HISTORY_SQL = f"""
WITH {STORE_CTE},
starts AS (
    FROM (SELECT row_key, packed, line_id FROM writes
          UNION ALL SELECT row_key, packed, NULL FROM flight_store)
    QUALIFY packed IS DISTINCT FROM
            lag(packed) OVER (PARTITION BY row_key ORDER BY line_id NULLS FIRST)
)
SELECT row_key, (row_number() OVER in_order)::INT AS version_no, packed, line_id AS from_line_id,
       lead(line_id) OVER in_order AS to_line_id
FROM starts WINDOW in_order AS (PARTITION BY row_key ORDER BY line_id NULLS FIRST)
"""


def store_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the 2008 delay report from a freshly loaded store against the input files."""
    return jobs.reconcile_report(
        spark, csv_path(data_dir), new_scratch_path(spark, "store")
    )


RECONCILIATION_SQL = f"""
WITH {STORE_CTE},
sides AS (
    SELECT 'records' AS side, fields FROM records
    UNION ALL SELECT 'stored', {SPLIT_PACKED_SQL} FROM winners
),
{QUALIFYING_CTE}
SELECT carrier, flight_month,
       count(*) FILTER (side = 'records') AS n_records,
       trunc(avg(delay) FILTER (side = 'records'))::BIGINT AS avg_records,
       count(*) FILTER (side = 'stored') AS n_stored,
       trunc(avg(delay) FILTER (side = 'stored'))::BIGINT AS avg_stored
FROM qualifying GROUP BY ALL
"""


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored 2008 totals per carrier and month, before and after the upsert."""
    store_path = create_seeded_store(spark, data_dir)
    totals_path = new_scratch_path(spark, "totals")
    return jobs.refresh_totals(spark, csv_path(data_dir), store_path, totals_path)


REFRESHED_TOTALS_SQL = f"""
WITH {STORE_CTE},
sides AS (
    SELECT 'before' AS side, {SPLIT_PACKED_SQL} AS fields FROM flight_store
    UNION ALL SELECT 'after', {SPLIT_PACKED_SQL} FROM upserted
),
{QUALIFYING_CTE}
SELECT carrier, flight_month,
       count(*) FILTER (side = 'before') AS n_before,
       coalesce(sum(delay) FILTER (side = 'before'), 0)::BIGINT AS delay_before,
       count(*) FILTER (side = 'after') AS n_after,
       coalesce(sum(delay) FILTER (side = 'after'), 0)::BIGINT AS delay_after
FROM qualifying GROUP BY ALL
"""


def store_key_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored records for the row keys in each ``flight_csv`` file."""
    store_path = new_scratch_path(spark, "store")
    output_path = new_scratch_path(spark, "answers")
    jobs.import_store(spark, _export_path(data_dir), store_path, clustered=True)
    return lookups.look_up_records(spark, csv_path(data_dir), store_path, output_path)


LOOKED_UP_KEYS_SQL = f"""
WITH {STORE_CTE},
asked AS (
    SELECT file_name, row_key, count(*) AS n_asked
    FROM writes JOIN flight_csv USING (line_id) GROUP BY ALL
)
SELECT asked.*, stored.row_key IS NOT NULL AS found, year_cell, packed
FROM asked LEFT JOIN flight_store stored ON stored.row_key = asked.row_key
"""


def store_prefix_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the store for each (date, carrier, origin) row key prefix in ``flight_csv``."""
    store_path = new_scratch_path(spark, "store")
    output_path = new_scratch_path(spark, "departures")
    jobs.import_store(spark, _export_path(data_dir), store_path, clustered=True)
    return lookups.look_up_departures(
        spark, csv_path(data_dir), store_path, output_path
    )


STORED_DEPARTURES_SQL = f"""
WITH {RECORDS_CTE},
asked AS (
    SELECT concat_ws('_', flight_date, unique_carrier, origin, '') AS prefix, count(*) AS n_asked
    FROM records GROUP BY ALL
)
SELECT prefix, n_asked, row_key, year_cell, packed
FROM asked LEFT JOIN flight_store ON starts_with(row_key, prefix)
"""

# Matches the file names for the two months that were delivered in error.
ROLLBACK_FILES_PATTERN = "2007_10|2008_01"


def store_undo_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two months of loaded files and return the outcome for each affected row key."""
    store_path = create_seeded_store(spark, data_dir)
    journal.load_files(spark, csv_path(data_dir), store_path)
    rollback_lines = read_table(spark, data_dir, "flight_csv").filter(
        F.col("file_name").rlike(ROLLBACK_FILES_PATTERN)
    )
    return journal.revert_files(rollback_lines, store_path)


UNDONE_KEYS_SQL = f"""
WITH {STORE_CTE},
history AS (
    SELECT row_key, line_id, year_cell, packed, regexp_matches(file_name, '{ROLLBACK_FILES_PATTERN}') AS wrong
    FROM writes JOIN flight_csv USING (line_id)
    UNION ALL SELECT row_key, NULL, year_cell, packed, false FROM flight_store
),
touched AS (
    SELECT row_key, arg_max(wrong, line_id) AS lost FROM history GROUP BY ALL HAVING bool_or(wrong)
),
remaining AS (
    FROM history WHERE NOT wrong
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT row_key,
       CASE WHEN NOT lost THEN 'kept' WHEN packed IS NULL THEN 'deleted' ELSE 'restored' END
           AS outcome,
       line_id, year_cell, packed
FROM touched LEFT JOIN remaining USING (row_key)
"""
