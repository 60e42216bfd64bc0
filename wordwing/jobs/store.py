"""Jobs that load the flight store, build reports from it and track its changes."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.fields import with_typed_fields
from wordwing.operators import monthly_report, store
from wordwing.operators.flights import REPORT_YEAR
from wordwing.operators.scans import (
    Condition,
    Scan,
    build_row_filter,
    build_pushdown_filter,
)
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import lookup_join
from wordwing.sources import files, flight_csv
from wordwing.sources.delivery import LINE_KEY, Delivery, open_quarantine
from wordwing.sources.flight_store import (
    STORE_COLUMNS,
    extract_key_field,
    persistent_line_id,
    open_store,
    read_store,
    split_valid_stored_rows,
    stored_columns,
    unpack,
    with_year,
)
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.layouts import Clustered
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import (
    REJECTED_DIR,
    publish_table,
    write_parquet,
    write_text,
)

NOT_CANCELLED_FILTER = (Condition("cancelled", "!=", "1"),)


def _load_latest_records(
    spark: SparkSession, input_path: str, store_path: str, strict: bool
) -> DataFrame:
    """Return the latest record per row key in the store schema, quarantining malformed lines."""
    delivery = Delivery.read(spark, input_path, stored_columns(), strict=strict)
    open_quarantine(spark, store_path).upsert(delivery.rejects)
    return _to_store_schema(store.get_latest_writes(delivery.records), input_path)


def _to_store_schema(latest_records: DataFrame, input_path: str) -> DataFrame:
    return with_year(
        latest_records.select(*STORE_COLUMNS, persistent_line_id(input_path))
    )


def import_store(
    spark: SparkSession, export_path: str, store_path: str, clustered: bool = False
) -> DataFrame:
    """Create a store from a Parquet export of row key, year and packed fields, unless it exists.

    A ``clustered`` store adds a shuffle to every load, but makes point lookups much faster.
    """
    table = open_store(spark, store_path)
    if not table.exists():
        rows = read_store(spark, export_path).withColumn(
            "line_id", F.lit(None).cast("bigint")
        )
        table.replace(with_year(rows), Clustered() if clustered else None)
    return read_store(spark, store_path)


def replace_store(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Rebuild the store from flight files, overwriting its contents.

    With ``strict``, a malformed line or an unparseable value fails the job before any write.
    """
    input_fingerprint = files.fingerprint(spark, input_path)
    rows = _load_latest_records(spark, input_path, store_path, strict)
    open_store(spark, store_path).replace(rows, built_from=input_fingerprint)
    return read_store(spark, store_path)


def upsert_store(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Upsert flight files into the store: new keys are inserted and existing keys overwritten.

    With ``strict``, a malformed line or an unparseable value fails the job before any write.
    """
    open_store(spark, store_path).upsert(
        _load_latest_records(spark, input_path, store_path, strict)
    )
    return read_store(spark, store_path)


def checked_load(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    max_bad_share: float = 0.01,
    strict: bool = False,
) -> DataFrame:
    """Upsert the valid records of flight files whose error rate is within ``max_bad_share``.

    A line is invalid if it is malformed, or does not show whether its flight operated and how late.
    Invalid lines are quarantined; with ``strict``, the first one fails the job before any write.
    Returns a per-file report of its invalid lines, whether it was accepted, and what it changed.
    """
    table = open_store(spark, store_path)
    delivery = Delivery.read(
        spark, input_path, stored_columns(), flight_csv.outcome_error_reason()
    )
    if strict and (reject := delivery.rejects.orderBy("line_id").first()):
        raise ValueError(
            f"{reject.file_name}, line {reject.position}: {reject.problem}: {reject.line[:200]}"
        )
    file_checks = materialize(store.check_delivery_files(delivery.lines, max_bad_share))
    file_statuses = file_checks.select("file_name", "n_lines", "accepted")
    records_with_status = lookup_join(
        delivery.records, file_statuses, ["file_name"], counted_in="n_lines"
    )
    latest_records = materialize(
        store.get_latest_writes(records_with_status.filter("accepted"))
    )
    keys = latest_records.select("row_key")
    existing_keys = (
        table.read(matching=keys).select("row_key") if table.exists() else keys.limit(0)
    )
    open_quarantine(spark, store_path).upsert(delivery.rejects)
    table.upsert(_to_store_schema(latest_records, input_path))
    return store.build_load_report(file_checks, latest_records, existing_keys)


def scan_store(
    spark: SparkSession,
    store_path: str,
    start_key: str,
    end_key: str,
    year: int = REPORT_YEAR,
    conditions: Sequence[Condition] = NOT_CANCELLED_FILTER,
) -> DataFrame:
    """Scan a year's flights from ``start_key`` up to ``end_key``, filtered by ``conditions``.

    The default filter excludes flights marked as cancelled. On the command line, conditions are
    JSON such as [["origin", "=", "ORD"], ["arr_delay_minutes", ">=", 15]].
    """
    return store.range_scan(
        read_store(spark, store_path, year), start_key, end_key, conditions
    )


def export_scans(
    spark: SparkSession, store_path: str, output_path: str, scans: Mapping[str, Scan]
) -> DataFrame:
    """For each named scan, export the selected fields of the stored flights that match it.

    The store is read once for all scans, and the output is partitioned by ``scan_name``. Rows
    that cannot be unpacked go to ``_rejected``. On the command line, scans are JSON such as
    {"late": {"conditions": [["arr_delay_minutes", ">=", 15]], "fields": ["dest"]}}.
    """
    if not scans or "" in scans:
        raise ValueError("there must be at least one scan, and each needs a name")
    files.require_path_absent(spark, output_path)
    pushdown_filter = reduce(
        operator.or_,
        (build_pushdown_filter(scan.conditions) for scan in scans.values()),
    )
    match_exprs = [
        F.when(
            build_row_filter(scan.conditions),
            F.struct(
                F.lit(name).alias("scan_name"),
                "row_key",
                scan.texts().alias("field_texts"),
            ),
        )
        for name, scan in scans.items()
    ]
    candidate_rows = read_store(spark, store_path).filter(pushdown_filter)
    matches, rejects = split_valid_stored_rows(
        candidate_rows, [F.array_compact(F.array(*match_exprs)).alias("hits")]
    )
    return publish_table(
        matches.select(F.inline("hits")), output_path, ["scan_name"], rejects
    )


def store_monthly_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    year: int = REPORT_YEAR,
    numeric_flag: bool = False,
) -> DataFrame:
    """Write one line per airline with its average delay per month, for one year of the store.

    The carrier is taken from the row key. Rows that cannot be unpacked go to ``_rejected``.
    """
    with files.new_output(spark, output_path) as staging_path:
        delays, rejects = split_valid_stored_rows(
            read_store(spark, store_path, year),
            monthly_report.delay_columns(extract_key_field("unique_carrier")),
            keep=monthly_report.is_not_cancelled(numeric_flag),
        )
        report = materialize(
            monthly_report.format_report_lines(monthly_report.totals(delays))
        )
        write_text(report.orderBy("airline"), staging_path)
        write_parquet(rejects, f"{staging_path}/{REJECTED_DIR}")
    return report


def unpack_store(spark: SparkSession, store_path: str, output_path: str) -> DataFrame:
    """Migrate the store to a table of 55 typed columns, partitioned by ``flight_year``."""
    files.require_path_absent(spark, output_path)
    unpacked, rejects = split_valid_stored_rows(
        read_store(spark, store_path), ["row_key", "fields"]
    )
    return publish_table(
        with_typed_fields(unpacked), output_path, ["flight_year"], rejects
    )


def log_changes(
    spark: SparkSession, input_path: str, store_path: str, output_path: str
) -> DataFrame:
    """Write the change log that a delivery would produce, without modifying the store."""
    files.require_path_absent(spark, output_path)
    records = flight_csv.records(read_lines(spark, input_path, numbered=True))
    return publish_table(
        store.change_log(read_store(spark, store_path), records), output_path
    )


def record_history(
    spark: SparkSession, input_path: str, store_path: str, history_path: str
) -> DataFrame:
    """Add a delivery to the version history of each row key.

    The first run seeds the history with the rows at ``store_path``. Line ids for text files
    continue from earlier deliveries. Writes are deduplicated by file, position and digest, so
    replaying a delivery is idempotent. Versions are recomputed only for the keys that a delivery
    affects.
    """
    writes = KeyedTable(spark, f"{history_path}/writes", ["row_key", *LINE_KEY])
    history = KeyedTable(spark, f"{history_path}/versions", ["row_key"])
    last_line_id = writes.notes().get("last_line_id", 0)
    delivery = Delivery.read(
        spark, input_path, stored_columns(), after_line_id=last_line_id
    )
    open_quarantine(spark, history_path).upsert(delivery.rejects)
    if writes.exists():
        existing_writes = writes.read(matching=delivery.records.select(*writes.keys))
        new_writes = delivery.records.join(
            existing_writes, list(writes.keys), "left_anti"
        )
    else:
        placeholder_line_key = {
            "file_name": F.lit(""),
            "position": F.lit(-1),
            "digest": F.lit(0),
        }
        seed_rows = read_store(spark, store_path).withColumns(placeholder_line_key)
        new_writes = delivery.records.unionByName(seed_rows, allowMissingColumns=True)
    writes.upsert(new_writes, last_line_id=delivery.last_line_id(at_least=last_line_id))

    changed_keys = writes.keys_upserted_since(history.notes().get("reflects", 0))
    if changed_keys is None:
        history.replace(
            store.build_version_history(writes.read()), reflects=writes.version()
        )
    else:
        affected_writes = writes.read(matching=changed_keys.select("row_key"))
        history.upsert(
            store.build_version_history(affected_writes), reflects=writes.version()
        )
    return history.read()


def reconcile_report(
    spark: SparkSession, input_path: str, store_path: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the store from flight files and reconcile its monthly delays against the files.

    The rebuild is skipped if the store holds a completed load of the same files and nothing newer.
    """
    table = open_store(spark, store_path)
    last_commit = table.commit()
    input_fingerprint = files.fingerprint(spark, input_path)
    if (
        last_commit is None
        or last_commit.upserted
        or last_commit.notes.get("built_from") != input_fingerprint
    ):
        replace_store(spark, input_path, store_path)
    source_records = flight_csv.records(
        read_lines(spark, input_path), mentioning=[str(year)]
    )
    stored_records = unpack(table.read().filter(F.col("year") == year))
    return monthly_report.reconcile(
        monthly_report.aggregate_year_totals(source_records, year),
        monthly_report.aggregate_year_totals(stored_records, year),
    )


def refresh_totals(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    totals_path: str,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Upsert a delivery, update the stored monthly totals, and return them before and after."""
    table = open_store(spark, store_path)
    totals = KeyedTable(spark, f"{totals_path}/{year}", monthly_report.MONTH_KEY)
    _refresh_totals(table, totals, year)
    previous_totals = totals.read()
    upsert_store(spark, input_path, store_path)
    _refresh_totals(table, totals, year)
    return monthly_report.join_totals(before=previous_totals, after=totals.read())


def _refresh_totals(table: KeyedTable, totals: KeyedTable, year: int) -> None:
    """Incrementally update the totals to the latest store version, unpacking only changed rows.

    The totals record the store version they reflect, so this also catches up on upserts from
    interrupted runs and from other jobs.
    """
    version = table.version()
    applied_version = totals.notes().get("reflects")
    if version == applied_version:
        return
    changed_keys = (
        table.keys_upserted_since(applied_version) if applied_version else None
    )
    if changed_keys is None:
        updated_totals = monthly_report.aggregate_year_totals(
            unpack(table.read(version)), year
        )
    else:
        removed, added = (
            monthly_report.aggregate_year_totals(
                unpack(table.read(v, matching=changed_keys)), year
            )
            for v in (applied_version, version)
        )
        updated_totals = monthly_report.apply_totals_delta(
            totals.read(), removed, added
        )
    totals.replace(updated_totals, reflects=version)
