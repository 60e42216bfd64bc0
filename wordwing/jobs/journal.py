"""Jobs that load flight files into the store so that any file can be reverted later.

A journal next to the store records each file's last write per row key, and the rows that other jobs
had written under those keys. The store holds the latest ``live`` write for each key. Loads and
reverts update the journal first, then the store in a single commit that records the journal
version. A run interrupted between the two steps is therefore completed by the next, and only the
rows of affected keys are rewritten. Replacing the store starts a new journal.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.plans.ordering import latest_per_key
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import lookup_join
from wordwing.sources.delivery import Delivery, open_quarantine
from wordwing.sources.flight_store import (
    STORE_COLUMNS,
    persistent_line_id,
    open_store,
    read_store,
    stored_columns,
    with_year,
)
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.tables import create_single_column_df

log = logging.getLogger(__name__)

_ROW_COLUMNS = (*STORE_COLUMNS, "line_id")
# Rows written by other jobs have ``delivered`` set to false and an empty file name.
_WRITE_KEY = ("row_key", "file_name", "delivered")
# The journal version that recorded a write, then the write's position within its delivery.
_WRITE_ORDER = ("entered", "place")


def load_files(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Upsert flight files like ``upsert_store``, journaling each so that it can be reverted.

    Reloading a reverted file makes it live again.
    """
    table, journal = _open_tables(spark, store_path)
    delivery = Delivery.read(spark, input_path, stored_columns(), strict=strict)
    open_quarantine(spark, store_path).upsert(delivery.rejects)
    writes = latest_per_key(
        delivery.records, ["row_key", "file_name"], by=["line_id"]
    ).select(
        *STORE_COLUMNS,
        persistent_line_id(input_path),
        "file_name",
        F.lit(True).alias("delivered"),
        F.lit(True).alias("live"),
        F.lit(journal.version() + 1).alias("entered"),
        F.col("line_id").alias("place"),
    )
    _record_writes(materialize(writes), table, journal)
    return read_store(spark, store_path)


def list_loaded_files(spark: SparkSession, store_path: str) -> DataFrame:
    """List the journaled files with their row key counts and whether they are still live."""
    _, journal = _open_tables(spark, store_path)
    by_file = journal.read().filter("delivered").groupBy("file_name")
    return by_file.agg(F.count("*").alias("n_keys"), F.bool_or("live").alias("live"))


def undo_files(
    spark: SparkSession, store_path: str, file_names: tuple[str, ...]
) -> DataFrame:
    """Revert the given files, leaving the store as if they had never been loaded.

    Use the file names reported by ``list_loaded_files``. Returns the files' row keys, each with
    its ``outcome`` (kept, restored or deleted) and its current row in the store.
    """
    return revert_files(
        create_single_column_df(spark, "file_name", file_names), store_path
    )


def revert_files(file_names_df: DataFrame, store_path: str) -> DataFrame:
    """Like ``undo_files``, for a ``file_name`` DataFrame. A rerun only returns the same report."""
    table, journal = _open_tables(file_names_df.sparkSession, store_path)
    if not journal.exists():
        raise FileNotFoundError(
            f"{store_path} has no journal; only load-files can be undone"
        )
    file_names_df = materialize(file_names_df.select("file_name").distinct())
    writes = materialize(journal.read(matching=file_names_df).filter("delivered"))
    if unknown_file := file_names_df.subtract(
        writes.select("file_name").distinct()
    ).first():
        log.warning(
            "some files brought the store no record, such as %s", unknown_file.file_name
        )
    reverted_writes = writes.filter("live").withColumn("live", F.lit(False))
    if reverted_writes.isEmpty():
        _apply_journal(table, journal)
    else:
        _record_writes(reverted_writes, table, journal)

    keys = writes.select("row_key")
    flagged_files = file_names_df.withColumn("named", F.lit(True))
    candidate_writes = lookup_join(
        journal.read(matching=keys), flagged_files, ["file_name"], "left"
    )
    before = latest_per_key(
        candidate_writes.filter("live or named"), ["row_key"], _WRITE_ORDER
    )
    after = table.read(matching=keys).withColumn("stored", F.lit(True))
    outcome = (
        F.when(F.col("live"), "kept")
        .when(F.col("stored"), "restored")
        .otherwise("deleted")
    )
    joined = before.select("row_key", "live").join(
        after.hint("merge"), "row_key", "left"
    )
    return joined.select(
        "row_key", outcome.alias("outcome"), "line_id", "year_cell", "packed"
    )


def _open_tables(spark: SparkSession, store_path: str) -> tuple[KeyedTable, KeyedTable]:
    table = open_store(spark, store_path)
    commit = table.commit()
    journal_path = f"{store_path}/journal-{commit.founded if commit else 1}"
    return table, KeyedTable(spark, journal_path, _WRITE_KEY)


def _record_writes(writes: DataFrame, table: KeyedTable, journal: KeyedTable) -> None:
    """Journal and apply new or reverted writes, capturing untracked store rows for their keys."""
    _apply_journal(table, journal)
    if table.exists():
        keys = writes.select("row_key")
        untracked_rows = table.read(matching=keys).select(*_ROW_COLUMNS)
        if journal.exists():
            untracked_rows = untracked_rows.subtract(
                _get_effective_writes(journal, keys)
                .filter("live")
                .select(*_ROW_COLUMNS)
            )
        metadata = dict(
            file_name="", delivered=False, live=True, entered=journal.version() + 1
        )
        untracked_rows = untracked_rows.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        writes = writes.unionByName(untracked_rows, allowMissingColumns=True)
    journal.upsert(writes)
    _apply_journal(table, journal)


def _get_effective_writes(journal: KeyedTable, keys: DataFrame | None) -> DataFrame:
    """Return the latest live write per key, or the latest reverted write if none is live."""
    return latest_per_key(
        journal.read(matching=keys), ["row_key"], ["live", *_WRITE_ORDER]
    )


def _apply_journal(table: KeyedTable, journal: KeyedTable) -> None:
    """Update the store with the journal changes made since the last applied version."""
    version = journal.version()
    applied_version = table.notes().get("journal", 0)
    if version == applied_version:
        return
    changed_keys = journal.keys_upserted_since(applied_version)
    writes = materialize(
        _get_effective_writes(
            journal, None if changed_keys is None else changed_keys.select("row_key")
        )
    )
    live_rows = with_year(writes.filter("live").select(*_ROW_COLUMNS))
    table.upsert(live_rows, deleted=writes.filter("not live"), journal=version)
