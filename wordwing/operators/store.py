"""Flight store operators: deduplication, key collisions, change logs and version history."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.evaluation import let
from wordwing.functions.fields import field_names, field_text, typed_fields
from wordwing.functions.numeric import zero_if_null
from wordwing.operators.scans import Condition, build_row_filter, build_pushdown_filter
from wordwing.plans.ordering import BLOCK_COLUMN, latest_per_key, assign_range_blocks
from wordwing.plans.scratch import materialize
from wordwing.sources.flight_store import (
    extract_key_field,
    row_key,
    split_packed,
    stored_columns,
    unpack,
)
from wordwing.sources.schemas import FLIGHT_FIELDS


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate by row key, keeping the last row delivered."""
    return latest_per_key(writes, ["row_key"], by=["line_id"])


def range_scan(
    rows: DataFrame, start_key: str, end_key: str, conditions: Sequence[Condition]
) -> DataFrame:
    """Return the flights with keys in [``start_key``, ``end_key``) that satisfy ``conditions``.

    Keys start with the date and the store is sorted by key, so the range filter prunes row groups.
    """
    in_range = rows.filter(
        (F.col("row_key") >= start_key) & (F.col("row_key") < end_key)
    )
    return (
        unpack(in_range.filter(build_pushdown_filter(conditions)))
        .filter(build_row_filter(conditions))
        .select(
            "row_key",
            extract_key_field("unique_carrier").alias("carrier"),
            extract_key_field("origin").alias("origin"),
            field_text("dest").alias("dest"),
            *typed_fields("arr_delay_minutes"),
        )
    )


def check_delivery_files(lines: DataFrame, max_bad_ratio: float) -> DataFrame:
    """Count the bad lines per delivered file, marking it ``accepted`` if within ``max_bad_ratio``."""
    bad_line_id = F.when(F.col("problem").isNotNull(), F.col("line_id"))
    max_bad_lines = F.count("*") * F.lit(Decimal(str(max_bad_ratio)))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count(bad_line_id).alias("n_bad"),
        F.min(bad_line_id).alias("first_bad_line_id"),
        (F.count(bad_line_id) <= max_bad_lines).alias("accepted"),
    )


def build_load_report(
    checks: DataFrame, latest_writes: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Extend the ``check_delivery_files`` output with per-file counts of added and replaced rows."""
    existing_keys = stored_keys.withColumn("known", F.lit(True))
    upsert_counts = (
        latest_writes.select("row_key", "file_name")
        .join(existing_keys.hint("merge"), "row_key", "left")
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("known")).alias("n_added"),
            F.count("known").alias("n_replaced"),
        )
    )
    return checks.join(upsert_counts, "file_name", "left").fillna(
        0, ["n_added", "n_replaced"]
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find the row keys for which a load would overwrite one record with a different one."""
    record_hash = F.unhex(F.sha2(F.to_json("fields"), 256))
    versions = records.groupBy(
        row_key(), field_text("dest").alias("dest"), record_hash
    ).agg(F.count("*").alias("n"), F.max("line_id").alias("line_id"))
    return (
        versions.groupBy("row_key")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.count_distinct("dest").alias("n_dests"),
            F.max("line_id").alias("kept_line_id"),
            F.max_by("dest", "line_id").alias("kept_dest"),
        )
        .filter(F.col("n_versions") > 1)
    )


def change_log(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each delivered key as ``insert``, ``unchanged`` or ``update``, with changed fields."""
    incoming = get_latest_writes(records.select(row_key(), "line_id", "fields"))
    existing = stored.select(
        "row_key",
        F.col("year_cell").alias("old_year"),
        F.col("packed").alias("old_packed"),
    )
    is_unchanged = (F.col("year_cell") == F.col("old_year")) & (
        F.col("packed") == F.col("old_packed")
    )
    change_kind = (
        F.when(F.col("old_packed").isNull(), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    field_diff = let(split_packed("old_packed"), _changed_field_names)
    changed_fields = F.when(F.col("change_kind") == "update", field_diff).otherwise(
        F.array()
    )
    return (
        incoming.join(existing, "row_key", "left")
        .select(*stored_columns(), "line_id", "fields", "old_year", "old_packed")
        .withColumn("change_kind", change_kind)
        .select(
            "row_key", "line_id", "change_kind", changed_fields.alias("changed_fields")
        )
    )


def _changed_field_names(old: Column) -> Column:
    """Return the names of the ``fields`` that differ from ``old``, or all if ``old`` is malformed."""
    is_malformed = F.size(old) != len(FLIGHT_FIELDS)
    return F.filter(
        field_names(), lambda _, i: is_malformed | (F.get(old, i) != F.get("fields", i))
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Number the versions of each row key, with the line ids at which they start and end.

    ``writes`` has ``row_key``, ``packed`` and ``line_id``, which is null for pre-existing rows.
    A write identical to the previous one does not create a new version.

    A hot key can span several blocks. Changes are detected within each block, and a small per-block
    summary then reconciles the versions across block boundaries.
    """
    segment_keys = ["row_key", BLOCK_COLUMN]
    window = Window.partitionBy(*segment_keys).orderBy("line_id")
    sort_keys = ["row_key", "line_id"]
    blocks, n_blocks = assign_range_blocks(
        writes.select(*sort_keys, "packed"), sort_keys
    )
    changes = materialize(
        blocks.repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumn("repeats", F.lag("packed").over(window).eqNullSafe(F.col("packed")))
        .filter(~F.col("repeats"))
        .withColumns(
            {
                "place": F.row_number().over(window),
                "next_line": F.lead("line_id").over(window),
            }
        )
    )
    is_continuation = (F.col("place") == 1) & F.col("continues").eqNullSafe(True)
    return (
        changes.join(
            F.broadcast(_resolve_block_boundaries(changes)), segment_keys, "left"
        )
        .filter(~is_continuation)
        .select(
            "row_key",
            (F.col("place") + zero_if_null("offset")).cast("int").alias("version_no"),
            "packed",
            F.col("line_id").alias("from_line_id"),
            F.coalesce("next_line", "line_after").alias("to_line_id"),
        )
    )


def _resolve_block_boundaries(changes: DataFrame) -> DataFrame:
    """Summarize the segments of keys that span blocks, returning at most two rows per block.

    A segment is one key's changes within one block. ``continues`` is true if its first value equals
    the previous segment's last value. ``offset`` converts its row numbers to version numbers, and
    ``line_after`` is the line id of the first new version after the segment.
    """
    digest = F.unhex(F.sha2("packed", 256))
    key_window = Window.partitionBy("row_key")
    ordered_window = key_window.orderBy(BLOCK_COLUMN)
    following_window = key_window.orderBy(F.col(BLOCK_COLUMN).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues = F.col("continues")
    first_version_start = F.when(continues, F.col("first.next_line")).otherwise(
        F.col("first.line_id")
    )
    return (
        changes.withColumn("digest", digest)
        .groupBy("row_key", BLOCK_COLUMN)
        .agg(
            F.count("*").alias("n"),
            F.min_by(F.struct("digest", "line_id", "next_line"), "place").alias(
                "first"
            ),
            F.max_by("digest", "place").alias("last"),
        )
        .withColumn("n_pieces", F.count("*").over(key_window))
        .filter(F.col("n_pieces") > 1)
        .withColumn(
            "continues",
            F.lag("last").over(ordered_window).eqNullSafe(F.col("first.digest")),
        )
        .select(
            "row_key",
            BLOCK_COLUMN,
            "continues",
            (
                F.sum(F.col("n") - continues.cast("int")).over(ordered_window)
                - F.col("n")
            ).alias("offset"),
            F.min(first_version_start).over(following_window).alias("line_after"),
        )
    )
