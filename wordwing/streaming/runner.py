"""Shared utilities for streaming jobs: file sources, triggers and exactly-once table updates.

Each job stores its Spark checkpoint alongside its tables. On restart, Spark replays the batch that
was in progress. Each table records its last committed batch ID, so no batch is applied twice.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wordwing.functions.numeric import sums
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.sources import files
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.schemas import TABLE_SCHEMAS
from wordwing.sources.tables import is_parquet

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchFunction = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    With an ``interval``, such as ``"1 minute"``, the query keeps polling for new files. Without
    one, it processes all available files and then stops, and can be restarted later.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def _create_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    # By default, Spark skips files that are over a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only monitors directories and globs."""
    parent_dir, separator, file_name = path.rpartition("/")
    return (
        f"{parent_dir}{separator}{{{file_name}}}"
        if files.is_file(spark, path)
        else path
    )


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the standard table ``table_name``."""
    return (
        _create_stream_reader(spark, trigger_config)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(_resolve_stream_path(spark, path))
    )


def read_line_stream(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Stream a ``line`` column from the text files or Parquet table at ``path``."""
    if is_parquet(path):
        return read_table_stream(spark, path, "text_lines", trigger_config).select(
            "line"
        )
    return (
        _create_stream_reader(spark, trigger_config)
        .text(_resolve_stream_path(spark, path))
        .toDF("line")
    )


def start(
    stream_df: DataFrame,
    output_path: str,
    apply_batch: BatchFunction,
    trigger_config: Pace,
    mode: str = "update",
) -> StreamingQuery:
    """Start or resume a checkpointed query that passes new and updated rows to ``apply_batch``."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(apply_batch)
        .trigger(**trigger_kwargs)
    )
    with _default_to_rocksdb_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{output_path}/checkpoint").start()


def get_late_event_watermark_micros(
    spark: SparkSession, output_path: str, batch_id: int
) -> int:
    """Return the watermark, in microseconds, that stateful operators use to detect late rows.

    This is the previous batch's watermark, which the checkpoint's offset log keeps across restarts.
    """
    if batch_id == 0:
        return 0
    offset_log_entry = files.read_small_file(
        spark, f"{output_path}/checkpoint/offsets/{batch_id - 1}"
    )
    return 1000 * json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, so state is not limited by heap size."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER_CLASS)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def is_batch_pending(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table.

    Writers must pass ``batch=batch_id`` as commit metadata.
    """
    return table.notes().get("batch", -1) < batch_id


def upsert_batch_once(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a batch idempotently, skipping it if it has already been committed to the table."""
    if is_batch_pending(table, batch_id):
        rebalanced_df = (
            batch_df.hint("rebalance", *table.partition_by)
            if table.partition_by
            else batch_df
        )
        table.upsert(rebalanced_df, batch=batch_id)


def add_stored_totals(increments_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Add the table's stored totals to the rows of ``increments_df`` with matching keys."""
    if not table.exists():
        return increments_df
    key_columns = list(table.keys)
    stored_df = table.read(matching=increments_df.select(*key_columns))
    return (
        increments_df.unionByName(stored_df)
        .groupBy(*key_columns)
        .agg(*sums(*stored_df.drop(*key_columns).columns))
    )


def start_deduplicated(
    stream_df: DataFrame,
    id_column: str,
    output_path: str,
    apply_batch: BatchFunction,
    trigger_config: Pace,
) -> StreamingQuery:
    """Like ``start``, but drop exact duplicates and rows whose ID was seen in an earlier batch.

    Duplicates can arrive arbitrarily late, so every ID must be retained. A table stores them far
    more compactly than streaming state: only the batch's ID range is read, and duplicates are
    combined before the shuffle rather than all sent to one task. IDs are committed last, so a
    replayed batch identifies the same rows as new.
    """
    seen_ids_table = KeyedTable(
        stream_df.sparkSession, f"{output_path}/seen", [id_column]
    )

    def deduplicate_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(seen_ids_table, batch_id):
            return
        deduplicated_df, id_range = materialize_and_measure(
            batch_df.distinct(), first=F.min(id_column), last=F.max(id_column)
        )
        if seen_ids_table.exists():
            seen_ids_df = seen_ids_table.read().filter(
                F.col(id_column).between(id_range["first"], id_range["last"])
            )
            deduplicated_df = materialize(
                deduplicated_df.join(seen_ids_df, id_column, "left_anti")
            )
        apply_batch(deduplicated_df, batch_id)
        seen_ids_table.upsert(deduplicated_df.select(id_column), batch=batch_id)

    return start(stream_df, output_path, deduplicate_and_apply, trigger_config)
