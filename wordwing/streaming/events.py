"""Match views to later purchases using a stream-stream join with watermarks.

A view matches every purchase by the same user that occurs strictly after it on the same calendar
day. A day's window closes once both streams have advanced past its end by the allowed lateness.
Its events are then evicted from the state. Any that arrive afterwards are late: they are not
joined, and are written to a separate table.

The ``pairs`` and ``late`` tables each record their last committed batch, so a stopped job can be
restarted without losing or duplicating rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwing.functions.numeric import all_not_null
from wordwing.plans.scratch import materialize
from wordwing.sources import files
from wordwing.sources.keyed_table import KeyedTable
from wordwing.streaming import runner
from wordwing.streaming.runner import AVAILABLE_NOW, Pace

_EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value")
_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def follow_event_pairs(
    spark: SparkSession,
    views_path: str,
    purchases_path: str,
    output_path: str,
    lateness: str = "1 day",
    lanes: int = 4,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that pairs each view with the same user's later purchases on the same day.

    Both paths contain event files and may be the same. Events with a null user or timestamp are
    dropped; duplicate events produce duplicate pairs. A user's views are salted into ``lanes``
    buckets, and their purchases are replicated to each. ``lanes`` cannot change across restarts.
    """
    _require_same_bucket_count(spark, output_path, lanes)
    views, purchases = (
        _read_event_stream(spark, path, event_type, pace)
        for path, event_type in ((views_path, "view"), (purchases_path, "purchase"))
    )
    # The join silently drops late events, so union all input events with its output to capture them.
    stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            events.select(F.struct(*_EVENT_COLUMNS).alias("event"))
            for events in (views, purchases)
        ),
        _join_views_to_purchases(views, purchases, lateness, lanes).select(
            F.struct("*").alias("pair")
        ),
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        event_micros = _to_shifted_micros("event.ts")
        day_end = event_micros - event_micros % _MICROS_PER_DAY + _MICROS_PER_DAY
        is_late = day_end <= runner.get_late_event_watermark_micros(
            spark, output_path, batch_id
        )
        pairs_and_late_events = materialize(
            batch.filter(F.col("pair").isNotNull() | is_late)
        )
        for struct_name, table in zip(
            ("pair", "event"), _get_output_tables(spark, output_path)
        ):
            output_df = pairs_and_late_events.filter(
                F.col(struct_name).isNotNull()
            ).select(f"{struct_name}.*")
            runner.upsert_batch_once(table, output_df.hint("rebalance"), batch_id)

    return runner.start(stream, output_path, append_batch, pace, mode="append")


def read_event_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all view-purchase pairs written so far, each with the sum of its two values."""
    return _get_output_tables(spark, output_path)[0].read()


def read_late_events(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the views and purchases that arrived after their daily window had closed."""
    return _get_output_tables(spark, output_path)[1].read()


def _get_output_tables(
    spark: SparkSession, output_path: str
) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(spark, f"{output_path}/pairs", ()), KeyedTable(
        spark, f"{output_path}/late", ()
    )


def _require_same_bucket_count(
    spark: SparkSession, output_path: str, lanes: int
) -> None:
    """Raise if ``lanes`` changed. Join state is keyed by salt, so a change would miss matches."""
    if lanes < 1:
        raise ValueError(f"there must be at least one lane, got {lanes}")
    metadata_path = f"{output_path}/lanes"
    if not files.exists(spark, metadata_path):
        files.write_note(spark, metadata_path, str(lanes))
    if (stored_count := int(files.read_small_file(spark, metadata_path))) != lanes:
        raise ValueError(
            f"the job at {output_path} began with {stored_count} lanes and must keep them"
        )


def _to_shifted_micros(ts_column: str) -> Column:
    """Convert a timestamp to microseconds since year 0, independent of the session time zone.

    Spark's watermark starts at the Unix epoch, so without the shift all pre-1970 events are late.
    """
    return F.timestamp_diff(
        "MICROSECOND", F.expr("timestamp_ntz '0000-01-01'"), ts_column
    )


def _read_event_stream(
    spark: SparkSession, path: str, event_type: str, pace: Pace
) -> DataFrame:
    events = runner.read_table_stream(spark, path, "events", pace)
    return events.filter(
        (F.col("event_type") == event_type) & all_not_null("user_id", "ts")
    )


def _join_views_to_purchases(
    views: DataFrame, purchases: DataFrame, lateness: str, lanes: int
) -> DataFrame:
    def prepare_join_side(
        events: DataFrame, event_type: str, salt: Column
    ) -> DataFrame:
        with_event_time = events.withColumn(
            "moment", F.timestamp_micros(_to_shifted_micros("ts"))
        )
        windowed = with_event_time.withWatermark("moment", lateness).select(
            "user_id",
            F.window("moment", "1 day").alias("day"),
            F.col("event_id").alias(f"{event_type}_id"),
            F.col("ts").alias(f"{event_type}_ts"),
            F.col("value").alias(f"{event_type}_value"),
        )
        return windowed.withColumn("lane", salt)

    salted_views = prepare_join_side(
        views, "view", F.pmod(F.hash("view_id", "view_ts"), lanes)
    )
    replicated_purchases = prepare_join_side(
        purchases, "purchase", F.explode(F.lit(list(range(lanes))))
    )
    joined = salted_views.join(replicated_purchases, ["day", "user_id", "lane"]).filter(
        "purchase_ts > view_ts"
    )
    pair_value = (F.col("view_value") + F.col("purchase_value")).alias("pair_value")
    return joined.select(
        "user_id", "view_id", "purchase_id", "view_ts", "purchase_ts", pair_value
    )
