"""Streaming jobs that update delay totals, connections and the flight store as reports arrive.

Reports and corrections can arrive weeks late and out of order, so no data is dropped by watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwing.functions.clock import moment, month_start
from wordwing.functions.numeric import all_not_null, sum_or_zero, integer_divide
from wordwing.operators import connections, store
from wordwing.operators.flights import ORD_TO_JFK, RECENCY_COLUMNS, Market
from wordwing.plans.ordering import latest_per_key
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import ensure_min_partitions
from wordwing.sources.delivery import Delivery, open_quarantine
from wordwing.sources.flight_store import (
    STORE_COLUMNS,
    open_store,
    stored_columns,
    with_year,
)
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.lines import with_position
from wordwing.sources.schemas import FLIGHT_KEY_COLUMNS
from wordwing.streaming import runner
from wordwing.streaming.runner import AVAILABLE_NOW, Pace


def _get_carrier_month_totals_table(
    spark: SparkSession, output_path: str
) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/totals", ["unique_carrier", "month_start"])


def follow_carrier_months(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain monthly delay totals per carrier, handling duplicate reports and corrections.

    A table of current reports stores each flight's contribution so that a correction can retract
    it. The totals are written first, while that table still holds the previous contribution.
    """
    current_reports = KeyedTable(
        spark, f"{output_path}/current", FLIGHT_KEY_COLUMNS, ["month_start"]
    )
    totals = _get_carrier_month_totals_table(spark, output_path)

    def apply_batch(reports: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_pending(current_reports, batch_id):
            return
        newer_reports = materialize(_get_newer_reports(reports, current_reports))
        increments = newer_reports.groupBy(*totals.keys).agg(
            (F.count("delay") - F.count("old_delay")).alias("n_flights"),
            (sum_or_zero("delay") - sum_or_zero("old_delay")).alias("total_delay"),
        )
        runner.upsert_batch_once(
            totals, runner.add_stored_totals(increments, totals), batch_id
        )
        updates = newer_reports.drop("old_delay").hint(
            "rebalance", *current_reports.partition_by
        )
        runner.upsert_batch_once(current_reports, updates, batch_id)

    delay = F.when(F.col("cancelled") == 0, F.col("arr_delay_minutes"))
    reports = (
        runner.read_table_stream(spark, input_path, "flights", pace)
        .filter(all_not_null(*FLIGHT_KEY_COLUMNS))
        .select(
            *FLIGHT_KEY_COLUMNS, month_start(), *RECENCY_COLUMNS, delay.alias("delay")
        )
    )
    return runner.start(reports, output_path, apply_batch, pace)


def _get_newer_reports(reports: DataFrame, current_reports: KeyedTable) -> DataFrame:
    """Return each flight's latest report, with ``old_delay``, if it is newer than any stored one."""
    latest = latest_per_key(reports, FLIGHT_KEY_COLUMNS, RECENCY_COLUMNS)
    if not current_reports.exists():
        return latest.withColumn("old_delay", F.lit(None).cast("int"))
    stored = current_reports.read(
        matching=reports.select("month_start", *FLIGHT_KEY_COLUMNS)
    ).select(
        *FLIGHT_KEY_COLUMNS,
        F.struct(*RECENCY_COLUMNS).alias("old"),
        F.col("delay").alias("old_delay"),
    )
    is_newer = F.col("old").isNull() | (F.struct(*RECENCY_COLUMNS) > F.col("old"))
    return (
        latest.join(stored, list(FLIGHT_KEY_COLUMNS), "left")
        .filter(is_newer)
        .drop("old")
    )


def read_carrier_months(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the monthly totals written so far by ``follow_carrier_months``."""
    totals = (
        _get_carrier_month_totals_table(spark, output_path)
        .read()
        .filter(F.col("n_flights") > 0)
    )
    return totals.withColumn("avg_whole", integer_divide("total_delay", "n_flights"))


def _get_two_leg_totals_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/totals", ["flight_date"])


def follow_two_leg_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    market: Market = ORD_TO_JFK,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain daily totals of two-leg trips. The reports for the legs may arrive in either order.

    Instead of joining legs to each other, the stream maintains a timeline per connecting airport.
    Each batch recomputes the totals of the affected days from those timelines.
    """
    keys = ["month_start", *connections.STOP_TIME_KEY]
    timelines = KeyedTable(spark, f"{output_path}/timelines", keys, ["month_start"])
    totals = _get_two_leg_totals_table(spark, output_path)

    def apply_batch(movements: DataFrame, batch_id: int) -> None:
        increments = connections.build_timeline(movements).select(month_start(), "*")
        runner.upsert_batch_once(
            timelines, runner.add_stored_totals(increments, timelines), batch_id
        )
        affected_timelines = timelines.read(
            matching=movements.select(month_start(), "flight_date")
        )
        runner.upsert_batch_once(
            totals,
            connections.aggregate_connections(affected_timelines, "flight_date"),
            batch_id,
        )

    legs = connections.get_market_legs(
        runner.read_table_stream(spark, input_path, "flights", pace), market
    )
    movements = connections.to_leg_movements(legs).select(
        "record_id", *connections.STOP_TIME_KEY, "arriving", "arr_delay_minutes"
    )
    return runner.start_deduplicated(
        movements, "record_id", output_path, apply_batch, pace
    )


def read_two_leg_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the daily totals written so far by ``follow_two_leg_totals``."""
    return _get_two_leg_totals_table(spark, output_path).read()


def _get_airport_windows_table(spark: SparkSession, output_path: str) -> KeyedTable:
    keys = ["month_start", "origin", "window_start"]
    return KeyedTable(spark, f"{output_path}/windows", keys, ["month_start"])


def _get_late_reports_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/late_reports", ["record_id"])


def follow_airport_windows(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    late_after_hours: int = 48,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain departure delay per airport in three-hour sliding windows with a one-hour slide.

    A report received more than ``late_after_hours`` after its scheduled departure counts only
    towards ``n_late``, and is written to a side table.
    """
    windows = _get_airport_windows_table(spark, output_path)
    late_reports = _get_late_reports_table(spark, output_path)
    is_late = F.col("received_at") > F.timestamp_add(
        "HOUR", F.lit(late_after_hours), "planned_at"
    )
    delay = F.when(~is_late, F.col("dep_delay_minutes"))

    def apply_batch(reports: DataFrame, batch_id: int) -> None:
        window = F.window("planned_at", "3 hours", "1 hour")
        increments = reports.groupBy(
            "origin", window["start"].alias("window_start")
        ).agg(
            F.count_if(~is_late).alias("n_flights"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(~is_late & (F.col("cancelled") == 1)).alias("n_cancelled"),
            F.count(delay).alias("n_timed"),
            sum_or_zero(delay).alias("total_delay"),
        )
        increments = increments.select(month_start("window_start"), "*")
        runner.upsert_batch_once(late_reports, reports.filter(is_late), batch_id)
        runner.upsert_batch_once(
            windows, runner.add_stored_totals(increments, windows), batch_id
        )

    reports = (
        runner.read_table_stream(spark, input_path, "flights", pace)
        .withColumn("origin", F.lower("origin"))
        .withColumn("planned_at", moment("flight_date", "crs_dep_time"))
        .select(
            *RECENCY_COLUMNS, "origin", "planned_at", "cancelled", "dep_delay_minutes"
        )
        .filter(all_not_null("origin", "planned_at"))
    )
    return runner.start_deduplicated(
        reports, "record_id", output_path, apply_batch, pace
    )


def read_airport_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the window aggregates written so far by ``follow_airport_windows``."""
    windows = _get_airport_windows_table(spark, output_path).read().drop("month_start")
    avg_delay = F.try_divide("total_delay", "n_timed")
    return windows.withColumn("avg_dep_delay", avg_delay).drop("n_timed", "total_delay")


def read_late_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the reports that ``follow_airport_windows`` classified as late."""
    return _get_late_reports_table(spark, output_path).read()


def follow_store(
    spark: SparkSession, input_path: str, store_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert a stream of flight lines into the flight store. Lines may arrive out of order.

    A record replaces a stored row only if it has a higher ``line_id``. Rows that were imported or
    loaded from text files have no ``line_id`` and are always replaced.
    """
    table = open_store(spark, store_path)
    quarantine = open_quarantine(spark, store_path)

    def apply_batch(lines: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_pending(table, batch_id):
            return
        delivery = Delivery.of(
            with_position(ensure_min_partitions(lines, "line_id")), stored_columns()
        )
        updates = store.get_latest_writes(
            delivery.records.select(*STORE_COLUMNS, "line_id")
        )
        if table.exists():
            existing_rows = table.read(matching=delivery.records.select("row_key"))
            stored_line_ids = existing_rows.select(
                "row_key", F.col("line_id").alias("stored_line")
            )
            updates = updates.join(
                stored_line_ids.filter(all_not_null("stored_line")), "row_key", "left"
            ).filter(
                F.col("stored_line").isNull()
                | (F.col("line_id") > F.col("stored_line"))
            )
        runner.upsert_batch_once(quarantine, delivery.rejects, batch_id)
        runner.upsert_batch_once(table, with_year(updates), batch_id)

    lines = runner.read_table_stream(spark, input_path, "flight_csv", pace)
    return runner.start(lines, store_path, apply_batch, pace)


def read_followed_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the store's rows with their source ``line_id``, which is null for imported rows."""
    return open_store(spark, store_path).read().select(*STORE_COLUMNS, "line_id")
