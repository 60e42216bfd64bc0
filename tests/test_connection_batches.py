"""Tests that planned connections are counted in batches of bounded size."""

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.samples import make_flight, create_df
from wordwing.operators import planned_connections
from wordwing.plans import limits


def create_daily_connections(spark, n_days):
    time_fields = {"crs_elapsed_time": 60, "dep_delay": 0, "arr_delay": 45}
    legs = [
        make_flight(1, "ORD", "AAA", crs_dep_time="0800", **time_fields),
        make_flight(2, "AAA", "JFK", crs_dep_time="1000", **time_fields),
    ]
    daily_legs_df = create_df(spark, "flights", legs).crossJoin(
        spark.range(n_days).selectExpr("int(id) as n")
    )
    return daily_legs_df.withColumn("flight_date", F.date_add("flight_date", "n")).drop(
        "n"
    )


def test_python_worker_batch_size_is_bounded(spark, monkeypatch):
    original_count_units = planned_connections._count_units

    def count_units_with_size_check(cells, waits):
        if len(cells) > 300:
            raise MemoryError(f"{len(cells)} rows at once")
        return original_count_units(cells, waits)

    monkeypatch.setattr(limits, "ROWS_PER_BATCH", 200, raising=False)
    monkeypatch.setattr(
        planned_connections, "_count_units", count_units_with_size_check
    )
    totals_df = planned_connections.totals(create_daily_connections(spark, 2000))
    assert_rows(totals_df, [("aaa", "AA", 2000, 0, 2000)])
