"""Tests that tasks counting planned flights stay bounded in size regardless of input file size."""

from tests.samples import append_rows, make_flight
from tests.scans import get_physical_plan
from wordwing.operators import planned_connections


def test_scan_stage_has_no_partial_aggregation(spark, tmp_path):
    flights_df = spark.read.parquet(append_rows(tmp_path, "flights", [make_flight()]))
    later_stages, _, scan_stage = get_physical_plan(
        planned_connections.count_daily_connections(flights_df)
    ).rpartition("Exchange")
    assert "Aggregate" in later_stages and "Aggregate" not in scan_stage
