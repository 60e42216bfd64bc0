"""Two-leg trip jobs over raw flight files.

Malformed lines are written to ``_rejected`` under the output path. With ``strict``, a malformed
line or an unparseable value fails the job instead.
"""

import json
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.fields import (
    field_text,
    field_value,
    typed_fields,
    with_typed_fields,
)
from wordwing.operators import connections
from wordwing.operators.flights import ORD_TO_JFK, Market, flown
from wordwing.sources import files
from wordwing.sources.flight_csv import split_valid_records
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import (
    REJECTED_DIR,
    escape_separators,
    read_text,
    write_parquet,
    write_text,
)

log = logging.getLogger(__name__)

COUNTERS_FILE = "_counters.json"
LEG_FIELDS = ("origin", "dest", "dep_time", "arr_time", "arr_delay_minutes")


def two_leg_delay(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    origin: str = ORD_TO_JFK.origin,
    dest: str = ORD_TO_JFK.dest,
    start: date = ORD_TO_JFK.start,
    end: date = ORD_TO_JFK.end,
    strict: bool = False,
) -> DataFrame:
    """Write the count and total delay of same-day two-leg trips between two airports.

    Airport codes are case-insensitive. The date range excludes ``end`` and is based on the year,
    month and day fields. Both totals are also reported as counters: as observed metrics of the
    write, in the log and in ``_counters.json``.
    """
    market = Market(origin, dest, start, end)
    matches_origin, matches_dest = (
        F.lower(field_text(name)) == code
        for name, code in zip(("origin", "dest"), market.codes)
    )
    raw_date = F.nullif(field_text("flight_date"), F.lit("")).alias("flight_date")
    counters = Observation("two_leg_delay")
    with files.new_output(spark, output_path) as staging_path:
        parsed = split_valid_records(
            read_lines(spark, input_path),
            [raw_date, *typed_fields(*LEG_FIELDS, "cancelled", "diverted")],
            keep=(matches_origin | matches_dest) & market.covers(_date_from_parts()),
            mentioning=market.codes,
            strict=strict,
        )
        legs = connections.tag_legs(flown(parsed.records), *market.codes)
        totals = connections.two_leg_totals(legs)
        observed = totals.observe(
            counters, *(F.sum(name).alias(name) for name in totals.columns)
        )
        write_text(observed, staging_path)
        write_parquet(parsed.rejects, f"{staging_path}/{REJECTED_DIR}")
        files.write_note(
            spark, f"{staging_path}/{COUNTERS_FILE}", json.dumps(counters.get)
        )
    log.info("two-leg trips from %s to %s: %s", origin, dest, counters.get)
    stored_totals = read_text(spark, output_path, totals.schema)
    return connections.with_truncated_avg_delay(
        connections.with_avg_delay(stored_totals)
    )


def two_leg_delay_between(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    first_day: date,
    last_day: date,
    origin: str = ORD_TO_JFK.origin,
    dest: str = ORD_TO_JFK.dest,
    strict: bool = False,
) -> DataFrame:
    """Write the count, total delay and average delay of two-leg trips in a date range.

    This is the typed variant of ``two_leg_delay``: airport codes match exactly, the range is
    inclusive and based on ``flight_date``, and a trip with a null delay is counted but does not
    contribute to the total delay.
    """
    in_market = (field_text("origin") == origin) | (field_text("dest") == dest)
    in_range = field_value("flight_date").between(F.lit(first_day), F.lit(last_day))
    with files.new_output(spark, output_path) as staging_path:
        parsed = split_valid_records(
            read_lines(spark, input_path),
            typed_fields("flight_date", *LEG_FIELDS),
            keep=in_market & in_range & _not_cancelled_or_diverted(),
            mentioning=[origin, dest],
            strict=strict,
        )
        legs = connections.tag_legs(parsed.records, origin, dest)
        totals = connections.with_truncated_avg_delay(connections.two_leg_totals(legs))
        write_text(totals, staging_path)
        write_parquet(parsed.rejects, f"{staging_path}/{REJECTED_DIR}")
    return read_text(spark, output_path, totals.schema)


def export_first_legs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    origin: str = ORD_TO_JFK.origin,
    dest: str = ORD_TO_JFK.dest,
    strict: bool = False,
) -> DataFrame:
    """Export the completed flights that could start a two-leg trip, as 55 tab-separated fields.

    Tabs, line breaks and backslashes within a field are backslash-escaped in the output files.
    """
    is_first_leg = (field_text("origin") == origin) & (field_value("dest") != dest)
    with files.new_output(spark, output_path) as staging_path:
        parsed = split_valid_records(
            read_lines(spark, input_path),
            ["line_id", "fields"],
            keep=is_first_leg & _not_cancelled_or_diverted(),
            mentioning=[origin],
            strict=strict,
        )
        legs = with_typed_fields(parsed.records)
        write_text(escape_separators(legs.drop("line_id")), staging_path)
        write_parquet(parsed.rejects, f"{staging_path}/{REJECTED_DIR}")
    return legs


def _not_cancelled_or_diverted() -> Column:
    """Check that the cancelled and diverted flags are both numbers other than 1."""
    return (field_value("cancelled") != 1) & (field_value("diverted") != 1)


def _date_from_parts() -> Column:
    """Build a date from the year, month and day fields, or null if the date is invalid."""
    parts = [
        field_value(name) for name in ("flight_year", "flight_month", "day_of_month")
    ]
    return F.format_string("%04d-%d-%d", *parts).try_cast("date")
