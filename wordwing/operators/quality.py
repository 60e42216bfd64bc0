"""Data quality checks for raw flight lines and typed flight reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.fields import field_types, field_names, parse_column
from wordwing.functions.numeric import zero_if_null, sum_or_zero
from wordwing.operators.flights import (
    airline_name,
    is_operated_as_planned,
    lowercase_airport_codes,
)
from wordwing.plans.skew import lookup_join
from wordwing.sources.flight_csv import parse_lines, value_error_reason
from wordwing.sources.schemas import FLIGHT_FIELDS


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each flight line's first validation error, or ``ok``."""
    verdict = F.coalesce("problem", value_error_reason(), F.lit("ok"))
    return parse_lines(lines).select(*lines.columns, verdict.alias("verdict"))


def count_validation_results(validated_lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID per file and verdict."""
    return validated_lines.groupBy("file_name", "verdict").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute empty, distinct and unparseable counts and maximum length for each of the 55 fields.

    Values are aggregated first, so each distinct value is parsed and measured only once.
    """
    value_counts = (
        records.select(F.posexplode("fields").alias("position", "text"))
        .groupBy("position", "text")
        .agg(F.count("*").alias("n"))
    )
    positions = records.sparkSession.range(0, len(FLIGHT_FIELDS), 1, 1)
    all_fields = positions.select(F.col("id").cast("int").alias("position"))
    field_name = F.get(field_names(), "position")
    field_type = F.get(field_types(), "position")
    is_populated = F.col("text") != ""
    is_unparseable = is_populated & (
        F.when(field_type == "string", False)
        .when(field_type == "date", parse_column("text", "date").isNull())
        .otherwise(parse_column("text", "bigint").isNull())
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(field_name.alias("field"), (F.col("position") + 1).alias("field_no"))
        .agg(
            sum_or_zero(F.when(~is_populated, F.col("n"))).alias("n_empty"),
            F.count_if(is_populated).alias("n_distinct"),
            sum_or_zero(F.when(is_unparseable, F.col("n"))).alias("n_unreadable"),
            zero_if_null(F.max(F.length("text"))).alias("max_length"),
        )
    )


def _is_violated(constraint: Column) -> Column:
    """Return true where the constraint evaluates to false or null."""
    return ~F.coalesce(constraint, F.lit(False))


def _is_invalid_hhmm(col_name: str) -> Column:
    return ~F.col(col_name).between(0, 2400) | (F.col(col_name) % 100 > 59)


def _consistency_violations() -> dict[str, Column]:
    """Map each row-level consistency rule to the condition that flags a violation."""
    delay = F.col("arr_delay_minutes")
    signed_delay = F.col("arr_delay")
    return {
        "date_parts": _is_violated(
            (F.year("flight_date") == F.col("flight_year"))
            & (F.month("flight_date") == F.col("flight_month"))
            & (F.dayofmonth("flight_date") == F.col("day_of_month"))
        ),
        "bad_clock": _is_invalid_hhmm("dep_time") | _is_invalid_hhmm("arr_time"),
        "bad_flag": _is_violated(
            F.col("cancelled").isin(0, 1) & F.col("diverted").isin(0, 1)
        ),
        "cancelled_with_delay": (F.col("cancelled") == 1) & delay.isNotNull(),
        "flown_without_delay": is_operated_as_planned() & delay.isNull(),
        "delay_mismatch": signed_delay.isNotNull()
        & (delay != F.greatest(signed_delay, F.lit(0))),
    }


def audit_consistency(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count reports with inconsistent fields or unknown airports, per airline and rule."""
    violations = [
        F.when(condition, rule) for rule, condition in _consistency_violations().items()
    ]
    reports = lowercase_airport_codes(flights).select(
        "record_id",
        "unique_carrier",
        "origin",
        "dest",
        F.array(*violations).alias("rules"),
    )
    airport_codes = airports.select(F.lower("airport"), F.lit(True)).distinct()
    for join_key in ("origin", "dest"):
        reports = lookup_join(
            reports,
            airport_codes.toDF(join_key, f"{join_key}_known"),
            [join_key],
            "left",
        )
    unknown_airport = F.when(
        _is_violated(F.col("origin_known") & F.col("dest_known")), "unknown_airport"
    )
    return (
        reports.withColumn("rule", F.explode(F.array_append("rules", unknown_airport)))
        .filter(F.col("rule").isNotNull())
        .groupBy(airline_name("unique_carrier").alias("airline"), "rule")
        .agg(F.count("*").alias("n_rows"), F.min("record_id").alias("first_record_id"))
    )
