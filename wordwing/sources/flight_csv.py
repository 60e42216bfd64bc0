"""Parsing and validation of raw flight lines as strict 55-field CSV."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.functions.fields import (
    field_text,
    field_value,
    has_invalid_number,
    with_typed_fields,
)
from wordwing.sources.lines import read_lines
from wordwing.sources.schemas import FLIGHT_FIELDS
from wordwing.sources.sifting import ValidationResult, split_rejects

# A line whose first field is this name is a header.
HEADER_FIRST_FIELD = "flight_year"
# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?:"[^"]*")++|[^",]*'
VALID_QUOTING_PATTERN = rf"\A(?>(?:{FIELD_PATTERN}),)*+(?:{FIELD_PATTERN})\z"
FULL_RECORD_PATTERN = (
    rf"\A(?>(?:{FIELD_PATTERN}),){{{len(FLIGHT_FIELDS) - 1}}}+(?:{FIELD_PATTERN})\z"
)
# Spark's CSV parser drops NUL inside quotes, and treats U+FFFF as the end of a record.
PARSER_UNSUPPORTED_CHARS = (chr(0), chr(0xFFFF))


def _fields() -> Column:
    """Split a line that is known to be well formed into its unquoted field values."""
    schema = ", ".join(f"{name} string" for name in FLIGHT_FIELDS)
    record_sql = f"""from_csv(line, '{schema}', map('escape', '"'))"""
    values_sql = ", ".join(f"coalesce(record.{name}, '')" for name in FLIGHT_FIELDS)
    csv_fields = F.expr(
        f"transform(array({record_sql}), record -> array({values_sql}))[0]"
    )
    regex_fields = F.transform(
        F.regexp_extract_all(
            F.concat("line", F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
        ),
        lambda raw: F.replace(
            F.regexp_replace(raw, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(
        _contains_any(F.col("line"), PARSER_UNSUPPORTED_CHARS), regex_fields
    ).otherwise(csv_fields)


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(operator.or_, map(text.contains, substrings))


def parse_lines(
    lines: DataFrame, mentioning: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Add ``fields`` (the 55 unquoted values) and ``problem`` (null for a record) to ``lines``.

    ``problem`` is the first that applies of ``blank``, ``bad_quoting``, ``field_count`` and
    ``header``. Validation uses a regex because Spark's parser silently repairs malformed lines.

    ``mentioning`` is a case-insensitive prefilter: a record that contains none of these substrings
    is not split and gets an empty ``fields`` array. Splitting accounts for most of the cost.

    With ``strict``, every record is split, and the first malformed line or non-null
    ``value_error_reason`` that a task encounters fails the job and is reported in the error.
    """
    line, fields = F.col("line"), _fields()
    if mentioning and not strict:
        matches_prefilter = _contains_any(
            F.lower(line), [text.lower() for text in mentioning]
        )
        fields = F.when(matches_prefilter, fields).otherwise(F.array())
    header_label = F.when(field_text("flight_year") == HEADER_FIRST_FIELD, "header")
    problem = (
        F.when(F.col("fields").isNotNull(), header_label)
        .when(line == "", "blank")
        .when(~line.rlike(VALID_QUOTING_PATTERN), "bad_quoting")
        .otherwise("field_count")
    )
    parsed = lines.withColumn(
        "fields", evaluate_once(F.when(line.rlike(FULL_RECORD_PATTERN), fields))
    )
    if strict:
        error_reason = F.coalesce(problem, value_error_reason())
        raise_error = F.raise_error(
            F.concat_ws(": ", error_reason, "file_name", "line")
        )
        validated_fields = F.when(error_reason != "header", raise_error).otherwise(
            F.col("fields")
        )
        parsed = parsed.withColumn("fields", evaluate_once(validated_fields))
    return parsed.withColumn("problem", problem)


def _is_record() -> Column:
    return field_text("flight_year") != HEADER_FIRST_FIELD


def records(lines: DataFrame, mentioning: Sequence[str] = ()) -> DataFrame:
    """Return the well-formed flight records, with ``fields`` in place of ``line``."""
    return parse_lines(lines, mentioning).filter(_is_record()).drop("line", "problem")


def split_valid_records(
    lines: DataFrame,
    columns: Sequence[Column | str],
    keep: Column | None = None,
    mentioning: Sequence[str] = (),
    strict: bool = False,
) -> ValidationResult:
    """Return ``columns`` of the records matching ``keep``, and the malformed lines as rejects."""
    predicate = _is_record() if keep is None else _is_record() & keep
    reject = F.when(F.col("fields").isNull(), F.struct(*lines.columns, "problem"))
    return split_rejects(
        parse_lines(lines, mentioning, strict), reject, predicate, columns
    )


def value_error_reason() -> Column:
    """Return the reason a record's values fail validation, or null if they are valid."""
    key_fields = F.array(*map(field_text, ("unique_carrier", "origin", "flight_num")))
    return (
        F.when(has_invalid_number(), "bad_number")
        .when(field_value("flight_date").isNull(), "bad_date")
        .when(F.array_contains(key_fields, ""), "missing_key")
    )


def outcome_error_reason() -> Column:
    """Return the reason a record's status flags or arrival delay are invalid, or null if valid."""
    cancelled = field_value("cancelled")
    diverted = field_value("diverted")
    missing_delay = (
        (cancelled == 0) & (diverted == 0) & field_value("arr_delay_minutes").isNull()
    )
    return F.when(cancelled.isNull() | diverted.isNull(), "bad_flag").when(
        missing_delay, "bad_delay"
    )


def read_flight_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read flight CSV files as ``file_name`` and 55 typed columns, skipping header rows.

    Malformed lines are skipped and unparseable values become null. With ``strict``, the first of
    either fails the job and is reported in the error.
    """
    parsed = parse_lines(read_lines(spark, path), strict=strict)
    return with_typed_fields(parsed.filter(_is_record()).select("file_name", "fields"))
