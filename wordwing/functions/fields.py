"""Parse values from ``fields``, the array of a flight record's 55 raw strings.

Both the CSV reader and the flight store produce this column, with empty strings for missing values.
Expressions are built as SQL strings because a typed record has hundreds of operators, and sending
one string to Spark is much faster than making that many Column API calls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.sources.schemas import FLIGHT_FIELDS

# Number format in flight files: up to nine digits and an optional fractional part.
NUMBER_PATTERN = r"\A-?[0-9]{1,9}(?:[.][0-9]+)?\z"
# Date in yyyy-MM-dd format. Year 0 is invalid.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

FIELD_POSITIONS = {name: position for position, name in enumerate(FLIGHT_FIELDS)}
NUMBER_FIELDS = tuple(
    name for name, data_type in FLIGHT_FIELDS.items() if data_type in ("int", "bigint")
)


def _field_text_sql(name: str) -> str:
    return f"get(fields, {FIELD_POSITIONS[name]})"


def _parse_sql(raw_sql: str, data_type: str) -> str:
    if data_type == "string":
        return f"if({raw_sql} = '', null, {raw_sql})"
    if data_type == "date":
        return (
            f"if({raw_sql} rlike r'{DATE_PATTERN}', try_cast({raw_sql} as date), null)"
        )
    integer_part = f"try_cast(substring_index({raw_sql}, '.', 1) as {data_type})"
    return f"if({raw_sql} rlike r'{NUMBER_PATTERN}', {integer_part}, null)"


def parse_column(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, returning null for empty or invalid values.

    Numbers are truncated toward zero: ``15.90`` becomes 15 and ``-3.70`` becomes -3.
    """
    return F.expr(_parse_sql(column, data_type))


def field_names() -> Column:
    """Return the field names as an array, in the same order as ``fields``."""
    return F.expr(f"array{tuple(FLIGHT_FIELDS)}")


def field_types() -> Column:
    """Return the field types as an array, in the same order as ``fields``."""
    return F.expr(f"array{tuple(FLIGHT_FIELDS.values())}")


def field_text(name: str) -> Column:
    """Return the raw string value of a field."""
    return F.expr(_field_text_sql(name))


def field_value(name: str) -> Column:
    """Return the typed value of a field, or null if it is empty or unparseable."""
    return F.expr(_parse_sql(_field_text_sql(name), FLIGHT_FIELDS[name]))


def field_number(name: str) -> Column:
    """Parse a field as an integer regardless of its declared type; null if it is not numeric."""
    return F.expr(_parse_sql(_field_text_sql(name), "int"))


def typed_fields(*names: str) -> list[Column]:
    """Return the given fields as typed columns, aliased to their field names."""
    return [field_value(name).alias(name) for name in names]


def _number_texts_sql() -> str:
    return f"array({', '.join(map(_field_text_sql, NUMBER_FIELDS))})"


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Replace ``fields`` with all 55 typed columns.

    Numeric fields are parsed in a single ``transform``. With one expression per column, the
    generated code is too large for the JVM to compile and runs at half the speed.
    """
    numbers = F.expr(f"transform({_number_texts_sql()}, t -> {_parse_sql('t', 'int')})")
    columns = [
        (
            f"cast(get(numbers, {NUMBER_FIELDS.index(name)}) as {data_type}) as {name}"
            if name in NUMBER_FIELDS
            else f"{_parse_sql(_field_text_sql(name), data_type)} as {name}"
        )
        for name, data_type in FLIGHT_FIELDS.items()
    ]
    typed_df = df.withColumn("numbers", evaluate_once(numbers)).selectExpr(
        "*", *columns
    )
    return typed_df.drop("fields", "numbers")


def has_invalid_number() -> Column:
    """Check whether any numeric field contains a non-empty string that is not a valid number."""
    is_invalid = f"t <> '' and t not rlike r'{NUMBER_PATTERN}'"
    return F.expr(f"exists({_number_texts_sql()}, t -> {is_invalid})")
