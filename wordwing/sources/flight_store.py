"""The flight store: a keyed table of raw flight records, one per row key.

Each row has ``row_key``, ``year_cell`` and ``packed`` (the 55 field values serialized as one
string), plus the ``line_id`` of its source line, if known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.functions.fields import field_text
from wordwing.functions.numeric import zero_if_null
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.schemas import FLIGHT_FIELDS, FLIGHT_KEY_COLUMNS
from wordwing.sources.sifting import ValidationResult, split_rejects
from wordwing.sources.tables import is_parquet, read_with_schema, spread

# Storage format: key fields are joined by "_"; field values by "~~", with one trailing "~".
KEY_SEPARATOR = "_"
FIELD_SEPARATOR = "~~"
PACKED_TERMINATOR = "~"

STORE_COLUMNS = ("row_key", "year_cell", "packed")


def row_key() -> Column:
    """Build the row key from a record's ``fields``."""
    return F.concat_ws(KEY_SEPARATOR, *map(field_text, FLIGHT_KEY_COLUMNS)).alias(
        "row_key"
    )


def key_prefix(n_fields: int) -> Column:
    """Build a row key prefix from the first ``n_fields`` key fields, with a trailing separator."""
    if not 0 < n_fields < len(FLIGHT_KEY_COLUMNS):
        raise ValueError(
            f"a prefix has 1 to {len(FLIGHT_KEY_COLUMNS) - 1} pieces, got {n_fields}"
        )
    key_fields = map(field_text, FLIGHT_KEY_COLUMNS[:n_fields])
    return F.concat_ws(KEY_SEPARATOR, *key_fields, F.lit("")).alias("prefix")


def extract_key_field(name: str) -> Column:
    """Extract one flight key field from ``row_key``, or null if the key has too few fields."""
    return F.get(F.split("row_key", KEY_SEPARATOR), FLIGHT_KEY_COLUMNS.index(name))


def stored_columns() -> list[Column]:
    """Return the columns that serialize a parsed record into the storage format."""
    packed = F.concat(F.array_join("fields", FIELD_SEPARATOR), F.lit(PACKED_TERMINATOR))
    year_cell = field_text("flight_year")
    return [row_key(), year_cell.alias("year_cell"), packed.alias("packed")]


def persistent_line_id(input_path: str) -> Column:
    """Return the ``line_id`` to store: the source id for Parquet input, null for text input.

    Text line numbers are only valid within one delivery. A stream would treat them as global ids
    and ignore a later correction that has a lower one.
    """
    return F.when(F.lit(is_parquet(input_path)), F.col("line_id")).alias("line_id")


def split_packed(column_name: str = "packed") -> Column:
    """Split a packed string into its field values, without validating the field count."""
    terminator_length = F.endswith(column_name, F.lit(PACKED_TERMINATOR)).cast("int")
    return F.split(
        F.left(column_name, F.length(column_name) - terminator_length), FIELD_SEPARATOR
    )


def _has_all_fields() -> Column:
    return F.size("fields") == len(FLIGHT_FIELDS)


def unpack(df: DataFrame) -> DataFrame:
    """Unpack stored rows into ``fields``, keeping only rows with exactly 55 values."""
    return df.withColumn("fields", evaluate_once(split_packed())).filter(
        _has_all_fields()
    )


def split_valid_stored_rows(
    df: DataFrame, columns: Sequence[Column | str], keep: Column | None = None
) -> ValidationResult:
    """Return ``columns`` of the unpacked rows matching ``keep``, and malformed rows as rejects."""
    unpacked = spread(df, "row_key").withColumn("fields", evaluate_once(split_packed()))
    reject = F.when(~_has_all_fields(), F.struct(*df.columns))
    return split_rejects(
        unpacked, reject, F.lit(True) if keep is None else keep, columns
    )


def open_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the store at ``path``. Apply ``with_year`` to rows before writing them to it."""
    return KeyedTable(spark, path, keys=["row_key"], partition_by=["year"])


def with_year(df: DataFrame) -> DataFrame:
    """Add the ``year`` partition column. Rows with an unparseable year go to partition 0."""
    year_digits = F.regexp_extract("year_cell", r"\A[0-9]{4}", 0)
    return df.withColumn("year", zero_if_null(year_digits.try_cast("int")))


def read_store(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read a store or a ``.parquet`` export of one, optionally filtered to one ``year``."""
    if is_parquet(path):
        df = read_with_schema(spark, path, "flight_store")
    else:
        df = open_store(spark, path).read()
        if year is not None:
            df = df.filter(F.col("year") == year)
    if year is not None:
        df = df.filter(F.col("year_cell") == str(year))
    return df.select(*STORE_COLUMNS)
