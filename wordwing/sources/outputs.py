"""Write results as tab-separated text or Parquet, and read them back.

The writers do not create a success marker. ``files.new_output`` creates it once every part of a
job's output has been written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwing.sources import files

# Folder for rejected lines. Readers of the output skip folders that start with an underscore.
REJECTED_DIR = "_rejected"
# Escape sequences for fields that may contain separators. The escape character must come first.
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _create_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    return writer.mode("errorifexists").partitionBy(*partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one part of a job's output as Parquet."""
    _create_writer(df, partition_by).parquet(path)


def write_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one tab-separated line per row, with nulls as empty fields and no header or quoting.

    Sort order is preserved when the part files are read in file name order.
    """
    fields_sql = ", ".join(
        f"coalesce(cast(`{name}` as string), '')"
        for name in df.columns
        if name not in partition_by
    )
    lines = df.select(
        *partition_by, F.expr(f"concat_ws('\\t', {fields_sql})").alias("value")
    )
    _create_writer(lines, partition_by).text(path)


def escape_separators(df: DataFrame) -> DataFrame:
    """Apply ``ESCAPES`` to string columns so that each value stays one field on one line."""
    escape_template = "`{}`"
    for character, sequence in ESCAPES.items():
        escape_template = (
            f"replace({escape_template}, chr({ord(character)}), r'{sequence}')"
        )
    columns = [
        (
            f"{escape_template.format(name)} as `{name}`"
            if dtype == "string"
            else f"`{name}`"
        )
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*columns)


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rejects: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table, along with any ``rejects``, and read the table back."""
    spark = df.sparkSession
    with files.new_output(spark, path) as staging_path:
        write_parquet(df, staging_path, partition_by)
        if rejects is not None:
            write_parquet(rejects, f"{staging_path}/{REJECTED_DIR}")
    return read_parquet(spark, path, df.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_parquet``, with partition columns restored to schema order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_text``. The last column may contain tabs."""
    parts = F.split("value", "\t", len(schema))
    columns = [
        F.get(parts, position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *columns
    )
