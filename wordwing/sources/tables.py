"""Read the standard Parquet tables with their declared schemas."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wordwing.sources import files
from wordwing.sources.schemas import TABLE_SCHEMAS

MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether a path is a plain Parquet file or folder, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the standard table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from a data folder."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def create_single_column_df(
    spark: SparkSession, column_name: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with a single string column from ``values``."""
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))


def spread(scan: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small Parquet scan across all cores to parallelize expensive parsing.

    Spark splits Parquet only at row group boundaries, and not below a minimum size. A table with
    enough splits for all cores is returned unchanged, so large tables are never shuffled here.
    """
    spark = scan.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = [unquote(uri) for uri in scan.inputFiles()[:n_cores]]
    n_splits = (
        sum(_get_split_count(spark, path) for path in paths)
        if len(paths) < n_cores
        else n_cores
    )
    return scan.repartition(n_cores, id_column) if n_splits < n_cores else scan


def _get_split_count(spark: SparkSession, path: str) -> int:
    max_splits = files.size_in_bytes(spark, path) // MIN_SPLIT_BYTES + 1
    return (
        max_splits
        if max_splits == 1
        else min(max_splits, files.row_group_count(spark, path))
    )
