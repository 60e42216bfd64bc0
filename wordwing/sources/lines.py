"""Read lines from plain text files or from a Parquet table of lines.

A path that ends in ``.parquet`` is a table of ``line_id``, ``file_name`` and ``line``. Any other
path is a text file, a folder of text files or a glob. Every job accepts both formats.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.plans.ordering import with_running_totals
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import lookup_join
from wordwing.sources.schemas import LINES_SCHEMA
from wordwing.sources.tables import is_parquet, spread


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False, after_line_id: int = 0
) -> DataFrame:
    """Read the lines at ``path`` as ``line_id``, ``file_name``, ``position`` and ``line``.

    ``line_id`` orders lines across the whole input. ``position`` identifies a line within its file
    and is stable when other files are added or removed. Numbering text files requires a checkpoint,
    so for them both columns are null unless ``numbered`` is set; see ``read_parsed``.
    """
    if is_parquet(path):
        return with_position(
            spread(spark.read.schema(LINES_SCHEMA).parquet(path), "line_id")
        )
    if numbered:
        return read_parsed(spark, path, lambda lines: lines, after_line_id)
    null_bigint = F.lit(None).cast("bigint")
    return spark.read.text(path).select(
        null_bigint.alias("line_id"),
        _file_name(),
        null_bigint.alias("position"),
        F.col("value").alias("line"),
    )


def read_parsed(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame],
    after_line_id: int = 0,
) -> DataFrame:
    """Read numbered lines, apply ``parse`` and checkpoint the result, in one pass over the input.

    ``parse`` must preserve every row, and every column except ``line``. IDs for text files start
    at ``after_line_id + 1``; a table of lines keeps its existing IDs.
    """
    if is_parquet(path):
        return materialize(parse(read_lines(spark, path)))
    serial = F.monotonically_increasing_id().alias("serial")
    line = F.col("value").alias("line")
    raw_lines = spark.read.text(path).select(
        _file_name(), "_metadata.file_block_start", serial, line
    )
    return _number_lines(materialize(parse(raw_lines)), after_line_id)


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``position`` to a table of lines, reusing ``line_id`` because it is already stable."""
    return lines.select(
        "line_id", "file_name", F.col("line_id").alias("position"), "line"
    )


def _file_name() -> Column:
    """Return the full source file path, which distinguishes same-named files in different folders.

    Spark reports the path as a URI, so a plus sign must not be decoded as a space.
    """
    escaped_path = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped_path).alias("file_name")


def _number_lines(lines: DataFrame, after_line_id: int) -> DataFrame:
    """Number lines by file path and position in the file, regardless of how files were split.

    Rows within a split have consecutive serial numbers, so only the splits need to be sorted. The
    lines must be checkpointed, because a second scan could be split differently.
    """
    split_keys = ["file_name", "file_block_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    splits = with_running_totals(splits, [], split_keys, {"last_id": F.col("n")})
    splits = with_running_totals(
        splits, split_keys[:1], split_keys[1:], {"last_position": F.col("n")}
    )
    offset_from_end = F.col("last") - F.col("serial")
    return lookup_join(lines, splits, split_keys).select(
        (after_line_id + F.col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (F.col("last_position") - offset_from_end).alias("position"),
        *lines.drop(*split_keys, "serial").columns,
    )
