"""Parsing for document dumps, where each line is an id and the content, separated by a tab."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.sources.lines import read_lines

# Exactly one tab, ignoring trailing tabs. The id may be empty.
DOCUMENT_LINE_PATTERN = r"\A(?>[^\t]*)\t(?>[^\t]+)\t*\z"
# No tabs other than trailing ones.
NO_CONTENT_PATTERN = r"\A(?>[^\t]*)\t*\z"


def classify_line() -> Column:
    """Classify a line as ``ok`` (a valid document), ``no_content`` or ``extra_tabs``."""
    line = F.col("line")
    return (
        F.when(line.rlike(DOCUMENT_LINE_PATTERN), "ok")
        .when(line.rlike(NO_CONTENT_PATTERN), "no_content")
        .otherwise("extra_tabs")
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse the valid document lines into ``line_id``, ``doc_key`` and ``text``.

    Each line is a separate document; duplicate ids are not deduplicated.
    """
    return lines.filter(F.col("line").rlike(DOCUMENT_LINE_PATTERN)).select(
        "line_id",
        F.substring_index("line", "\t", 1).alias("doc_key"),
        F.get(F.split("line", "\t"), 1).alias("text"),
    )


def read_documents(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read the documents from the dump at ``path``. See ``read_lines`` for ``numbered``."""
    return parse_documents(read_lines(spark, path, numbered))
