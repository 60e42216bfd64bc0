"""A batch of flight lines staged for ingestion: parsed once, numbered and checkpointed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.plans.scratch import materialize
from wordwing.sources.flight_csv import parse_lines
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.lines import read_parsed

# Identifies a line across deliveries. The digest is included so that changed lines count as new
# when a file is redelivered under the same name.
LINE_KEY = ("file_name", "position", "digest")


def line_digest() -> Column:
    """Return the hash of a line's text as ``digest``."""
    return F.xxhash64("line").alias("digest")


def open_quarantine(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open a table's quarantine, which stores rejected lines deduplicated across deliveries."""
    return KeyedTable(spark, f"{table_path}/quarantine", LINE_KEY)


@dataclass(frozen=True)
class Delivery:
    """A parsed input batch. ``lines`` holds every line, with ``line_id`` and ``LINE_KEY``.

    Valid rows have ``record`` set, invalid rows have ``problem`` and ``line`` set, and header rows
    have none of these.
    """

    lines: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[Column | str],
        fault: Column | None = None,
        strict: bool = False,
        after_line_id: int = 0,
    ) -> "Delivery":
        """Read ``columns`` of each record at ``path``, rejecting those with a non-null ``fault``.

        See ``parse_lines`` for ``strict``, and ``read_parsed`` for ``after_line_id``.
        """
        parse = partial(
            _parse_delivery_lines, columns=columns, fault=fault, strict=strict
        )
        return cls(read_parsed(spark, path, parse, after_line_id))

    @classmethod
    def of(
        cls, lines: DataFrame, columns: Sequence[Column | str], strict: bool = False
    ) -> "Delivery":
        """Build a delivery from lines that already have a ``line_id``."""
        return cls(materialize(_parse_delivery_lines(lines, columns, None, strict)))

    @property
    def records(self) -> DataFrame:
        """The valid records."""
        return self.lines.filter("record is not null").select(
            "record.*", "line_id", *LINE_KEY
        )

    @property
    def rejects(self) -> DataFrame:
        """The rejected lines, in the quarantine table's schema."""
        rejected = self.lines.filter("problem is not null")
        return rejected.select("line_id", *LINE_KEY, "line", "problem").hint(
            "rebalance"
        )

    def last_line_id(self, at_least: int = 0) -> int:
        """Return the highest line id, which is the offset for numbering the next delivery."""
        return self.lines.agg(F.greatest(F.max("line_id"), F.lit(at_least))).first()[0]


def _parse_delivery_lines(
    lines: DataFrame,
    columns: Sequence[Column | str],
    fault: Column | None,
    strict: bool,
) -> DataFrame:
    skip_reason = F.col("problem") if fault is None else F.coalesce("problem", fault)
    error_reason = F.nullif(skip_reason, F.lit("header"))
    return parse_lines(lines, strict=strict).select(
        *lines.drop("line").columns,
        line_digest(),
        error_reason.alias("problem"),
        F.when(error_reason.isNotNull(), F.col("line")).alias("line"),
        F.when(skip_reason.isNull(), F.struct(*columns)).alias("record"),
    )
