"""Temporary storage for large intermediate tables, scoped to the operator that uses them.

A checkpoint is row-oriented and persists until it is garbage collected. A workspace writes
compressed Parquet to the same shared directory, which allows column pruning, and frees the space
as soon as its ``with`` block exits.
"""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wordwing.functions.numeric import zero_if_null
from wordwing.plans.scratch import get_shared_dir
from wordwing.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small and check their size from the first row, because one row may be megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A directory of intermediate tables. Create one with the ``workspace`` context manager."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/{index}" for index in itertools.count())

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, cleaning up its upstream shuffle files."""
        spark, path = df.sparkSession, next(self._paths)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    def save_and_measure(
        self, df: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save ``df`` and compute numeric aggregates in the same pass (0 for empty input)."""
        observation = Observation()
        metric_exprs = [
            zero_if_null(expr).alias(name) for name, expr in metrics.items()
        ]
        return self.save(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new workspace. Materialize any result needed afterwards before the block exits."""
    with files.own_folder(spark, get_shared_dir(spark)) as directory:
        yield Workspace(directory)
