"""Store intermediate results in the cluster's shared checkpoint directory.

No data is stored only on an executor, so results survive executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wordwing.functions.numeric import zero_if_null
from wordwing.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wordwing-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in shared storage that is cleaned up when the application ends."""
    return f"{files.make_temporary_folder(spark, get_shared_dir(spark))}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate their lineage, for results that are reused."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect numeric metrics in the same pass (0 for empty input)."""
    observation = Observation()
    metric_exprs = [
        zero_if_null(metric).alias(name) for name, metric in metrics.items()
    ]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def in_join_order(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> Iterator[DataFrame]:
    """Cache checkpointed ``rows`` so that repeated joins on ``keys`` neither shuffle nor sort them.

    Partitions lost to an executor failure are recomputed from the checkpoint.
    """
    partitioned = rows.repartition(n_tasks, *keys).sortWithinPartitions(*keys)
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()
