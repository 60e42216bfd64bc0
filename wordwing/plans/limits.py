"""Size thresholds for choosing query plans. They affect performance, never results.

Each can be set on the session, for example ``--conf spark.wordwing.rowsPerTask=2000000``.
"""

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.wordwing.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.wordwing.broadcastBytes"
BYTES_PER_TASK_KEY = "spark.wordwing.bytesPerTask"
# Target number of rows per Python batch, where the work can be split that finely.
ROWS_PER_BATCH = 50_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key or group to assign to one task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum bytes a task may load at once. Memory use is several times higher."""
    return int(spark.conf.get(BYTES_PER_TASK_KEY, str(16 * 1024 * 1024)))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage with a small input.

    Adaptive query execution sizes partitions by input bytes and would coalesce them into a few.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (n_rows // (cores * rows_per_task(spark)) + 1)


def task_count_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for ``n_bytes``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (n_bytes // (cores * bytes_per_task(spark)) + 1)


def batch_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the batch count for ``n_rows``, rounded up to a multiple of the ``tasks_for`` count."""
    n_tasks = tasks_for(spark, n_rows)
    return n_tasks * (n_rows // (n_tasks * ROWS_PER_BATCH) + 1)
