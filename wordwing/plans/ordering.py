"""Ranks, running totals and percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null, integer_divide
from wordwing.plans.scratch import materialize, materialize_and_measure

BLOCK_COLUMN = "_block"


def assign_range_blocks(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition rows by ``order`` into numbered blocks of similar size.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    Returns the rows with their block id, and the number of blocks.
    """
    blocks = df.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )
    blocks, stats = materialize_and_measure(blocks, last=F.max(BLOCK_COLUMN))
    return blocks, stats["last"] + 1


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive cumulative sums (``running``) and totals (``overall``) for each group.

    ``order`` must have no ties and ``keys`` no nulls. A large group spans multiple blocks, each of
    which computes local sums and adds an offset from the other blocks. Only a block's first and
    last groups can cross its boundaries, so at most two offsets per block are broadcast.
    The result has one partition per block, so its partitions are in sort order.
    """
    values = {**running, **(overall or {})}
    block_keys = [*keys, BLOCK_COLUMN]
    blocks, n_blocks = assign_range_blocks(df, [*keys, *order])

    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {
        name: (
            F.sum(name).over(preceding_blocks)
            if name in running
            else F.sum(name).over(group_window) - F.col(name)
        )
        for name in values
    }
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            F.count("*").over(group_window).alias("_n_pieces"),
            F.struct(
                *(offset.alias(name) for name, offset in offset_exprs.items())
            ).alias("_carry"),
        )
        .filter(F.col("_n_pieces") > 1)
        .drop("_n_pieces")
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.sum(value).over(running_window if name in running else total_window)
        for name, value in values.items()
    }
    return (
        blocks.repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumns(local_sums)
        .join(F.broadcast(offsets), block_keys, "left")
        .select(
            *df.columns,
            *(
                (F.col(name) + zero_if_null(f"_carry.{name}")).alias(name)
                for name in values
            ),
        )
    )


def assign_balanced_partitions(
    items: DataFrame, order: Sequence[str], n_partitions: int, output_col: str
) -> DataFrame:
    """Assign items to partitions that are contiguous in ``order`` and balanced by ``size``.

    Sizes must be positive. ``output_col`` holds the zero-based partition id, and no partition
    exceeds the average size by more than one item.
    """
    size = F.col("size")
    with_totals = with_running_totals(
        materialize(items), [], order, {"_reached": size}, {"_total": size}
    )
    partition_id = integer_divide(
        (2 * F.col("_reached") - size) * n_partitions, 2 * F.col("_total")
    )
    return with_totals.select(*order, partition_id.cast("int").alias(output_col))


def is_small_limit(spark: SparkSession, k: int) -> bool:
    """Return whether Spark pushes a limit of ``k`` rows per group below the shuffle."""
    return 0 < k <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group (all if ``k`` is 0) with a one-based ``rank``.

    For a small ``k``, Spark keeps only ``k`` rows per group and task before the shuffle, so hot
    keys cause no skew. Otherwise, ranks are computed over range-partitioned blocks.
    """
    if k < 0:
        raise ValueError(f"the number of rows per group cannot be negative, got {k}")
    if is_small_limit(df.sparkSession, k):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn("rank", row_number)
    else:
        ranked = with_running_totals(df, keys, order, {"rank": F.lit(1)})
    return ranked.filter(F.col("rank") <= k) if k else ranked


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``by`` values (nulls are lowest)."""
    return top_per_group(df, keys, [F.col(name).desc() for name in by], 1).drop("rank")


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact percentiles (``p50``, ``p90``, ...) from counts ``n`` per group and value.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentage.
    ``extra_aggs`` are additional aggregates over the histogram.
    """
    group_window = Window.partitionBy(*keys)
    with_totals = histogram.withColumns(
        {
            "_so_far": F.sum("n").over(group_window.orderBy(value_col)),
            "_all": F.sum("n").over(group_window),
        }
    )
    cumulative, total = (
        F.col(name).cast("decimal(20,0)") for name in ("_so_far", "_all")
    )
    percentiles = [
        F.min(F.when(cumulative * 100 >= total * percent, F.col(value_col))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return with_totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), *percentiles, *extra_aggs
    )
