"""Skew-resistant joins and aggregations for data with hot keys.

Spark's own skew handling splits a join only when both sides come directly from a shuffle, and it
considers input bytes, not the number of matches. The joins here count rows per key first and salt
the hot keys into tiles (pairs of left and right salt buckets). Other keys get a single tile and
are not replicated.

Spark also estimates an exploded table at its pre-explode size, and would broadcast it based on
that estimate. A side is therefore broadcast here only after its size has been measured.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wordwing.functions.numeric import sums
from wordwing.plans import limits
from wordwing.plans.scratch import materialize, materialize_and_measure

# Only the hottest keys are salted, which bounds the broadcast salt grid (three numbers per key).
# Any remaining key accounts for less than a ten-thousandth of the work.
MAX_HOT_KEYS = 10_000
# Emitting a join match is this many times cheaper than shuffling a row.
MATCHES_PER_ROW = 8
# Key types for which ``build_key_filter`` pushes a min/max predicate down to the scan.
RANGE_TYPES = ("int", "bigint", "date", "string")
# Maximum number of words in ``apply_bloom_filter``: a 1% false positive rate at ten million keys.
BLOOM_FILTER_WORDS = 2**21


def max_tile_side(spark: SparkSession) -> int:
    """Return the maximum rows per join side that a single task should process for one key."""
    return math.isqrt(MATCHES_PER_ROW * limits.rows_per_task(spark))


def _build_salt_grid(
    key_counts: DataFrame, keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Return the number of left and right salt buckets for the hottest keys, by key hash."""
    salt_grid = key_counts.select(
        F.xxhash64(*keys).alias("_key"),
        F.ceil(F.col("n_left") / bucket_size).alias("_left_bands"),
        F.ceil(F.col("n_right") / bucket_size).alias("_right_bands"),
    )
    n_tiles = F.col("_left_bands") * F.col("_right_bands")
    hot_keys = (
        salt_grid.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), "_key")
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.groupBy("_key").agg(
        F.max("_left_bands").alias("_left_bands"),
        F.max("_right_bands").alias("_right_bands"),
    )


def _salt_and_replicate(
    rows: DataFrame,
    keys: Sequence[str],
    salt_grid: DataFrame,
    this_side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt bucket on its side and replicate it across the other side's buckets.

    The partition ID is hashed with the row so that exact duplicates are distributed too. Floats
    are excluded from the hash: a sum may differ in its last bit when a lost task is retried.
    """
    hash_columns = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    n_buckets, n_other_buckets = (
        F.coalesce(f"_{side}_bands", F.lit(1)) for side in (this_side, other_side)
    )
    return (
        rows.withColumn("_key", F.xxhash64(*keys))
        .join(F.broadcast(salt_grid), "_key", "left")
        .select(
            *rows.columns,
            F.pmod(F.xxhash64(*hash_columns, F.spark_partition_id()), n_buckets).alias(
                f"_{this_side}"
            ),
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_other_buckets - 1)).alias(
                f"_{other_side}"
            ),
        )
    )


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with its row count as ``n_rows``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    Pass a precomputed ``count_rows_per_key`` result as ``counts`` to save a pass over ``rows``.
    """
    if counts is None:
        counts = count_rows_per_key(rows, keys)
    key_counts = counts.select(
        *keys, F.col("n_rows").alias("n_left"), F.lit(1).alias("n_right")
    )
    salt_grid = _build_salt_grid(
        key_counts, keys, limits.rows_per_task(rows.sparkSession)
    )
    left = _salt_and_replicate(rows, keys, salt_grid, "left", "right")
    right = _salt_and_replicate(lookup, keys, salt_grid, "right", "left")
    return left.join(right.hint("merge"), [*keys, "_left", "_right"], how).drop(
        "_left", "_right"
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    The matches of a hot key are split into square tiles, each sized to fit one task.
    """
    spark = left.sparkSession
    key_counts = (
        left.select(*keys, F.lit(1).alias("n_left"), F.lit(0).alias("n_right"))
        .union(right.select(*keys, F.lit(0), F.lit(1)))
        .groupBy(*keys)
        .agg(*sums("n_left", "n_right"))
    )
    salt_grid = _build_salt_grid(key_counts, keys, max_tile_side(spark))
    salted_keys = [*keys, "_left", "_right"]
    n_tasks = limits.task_count(spark)
    left = _salt_and_replicate(left, keys, salt_grid, "left", "right").repartition(
        n_tasks, *salted_keys
    )
    right = _salt_and_replicate(right, keys, salt_grid, "right", "left").repartition(
        n_tasks, *salted_keys
    )
    return left.join(right.hint("merge"), salted_keys).drop("_left", "_right")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join to a ``lookup`` with few rows per key, broadcasting it if small and salting otherwise.

    ``counted_in`` names a column of ``lookup`` that holds the per-key row count of ``rows``.
    """
    lookup, can_broadcast, _ = materialize_and_check_size(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(keys), how)
    counts = (
        lookup.select(*keys, F.col(counted_in).alias("n_rows")) if counted_in else None
    )
    return salted_join(rows, lookup, keys, how, counts)


def fan_out_join(rows: DataFrame, matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join to many ``matches`` per key: broadcast if small and free of hot keys, otherwise tiled.

    Hot keys rule out a broadcast join, where a single task produces all of a row's matches.
    """
    matches, can_broadcast, metrics = materialize_and_check_size(
        matches, rows=F.count("*")
    )
    tile_side = max_tile_side(rows.sparkSession)
    hot_keys = count_rows_per_key(matches, keys).filter(F.col("n_rows") > tile_side)
    if can_broadcast and (metrics["rows"] <= tile_side or hot_keys.isEmpty()):
        return rows.join(F.broadcast(matches), list(keys))
    return tiled_join(rows, matches, keys)


def build_key_filter(wanted: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi joins a stored table to ``wanted``, with key range pushdown."""
    range_columns = [name for name, dtype in wanted.dtypes if dtype in RANGE_TYPES]
    wanted, can_broadcast, _ = materialize_and_check_size(wanted.distinct())
    bounds = wanted.select(
        *(F.array(F.min(name), F.max(name)) for name in range_columns)
    ).first()

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        for name, (low, high) in zip(range_columns, bounds or ()):
            rows = rows.filter(F.col(name).between(F.lit(low), F.lit(high)))
        matched = rows.join(
            wanted.hint("broadcast" if can_broadcast else "merge"),
            wanted.columns,
            "semi",
        )
        return matched.select(*rows.columns)

    return filter_by_keys


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``rows`` to the keys in ``wanted``, plus false positives, without shuffling them.

    The Bloom filter is stored as a table, and each key sets three bits of one word. The number of
    words bounds the broadcast size; too many keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*wanted.columns)
    word_index = F.pmod(F.shiftright(key_hash, 18), BLOOM_FILTER_WORDS).alias("_slot")
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = wanted.groupBy(word_index).agg(F.bit_or(bitmask).alias("_word"))
    candidates = rows.select("*", word_index, bitmask.alias("_bits")).join(
        F.broadcast(bloom_filter), "_slot"
    )
    return candidates.filter("_word & _bits = _bits").select(*rows.columns)


def anti_join(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Anti join ``rows``, which must be unique by key, to ``unwanted``, broadcasting it if small."""
    return join_on_unique_keys(rows, unwanted, unwanted.columns, "left_anti")


def join_on_unique_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on keys that cannot be skewed. ``rows`` is not shuffled if ``other`` is small."""
    other, can_broadcast, _ = materialize_and_check_size(other)
    return rows.join(
        other.hint("broadcast" if can_broadcast else "merge"), list(keys), how
    )


def materialize_and_check_size(
    df: DataFrame, **extra_metrics: Column
) -> tuple[DataFrame, bool, dict]:
    """Checkpoint ``df`` and return it, whether it is small enough to broadcast, and its metrics."""
    row_bytes = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    df, metrics = materialize_and_measure(
        df, bytes=F.expr(f"sum({row_bytes})"), **extra_metrics
    )
    return df, metrics["bytes"] <= limits.broadcast_bytes(df.sparkSession), metrics


def _estimate_size_sql(expr: str, dtype: DataType) -> str:
    """Return a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            _estimate_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    if isinstance(dtype, ArrayType):
        element_size = _estimate_size_sql("item", dtype.elementType)
        return f"coalesce(aggregate({expr}, 16L, (n, item) -> n + {element_size}), 8)"
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8L"


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task."""
    rows = materialize(rows)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    group_totals = rows.groupBy(*keys).agg(F.count("*").alias("_n_rows"), *agg_exprs)
    return lookup_join(rows, group_totals, keys, "left", counted_in="_n_rows").drop(
        "_n_rows"
    )


def ensure_min_partitions(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition a checkpoint or micro-batch across all cores if it has too few partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, id_column)
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )


def split_by_group_size(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups that fit one task, repartitioned by key, and larger groups or ``None``."""
    spark = rows.sparkSession
    rows, metrics = materialize_and_measure(rows, rows=F.count("*"))
    max_rows = limits.rows_per_task(spark)
    n_tasks = limits.tasks_for(spark, metrics["rows"])
    hot_keys = count_rows_per_key(rows, [key]).filter(F.col("n_rows") > max_rows)
    if metrics["rows"] <= max_rows or hot_keys.isEmpty():
        return rows.repartition(n_tasks, key), None
    flagged = lookup_join(rows, hot_keys, [key], "left", counted_in="n_rows")
    is_large = F.col("n_rows").isNotNull()
    return (
        flagged.filter(~is_large).drop("n_rows").repartition(n_tasks, key),
        materialize(flagged.filter(is_large).drop("n_rows")),
    )
