"""Estimate vocabulary size and frequent words using fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null, sum_or_zero
from wordwing.functions.text import words
from wordwing.plans import limits
from wordwing.plans.scratch import materialize_and_measure

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def _merge_group_id(df: DataFrame) -> Column:
    """Group partitions for a two-level merge, so no task receives a sketch from every partition."""
    n_groups = math.isqrt(limits.task_count(df.sparkSession))
    return F.spark_partition_id() % n_groups


def build_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return each file's exact ``n_words`` and a mergeable HyperLogLog ``sketch`` of its words."""
    occurrences = lines.select(
        "file_name", F.explode_outer(words("line")).alias("word")
    )
    return occurrences.groupBy("file_name").agg(
        F.count("word").alias("n_words"),
        F.hll_sketch_agg("word", SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per file (scope ``file``) and overall (scope ``all``)."""
    per_file = sketches.select(
        F.lit("file").alias("scope"), "file_name", "n_words", "sketch"
    )
    merge_aggs = [
        sum_or_zero("n_words").alias("n_words"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    per_group = (
        sketches.withColumn("group", _merge_group_id(sketches))
        .groupBy("group")
        .agg(*merge_aggs)
    )
    merged = per_group.select(F.lit("all"), F.lit(""), *merge_aggs)
    estimate = zero_if_null(F.hll_sketch_estimate("sketch"))
    return per_file.union(merged).withColumn("approx_distinct", estimate).drop("sketch")


def find_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all words with at least ``min_share`` of occurrences, and none below half of that.

    Each group of partitions builds a Misra-Gries sketch with m counters, and the counts are summed
    per word. A sketch's error is below 3.5/m of its input size, and it retains every word with
    twice that count. With 28/min_share counters the total error is under a quarter of
    ``min_share``, so a threshold at three quarters of it satisfies both guarantees.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.0001 and 1, got {min_share}")
    n_counters = math.ceil(28 / min_share)
    top_words = F.expr(f"approx_top_k(word, {n_counters}, {n_counters})")
    summaries, stats = materialize_and_measure(
        lines.withColumn("group", _merge_group_id(lines))
        .select("group", F.explode(words("line")).alias("word"))
        .groupBy("group")
        .agg(top_words.alias("leading"), F.count("*").alias("n")),
        words=F.sum("n"),
    )
    return (
        summaries.select(F.inline("leading").alias("word", "n"))
        .groupBy("word")
        .agg(F.sum("n").alias("approx_n"))
        .withColumn("n_total", F.lit(stats["words"]).cast("bigint"))
        .filter(F.col("approx_n") >= 0.75 * min_share * F.col("n_total"))
    )
