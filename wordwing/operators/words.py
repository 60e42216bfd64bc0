"""Word count aggregations over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import sum_or_zero, sums
from wordwing.functions.text import (
    INITIALS,
    initial_bucket,
    count_items,
    words,
    words_with_initial,
)
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.skew import with_group_totals

# Levels at which word counts can be pre-aggregated before the shuffle.
AGGREGATION_LEVELS = ("task", "line", "file", "none")


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``. Supports streaming DataFrames."""
    occurrences = lines.select(F.explode(words("line")).alias("word"))
    return occurrences.groupBy("word").agg(F.count("*").alias("n"))


def count_words_per_line(lines: DataFrame, initials: str = INITIALS) -> DataFrame:
    """Return the per-line count ``n`` of each word that starts with one of ``initials``."""
    counts = count_items(words_with_initial("line", initials), "word", "n")
    return lines.select("*", F.inline(counts)).drop("line")


def count_words_per_file(lines: DataFrame, initials: str = INITIALS) -> DataFrame:
    """Return the per-file count ``n`` of each word that starts with one of ``initials``."""
    return _explode_words(lines, initials).groupBy("file_name", "word").agg(*sums("n"))


def _explode_words(lines: DataFrame, initials: str) -> DataFrame:
    word = F.explode(words_with_initial("line", initials)).alias("word")
    return lines.select("*", word, F.lit(1).alias("n")).drop("line")


def letter_word_counts(
    lines: DataFrame, initials: str = INITIALS, tally_per: str = "task"
) -> DataFrame:
    """Count words that start with one of ``initials``, returning ``word``, ``bucket`` and ``n``.

    ``tally_per`` sets the pre-aggregation level. All levels give the same result, and ``task``
    shuffles the least. ``none`` shuffles every occurrence and is a baseline for measuring what
    pre-aggregation saves; it still salts the key to spread frequent words across tasks.
    """
    if tally_per == "task":
        partial_counts = _explode_words(lines, initials)
    elif tally_per == "line":
        partial_counts = count_words_per_line(lines, initials)
    elif tally_per == "file":
        partial_counts = count_words_per_file(lines, initials)
    elif tally_per == "none":
        salted = _explode_words(lines, initials).withColumn(
            "salt", F.spark_partition_id()
        )
        partial_counts = salted.select("word", "n", "salt").repartition("word", "salt")
    else:
        raise ValueError(
            f"tally_per must be one of {AGGREGATION_LEVELS}, got {tally_per!r}"
        )
    counts = partial_counts.groupBy("word").agg(*sums("n"))
    return counts.select("word", initial_bucket("word", initials).alias("bucket"), "n")


def compute_file_shares(lines: DataFrame, initials: str = INITIALS) -> DataFrame:
    """Return per-file word counts with each word's overall ``n_total`` and the file's ``share``."""
    counts = with_group_totals(
        count_words_per_file(lines, initials), ["word"], n_total=F.sum("n")
    )
    share = F.col("n") / F.col("n_total")
    return counts.select("file_name", "word", "n", "n_total", share.alias("share"))


def measure_aggregation_volume(lines: DataFrame, initials: str = INITIALS) -> DataFrame:
    """Return the record count at each aggregation level and the most frequent word, per initial.

    Each level is rolled up from the previous one, so the input is scanned once.
    """
    per_word = (
        count_words_per_line(lines, initials)
        .groupBy("file_name", "word")
        .agg(F.sum("n").alias("n_raw"), F.count("*").alias("n_per_line"))
        .groupBy("word")
        .agg(*sums("n_raw", "n_per_line"), F.count("*").alias("n_per_file"))
        .withColumn("bucket", initial_bucket("word", initials))
    )
    buckets = lines.sparkSession.range(0, len(initials), 1, 1)
    all_buckets = buckets.select(F.col("id").cast("int").alias("bucket"))
    sort_key = F.when(F.col("word").isNotNull(), F.struct(-F.col("n_raw"), "word"))
    return (
        per_word.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("n_raw", "n_per_line", "n_per_file")
            ),
            F.count("word").alias("n_words"),
            F.min_by("word", sort_key).alias("top_word"),
        )
    )


def compute_rank_coverage(counts: DataFrame) -> DataFrame:
    """Add each word's frequency ``rank`` and cumulative share of occurrences (``coverage``)."""
    ranked = with_running_totals(
        counts,
        keys=[],
        order=[F.col("n").desc(), "word"],
        running={"rank": F.lit(1), "covered": F.col("n")},
        overall={"n_total": F.col("n")},
    )
    coverage = F.col("covered") / F.col("n_total")
    return ranked.select("word", "n", "rank", coverage.alias("coverage"))
