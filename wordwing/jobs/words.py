"""Word count jobs over text files."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.functions.text import INITIALS, initial_bucket
from wordwing.operators import word_sketches, words
from wordwing.sources import files
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import publish_table, read_text, write_text


def count_words(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count every word and write tab-separated word and count lines, sorted by word."""
    counts = words.word_counts(read_lines(spark, input_path))
    with files.new_output(spark, output_path) as staging_path:
        write_text(counts.orderBy("word"), staging_path)
    return read_text(spark, output_path, counts.schema)


def count_words_by_initial(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    initials: str = INITIALS,
    tally_per: str = "task",
) -> DataFrame:
    """Count the words with the given initials and write one sorted partition per initial.

    Partition directories are named ``bucket=0``, ``bucket=1`` and so on, and are created even if
    empty. A large bucket is written by multiple tasks, with word order preserved across part files.
    """
    counts = words.letter_word_counts(
        read_lines(spark, input_path), initials, tally_per
    )
    with files.new_output(spark, output_path) as staging_path:
        write_text(
            counts.orderBy("bucket", "word"), staging_path, partition_by=["bucket"]
        )
        for bucket in range(len(initials)):
            files.make_folder(spark, f"{staging_path}/bucket={bucket}")
    stored_counts = read_text(spark, output_path, counts.drop("bucket").schema)
    return stored_counts.select(
        "word", initial_bucket("word", initials).alias("bucket"), "n"
    )


def estimate_vocabulary(
    spark: SparkSession, input_path: str, sketch_path: str
) -> DataFrame:
    """Write a mergeable vocabulary sketch per file and estimate vocabulary sizes from the sketches."""
    sketches = word_sketches.build_vocabulary_sketches(read_lines(spark, input_path))
    return word_sketches.estimate_vocabulary_sizes(publish_table(sketches, sketch_path))
