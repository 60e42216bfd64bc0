"""Word count queries over ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.jobs import words as jobs
from wordwing.operators import word_sketches, words
from wordwing.plans.scratch import new_scratch_path
from wordwing.sources.lines import read_lines
from wordwing.sources.tables import table_path

WORDS_CTE = r"""
words AS (
    SELECT line_id, file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
letter_words AS (
    SELECT *, (strpos('mnopq', lower(word[1])) - 1)::INT AS bucket
    FROM words
    WHERE regexp_full_match(word, '[m-qM-Q][^\x{85}\x{2028}\x{2029}]*')
)"""


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "text_lines"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job and read back its sorted text output."""
    source = table_path(data_dir, "text_lines")
    return jobs.count_words(spark, source, new_scratch_path(spark, "word_counts"))


WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS n FROM words GROUP BY word
"""


def letter_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words starting with m to q and read back the five per-letter outputs."""
    source = table_path(data_dir, "text_lines")
    return jobs.count_words_by_initial(
        spark, source, new_scratch_path(spark, "letter_counts")
    )


def word_count_no_preagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the m-to-q words by shuffling every occurrence, as the baseline for pre-aggregation."""
    return words.letter_word_counts(_read_text_lines(spark, data_dir), tally_per="none")


def word_count_from_line_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the m-to-q words, pre-aggregating per line."""
    return words.letter_word_counts(_read_text_lines(spark, data_dir), tally_per="line")


def word_count_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the m-to-q words, pre-aggregating per file."""
    return words.letter_word_counts(_read_text_lines(spark, data_dir), tally_per="file")


LETTER_WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, bucket, count(*) AS n FROM letter_words GROUP BY word, bucket
"""


def line_word_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each m-to-q word per line."""
    return words.count_words_per_line(_read_text_lines(spark, data_dir)).select(
        "line_id", "word", "n"
    )


LINE_WORD_TALLIES_SQL = f"""
WITH {WORDS_CTE}
SELECT line_id, word, count(*) AS n FROM letter_words GROUP BY line_id, word
"""


def file_word_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each m-to-q word per file, with the file's share of the word's total count."""
    return words.compute_file_shares(_read_text_lines(spark, data_dir))


FILE_WORD_TALLIES_SQL = f"""
WITH {WORDS_CTE},
tallies AS (SELECT file_name, word, count(*) AS n FROM letter_words GROUP BY file_name, word)
SELECT *, (sum(n) OVER (PARTITION BY word))::BIGINT AS n_total, n / n_total AS share FROM tallies
"""


def tally_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per initial letter, how much pre-aggregating by line or file cuts the row count."""
    return words.measure_aggregation_volume(_read_text_lines(spark, data_dir))


TALLY_VOLUME_SQL = f"""
WITH {WORDS_CTE},
per_word AS (
    SELECT bucket, word, count(*) AS n, count(DISTINCT line_id) AS n_lines,
           count(DISTINCT file_name) AS n_files
    FROM letter_words GROUP BY bucket, word
)
SELECT bucket::INT AS bucket, coalesce(sum(n), 0)::BIGINT AS n_raw,
       coalesce(sum(n_lines), 0)::BIGINT AS n_per_line,
       coalesce(sum(n_files), 0)::BIGINT AS n_per_file,
       count(word) AS n_words, first(word ORDER BY n DESC, word) AS top_word
FROM range(5) buckets(bucket) LEFT JOIN per_word USING (bucket)
GROUP BY bucket
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency, with their cumulative share of all occurrences."""
    return words.compute_rank_coverage(
        words.word_counts(_read_text_lines(spark, data_dir))
    )


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, n, row_number() OVER by_rank AS rank, sum(n) OVER by_rank / sum(n) OVER () AS coverage
FROM ({WORD_COUNTS_SQL})
WINDOW by_rank AS (ORDER BY n DESC, word)
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and overall from stored sketches."""
    source = table_path(data_dir, "text_lines")
    return jobs.estimate_vocabulary(spark, source, new_scratch_path(spark, "sketches"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all occurrences, with approximate counts."""
    return word_sketches.find_frequent_words(_read_text_lines(spark, data_dir))
