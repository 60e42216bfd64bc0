"""Tests for tokenization, the word count jobs and the word sketches."""

from collections import Counter

import pytest

from tests.compare import assert_rows, fetch_sql_rows
from tests.samples import (
    LINE_SEPARATOR,
    NO_BREAK_SPACE,
    create_df,
    number_lines,
    read_output_lines,
    write_text_files,
)
from wordwing.jobs import words as jobs
from wordwing.operators import word_sketches, words
from wordwing.queries import words as queries


def create_lines_df(spark, *texts):
    return create_df(spark, "text_lines", number_lines(texts))


def test_tokenization_preserves_case_punctuation_and_special_whitespace(spark):
    single_token = f"no{NO_BREAK_SPACE}break\vhere"
    lines_df = create_lines_df(
        spark, "Mom mom  pie,\tq1\fmom!", "", " \t", f"mom\r{single_token}"
    )
    expected = [
        ("Mom", 1),
        ("mom", 2),
        ("pie,", 1),
        ("q1", 1),
        ("mom!", 1),
        (single_token, 1),
    ]
    assert_rows(words.word_counts(lines_df), expected)


@pytest.mark.parametrize("level", words.AGGREGATION_LEVELS)
def test_letter_counts_are_independent_of_aggregation_level(spark, level):
    lines_df = create_lines_df(
        spark, "Mom mom pie, q1 apple mom", f"mom Ñu amo o{LINE_SEPARATOR}o 😀m Q"
    )
    expected = [("Mom", 0, 1), ("mom", 0, 3), ("pie,", 3, 1), ("q1", 4, 1), ("Q", 4, 1)]
    assert_rows(words.letter_word_counts(lines_df, tally_per=level), expected)


def test_initials_are_configurable(spark):
    counts_df = words.letter_word_counts(
        create_lines_df(spark, "Zoo apple mom"), initials="za"
    )
    assert_rows(counts_df, [("Zoo", 0, 1), ("apple", 1, 1)])


@pytest.mark.parametrize("options", [{"initials": "a-z"}, {"tally_per": "page"}])
def test_invalid_options_raise_value_error(spark, options):
    with pytest.raises(ValueError):
        words.letter_word_counts(create_lines_df(spark, "a"), **options)


@pytest.mark.usefixtures("as_if_huge")
def test_word_count_job_writes_text_sorted_across_part_files(spark, tmp_path):
    vocabulary = [
        f"{stem}{n}" for stem in ("b", "Z", "é", "😀", "ｚ") for n in range(30)
    ]
    source = write_text_files(
        tmp_path / "in", one=[" ".join(vocabulary)], two=["b1 b1", ""]
    )
    jobs.count_words(spark, source, str(tmp_path / "out"))

    counts = Counter([*vocabulary, "b1", "b1"])
    sorted_words = sorted(counts, key=str.encode)
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{counts[word]}" for word in sorted_words
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.usefixtures("as_if_huge")
def test_count_words_by_initial_writes_five_sorted_partitions(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in", one=["mom Mom quiz pie Pie mad mom Map apple"]
    )
    jobs.count_words_by_initial(spark, source, str(tmp_path / "out"))
    outputs = [
        read_output_lines(folder)
        for folder in sorted((tmp_path / "out").glob("bucket=*"))
    ]
    assert outputs == [
        ["Map\t1", "Mom\t1", "mad\t1", "mom\t2"],
        [],
        [],
        ["Pie\t1", "pie\t1"],
        ["quiz\t1"],
    ]


@pytest.mark.parametrize("job", [jobs.count_words, jobs.count_words_by_initial])
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    assert_rows(
        job(spark, write_text_files(tmp_path / "in", empty=[]), str(tmp_path / "out")),
        [],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_vocabulary_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        WITH {queries.WORDS_CTE}
        SELECT coalesce(t.file_name, ''), count(word), count(DISTINCT word)
        FROM text_lines t LEFT JOIN words USING (line_id) GROUP BY ROLLUP (t.file_name)"""
    exact_counts = {
        name: counts for name, *counts in fetch_sql_rows(data_dir, exact_sql)
    }
    estimates = queries.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row.file_name for row in estimates) == sorted(exact_counts)
    for row in estimates:
        n_words, n_distinct = exact_counts[row.file_name]
        assert (row.scope, row.n_words) == ("file" if row.file_name else "all", n_words)
        assert abs(row.approx_distinct - n_distinct) <= max(2, 0.05 * n_distinct)


def test_frequent_word_error_bounds_hold_when_sketch_overflows(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_counts = dict(fetch_sql_rows(data_dir, queries.WORD_COUNTS_SQL))
    total = sum(exact_counts.values())
    estimates = queries.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in estimates} >= {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in estimates:
        assert row.n_total == total
        assert exact_counts[row.word] >= 0.0005 * total
        assert abs(row.approx_n - exact_counts[row.word]) <= 0.0005 * total


def test_word_exactly_at_min_share_is_found_among_unique_words(spark):
    lines = [
        " ".join(["edge", *(f"w{line}_{n}" for n in range(99))]) for line in range(500)
    ]
    result_df = word_sketches.find_frequent_words(
        create_lines_df(spark, *lines), min_share=0.01
    )
    assert [row.word for row in result_df.collect()] == ["edge"]
    assert word_sketches.find_frequent_words(create_lines_df(spark, " ")).isEmpty()
