"""Tests for tokenization, TF-IDF weighting and the indexing jobs."""

import math
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import (
    ACUTE,
    append_rows,
    create_df,
    number_lines,
    read_output_lines,
    write_text_files,
)
from wordwing.functions.text import COMPOUND_TOKEN_PATTERN, STANDARD_ANALYZER, Analyzer
from wordwing.jobs import editable_index
from wordwing.jobs import index as jobs
from wordwing.operators import index, search
from wordwing.sources.documents import parse_documents

DUMP_LINES = ["d1\tcat cat dog", "d2\tcat", "d3\ta b", "no tab"]


def create_documents_df(spark, *lines):
    return parse_documents(create_df(spark, "doc_lines", number_lines(lines)))


def terms_of(spark, text, analyzer=STANDARD_ANALYZER):
    return (
        create_df(spark, "documents", [(1, text)])
        .select(analyzer.terms("text"))
        .first()[0]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The cat_x Cat ab 9cat c4t Élan not", ["cat", "élan"]),
        (f"e{ACUTE}l {ACUTE}abc gland٣ ٣gland", [f"e{ACUTE}l", "gland٣"]),
        ("ΟΔΟΣ'ΜΟΥ cat😀dog にまか 木き", ["οδος", "μου", "cat", "dog", "にまか"]),
        ("𠀀𠀁𠀂 𠀀𠀁 1𠀀abc", ["𠀀𠀁𠀂"]),
        (None, []),
    ],
)
def test_standard_analyzer_extracts_terms(spark, text, expected):
    assert terms_of(spark, text) == expected


def test_token_pattern_and_stop_words_are_configurable(spark):
    compound_analyzer = Analyzer(pattern=COMPOUND_TOKEN_PATTERN)
    assert terms_of(spark, "All-in a--bcd don't all", compound_analyzer) == [
        "all-in",
        "bcd",
        "don't",
    ]
    assert terms_of(spark, "the cat", Analyzer(stop_words=("cat",))) == ["the"]
    assert terms_of(spark, "the cat", Analyzer(stop_words=())) == ["the", "cat"]


def test_very_long_compound_word_is_single_term(spark):
    compound = "-".join(["ab"] * 50_000)
    assert terms_of(spark, compound, Analyzer(pattern=COMPOUND_TOKEN_PATTERN)) == [
        compound
    ]


def test_document_line_requires_exactly_one_non_trailing_tab(spark):
    lines = ["a\tb", "a\t", "a\tb\t", "a\tb\tc", "\tb", "a\t\tb", "", "\t", "a\t "]
    expected = [(1, "a", "b"), (3, "a", "b"), (5, "", "b"), (9, "a", " ")]
    assert_rows(create_documents_df(spark, *lines), expected)


def test_idf_uses_integer_division_and_counts_documents_without_terms(spark):
    corpus = index.Corpus.of(create_documents_df(spark, *DUMP_LINES))

    def compute_weights(**options):
        return index.build_weighted_index(corpus, **options).select(
            "term", "doc_key", "tf", "idf"
        )

    dog_row = ("dog", "d1", 0.75, math.log(3))
    assert_rows(
        compute_weights(), [("cat", "d1", 1.0, 0.0), ("cat", "d2", 1.0, 0.0), dog_row]
    )
    assert_rows(compute_weights(drop_zero_idf=True), [dog_row])
    assert_rows(compute_weights(k=0), collect_sorted_rows(compute_weights()))
    assert_rows(
        compute_weights(k=1, real_division=True),
        [("cat", "d1", 1.0, math.log(1.5)), dog_row],
    )


def test_posting_text_rounds_half_up_and_sorts_ids_lexicographically(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in", dump=["9\tdog", "10\tdog", "x\tdog " + "cat " * 64]
    )
    jobs.write_posting_text(spark, source, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "cat\tx:1.000000",
        "dog\t10:1.000000\t9:1.000000\tx:0.507813",
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("limit, n_listed", [(20, 20), (0, 30), (5000, 30)])
def test_posting_text_respects_docs_per_term_limit(spark, tmp_path, limit, n_listed):
    source = write_text_files(tmp_path / "in", dump=[f"{n:02}\tcat" for n in range(30)])
    jobs.write_posting_text(spark, source, str(tmp_path / "out"), docs_per_term=limit)
    entries = [f"{n:02}:1.000000" for n in range(n_listed)]
    assert read_output_lines(tmp_path / "out") == ["\t".join(["cat", *entries])]


def test_formats_over_a_million_postings_as_one_line(spark):
    ranked_df = spark.range(1, 1_000_002).selectExpr(
        "'cat' term", "id rank", "string(id) doc_key", "1L freq", "1L max_freq"
    )
    expected = "\t".join(f"{n}:1.000000" for n in range(1, 1_000_002))
    checksum_df = index.format_posting_lines(ranked_df, k=0).select(
        "term", F.crc32("postings")
    )
    assert_rows(checksum_df, [("cat", zlib.crc32(expected.encode()))])


def test_posting_list_exceeding_max_line_length_raises(spark, monkeypatch):
    monkeypatch.setattr(index, "LONGEST_LINE", 20)
    ranked_df = index.get_top_postings(
        index.build_forward_index(create_documents_df(spark, "a\tcat", "b\tcat"))
    )
    with pytest.raises(
        PySparkException, match="cat: too many postings .* build-full-index"
    ):
        index.format_posting_lines(ranked_df, k=0).collect()


@pytest.mark.usefixtures("as_if_huge")
def test_full_posting_lists_are_split_into_blocks(spark):
    forward_index_df = index.build_forward_index(
        create_documents_df(spark, "a\tcat dog dog", "b\tcat", "c\tcat")
    )
    assert_rows(
        index.build_posting_blocks(forward_index_df, block_size=2).filter(
            "term = 'cat'"
        ),
        [("cat", 0, 3, [(2, 1, 1.0), (3, 1, 1.0)]), ("cat", 1, 3, [(1, 1, 0.75)])],
    )


def test_phrase_matches_can_overlap_and_skip_filtered_tokens(spark):
    documents_df = create_documents_df(
        spark, "a\tdog cat, the cat cat", "b\tcat dog cat"
    )
    saved_searches_df = create_df(
        spark, "saved_searches", [(1, "cat cat"), (2, "dog and cat cat"), (3, "the")]
    )
    assert_rows(
        search.find_phrase_matches(documents_df, saved_searches_df),
        [(1, 1, 2, 2), (2, 1, 1, 1)],
    )


def test_validation_writes_documents_and_quarantine(spark, tmp_path):
    source = write_text_files(tmp_path / "in", dump=["a\tx", "a\tx\ty", "none"])
    file_uri = f"file:{source}/dump.txt"
    jobs.validate_dump(spark, source, str(tmp_path / "out"))
    assert_rows(spark.read.parquet(f"{tmp_path}/out/documents"), [(1, "a", "x")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [(2, file_uri, "a\tx\ty", "extra_tabs"), (3, file_uri, "none", "no_content")],
    )


def test_count_then_index_reuses_existing_document_count(spark, tmp_path):
    source = write_text_files(tmp_path / "in", dump=DUMP_LINES)
    count_path = str(tmp_path / "count")
    jobs.count_documents(spark, source, count_path)
    assert read_output_lines(count_path) == ["Count:\t3"]

    write_text_files(tmp_path / "in", later=["d4\tbird", "d5\tfish"] * 3)
    index_df = jobs.count_then_index(spark, source, count_path, str(tmp_path / "index"))
    assert_rows(index_df.filter("term = 'dog'").select("idf"), [(math.log(3),)])


def test_count_then_index_recovers_from_missing_success_marker(spark, tmp_path):
    source = write_text_files(tmp_path / "in", dump=DUMP_LINES)
    incomplete_count_path = write_text_files(tmp_path / "count", part=["Count:\t3"])
    assert (
        jobs.count_then_index(
            spark, source, incomplete_count_path, f"{tmp_path}/index"
        ).count()
        == 3
    )
    assert jobs.read_document_count(spark, incomplete_count_path) == 3


def test_document_count_below_document_frequency_raises(spark, tmp_path):
    source = write_text_files(tmp_path / "in", dump=DUMP_LINES)
    count_path = write_text_files(tmp_path, count=["Count:\t1"]) + "/count.txt"
    with pytest.raises(ValueError, match="counts 1 documents, but 2 hold 'cat'"):
        jobs.build_index(spark, source, f"{tmp_path}/index", count_path)
    assert not (tmp_path / "index").exists()


def test_missing_or_incomplete_document_count_raises(spark, tmp_path):
    incomplete_count_path = write_text_files(tmp_path / "count", part=["Count:\t3"])
    for path in (incomplete_count_path, str(tmp_path / "nowhere")):
        with pytest.raises(FileNotFoundError, match="no finished document count"):
            jobs.read_document_count(spark, path)


@pytest.mark.parametrize(
    "lines", [[], ["Count: 3"], ["Count:\t-3"], ["Count:\t3", "Count:\t4"]]
)
def test_malformed_document_count_raises(spark, tmp_path, lines):
    with pytest.raises(ValueError, match="must be one line"):
        jobs.read_document_count(
            spark, write_text_files(tmp_path, count=lines) + "/count.txt"
        )


@pytest.fixture
def index_path(spark, tmp_path):
    path = str(tmp_path / "index")
    editable_index.create_index(
        spark, write_text_files(tmp_path / "dump", dump=DUMP_LINES), path
    )
    return path


MONDAY = datetime(2009, 1, 5)
TUESDAY = datetime(2009, 1, 6)
EDITS = [
    (1, "d1", TUESDAY, None),
    (2, "new", TUESDAY, "bird cat bird"),
    (3, "gone", MONDAY, None),
]
EDITED_INDEX = [("bird", 1, math.log(3), ["new"]), ("cat", 2, 0.0, ["d2", "new"])]


def test_replayed_and_stale_edits_are_ignored(spark, tmp_path, index_path):
    edits_path = append_rows(tmp_path / "first", "doc_edits", EDITS)
    stale_edits_path = append_rows(
        tmp_path / "second", "doc_edits", [(9, "d1", MONDAY, "fish")]
    )
    for path in (edits_path, edits_path, stale_edits_path):
        assert_rows(editable_index.apply_edits(spark, path, index_path), EDITED_INDEX)


@pytest.mark.parametrize("table", ["documents", "terms"])
def test_failed_edit_leaves_index_unchanged_and_succeeds_on_retry(
    spark, tmp_path, index_path, table
):
    edits_path = append_rows(tmp_path, "doc_edits", EDITS)
    original_rows = collect_sorted_rows(editable_index.read_index(spark, index_path))
    with stop_before_commit(table), pytest.raises(SimulatedFailure):
        editable_index.apply_edits(spark, edits_path, index_path)
    assert_rows(editable_index.read_index(spark, index_path), original_rows)
    assert_rows(editable_index.apply_edits(spark, edits_path, index_path), EDITED_INDEX)


@pytest.mark.parametrize("n_deleted", [1, 30])
def test_top_k_list_is_refilled_after_deletes(spark, tmp_path, n_deleted):
    keys = [f"{n:02}" for n in range(60)]
    path = f"{tmp_path}/index"
    dump_path = write_text_files(tmp_path / "in", dump=[f"{key}\tcat" for key in keys])
    editable_index.create_index(spark, dump_path, path, Analyzer(stop_words=("owl",)))
    edits = [(0, "00", MONDAY, "the the cat owl")]
    edits += [(n, keys[n], MONDAY, None) for n in range(1, n_deleted + 1)]
    edited_df = editable_index.apply_edits(
        spark, append_rows(tmp_path, "doc_edits", edits), path
    )
    top_keys = keys[n_deleted + 1 :][:20]
    assert_rows(
        edited_df.drop("idf"), [("cat", 60 - n_deleted, top_keys), ("the", 1, ["00"])]
    )
