"""Tests for the built-in queries on the sample tables, using reference SQL where available."""

import zlib

import pytest

from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from wordwing import cli
from wordwing.llm import queries
from wordwing.llm.__main__ import QUERIES


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.conversation_digests, queries.CONVERSATION_DIGESTS_SQL),
        (queries.backoff_scores, queries.BACKOFF_SCORES_SQL),
        (queries.repeated_passages, queries.REMOVE_REPEATS_SQL),
        (queries.documents_for_items, queries.BM25_RANKING_SQL),
    ],
    ids=lambda case: getattr(case, "__name__", "sql"),
)
def test_matches_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    expected_sql = """
        SELECT DISTINCT doc_id FROM documents d JOIN benchmark b
        ON contains(lower(d.text), lower(b.text))"""
    flagged_df = queries.contaminated_documents(spark, sample_dir).filter(
        "contaminated"
    )
    assert sorted(flagged_df.select("doc_id").collect()) == sorted(
        fetch_sql_rows(sample_dir, expected_sql)
    )


def test_predicts_toxicity_for_held_out_documents(spark, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in scores if row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.9


def test_predicts_quality_for_held_out_documents(spark, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    for label in (0, 1):
        rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in rows) >= 0.9 * len(rows) > 0


def test_detects_exactly_the_declared_licences(spark, sample_dir):
    markers = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
    }
    texts = fetch_sql_rows(sample_dir, "SELECT doc_id, lower(text) FROM documents")
    expected = {
        doc_id: [name for name in markers if markers[name] in text]
        for doc_id, text in texts
    }
    actual_df = queries.document_licences(spark, sample_dir).select(
        "doc_id", "families"
    )
    assert dict(actual_df.collect()) == expected


def test_cli_saves_training_texts(spark, sample_dir, tmp_path):
    cli.main(["chat-training-texts", sample_dir, "--save", f"{tmp_path}/out"], QUERIES)
    saved_df = spark.read.parquet(f"{tmp_path}/out").select(
        "conv_id", "n_turns", "first_violation"
    )
    expected_sql = "SELECT conv_id, count(*), NULL FROM conversations GROUP BY conv_id"
    assert_rows(saved_df, fetch_sql_rows(sample_dir, expected_sql))
