"""Test incremental updates to stored postings, and block-max search against brute-force scoring."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import append_rows, write_text_files
from tests.scans import collect_scan_metrics
from tests.settings import session_settings
from wordwing import cli
from wordwing.jobs import editable_index
from wordwing.operators import block_max, index, posting_blocks
from wordwing.plans import limits
from wordwing.plans.scratch import materialize
from wordwing.sources.keyed_table import KeyedTable

TERMS = ["".join(letters) for letters in product("bcdfg", repeat=3)]
NOON = datetime(2009, 1, 5, 12)


def random_zipf_text(rng, n_words):
    return " ".join(rng.choices(TERMS, [1 / rank for rank in range(1, 126)], k=n_words))


def compute_term_frequencies(text):
    counts = Counter(text.split())
    return {term: 0.5 + 0.5 * n / max(counts.values()) for term, n in counts.items()}


def brute_force_ranking(documents, phrases, k):
    doc_tfs = [(key, compute_term_frequencies(text)) for key, text in documents]
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    idf = {term: math.log(len(doc_tfs) // n) for term, n in doc_freqs.items()}
    for search_id, phrase in enumerate(phrases):
        scores = [
            (sum(tfs[term] * idf[term] for term in tfs.keys() & phrase.split()), key)
            for key, tfs in doc_tfs
        ]
        scores.sort(key=lambda hit: (-round(hit[0], 9), hit[1].encode()))
        yield from (
            (search_id, rank, key, score)
            for rank, (score, key) in enumerate(scores[:k], 1)
            if score > 0
        )


@pytest.mark.parametrize(
    "k, n_shards, least_skipped",
    [(1, 1, 0.5), (20, 1, 0.25), (3, 25, 0.25), (1500, 3, 0)],
)
def test_top_k_matches_brute_force(spark, monkeypatch, k, n_shards, least_skipped):
    monkeypatch.setattr(limits, "tasks_for", lambda *_: n_shards)
    monkeypatch.setattr(block_max, "POSTINGS_AT_ONCE", 2000)
    rng = random.Random(k)
    keys = [
        rng.choice(["", "é", "ａ", "😀"]) + str(rng.randrange(3000))
        for _ in range(6000)
    ]
    documents = [(key, random_zipf_text(rng, rng.choice([2, 8, 40]))) for key in keys]
    phrases = [" ".join(rng.sample(TERMS, n % 3 + 1)) for n in range(30)] + [
        "bbb",
        "bbb ggg none",
    ]
    documents_df = spark.createDataFrame(
        documents, "doc_key string, text string"
    ).coalesce(1)
    forward_index_df = materialize(
        posting_blocks.assign_doc_numbers(index.build_forward_index(documents_df))
    )
    search_terms = [
        (b"%d" % n, term) for n, phrase in enumerate(phrases) for term in phrase.split()
    ]
    ranking = block_max.best_documents(
        materialize(posting_blocks.build(forward_index_df)),
        len(documents),
        spark.createDataFrame(search_terms, "search binary, term string"),
        k,
    )
    hits_df = ranking.hits.withColumn(
        "search", F.col("search").cast("string").cast("int")
    )
    assert_rows(hits_df, brute_force_ranking(documents, phrases, k))
    assert least_skipped * ranking.n_blocks <= ranking.n_skipped < ranking.n_blocks


def test_weighted_term_search_matches_brute_force(spark, monkeypatch, documents):
    monkeypatch.setattr(limits, "tasks_for", lambda *_: 25)
    rng = random.Random(1)
    doc_tfs = [(key, compute_term_frequencies(text)) for key, text in documents]
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    search_terms, expected = [], []
    for search_id in map(str, range(30)):
        weights = {
            term: rng.choice([0.01, 0.3, 1.0, 7.0])
            for term in rng.sample(sorted(doc_freqs), 4)
        }
        search_terms += [
            (search_id.encode(), *term_weight) for term_weight in weights.items()
        ]
        weighted_idf = {
            term: w * math.log(len(doc_tfs) // doc_freqs[term])
            for term, w in weights.items()
        }
        scores = [
            (sum(weighted_idf[t] * tfs.get(t, 0) for t in weighted_idf), key)
            for key, tfs in doc_tfs
        ]
        scores.sort(key=lambda hit: (-round(hit[0], 9), hit[1]))
        expected += [
            (search_id, rank, key, score)
            for rank, (score, key) in enumerate(scores[:5], 1)
        ]
    documents_df = spark.createDataFrame(documents, "doc_key string, text string")
    blocks_df = posting_blocks.build(
        materialize(
            posting_blocks.assign_doc_numbers(index.build_forward_index(documents_df))
        )
    )
    search_terms = spark.createDataFrame(
        search_terms, "search binary, term string, weight double"
    )
    ranking = block_max.best_documents(
        materialize(blocks_df), len(documents), search_terms, 5
    )
    assert_rows(
        ranking.hits.withColumn("search", F.col("search").cast("string")), expected
    )
    assert ranking.n_skipped > 0


@pytest.fixture
def documents():
    rng = random.Random(3)
    return [
        (str(n // 2), random_zipf_text(rng, rng.randrange(1, 30))) for n in range(600)
    ]


@pytest.fixture
def dump(tmp_path, documents):
    return write_text_files(tmp_path / "dump", dump=map("\t".join, documents))


def test_incrementally_updated_postings_match_full_rebuild(
    spark, tmp_path, monkeypatch, dump, documents
):
    monkeypatch.setattr("wordwing.sources.keyed_table.MAX_CHANGE_SHARE", 1)
    rng, path = random.Random(5), f"{tmp_path}/index"
    editable_index.create_index(spark, dump, path, postings_only=True)
    for batch_id, batch_size in enumerate((3, 150, 2)):
        bodies = {
            str(rng.randrange(330)): random_zipf_text(rng, n % 9) or None
            for n in range(batch_size)
        }
        edit_rows = [
            (batch_id * 1000 + n, key, NOON, body)
            for n, (key, body) in enumerate(bodies.items())
        ]
        edits_path = append_rows(tmp_path, "doc_edits", edit_rows)
        postings_before = collect_sorted_rows(
            editable_index.read_postings(spark, path, TERMS)
        )
        with pytest.raises(SimulatedFailure), stop_before_commit("postings"):
            editable_index.apply_edits(spark, edits_path, path)
        assert_rows(editable_index.read_postings(spark, path, TERMS), postings_before)
        editable_index.apply_edits(spark, edits_path, path)
        documents = [doc for doc in documents if doc[0] not in bodies]
        documents += [(key, body) for key, body in bodies.items() if body]
        expected = [
            (term, key, tf)
            for key, text in documents
            for term, tf in compute_term_frequencies(text).items()
        ]
        assert_rows(editable_index.read_postings(spark, path, TERMS), expected)

    postings_table = KeyedTable(spark, f"{path}/postings", posting_blocks.BLOCK_KEY)
    editable_index.apply_edits(spark, edits_path, path)
    assert postings_table.version() == 4 and postings_table.commit().changes
    phrases = ["bbg", "bcd ggg bbf"]
    searches_path = append_rows(
        tmp_path, "searches", [(n, NOON, text) for n, text in enumerate(phrases)]
    )
    cli.main(
        [
            "rank-searches",
            path,
            searches_path,
            "--n-results",
            "3",
            "--save",
            f"{tmp_path}/hits",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/hits"),
        brute_force_ranking(documents, phrases, 3),
    )


def test_posting_list_refill_reads_only_its_bucket(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/index"
    lines = [f"{n:03}\tcat {TERMS[n]}" for n in range(120)]
    editable_index.create_index(
        spark, write_text_files(tmp_path / "dump", dump=lines), path
    )
    read_calls, original_read = [], KeyedTable.read

    def spy_read(table, version=None, matching=None):
        df = original_read(table, version, matching)
        read_calls.append((table.path.rpartition("/")[2], matching is not None, df))
        return df

    edits_path = append_rows(
        tmp_path, "doc_edits", [(n, f"{n:03}", NOON, None) for n in range(45)]
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(KeyedTable, "read", spy_read)
        editable_index.merge_edits(spark.read.parquet(edits_path), path)
    assert all(has_key_filter for _, has_key_filter, _ in read_calls)
    table_name, _, refill_df = read_calls[-1]
    postings_table = KeyedTable(spark, f"{path}/postings", posting_blocks.BLOCK_KEY)
    assert table_name == "postings" and collect_scan_metrics(refill_df)[
        "files"
    ] == 1 + len(postings_table.commit().changes)
    remaining_docs_path = write_text_files(tmp_path / "rest", dump=lines[45:])
    rebuilt_df = editable_index.create_index(
        spark, remaining_docs_path, f"{tmp_path}/rebuilt", postings_only=True
    )
    assert_rows(editable_index.read_index(spark, path), collect_sorted_rows(rebuilt_df))


def test_bucket_count_increases_as_edits_grow_index(spark, tmp_path):
    path = f"{tmp_path}/index"
    editable_index.create_index(
        spark, write_text_files(tmp_path / "dump", dump=[]), path
    )
    edits_path = append_rows(
        tmp_path, "doc_edits", [(n, str(n), NOON, " ".join(TERMS)) for n in range(13)]
    )
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "5"}):
        assert editable_index.apply_edits(spark, edits_path, path).count() == len(TERMS)
    assert (
        KeyedTable(spark, f"{path}/postings", ["term"]).commit().layout["n_buckets"]
        == 20
    )
    assert editable_index.read_postings(spark, path, ("bcd",)).count() == 13
