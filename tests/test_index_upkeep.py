"""Tests for compaction, verification, repair and versioned search of a stored index."""

import random
import shutil
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.faults import SimulatedFailure, stop_before_commit
from tests.samples import append_rows, write_text_files
from tests.test_ranked_search import (
    NOON,
    brute_force_ranking,
    random_zipf_text,
    compute_term_frequencies,
)
from wordwing import cli
from wordwing.jobs import editable_index, index_upkeep, retrieval
from wordwing.jobs.editable_index import Snapshot, open_tables
from wordwing.operators import posting_blocks
from wordwing.operators.feedback import FeedbackConfig


def create_index(spark, base_dir, texts, postings_only=True):
    dump_path = write_text_files(base_dir / "dump", dump=map("\t".join, texts.items()))
    editable_index.create_index(
        spark, dump_path, f"{base_dir}/index", postings_only=postings_only
    )
    return f"{base_dir}/index"


def edit(spark, base_dir, first_id, bodies):
    rows = [
        (n, key, NOON, body) for n, (key, body) in enumerate(bodies.items(), first_id)
    ]
    editable_index.apply_edits(
        spark, append_rows(base_dir, "doc_edits", rows), f"{base_dir}/index"
    )


def assert_postings(spark, path, texts):
    expected = [
        (term, key, tf)
        for key, text in texts.items()
        for term, tf in compute_term_frequencies(text).items()
    ]
    assert_rows(posting_blocks.postings(Snapshot(spark, path).blocks()), expected)


@pytest.fixture
def texts():
    rng = random.Random(8)
    return {str(n): random_zipf_text(rng, rng.randrange(1, 30)) for n in range(1200)}


def test_compaction_fills_blocks_atomically_and_preserves_tombstones(
    spark, tmp_path, texts
):
    path = create_index(spark, tmp_path, texts)
    edit(
        spark,
        tmp_path,
        10,
        dict.fromkeys(islice(texts, 0, None, 2)) | {"new": "bcd ggg"},
    )
    remaining_texts = dict(islice(texts.items(), 1, None, 2)) | {"new": "bcd ggg"}
    fragmented_stats = index_upkeep.compact_index(spark, path, min_fill=0.1).first()
    assert (fragmented_stats.version, fragmented_stats.n_docs) == (
        2,
        601,
    ) and fragmented_stats.fill < 0.5

    with pytest.raises(SimulatedFailure), stop_before_commit("postings"):
        index_upkeep.compact_index(spark, path)
    assert_postings(spark, path, remaining_texts)
    compacted_stats = index_upkeep.compact_index(spark, path, min_fill=0.8).first()
    assert (
        compacted_stats.version == 3
        and compacted_stats.fill > 0.8
        and compacted_stats.n_rows < fragmented_stats.n_rows
    )
    assert compacted_stats.n_postings == fragmented_stats.n_postings

    edit(spark, tmp_path, 1, {"0": "older than its deletion", "1": "ggg"})
    assert_postings(spark, path, remaining_texts | {"1": "ggg"})
    assert index_upkeep.verify_index(spark, path).isEmpty()
    searches_path = append_rows(tmp_path, "searches", [(0, NOON, "bcd ggg")])
    v1_ranking_df = editable_index.rank_searches(spark, path, searches_path, version=1)
    assert_rows(v1_ranking_df, brute_force_ranking(texts.items(), ["bcd ggg"], 20))
    with pytest.raises(ValueError, match="versions 1 to 4"):
        Snapshot(spark, path, 5)


def test_repair_restores_missing_postings_and_raises_on_missing_documents(
    spark, tmp_path, texts
):
    original_dir = Path(create_index(spark, tmp_path, texts))

    def copy_index_without_file(pattern):
        omitted_file = min(original_dir.glob(pattern))
        copy_dir = tmp_path / pattern.partition("/")[0]
        shutil.copytree(
            original_dir, copy_dir, ignore=shutil.ignore_patterns(omitted_file.name)
        )
        return str(copy_dir), spark.read.parquet(str(omitted_file))

    path, omitted_df = copy_index_without_file("postings/data/*/*.parquet")
    missing_counts = omitted_df.groupBy("term").agg(F.lit(0), F.sum("df")).collect()
    assert missing_counts
    assert_rows(index_upkeep.repair_index(spark, path), missing_counts)
    assert_postings(spark, path, texts)
    with pytest.raises(ValueError, match="of its 1200 documents"):
        index_upkeep.repair_index(
            spark, copy_index_without_file("documents/data/*/*.parquet")[0]
        )


def test_repair_fixes_corrupt_entries_bounds_and_top_k_lists(spark, tmp_path):
    texts = {"1": "cat cat dog", "2": "dog eel", "3": "fox"}
    path = create_index(spark, tmp_path, texts, postings_only=False)
    original_rows = editable_index.read_index(spark, path).collect()
    tables = open_tables(spark, path)
    # Inject synthetic corruption: a max_tf bound that is too low, a wrong doc_key and an orphan term.
    postings_df = tables.postings.read()
    orphan_term = F.lit("ghost")
    corrupt_entries = F.transform(
        "entries", lambda entry: entry.withField("doc_key", F.lit("9"))
    )
    tables.postings.upsert(
        postings_df.filter("term = 'cat'")
        .withColumn("max_tf", F.lit(0.6))
        .union(
            postings_df.filter("term = 'eel'").withColumn("entries", corrupt_entries)
        )
        .union(postings_df.filter("term = 'fox'").withColumn("term", orphan_term))
    )
    tables.terms.upsert(
        tables.terms.read().filter("term = 'fox'").withColumn("term", orphan_term)
    )
    with pytest.raises(SimulatedFailure), stop_before_commit("postings"):
        index_upkeep.repair_index(spark, path)
    expected_repairs = [("cat", 1, 1), ("eel", 1, 1), ("ghost", 1, 0)]
    assert_rows(index_upkeep.repair_index(spark, path), expected_repairs)
    assert index_upkeep.repair_index(spark, path).isEmpty()
    assert_postings(spark, path, texts)
    assert_rows(editable_index.read_index(spark, path), original_rows)


def test_query_expansion_finds_document_without_query_term(spark, tmp_path):
    texts = {
        "a": "comet orbit once",
        "b": "comet orbit tail",
        "c": "orbit",
        "d": "tail",
    }
    path = create_index(spark, tmp_path, texts | {str(n): "bread" for n in range(8)})
    searches_path = append_rows(
        tmp_path, "searches", [(1, NOON, "Comet"), (2, NOON, None)]
    )
    cli.main(
        [
            "expand-searches",
            path,
            searches_path,
            "--n-added",
            "1",
            "--save",
            f"{tmp_path}/hits",
        ]
    )
    hits_df = spark.read.parquet(f"{tmp_path}/hits").drop("score")
    assert_rows(
        hits_df, [(1, rank, key, ["orbit"]) for rank, key in enumerate("abc", 1)]
    )
    with pytest.raises(ValueError, match="positive"):
        FeedbackConfig(added_weight=0)


def test_compare_rankings_reports_rank_changes_between_versions(spark, tmp_path):
    texts = {"a": "cat", "b": "cat eel eel", "c": "cat eel eel eel", "z": "dog"}
    path = create_index(spark, tmp_path, texts | {str(n): "bread" for n in range(8)})
    edit(
        spark,
        tmp_path,
        1,
        {"a": "cat fox fox fox", "c": None, "d": "cat fox fox fox fox"},
    )
    searches_path = append_rows(
        tmp_path, "searches", [(1, NOON, "cat"), (2, NOON, "dog")]
    )
    assert_rows(
        retrieval.compare_rankings(spark, path, searches_path, since=1),
        [
            (1, "a", 1, 2, "fell"),
            (1, "b", 2, 1, "rose"),
            (1, "c", 3, None, "left"),
            (1, "d", None, 3, "entered"),
        ],
    )
