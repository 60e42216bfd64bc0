"""Tests for the pipeline stages, using a synthetic corpus with one injected case per stage."""

import random

import pytest

import corpus_pipeline
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_words, table
from wordwing.llm.corpus import TABLES


def write_tables(spark, data_dir, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: " ".join(random_words(rng, 150)) for n in range(90)}
    passage = " ".join(random_words(rng, 51))
    benchmark_item = " ".join(random_words(rng, 20))
    toxic_ids = range(75, 90)
    texts |= {n: f"grobnik {texts[n]} snerdy" for n in toxic_ids}
    texts |= {
        1: texts[0],
        2: f"{texts[0]} more",
        5: f"{texts[5]} {benchmark_item}",
        6: passage,
    }
    raw_texts = texts | {n: f"{passage}\n{texts[n]}" for n in (3, 4)}
    rows = [
        (n, text, "en", f"s{n % 3}", len(text)) for n, text in raw_texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(n, 1, int(n in toxic_ids)) for n in range(10, 88)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids, (*cleaning_stages, (_, mix_stage)) = {
        *texts,
        *EDGE_CASE_TEXTS,
    }, corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        cleaning_stages, [toxic_ids, [1, 2], [6], [5]], strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs, expected_ids = spark.read.parquet(
            f"{data_dir}/{name}"
        ), expected_ids - set(removed_ids)
        assert docs.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            expected_ids
        ), name
    for row in docs.filter("doc_id >= 0").collect():
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
    mix_rows = collect_sorted_rows(
        mix_stage(spark, docs, data_dir).select("doc_id", "text", "epoch")
    )
    assert {epoch for _, _, epoch in mix_rows} == {1, 2}
    assert_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "text", "epoch"), mix_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:-1])
def test_intermediate_stages_handle_edge_case_rows(spark, sample_dir, name, stage):
    rows = stage(spark, table(spark, "documents", EDGE_CASE_ROWS), sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (EDGE_CASE_TEXTS | {-1: None}).items()
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mix_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert (
        ", ".join(map(" ".join, mix_df.dtypes))
        == f"{TABLES['documents']}, epoch bigint"
    )
    assert mix_df.collect() == []
