"""Tests that ranked search scans the postings of rare terms and only probes those of common terms."""

import random

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.test_ranked_search import TERMS, brute_force_ranking, random_zipf_text
from wordwing.operators import block_max, index, posting_blocks
from wordwing.plans import limits
from wordwing.plans.scratch import materialize


def build_posting_blocks(spark, documents):
    documents_df = spark.createDataFrame(
        documents, "doc_key string, text string"
    ).coalesce(1)
    forward_index_df = materialize(
        posting_blocks.assign_doc_numbers(index.build_forward_index(documents_df))
    )
    return materialize(posting_blocks.build(forward_index_df))


def rank_and_verify(blocks_df, documents, phrases, k):
    search_terms = [
        (b"%d" % n, term) for n, phrase in enumerate(phrases) for term in phrase.split()
    ]
    search_terms = blocks_df.sparkSession.createDataFrame(
        search_terms, "search binary, term string"
    )
    ranking = block_max.best_documents(blocks_df, len(documents), search_terms, k)
    hits_df = ranking.hits.withColumn(
        "search", F.col("search").cast("string").cast("int")
    )
    assert_rows(hits_df, brute_force_ranking(documents, phrases, k))
    return ranking


def test_skips_common_term_blocks_when_search_has_rare_term(spark):
    texts = ["comet orbit"] + ["orbit", "bread", "bread", "bread"] * 7
    documents = [(str(n), text) for n, text in enumerate(texts * 40)]
    ranking = rank_and_verify(
        build_posting_blocks(spark, documents), documents, ["comet orbit"], 3
    )
    assert ranking.n_skipped >= ranking.n_blocks / 2


def test_ranking_matches_brute_force_for_any_phrase_length(spark, monkeypatch):
    monkeypatch.setattr(limits, "tasks_for", lambda *_: 2)
    rng = random.Random(2)
    documents = [
        (str(n // 2), random_zipf_text(rng, rng.choice([2, 8, 20])))
        for n in range(2000)
    ]
    phrases = [" ".join(rng.sample(TERMS, n)) for n in [*range(1, 25), 60, 125] * 2]
    rank_and_verify(build_posting_blocks(spark, documents), documents, phrases, 7)
