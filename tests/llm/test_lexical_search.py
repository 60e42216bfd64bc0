"""Test BM25 ranking against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.samples import (
    LONG_TEXT,
    random_words,
    create_padded_df,
    table,
    create_docs_with_edge_cases,
)
from wordwing.llm import lexical_search
from wordwing.llm.lexical_search import Bm25, bag_classes, rank_documents


def terms_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(texts, queries, k, k1=8, b=90):
    bags = {
        doc_id: Counter(terms_of(text))
        for doc_id, text in texts.items()
        if terms_of(text)
    }
    n_docs = len(bags)
    total_terms = sum(bag.total() for bag in bags.values())
    doc_freq = Counter(term for bag in bags.values() for term in bag)

    def score(bag, terms):
        length_norm = 100 - b + b * bag.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))
            for term in terms & bag.keys()
        )

    for query_id, text in queries.items():
        terms = set(terms_of(text))
        scores = sorted((-score(bag, terms), doc_id) for doc_id, bag in bags.items())
        for rank, (neg_score, doc_id) in enumerate(scores[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def create_queries_df(spark, rows):
    return table(spark, "benchmark", rows).withColumnRenamed("item_id", "query_id")


@pytest.mark.parametrize(
    "k, k1, b, block_bytes", [(10, 8, 90, 2**20), (3, 12, 100, 300_000)]
)
def test_matches_brute_force(
    spark, in_small_pieces, monkeypatch, k, k1, b, block_bytes
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", block_bytes)
    rng = random.Random(k)
    texts = [
        rng.choice(" _-").join(random_words(rng, rng.randrange(1, 9), 12))
        for _ in range(300)
    ]
    texts += (
        ["Wd WF, wg"] * 40 + [f"wd wf wg other{n}" for n in range(40)] + ["élan Élan"]
    )
    rng.shuffle(texts)
    docs, texts = create_docs_with_edge_cases(spark, texts)
    query_texts = [" ".join(random_words(rng, n % 6, 16)) for n in range(30)]
    query_texts += [
        None,
        "?!",
        "WD wd wf wg",
        "Élan\xa0VITAL",
        "twice more lesser",
        LONG_TEXT,
    ]
    queries = create_queries_df(
        spark, [*enumerate(query_texts), (0, None), (1, query_texts[1]), (None, "wd")]
    )
    ranked_df = rank_documents(docs, queries, k, Bm25(k1, b))
    assert_rows(
        ranked_df, brute_force_bm25(texts, dict(enumerate(query_texts)), k, k1, b)
    )


@pytest.mark.parametrize("vocabulary_bytes, n_passes", [(2**20, 1), (1, 4)])
def test_query_blocks_share_corpus_pass_within_vocabulary_limit(
    spark, monkeypatch, vocabulary_bytes, n_passes
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 200)
    monkeypatch.setattr(lexical_search, "VOCABULARY_BYTES", vocabulary_bytes)
    monkeypatch.setattr(
        lexical_search, "bag_classes", bag_classes_spy := Mock(wraps=bag_classes)
    )
    rng = random.Random(4)
    docs, texts = create_docs_with_edge_cases(
        spark, [" ".join(random_words(rng, n % 20, 60)) for n in range(200)]
    )
    query_texts = {n: " ".join(random_words(rng, 3, 70)).ljust(24) for n in range(20)}
    ranked_df = rank_documents(docs, create_queries_df(spark, query_texts.items()), 4)
    assert_rows(ranked_df, brute_force_bm25(texts, query_texts, 4))
    assert bag_classes_spy.call_count == n_passes


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    rows = [(n, 100, [1], [2]) for n in (9, 3, 7)] + [
        (1, 101, [1], [2]),
        (2, 100, [2], [1]),
    ]
    bags_df = create_padded_df(
        spark, "doc_id long, norm long, terms array<int>, tfs array<int>", rows
    )
    assert_rows(bag_classes(bags_df, 2).select("members"), [([3, 7],), ([1],), ([2],)])


def test_empty_inputs_return_no_results_and_zero_k_raises(spark, no_documents):
    docs = table(spark, "documents", [(1, "word")])
    queries = create_queries_df(spark, [(1, "word")])
    assert rank_documents(no_documents, queries).isEmpty()
    assert rank_documents(table(spark, "documents", [(1, "...")]), queries).isEmpty()
    assert rank_documents(docs, create_queries_df(spark, [])).isEmpty()
    assert rank_documents(docs, create_queries_df(spark, [(1, None)])).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        rank_documents(docs, queries, k=0)
