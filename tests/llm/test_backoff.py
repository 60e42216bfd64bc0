"""Test Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    random_words,
    table,
    create_docs_with_edge_cases,
    split_words,
)
from tests.settings import session_settings
from wordwing.llm import backoff, tokens
from wordwing.plans import limits


def count_ngrams(text, order):
    """Count n-grams up to ``order``, keyed by word tuple; ``()`` maps to the total word count."""
    words = tuple(split_words(text))
    counts = Counter({(): len(words)})
    for n in range(1, order + 1):
        counts.update(words[start : start + n] for start in range(len(words) - n + 1))
    return counts


def log_score(text, order, counts, held_out_counts):
    def count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if not ngram:
            return 1 / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = tuple(split_words(text))
    end_offsets = range(1, len(words) + 1)
    return math.fsum(
        math.log(score(words[max(end - order, 0) : end])) for end in end_offsets
    )


def random_texts(seed):
    rng = random.Random(seed)
    return [
        " ".join(random_words(rng, rng.randrange(80), rng.choice([4, 300])))
        for _ in range(50)
    ]


@pytest.mark.usefixtures("in_small_pieces")
@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_excludes_own_document_counts(spark, order):
    docs, texts = create_docs_with_edge_cases(spark, random_texts(0))
    doc_counts = {doc_id: count_ngrams(text, order) for doc_id, text in texts.items()}
    total_counts = Counter()
    for counts in doc_counts.values():
        total_counts.update(counts)
    assert_rows(
        backoff.score_leave_one_out(docs, order).select("doc_id", "log_score"),
        [
            (doc_id, log_score(text, order, total_counts, doc_counts[doc_id]))
            for doc_id, text in texts.items()
        ],
    )


@pytest.mark.usefixtures("in_small_pieces")
def test_scores_documents_with_model_trained_on_separate_corpus(spark):
    train_texts, (docs, texts) = random_texts(1), create_docs_with_edge_cases(
        spark, random_texts(2)
    )
    model = backoff.fit_ngram_model(table(spark, "documents", enumerate(train_texts)))
    counts = sum((count_ngrams(text, 3) for text in train_texts), Counter())
    assert_rows(
        backoff.score_documents(docs, model).select("doc_id", "log_score"),
        [
            (doc_id, log_score(text, 3, counts, Counter()))
            for doc_id, text in texts.items()
        ],
    )


def test_empty_model_backs_off_at_every_order(spark, no_documents):
    docs = table(spark, "documents", [(1, "a b"), (2, None)])
    assert_rows(
        backoff.score_documents(docs, backoff.fit_ngram_model(no_documents)),
        [(1, 2, 2, 3, 3 * math.log(0.4), 0.4**-1.5), (2, 0, 0, 0, 0.0, None)],
    )
    assert backoff.score_leave_one_out(no_documents).collect() == []


def test_handles_hot_word_with_more_blocks_than_task_row_limit(spark, monkeypatch):
    docs = table(spark, "documents", [(n, f"hot w{n % 4} hot") for n in range(30)])
    expected = collect_sorted_rows(backoff.score_leave_one_out(docs))
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 1)
    low_limit_conf = {
        limits.ROWS_PER_TASK_KEY: "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with session_settings(spark, low_limit_conf):
        assert_rows(backoff.score_leave_one_out(docs), expected)
