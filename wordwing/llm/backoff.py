"""N-gram language model scoring with stupid backoff (Brants et al., 2007).

A word scores ``count(context + word) / count(context)`` for the longest context it was seen with,
multiplied by ``backoff`` for each context word dropped. With no context it scores
``count(word) / N``; an unseen word backs off once more, to ``1 / N``. Text is split on ASCII
whitespace with no further preprocessing. Scores are not normalised, so perplexity is suitable for
ranking documents but not for comparing models.

Counts are stored in a hash-partitioned table. Document n-grams are exploded, joined to that table
and aggregated per document (see ``tallies``); nothing is broadcast or collected. N-grams are keyed
by a 64-bit hash.

Input is prepared by ``corpus.document_texts``; other columns are ignored. A document with no words
has a ``log_score`` of 0 and a null ``perplexity``. If no words were counted, N defaults to 1. Each
text is loaded in full by a single task, however long it is. Empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.llm.corpus import document_texts
from wordwing.llm.tallies import CountedBlock, CountTable, Ngrams
from wordwing.plans.scratch import materialize
from wordwing.plans.workspace import Workspace, workspace

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unseen bigint, n_backoffs bigint, log_score double"


@dataclass(frozen=True)
class NgramModel:
    """The ``counts`` of all n-grams up to ``order`` in a corpus of ``n_words`` words."""

    counts: CountTable
    order: int
    n_words: int


def fit_ngram_model(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count every n-gram of one to ``order`` words in all documents."""
    with workspace(docs.sparkSession) as ws:
        ngrams = _build_ngrams(docs, order, ws)
        counts = ngrams.count_table()
        materialized_counts = CountTable(materialize(counts.buckets), counts.n_buckets)
        return NgramModel(materialized_counts, order, ngrams.n_words)


def score_documents(
    docs: DataFrame, model: NgramModel, backoff: float = 0.4
) -> DataFrame:
    """Score documents with a model fitted on another corpus.

    Returns ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``n_backoffs`` (total
    backoff steps), ``log_score`` (the sum of natural logarithms) and ``perplexity``.
    """
    with workspace(docs.sparkSession) as ws:
        ngrams = _build_ngrams(docs, model.order, ws)
        score_fn = partial(
            _score_block, order=model.order, n_counted=model.n_words, backoff=backoff
        )
        return _finalize_scores(
            ngrams.map_counted(
                ngrams.join_counts(model.counts), score_fn, _SCORES_SCHEMA
            )
        )


def score_leave_one_out(
    docs: DataFrame, order: int = 3, backoff: float = 0.4
) -> DataFrame:
    """Score each document against all the others, with the same schema as ``score_documents``.

    The whole corpus is counted once, and each document's own n-grams are subtracted from the counts
    it is scored with. Otherwise it would predict itself perfectly.
    """
    with workspace(docs.sparkSession) as ws:
        ngrams = _build_ngrams(docs, order, ws)
        score_fn = partial(
            _score_block,
            order=order,
            n_counted=ngrams.n_words,
            backoff=backoff,
            without_own=True,
        )
        return _finalize_scores(
            ngrams.map_counted(ngrams.own_counts(), score_fn, _SCORES_SCHEMA)
        )


def _build_ngrams(docs: DataFrame, order: int, ws: Workspace) -> Ngrams:
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    return Ngrams(document_texts(docs), tuple(range(1, order + 1)), ws)


def _finalize_scores(scores: DataFrame) -> DataFrame:
    perplexity = F.exp(-F.try_divide("log_score", "n_words"))
    return materialize(scores).withColumn("perplexity", perplexity)


def _score_block(
    block: CountedBlock,
    order: int,
    n_counted: int,
    backoff: float,
    without_own: bool = False,
) -> pa.Table:
    """Score a block of documents by increasing n-gram length, so longer matches override shorter ones."""
    words = block.words
    doc_indices = block.words.owners
    corpus_size = np.maximum(n_counted - words.lengths * without_own, 1)[doc_indices]
    rel_freq = 1 / corpus_size
    backoff_steps = np.zeros(len(doc_indices), np.int64)
    seen = np.zeros(len(doc_indices), bool)
    context_counts, offset = corpus_size, 0
    for width in range(1, order + 1):
        starts = words.window_starts(width)
        counts = block.counts[offset : offset + len(starts)]
        if without_own:
            ngram_ids = block.kinds[offset : offset + len(starts)]
            counts = counts - _count_occurrences(
                doc_indices[starts] * len(block.kinds) + ngram_ids
            )
        offset += len(starts)
        ends, matched = starts + width - 1, counts > 0
        rel_freq[ends[matched]] = counts[matched] / np.maximum(
            context_counts[starts[matched]], counts[matched]
        )
        backoff_steps[ends] = np.where(matched, 0, backoff_steps[ends] + 1)
        seen[ends[matched]] = True
        context_counts[starts] = counts
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.lengths,
            "n_unseen": words.sum_per_text(~seen).astype(np.int64),
            "n_backoffs": words.sum_per_text(backoff_steps).astype(np.int64),
            "log_score": words.sum_per_text(
                np.log(rel_freq) + backoff_steps * np.log(backoff)
            ),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
