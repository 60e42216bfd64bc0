"""A topic model: probabilistic latent semantic analysis (Hofmann, 1999) of tf-idf vectors.

Each topic is a distribution over terms and each document a mixture of topics. Topics are
initialized from document clusters and refined by expectation-maximization (EM). In each iteration,
every block fits its documents' topic mixtures and emits the expected term counts per topic.
"""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import padded_batches
from wordwing.functions.numeric import sum_or_zero
from wordwing.models import clusters
from wordwing.models.term_matrix import (
    ENTRY_BATCH_SIZE,
    SparseBlock,
    BlockTransform,
    TermMatrix,
    aggregate_matrix,
    transform,
)
from wordwing.plans.scratch import materialize

log = logging.getLogger(__name__)

# Weight of the corpus-wide distribution in each topic, so that no term has zero probability.
BACKGROUND_SHARE = 0.2
# Converged once an iteration moves at most this fraction of the weight between topics.
TOLERANCE = 0.005


class TopicModel(NamedTuple):
    """Each term's probability per topic, and each document's topic mixture, which sums to 1."""

    term_probabilities: DataFrame
    mixes: DataFrame


def fit(
    matrix: TermMatrix, k: int = 12, tolerance: float = TOLERANCE, seed: int = 0
) -> TopicModel:
    """Fit ``k`` topics. Both the EM loop and each mixture fit iterate until within ``tolerance``."""
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance}")
    counts = clusters.sum_weights_by_cluster(
        matrix, clusters.init_latent_clusters(matrix, k, seed), k
    )
    topic_sizes = _topic_sizes(counts, k)
    delta = np.inf
    while delta > tolerance * topic_sizes.sum():
        block_fn = _with_topic_probabilities(
            topic_sizes, partial(_expected_term_counts, tolerance=tolerance)
        )
        previous_counts = counts
        counts = materialize(matrix.to_terms(counts, k, block_fn))
        topic_sizes = _topic_sizes(counts, k)
        delta = _total_weight_change(previous_counts, counts)
        log.debug(
            "a pass moved %g of the weight %g between topics", delta, topic_sizes.sum()
        )
    block_fn = _with_topic_probabilities(
        topic_sizes, partial(_fit_topic_mixtures, tolerance=tolerance)
    )
    mixes = matrix.to_documents(counts, k, block_fn)
    return TopicModel(
        transform(counts, np.diag(_safe_reciprocal(topic_sizes))), materialize(mixes)
    )


def _total_weight_change(before: DataFrame, after: DataFrame) -> float:
    changes = F.zip_with(
        "vector", "earlier", lambda current, previous: F.abs(current - previous) / 2
    )
    joined = after.join(
        before.withColumnRenamed("vector", "earlier").hint("merge"), "id"
    )
    return (
        joined.select(F.explode(changes).alias("change"))
        .agg(sum_or_zero("change"))
        .first()[0]
    )


def _topic_sizes(counts: DataFrame, k: int) -> np.ndarray:
    return aggregate_matrix(counts, k, lambda batch: batch.sum(axis=0))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return 1 / np.where(values > 0, values, np.inf)


def _with_topic_probabilities(
    topic_sizes: np.ndarray, block_fn: BlockTransform
) -> BlockTransform:
    """Wrap ``block_fn`` to receive smoothed per-topic term probabilities instead of counts."""

    def wrapper(block: SparseBlock, counts: np.ndarray) -> np.ndarray:
        background = (
            counts.sum(axis=1, keepdims=True) / topic_sizes.sum() * (topic_sizes > 0)
        )
        unsmoothed = counts * _safe_reciprocal(topic_sizes)
        return block_fn(
            block, (1 - BACKGROUND_SHARE) * unsmoothed + BACKGROUND_SHARE * background
        )

    return wrapper


def _step_mixes(
    mixes: np.ndarray, weights: np.ndarray, entry_topics: np.ndarray
) -> np.ndarray:
    """Run one EM update: split entry weights by topic posterior, then normalize per document."""
    ratios = weights / (entry_topics @ mixes[:, :, None])[:, :, 0]
    updated = mixes * (ratios[:, None] @ entry_topics)[:, 0]
    return updated / updated.sum(axis=1, keepdims=True)


def _fit_topic_mixtures(
    block: SparseBlock, topics: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit each mixture, freezing it once converged to save work and stay independent of its block."""
    mixes = np.ones((len(block.line_ids), topics.shape[1]))
    for rows, columns, weights in block.by_document():
        entry_topics = topics.take(columns, axis=0)
        while len(rows):
            previous = mixes[rows]
            mixes[rows] = updated = _step_mixes(previous, weights, entry_topics)
            active = np.abs(updated - previous).sum(axis=1) / 2 > tolerance
            if not active.all():
                rows = rows[active]
                weights = weights[active]
                entry_topics = entry_topics[active]
    return mixes


def _expected_term_counts(
    block: SparseBlock, topics: np.ndarray, tolerance: float
) -> np.ndarray:
    """Compute expected term counts per topic, dividing entry weights by their model probability."""
    mixes = _fit_topic_mixtures(block, topics, tolerance)
    entry_probs = np.empty(len(block.weights))
    for rows, entries, _ in padded_batches(block.lengths, ENTRY_BATCH_SIZE):
        entry_topics = topics.take(block.columns[entries], axis=0)
        entry_probs[entries] = (entry_topics @ mixes[rows, :, None])[:, :, 0]
    return topics * block._replace(
        weights=block.weights / entry_probs
    ).transposed_times(mixes)
