"""Test block-wise topic mixture fitting against a per-document reference implementation."""

import numpy as np

from wordwing.models import topics
from wordwing.models.term_matrix import SparseBlock


def test_each_document_stops_iterating_once_its_mixture_converges(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 80)) * (rng.random((300, 80)) < rng.random((300, 1)))
    matrix[:, 0] = 1
    probabilities = rng.dirichlet(np.ones(80), 5).T
    tolerance = 0.001
    expected, n_steps = np.ones((300, 5)), 0
    for mixture, weights in zip(expected, matrix):
        delta = np.inf
        while delta > tolerance:
            updated = mixture * (weights / (probabilities @ mixture) @ probabilities)
            updated /= updated.sum()
            delta = np.abs(updated - mixture).sum() / 2
            n_steps = n_steps + 1
            mixture[:] = updated

    docs_per_step = []
    original_step = topics._step_mixes
    monkeypatch.setattr(
        topics,
        "_step_mixes",
        lambda *args: docs_per_step.append(len(args[0])) or original_step(*args),
    )
    rows, columns = matrix.nonzero()
    block = SparseBlock(
        np.arange(300), np.bincount(rows), np.arange(80), columns, matrix[rows, columns]
    )
    np.testing.assert_allclose(
        topics._fit_topic_mixtures(block, probabilities, tolerance), expected
    )
    assert sum(docs_per_step) == n_steps
    expected_counts = probabilities * (
        (matrix / (expected @ probabilities.T)).T @ expected
    )
    np.testing.assert_allclose(
        topics._expected_term_counts(block, probabilities, tolerance), expected_counts
    )
