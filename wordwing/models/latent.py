"""Latent semantic analysis by randomized subspace iteration (Halko, Martinsson and Tropp, 2011)."""

import logging
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.models.term_matrix import (
    SparseBlock,
    TermMatrix,
    aggregate_matrix,
    transform,
)
from wordwing.plans.scratch import materialize

log = logging.getLogger(__name__)

# Text has a flat spectrum, so the subspace has this many times the requested dimensions.
OVERSAMPLING = 3
# Convergence threshold on the relative increase in the sum of the leading singular values.
TOLERANCE = 0.02


class LatentSpace(NamedTuple):
    """Orthonormal ``directions`` (a vector per term) and the documents' ``coordinates``."""

    directions: DataFrame
    coordinates: DataFrame


def fit(
    matrix: TermMatrix,
    dimensions: int = 20,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> LatentSpace:
    """Compute the leading singular vectors, zero-padded if the rank is below ``dimensions``.

    Iterates until the relative improvement is at most ``tolerance``, with no iteration limit.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance}")
    width = OVERSAMPLING * dimensions
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda i: F.xxhash64("id", i, F.lit(seed)) / 2.0**63,
    )
    basis = materialize(matrix.transposed_times_formula(random_vector, width))
    whitening = _orthonormalizing_transform(_gram_matrix(basis, width))
    singular_sum = 0.0
    for iteration in count(1):
        block_fn = partial(_power_iteration_step, whitening)
        basis = materialize(matrix.to_addressed_terms(basis, width, block_fn))
        gram = _gram_matrix(basis, width)
        whitening = _orthonormalizing_transform(gram)
        singular_values = np.sqrt(np.linalg.eigvalsh(gram).clip(0))
        previous_sum = singular_sum
        singular_sum = singular_values[-dimensions:].sum()
        log.debug(
            "after pass %d the leading singular values add up to %g",
            iteration,
            singular_sum,
        )
        if singular_sum <= (1 + tolerance) * previous_sum:
            break

    projected = materialize(
        matrix.to_documents(basis, width, partial(_project, whitening))
    )
    rotation = np.linalg.eigh(_gram_matrix(projected, width)).eigenvectors[:, ::-1][
        :, :dimensions
    ]
    return LatentSpace(
        transform(basis, whitening @ rotation), transform(projected, rotation)
    )


def _gram_matrix(rows: DataFrame, width: int) -> np.ndarray:
    return aggregate_matrix(rows, width, lambda batch: batch.T @ batch)


def _orthonormalizing_transform(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes a tall matrix, by Gram-Schmidt on its Gram matrix.

    Working column by column stays accurate when one direction dominates, as happens with a
    heavily duplicated document. Linearly dependent columns become zero.
    """
    result = np.zeros_like(gram)
    for i, unit_vector in enumerate(np.eye(len(gram))):
        column = unit_vector - result @ (result.T @ gram[:, i])
        squared_norm = column @ gram @ column
        if squared_norm > 1e-9 * gram[i, i]:
            result[:, i] = column / np.sqrt(squared_norm)
    return result


def _project(
    whitening: np.ndarray, block: SparseBlock, basis: np.ndarray
) -> np.ndarray:
    return block.times(basis) @ whitening


def _power_iteration_step(
    whitening: np.ndarray, block: SparseBlock, basis: np.ndarray
) -> np.ndarray:
    return block.transposed_times(_project(whitening, block, basis))
