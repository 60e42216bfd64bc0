"""Small Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def encode_node_ids(
    edges: pa.Table, src_col: str, dst_col: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two node columns; return the shared dictionary and both index arrays."""
    nodes = pa.chunked_array(
        edges[src_col].chunks + edges[dst_col].chunks
    ).combine_chunks()
    encoded = nodes.dictionary_encode()
    src_ids, dst_ids = np.split(encoded.indices.to_numpy().astype(np.int64), 2)
    return encoded.dictionary, src_ids, dst_ids


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists, each of length ``width``, to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into batches whose total size, excluding the last item, is within ``limit``."""
    starts = np.unique(prefix_sums(sizes)[:-1] // limit, return_index=True)[1]
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def padded_batches(lengths: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group consecutive segments of positive length into padded batches of about ``limit`` cells.

    Each batch is a tuple of segment indices, a matrix with one row of positions per segment, and
    a mask that is false for padding. Segments are bucketed by length, and shorter ones are padded
    by repeating their last position.
    """
    starts = prefix_sums(lengths)
    order = np.argsort(lengths, kind="stable")
    bucket_ids = (4 * np.log2(lengths[order])).astype(int)
    for bucket in np.split(order, np.flatnonzero(np.diff(bucket_ids)) + 1):
        for batch in batch_slices(lengths[bucket], limit):
            segments = bucket[batch]
            offsets = np.arange(lengths[segments[-1]])
            sizes = lengths[segments, None]
            yield segments, starts[segments, None] + np.minimum(
                offsets, sizes - 1
            ), offsets < sizes


def rank_within_groups(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based rank within its group, ordered by ``keys``."""
    order = np.lexsort([*reversed(keys), groups])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks - prefix_sums(np.bincount(groups))[groups]


def sum_weights_above(
    values: np.ndarray, weights: np.ndarray, ranges: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each index range, sum the weights of the values that exceed its threshold.

    ``ranges`` has a row of starts and a row of ends; all inputs are non-negative integers. As in a
    wavelet matrix, values are partitioned bit by bit from the most significant, and each range
    follows the bits of its threshold. Where the threshold has a 0 bit, values with a 1 bit are
    larger, so their weights are added.
    """
    totals = np.zeros(len(thresholds), np.int64)
    for bit in reversed(
        range(int(max(values.max(initial=0), thresholds.max(initial=0))).bit_length())
    ):
        value_bit_set, threshold_bit_set = (
            (numbers >> bit) & 1 == 1 for numbers in (values, thresholds)
        )
        weight_to_start, weight_to_end = prefix_sums(weights * value_bit_set)[ranges]
        totals += (weight_to_end - weight_to_start) * ~threshold_bit_set
        n_ones = prefix_sums(value_bit_set)[ranges]
        ranges = np.where(
            threshold_bit_set, (~value_bit_set).sum() + n_ones, ranges - n_ones
        )
        zeros_first = np.argsort(value_bit_set, kind="stable")
        values, weights = values[zeros_first], weights[zeros_first]
    return totals
