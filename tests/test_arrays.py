"""The numpy helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
import pytest

from wordwing.functions.arrays import to_list_array, to_matrix, sum_weights_above


@pytest.mark.parametrize("size, largest", [(0, 5), (1, 1), (60, 4), (60, 2**40)])
def test_weights_above_agrees_with_adding_them_up(size, largest):
    rng = np.random.default_rng(size)
    values = rng.integers(largest, size=size)
    weights = rng.integers(10**12, size=size)
    ranges = np.sort(rng.integers(size + 1, size=(2, 200)), axis=0)
    limits = rng.integers(largest + 1, size=200)
    expected = [
        weights[start:end][values[start:end] > limit].sum()
        for start, end, limit in zip(*ranges, limits)
    ]
    assert sum_weights_above(values, weights, ranges, limits).tolist() == expected


def test_a_matrix_comes_back_from_sliced_and_chunked_lists():
    matrix = np.arange(12.0).reshape(3, 4).T
    lists = to_list_array(matrix)
    np.testing.assert_array_equal(to_matrix(lists[1:], 3), matrix[1:])
    np.testing.assert_array_equal(
        to_matrix(pa.chunked_array([lists[:1], lists[1:]]), 3), matrix
    )
