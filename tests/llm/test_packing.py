"""Round-trip tests for packed keys and counts."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from wordwing.llm import packing, tokens

SIZE_BOUNDARIES = [128**n_bytes + step for n_bytes in range(9) for step in (-1, 0)]


def flat(lists, dtype):
    values = np.array([value for values in lists for value in values], dtype)
    return values, tokens.lengths_to_offsets([len(values) for values in lists])


def simulate_shuffle(packed):
    """Split the packed array into chunks and reorder them, as a shuffle might."""
    return pa.chunked_array([packed[1:], packed[:1]])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_keys_round_trip_with_offsets(lists):
    keys = packing.unpack_keys(
        simulate_shuffle(packing.pack_keys(*flat(lists, np.uint64)))
    )
    values, offsets = flat(lists[1:] + lists[:1], np.uint64)
    assert (keys.values.tolist(), keys.offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
@example([SIZE_BOUNDARIES, [], [2**63 - 1]])
def test_counts_of_any_size_round_trip(lists):
    counts = packing.unpack_counts(
        simulate_shuffle(packing.pack_counts(*flat(lists, np.int64)))
    )
    assert counts.tolist() == flat(lists[1:] + lists[:1], np.int64)[0].tolist()


def test_single_value_is_packed_without_overhead():
    counts = packing.pack_counts(*flat([[1], [127], [128]], np.int64))
    assert counts.to_pylist() == [b"\x01", b"\x7f", b"\x80\x01"]
    assert len(packing.pack_keys(*flat([[7]], np.uint64))[0].as_py()) == 8
