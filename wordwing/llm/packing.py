"""Serialize lists of keys or counts to a binary column, one list per row.

Packing and unpacking are vectorized over the whole column, and rows have no header. The cost is
therefore proportional to the number of values, even when each row holds only one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwing.llm import tokens
from wordwing.llm.tokens import RaggedArray

# The smallest values that need two bytes, three bytes and so on as a varint.
_VARINT_THRESHOLDS = 128 ** np.arange(1, 9)


def pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode 64-bit hashes as eight bytes each, split into rows at ``offsets``."""
    return _to_binary_array(keys, offsets * keys.itemsize)


def unpack_keys(column: pa.ChunkedArray) -> RaggedArray:
    """Decode a binary column into its keys and row offsets."""
    n_keys = pc.binary_length(column).to_numpy() // 8
    return RaggedArray(
        _concat_to_numpy(column, np.uint64), tokens.lengths_to_offsets(n_keys)
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as unsigned LEB128 (seven bits per byte), split into rows at ``offsets``."""
    byte_offsets = tokens.lengths_to_offsets(
        np.searchsorted(_VARINT_THRESHOLDS, counts, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 127
        data[positions] = counts.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(data, byte_offsets[offsets])


def unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the counts of all rows, reading each backwards from its most significant byte."""
    data = _concat_to_numpy(column, np.uint8)
    end_positions = np.flatnonzero(data < 128)
    counts = data[end_positions].astype(np.int64)
    byte_lengths = np.diff(end_positions, prepend=-1)
    for offset in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > offset)
        counts[pending] = (counts[pending] << 7) | (
            data[end_positions[pending] - offset] & 127
        )
    return counts


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    array = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return array.cast(pa.binary())


def _concat_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    single_list = tokens.to_list_array(
        column.cast(pa.binary()).combine_chunks(), np.zeros(1)
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_py(), dtype)
