"""A fixed-size Bloom filter, built with Spark and probed with NumPy on the executors."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^20 cells of 64 bits: 8 MiB, with a false positive rate below 1% for five million keys.
_CELL_BITS = 20
# A key's high bits select its cell; the six bits at each of these offsets select a bit in that cell.
_PROBES = (0, 6, 12, 18)


def build_bloom_filter(
    df: DataFrame, key_column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a membership test for the 64-bit hashes in ``key_column``, with rare false positives."""
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_column, offset).bitwiseAND(63).cast("int")
        for offset in _PROBES
    ]
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    cell = F.shiftrightunsigned(key_column, 64 - _CELL_BITS).alias("cell")
    nonzero_cells = df.groupBy(cell).agg(F.bit_or(mask).alias("bits")).toArrow()
    cells = np.zeros(2**_CELL_BITS, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    broadcast_cells = df.sparkSession.sparkContext.broadcast(cells)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        bits = broadcast_cells.value[(keys >> (64 - _CELL_BITS)).astype(np.intp)]
        probed_bits = (bits >> (keys >> offset & 63) for offset in _PROBES)
        return (reduce(np.bitwise_and, probed_bits) & 1).astype(bool)

    return might_contain
