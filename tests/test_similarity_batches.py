"""Tests that MinHash processes a bounded number of terms per batch, even for long documents."""

import numpy as np
import pyarrow as pa

from wordwing.functions.arrays import to_list_array
from wordwing.operators import similarity


def test_long_documents_are_hashed_in_chunks_without_changing_buckets():
    rng = np.random.default_rng(0)
    shape = (60, 10_000)
    vectors = pa.record_batch(
        {
            "id": np.arange(60),
            "term_ids": to_list_array(rng.integers(2**62, size=shape)),
            "weights": to_list_array(rng.random(shape) + 0.1),
        }
    )
    bands = similarity.choose_bands(2, 0.7, 0.5, 0)
    batches = list(similarity._assign_lsh_buckets(bands, [vectors]))
    assert max(map(len, batches)) <= 20
    per_doc_batches = similarity._assign_lsh_buckets(
        bands, [vectors[n : n + 1] for n in range(60)]
    )
    assert pa.Table.from_batches(batches).equals(pa.Table.from_batches(per_doc_batches))
