"""Sparse document vectors: ``line_id`` with parallel arrays ``term_ids`` and ``weights``.

A term's id is its 64-bit hash, which avoids building and distributing a term-to-id mapping.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import batch_slices
from wordwing.functions.numeric import integer_divide
from wordwing.operators import index
from wordwing.plans import limits
from wordwing.plans.ordering import assign_balanced_partitions
from wordwing.plans.scratch import materialize_and_measure
from wordwing.plans.shards import ShardHandler, probe_shards
from wordwing.plans.skew import join_on_unique_keys

# Vector entries are cheaper than rows, so this many count as one row when sizing tasks.
ENTRIES_PER_ROW = 4
# Number of consecutive line ids that are always assigned to the same task.
LINES_PER_RUN = 64

_VECTOR_SCHEMA = "line_id bigint, term_ids array<bigint>, weights array<double>"


def term_id(term: Column | str = "term") -> Column:
    """Hash a term to its 64-bit id."""
    return F.xxhash64(term)


def build_unit_vectors(corpus: index.Corpus) -> DataFrame:
    """Build L2-normalized TF-IDF vectors with ascending term ids, omitting zero vectors.

    Whole documents are sharded by line id range, and each shard receives the IDF of its own terms,
    so postings are never shuffled or sorted as individual rows. The norm is summed in term id
    order, so identical documents produce bitwise identical vectors.
    """
    terms, stats = materialize_and_measure(
        index.dictionary(corpus), entries=F.sum("df")
    )
    n_shards = limits.tasks_for(terms.sparkSession, stats["entries"] // ENTRIES_PER_ROW)
    documents = corpus.forward.filter(F.size("counts") > 0).withColumn(
        "run", integer_divide("line_id", F.lit(LINES_PER_RUN))
    )
    run_sizes = documents.groupBy("run").agg(F.sum(F.size("counts")).alias("size"))
    shard_assignments = assign_balanced_partitions(
        run_sizes, ["run"], n_shards, "shard"
    )
    sharded_docs = join_on_unique_keys(documents, shard_assignments, ["run"], "inner")
    ids = F.transform("counts.term", lambda term: term_id(term)).alias("term_ids")
    term_freqs = sharded_docs.select("shard", "line_id", ids, "counts.freq")
    shard_terms = sharded_docs.select(
        "shard", F.explode("counts.term").alias("term")
    ).distinct()
    idfs = shard_terms.join(terms.hint("merge"), "term").select(
        "shard", term_id().alias("id"), "idf"
    )
    return probe_shards(idfs, term_freqs, n_shards, _load_idfs, _VECTOR_SCHEMA)


def _load_idfs(terms: pa.RecordBatch) -> ShardHandler:
    terms = terms.sort_by("id")
    return partial(
        _compute_unit_vectors, terms["id"].to_numpy(), terms["idf"].to_numpy()
    )


def _compute_unit_vectors(
    ids: np.ndarray, idfs: np.ndarray, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield unit vectors for a batch. ``ids`` must be ascending and include all of its terms."""
    lengths = batch["term_ids"].value_lengths().to_numpy()
    for chunk in batch_slices(lengths, limits.ROWS_PER_BATCH):
        line_ids, term_ids, freqs = batch[chunk].columns
        doc_idx = np.repeat(np.arange(len(line_ids)), lengths[chunk])
        freq = freqs.flatten().to_numpy()
        max_freq = np.maximum.reduceat(
            freq, np.flatnonzero(np.diff(doc_idx, prepend=-1))
        )
        term_idx = np.searchsorted(ids, term_ids.flatten().to_numpy())
        weight = (0.5 + 0.5 * freq / max_freq[doc_idx]) * idfs[term_idx]
        order = np.argsort(doc_idx * len(ids) + term_idx)
        nonzero = order[weight[order] > 0]
        doc_idx = doc_idx[nonzero]
        term_idx = term_idx[nonzero]
        weight = weight[nonzero]
        weight /= np.sqrt(np.bincount(doc_idx, weight * weight))[doc_idx]
        nonzero_docs, starts = np.unique(doc_idx, return_index=True)
        offsets = np.append(starts, len(doc_idx)).astype(np.int32)
        yield pa.record_batch(
            {
                "line_id": line_ids.take(nonzero_docs),
                "term_ids": pa.ListArray.from_arrays(offsets, ids[term_idx]),
                "weights": pa.ListArray.from_arrays(offsets, weight),
            }
        )


def vocabulary(corpus: index.Corpus) -> DataFrame:
    """Return each distinct ``term`` with its ``id``, for mapping ids in results back to terms."""
    terms = corpus.forward.select(F.explode("counts.term").alias("term")).distinct()
    return terms.withColumn("id", term_id())
