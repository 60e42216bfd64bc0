"""Posting lists of a corpus, split into rows of bounded size that can be updated individually.

Documents are numbered, and ``DOCS_PER_BLOCK`` consecutive numbers form a block. Each row holds the
``entries`` of one ``term`` in one ``block``, with their count, ``df``, and their highest term
frequency, ``max_tf``, which lets a search prune the row without reading its entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.arrays import prefix_sums, batch_slices
from wordwing.functions.numeric import integer_divide
from wordwing.operators import index
from wordwing.plans.skew import lookup_join

DOCS_PER_BLOCK = 64
BLOCK_KEY = ("term", "block")
# Approximate number of postings that a task converts to block rows per batch.
POSTINGS_AT_ONCE = 200_000

_BLOCK_SCHEMA = (
    "term string, block bigint, df int, max_tf double,"
    " entries array<struct<doc_no: bigint, doc_key: string, tf: double>>"
)


def assign_doc_numbers(forward: DataFrame, last_doc_no: int = -1) -> DataFrame:
    """Add ``doc_no`` to a forward index, starting after the block containing ``last_doc_no``.

    The caller must materialize the result.

    Most terms occur once in a document, so their tf depends only on its maximum term count. Sorting
    by that count clusters similar documents, which keeps a block's ``max_tf`` a tight upper bound.
    """
    first_doc_no = (last_doc_no // DOCS_PER_BLOCK + 1) * DOCS_PER_BLOCK
    sorted_docs = forward.sortWithinPartitions(F.array_max("counts.freq"))
    return sorted_docs.withColumn(
        "doc_no", first_doc_no + F.monotonically_increasing_id()
    )


def block() -> Column:
    """Return the block ID of a document numbered by ``assign_doc_numbers``."""
    return integer_divide("doc_no", F.lit(DOCS_PER_BLOCK)).alias("block")


def _with_block_stats(rows: DataFrame) -> DataFrame:
    stats = F.size("entries").alias("df"), F.array_max("entries.tf").alias("max_tf")
    return rows.select(*BLOCK_KEY, *stats, "entries")


def _group_postings(postings: DataFrame) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("doc_no", "doc_key", "tf")))
    return _with_block_stats(postings.groupBy(*BLOCK_KEY).agg(entries.alias("entries")))


def build(forward: DataFrame) -> DataFrame:
    """Build block rows from a numbered forward index, shuffling documents rather than postings."""
    return build_in_place(forward.repartition(block()).sortWithinPartitions("doc_no"))


def build_in_place(forward: DataFrame) -> DataFrame:
    """Build block rows without a shuffle.

    The forward index must retain the partitioning and order produced by ``assign_doc_numbers``.
    """
    flattened = forward.select("doc_no", "doc_key", "counts.term", "counts.freq")
    return flattened.filter(F.size("term") > 0).mapInArrow(
        _invert_batches, _BLOCK_SCHEMA
    )


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches of documents sorted by ``doc_no`` into block rows.

    The last block of each batch is buffered because it may continue in the next batch.
    """
    buffered = []
    for batch in batches:
        documents = pa.Table.from_batches([*buffered, batch])
        block_ids = documents["doc_no"].to_numpy() // DOCS_PER_BLOCK
        starts = np.unique(block_ids, return_index=True)[1]
        block_sizes = np.add.reduceat(
            pc.list_value_length(documents["term"]).to_numpy(), starts
        )
        for block_slice in batch_slices(block_sizes[:-1], POSTINGS_AT_ONCE):
            yield _build_block_rows(
                documents[starts[block_slice.start] : starts[block_slice.stop]]
            )
        buffered = documents[starts[-1] :].to_batches()
    if buffered:
        yield _build_block_rows(pa.Table.from_batches(buffered))


def _build_block_rows(documents: pa.Table) -> pa.RecordBatch:
    """Build the rows of complete blocks, ordered by block so that repeated IDs compress well."""
    doc_nos, doc_keys, terms, freqs = (
        column.combine_chunks() for column in documents.columns
    )
    lengths = terms.value_lengths().to_numpy()
    freq = freqs.flatten().to_numpy()
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    encoded_terms = terms.flatten().dictionary_encode()
    tf = (
        0.5 + 0.5 * freq / np.maximum.reduceat(freq, prefix_sums(lengths)[:-1])[doc_idx]
    )
    block_ids, block_idx = np.unique_inverse(doc_nos.to_numpy() // DOCS_PER_BLOCK)
    key = block_idx[doc_idx] << 32 | encoded_terms.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    doc_idx = doc_idx[order]
    tf = tf[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    offsets = np.append(starts, len(key)).astype(np.int32)
    entries = [doc_nos.take(doc_idx), doc_keys.take(doc_idx), tf]
    return pa.record_batch(
        {
            "term": encoded_terms.dictionary.take(key[starts] & 0xFFFFFFFF),
            "block": block_ids[key[starts] >> 32],
            "df": np.diff(offsets),
            "max_tf": np.maximum.reduceat(tf, starts),
            "entries": pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(entries, ["doc_no", "doc_key", "tf"]),
            ),
        }
    )


def build_for_terms(terms: DataFrame, forward: DataFrame) -> DataFrame:
    """Build block rows for distinct ``terms``. If there are few, only their postings are shuffled."""
    return _group_postings(
        lookup_join(index.postings(forward.select("*", block())), terms, ["term"])
    )


def find_inconsistent_terms(rows: DataFrame, forward: DataFrame) -> DataFrame:
    """Return terms whose block rows don't match the forward index, with their posting counts.

    Each task emits only counts and a checksum per term, so no postings are shuffled. Matching
    entries cancel out in the XOR checksum. An incorrect ``df`` or ``max_tf`` is also reported.
    """
    stats = F.struct(
        F.size("entries").alias("df"), F.array_max("entries.tf").alias("max_tf")
    )
    is_valid = (F.struct("df", "max_tf").eqNullSafe(stats) & (F.col("df") > 0)).alias(
        "sound"
    )
    stored = rows.select(
        *BLOCK_KEY, is_valid, F.inline_outer("entries"), F.lit(True).alias("stored")
    )
    expected = index.postings(forward.select("*", block())).withColumn(
        "stored", F.lit(False)
    )
    totals = (
        stored.unionByName(expected, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.count_if("stored").alias("n_stored"),
            F.count_if(~F.col("stored")).alias("n_expected"),
            F.count_if("sound").alias("n_sound"),
            F.bit_xor(F.xxhash64("block", "doc_no", "doc_key", "tf")).alias("checksum"),
        )
    )
    inconsistent = totals.filter(
        "n_stored != n_expected OR n_sound != n_stored OR checksum != 0"
    )
    return inconsistent.select("term", "n_stored", "n_expected")


def get_block_keys(forward: DataFrame) -> DataFrame:
    """Return the keys of the block rows that reference any of the given numbered documents."""
    return forward.select(F.explode("counts.term").alias("term"), block())


def group_by_block(documents: DataFrame) -> DataFrame:
    """Group numbered documents by ``block``, collecting their numbers into ``doc_nos``."""
    return documents.groupBy(block()).agg(F.collect_list("doc_no").alias("doc_nos"))


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Remove the documents in ``gone``, a ``group_by_block`` result. Rows may be left empty."""
    has_deletes = F.arrays_overlap("entries.doc_no", "doc_nos")
    remaining = F.filter(
        "entries", lambda entry: ~F.array_contains("doc_nos", entry.doc_no)
    )
    entries = F.when(has_deletes, remaining).otherwise(F.col("entries"))
    return _with_block_stats(
        rows.join(gone, "block", "left").withColumn("entries", entries)
    )


def term_totals(rows: DataFrame, k: int) -> DataFrame:
    """Compute each term's ``df``, ``n_blocks``, ``max_tf`` and k-th highest tf, ``kth_tf``.

    ``kth_tf`` is null for terms with fewer than ``k`` postings. A term has few distinct tf values,
    so counting them avoids sorting the postings.
    """
    by_tf_desc = Window.partitionBy("term").orderBy(F.desc("tf"))
    return (
        rows.select("term", F.posexplode("entries.tf").alias("place", "tf"))
        .groupBy("term", "tf")
        .agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("n_blocks"))
        .withColumn("reached", F.sum("n").over(by_tf_desc))
        .groupBy("term")
        .agg(
            F.sum("n").alias("df"),
            F.sum("n_blocks").alias("n_blocks"),
            F.max("tf").alias("max_tf"),
            F.max(F.when(F.col("reached") >= k, F.col("tf"))).alias("kth_tf"),
        )
    )


def postings(rows: DataFrame) -> DataFrame:
    """Explode block rows into one row per posting, with ``term``, ``doc_key`` and ``tf``."""
    return rows.select("term", F.inline("entries")).drop("doc_no")
