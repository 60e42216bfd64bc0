"""Count n-grams across a corpus and join the counts back to every occurrence.

A corpus has about as many distinct long n-grams as words, so one Spark row per n-gram would be
several times the size of the text. Instead, n-grams are shuffled as 64-bit keys packed in *chunks*.
The corpus is split into *blocks* of whole documents and the key space into *buckets* of equal hash
ranges; a chunk is one row holding the distinct keys of one block in one bucket. Grouping chunks by
bucket builds the count table. Probing that table with the chunks yields *lookup results*, the
counts in key order. Cogrouping those results with the blocks attaches a count to every n-gram.

Each block emits a key once, however frequent it is, and a task only needs to hold the distinct keys
of its bucket, regardless of the number of blocks. Buckets are sized from the number of keys and
processed in several passes, so only a fraction of the keys is in shuffle files at a time.
Chunks shrink as the corpus and its bucket count grow, down to one row per key in the worst case.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import integer_divide
from wordwing.llm import tokens
from wordwing.llm.packing import pack_counts, pack_keys, unpack_counts, unpack_keys
from wordwing.llm.tokens import RaggedArray
from wordwing.plans import limits
from wordwing.plans.shards import ShardHandler, probe_shards
from wordwing.plans.workspace import Workspace

_BLOCK_SCHEMA = (
    "doc_ids binary, offsets binary, vocabulary binary, words binary, n_words bigint"
)
_SHUFFLE_CHUNK_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_COUNTS_SCHEMA = "bucket bigint, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "block bigint, bucket bigint, counts binary"


@dataclass(frozen=True)
class CountTable:
    """N-gram counts with one row per hash ``bucket``: packed, sorted ``keys`` and ``counts``."""

    buckets: DataFrame
    n_buckets: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents with their hashed words and a count for each n-gram.

    ``counts`` is ordered by n-gram width, then by ``words.window_starts``.
    ``kinds`` holds an integer id per n-gram in the same order; equal n-grams share an id.
    """

    doc_ids: np.ndarray
    words: RaggedArray
    kinds: np.ndarray
    counts: np.ndarray


class Ngrams:
    """All n-grams of the given ``widths`` in ``texts`` (``doc_id`` and a non-null ``text``)."""

    def __init__(self, texts: DataFrame, widths: tuple[int, ...], scratch: Workspace):
        blocks = texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA)
        self._blocks, metrics = scratch.save_and_measure(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            words=F.sum("n_words"),
            blocks=F.count("*"),
        )
        self._widths, self._work = widths, scratch
        self.n_words = metrics["words"]
        self._n_blocks = metrics["blocks"]
        self._n_buckets = limits.tasks_for(
            texts.sparkSession, self.n_words * len(widths)
        )
        self._n_passes = max(len(widths), 2)

    def count_table(self) -> CountTable:
        """Count the occurrences of each n-gram."""

        def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for chunks in batches:
                buffer.append(chunks.select(["bucket", "keys", "counts"]))
                if sum(batch.nbytes for batch in buffer) > 2 * buffer[0].nbytes:
                    buffer = [_merge_chunks(buffer)]
            yield _merge_chunks(buffer)

        def build_pass(pass_index: int) -> DataFrame:
            chunks = self._parcels(self._n_buckets, pass_index)
            return chunks.groupBy("bucket").applyInArrow(count_bucket, _COUNTS_SCHEMA)

        return CountTable(self._in_passes(build_pass), self._n_buckets)

    def join_counts(self, table: CountTable) -> DataFrame:
        """Look up each n-gram in ``table``, which may be from another corpus; misses count as 0."""
        all_buckets = table.buckets.sparkSession.range(table.n_buckets)
        buckets = table.buckets.union(all_buckets.select("id", F.lit(b""), F.lit(b"")))
        shard = integer_divide("bucket", F.lit(self._n_passes)).alias("shard")

        def load_shard(bucket: pa.RecordBatch) -> ShardHandler:
            lookup_counts = _make_count_lookup(*_sum_counts_by_key(pa.table(bucket)))
            return lambda chunks: iter(lookup_counts(pa.table(chunks)).to_batches())

        def build_pass(pass_index: int) -> DataFrame:
            chunks = (
                self._parcels(table.n_buckets, pass_index)
                .drop("counts")
                .select("*", shard)
            )
            counts = buckets.filter(
                F.col("bucket") % self._n_passes == pass_index
            ).select("*", shard)
            n_shards = table.n_buckets // self._n_passes + 1
            return probe_shards(
                counts, chunks, n_shards, load_shard, _LOOKUP_RESULT_SCHEMA
            )

        return self._in_passes(build_pass)

    def own_counts(self) -> DataFrame:
        """Compute ``join_counts(count_table())``, in one shuffle instead of two when possible.

        A bucket has at most one chunk per block. If that many rows fit in a task, each bucket is
        counted and joined in the same task.
        """
        if self._n_blocks > limits.rows_per_task(self._blocks.sparkSession):
            return self.join_counts(self.count_table())

        def count_and_lookup(chunks: pa.Table) -> pa.Table:
            return _make_count_lookup(*_sum_counts_by_key(chunks))(chunks)

        def build_pass(pass_index: int) -> DataFrame:
            chunks = self._parcels(self._n_buckets, pass_index)
            return chunks.groupBy("bucket").applyInArrow(
                count_and_lookup, _LOOKUP_RESULT_SCHEMA
            )

        return self._in_passes(build_pass)

    def map_counted(
        self,
        lookup_results: DataFrame,
        transform: Callable[[CountedBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``lookup_results`` with their blocks and apply ``transform`` to each block."""
        widths = self._widths

        def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            words = _decode_block(block)
            _, ngram_ids = np.unique(_ngram_keys(words, widths), return_inverse=True)
            counts = unpack_counts(block_results.sort_by("bucket")["counts"])[ngram_ids]
            return transform(
                CountedBlock(
                    _decompress_array(block["doc_ids"]), words, ngram_ids, counts
                )
            )

        blocks = self._blocks.groupBy("block")
        return blocks.cogroup(lookup_results.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def _in_passes(self, build_pass: Callable[[int], DataFrame]) -> DataFrame:
        pass_dfs = [
            self._work.save(build_pass(pass_index))
            for pass_index in range(self._n_passes)
        ]
        return reduce(DataFrame.unionByName, pass_dfs)

    def _parcels(self, n_buckets: int, pass_index: int) -> DataFrame:
        """Explode the blocks into the shuffle chunks for one pass, with per-block key counts."""
        widths, n_passes = self._widths, self._n_passes

        def assign_buckets(keys: np.ndarray) -> np.ndarray:
            return ((keys >> 32) * n_buckets >> 32).astype(np.uint32)

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                keys = _ngram_keys(_decode_block(block), widths)
                keys = keys[assign_buckets(keys) % n_passes == pass_index]
                keys, counts = np.unique(keys, return_counts=True)
                buckets = assign_buckets(keys).astype(np.int64)
                starts = tokens.find_run_starts(buckets)
                offsets = np.append(starts, len(keys))
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"][0], len(starts)),
                        "bucket": buckets[starts],
                        "keys": pack_keys(keys, offsets),
                        "counts": pack_counts(counts, offsets),
                    }
                )

        return self._blocks.mapInArrow(explode_blocks, _SHUFFLE_CHUNK_SCHEMA)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tokens.iter_text_blocks(batches):
        words = tokens.split_words(block["text"])
        yield pa.record_batch(
            {
                "doc_ids": [_compress_array(block["doc_id"].to_numpy())],
                "offsets": [_compress_array(words.offsets)],
                "vocabulary": [_compress_array(tokens.string_hashes(words.vocabulary))],
                "words": [_compress_array(words.values)],
                "n_words": [len(words.values)],
            }
        )


def _decode_block(block: pa.Table | pa.RecordBatch) -> RaggedArray:
    hashes = _decompress_array(block["vocabulary"], np.uint64)[
        _decompress_array(block["words"], np.int32)
    ]
    return RaggedArray(hashes, _decompress_array(block["offsets"]))


def _ngram_keys(words: RaggedArray, widths: tuple[int, ...]) -> np.ndarray:
    return np.concatenate([tokens.ngram_hashes(words, width) for width in widths])


def _sum_counts_by_key(chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in a bucket's chunks and their total counts."""
    keys = unpack_keys(chunks["keys"]).values
    order = np.argsort(keys)
    starts = tokens.find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(
        unpack_counts(chunks["counts"])[order], starts
    )


def _merge_chunks(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge the chunks of one bucket into a single chunk."""
    keys, counts = _sum_counts_by_key(pa.Table.from_batches(chunks))
    offsets = np.array([0, len(keys)])
    columns = [
        chunks[0]["bucket"].take([0]),
        pack_keys(keys, offsets),
        pack_counts(counts, offsets),
    ]
    return pa.record_batch(columns, schema=chunks[0].schema)


def _make_count_lookup(
    keys: np.ndarray, counts: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that replaces each chunk's keys with ``counts``; ``keys`` must be sorted."""
    keys, counts = np.append(keys, ~np.uint64(0)), np.append(counts, 0)

    def lookup_counts(chunks: pa.Table) -> pa.Table:
        probe_keys = unpack_keys(chunks["keys"])
        indices = np.searchsorted(keys, probe_keys.values)
        packed_counts = pack_counts(
            counts[indices] * (keys[indices] == probe_keys.values), probe_keys.offsets
        )
        return chunks.select(["block", "bucket"]).append_column("counts", packed_counts)

    return lookup_counts


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _decompress_array(blobs, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(
        b"".join(zstandard.decompress(blob.as_py()) for blob in blobs), dtype
    )
