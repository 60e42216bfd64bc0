"""A sparse document-term matrix with blockwise multiplication.

Documents are packed into blocks without a shuffle, and blocks with adjacent line ids are grouped
into partitions of bounded size. The dense operand of a product is a DataFrame with one row, ``id``
and ``vector``, per term or per document. Each partition receives only the rows it needs and
processes its blocks in NumPy. No dense operand is ever collected or broadcast, and frequent terms
cause no skew because each term is sent once per partition. Terms specific to one source or language
are sent only to the partitions that contain its lines.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import (
    padded_batches,
    prefix_sums,
    batch_slices,
    to_list_array,
    to_matrix,
)
from wordwing.operators.vectors import ENTRIES_PER_ROW
from wordwing.plans import limits
from wordwing.plans.ordering import assign_balanced_partitions
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import join_on_unique_keys

VECTOR_SCHEMA = "id bigint, vector array<double>"
# Packed entries counted as one row for sizing. Larger partitions shuffle fewer term vectors.
PACKED_ENTRIES_PER_ROW = 24
MIN_PARTITIONS = 4
# Approximate entries per block, and per multiplication batch (small enough for the CPU cache).
ENTRIES_PER_BLOCK = 500_000
ENTRY_BATCH_SIZE = 8192


class SparseBlock(NamedTuple):
    """CSR-style block with ``lengths`` entries per document. ``columns`` index ``term_ids``."""

    line_ids: np.ndarray
    lengths: np.ndarray
    term_ids: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def by_document(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of documents as row indices, column indices and zero-padded weights."""
        for rows, entries, mask in padded_batches(self.lengths, ENTRY_BATCH_SIZE):
            yield rows, self.columns[entries], self.weights[entries] * mask

    def by_term(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of terms as column indices, row indices and zero-padded weights."""
        order = np.argsort(self.columns)
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)[order]
        weights = self.weights[order]
        for columns, entries, mask in padded_batches(
            np.bincount(self.columns), ENTRY_BATCH_SIZE
        ):
            yield columns, rows[entries], weights[entries] * mask

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the block by a dense matrix with one row per term."""
        return _sparse_dense_product(
            self.by_document(), term_vectors, len(self.line_ids)
        )

    def transposed_times(self, doc_vectors: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by a dense matrix with one row per document."""
        return _sparse_dense_product(self.by_term(), doc_vectors, len(self.term_ids))


BlockTransform = Callable[[SparseBlock, np.ndarray], np.ndarray]

_BLOCKS_SCHEMA = (
    "size bigint, line_ids array<bigint>, lengths array<int>, term_ids array<bigint>,"
    " columns binary, weights binary"
)


def _sparse_dense_product(
    batches: Iterator[tuple[np.ndarray, ...]], dense: np.ndarray, n_rows: int
) -> np.ndarray:
    result = np.empty((n_rows, dense.shape[1]))
    for output_rows, input_rows, weights in batches:
        result[output_rows] = (weights[:, None] @ dense.take(input_rows, axis=0))[:, 0]
    return result


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack document vectors into sparse blocks, one row per block."""
    for batch in batches:
        lengths = batch["term_ids"].value_lengths().to_numpy()
        for doc_slice in batch_slices(lengths, ENTRIES_PER_BLOCK):
            documents = batch[doc_slice]
            term_ids, columns = np.unique_inverse(
                documents["term_ids"].flatten().to_numpy()
            )
            yield pa.record_batch(
                {
                    "size": [len(columns)],
                    "line_ids": to_list_array(documents["line_id"].to_numpy()[None]),
                    "lengths": to_list_array(lengths[None, doc_slice]),
                    "term_ids": to_list_array(term_ids[None]),
                    "columns": [columns.astype(np.int32).tobytes()],
                    "weights": [documents["weights"].flatten().to_numpy().tobytes()],
                }
            )


def _unpack_blocks(blocks: pa.Table) -> Iterator[SparseBlock]:
    for *list_fields, columns, weights in zip(
        *(blocks[name] for name in SparseBlock._fields)
    ):
        yield SparseBlock(
            *(field.values.to_numpy() for field in list_fields),
            np.frombuffer(columns.as_buffer(), np.int32),
            np.frombuffer(weights.as_buffer(), np.float64),
        )


def to_vector_table(ids: np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Convert a matrix and its row ids to an Arrow table matching ``VECTOR_SCHEMA``."""
    return pa.table({"id": ids, "vector": to_list_array(matrix)})


@dataclass(frozen=True)
class TermMatrix:
    """Packed ``blocks`` with their partition id ``part``, and ``routes`` from terms to partitions."""

    blocks: DataFrame
    routes: DataFrame
    n_parts: int
    n_documents: int
    n_entries: int
    n_routes: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "TermMatrix":
        """Checkpoint and partition document vectors, e.g. from ``vectors.build_unit_vectors``."""
        packed, metrics = materialize_and_measure(
            vectors.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            ),
            documents=F.sum(F.size("line_ids")),
            entries=F.sum("size"),
        )
        partition_size = PACKED_ENTRIES_PER_ROW * limits.rows_per_task(
            vectors.sparkSession
        )
        n_parts = max(metrics["entries"] // partition_size + 1, MIN_PARTITIONS)
        block_sizes = packed.select(
            F.array_min("line_ids").alias("first"), "block", "size"
        )
        assignments = assign_balanced_partitions(
            block_sizes, ["first", "block"], n_parts, "part"
        )
        blocks = join_on_unique_keys(packed, assignments, ["block"], "inner").select(
            "part", *SparseBlock._fields
        )
        routes, route_metrics = materialize_and_measure(
            blocks.select(F.explode("term_ids").alias("id"), "part").distinct(),
            n=F.count("*"),
        )
        return cls(
            blocks,
            routes,
            n_parts,
            metrics["documents"],
            metrics["entries"],
            route_metrics["n"],
        )

    @contextmanager
    def in_place(self) -> Iterator["TermMatrix"]:
        """Yield this matrix with its blocks cached by partition, so products do not shuffle them.

        Partitions lost with an executor are recomputed from the checkpoint.
        """
        partitioned = self.blocks.repartitionById(
            self.n_parts, "part"
        ).sortWithinPartitions("part")
        try:
            # Spark only knows a cache's partitioning once the cache is materialized.
            partitioned.persist().count()
            yield replace(self, blocks=partitioned)
        finally:
            partitioned.unpersist()

    @property
    def documents(self) -> DataFrame:
        """The ``line_id`` of every document."""
        return self.blocks.select(F.explode("line_ids").alias("line_id"))

    def spread(self, df: DataFrame) -> DataFrame:
        """Hash-partition rows by document ``id`` across all cores, in a deterministic order."""
        n_tasks = limits.tasks_for(df.sparkSession, self.n_entries // ENTRIES_PER_ROW)
        partition_id = F.pmod(F.xxhash64("id"), F.lit(n_tasks)).cast("int")
        return df.repartitionById(n_tasks, partition_id).sortWithinPartitions("id")

    def to_documents(
        self,
        term_vectors: DataFrame,
        width: int,
        block_fn: BlockTransform = SparseBlock.times,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and its term vectors, returning a vector per document."""
        return self._per_part(
            self._routed(term_vectors), width, block_fn, "term_ids", "line_ids"
        )

    def to_terms(
        self, term_vectors: DataFrame, width: int, block_fn: BlockTransform
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and its term vectors, and sum the results by term."""
        return self.to_addressed_terms(term_vectors, width, block_fn).drop("parts")

    def to_addressed_terms(
        self, term_vectors: DataFrame, width: int, block_fn: BlockTransform
    ) -> DataFrame:
        """Like ``to_terms``, but keep each term's ``parts`` so the next product can skip a join."""
        partial_sums = self._per_part(
            self._routed(term_vectors), width, block_fn, "term_ids", "term_ids"
        )
        return self._add_up(partial_sums, width)

    def transposed_times(self, doc_vectors: DataFrame, width: int) -> DataFrame:
        """Multiply the transposed matrix by document vectors, returning a vector per term."""
        routed = self._dealt(self._homes().join(doc_vectors.hint("merge"), "id"))
        return self._summed_by_term(routed, width).drop("parts")

    def transposed_times_formula(self, vector: Column, width: int) -> DataFrame:
        """Like ``transposed_times``, for a ``vector`` expression over the document ``id``.

        The vectors are computed alongside their blocks to avoid a shuffle. Keeps ``parts``.
        """
        return self._summed_by_term(self._homes().withColumn("vector", vector), width)

    def _homes(self) -> DataFrame:
        return self.blocks.select(F.explode("line_ids").alias("id"), "part")

    def _summed_by_term(self, routed: DataFrame, width: int) -> DataFrame:
        partial_sums = self._per_part(
            routed, width, SparseBlock.transposed_times, "line_ids", "term_ids"
        )
        return self._add_up(partial_sums, width)

    def _routed(self, term_vectors: DataFrame) -> DataFrame:
        if "parts" in term_vectors.columns:
            return self._dealt(
                term_vectors.select("id", F.explode("parts").alias("part"), "vector")
            )
        return self._dealt(self.routes.join(term_vectors.hint("merge"), "id"))

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_parts, "part")

    def _add_up(self, partial_sums: DataFrame, width: int) -> DataFrame:
        """Sum each term's vectors across its ``parts``, in tasks of bounded size.

        A partition emits each term once, so a map-side combine would gain nothing.
        """
        n_tasks = limits.task_count_for_bytes(
            partial_sums.sparkSession, self.n_routes * width * 8
        )
        by_term = partial_sums.repartition(n_tasks, "id")
        return by_term.mapInArrow(
            partial(_sum_by_id, width), f"{VECTOR_SCHEMA}, parts array<int>"
        )

    def _per_part(
        self,
        routed: DataFrame,
        width: int,
        block_fn: BlockTransform,
        input_field: str,
        output_field: str,
    ) -> DataFrame:
        """Apply ``block_fn`` per partition. The named block fields hold its input and output ids."""

        def process_partition(packed: pa.Table, vectors: pa.Table) -> pa.Table:
            blocks = list(_unpack_blocks(packed))
            input_ids, output_ids = (
                np.unique(np.concatenate([getattr(block, field) for block in blocks]))
                for field in (input_field, output_field)
            )
            dense = np.zeros((len(input_ids), width))
            total = np.zeros((len(output_ids), width))
            for batch in vectors.to_batches():
                dense[np.searchsorted(input_ids, batch["id"])] = to_matrix(
                    batch["vector"], width
                )
            for block in blocks:
                block_input = dense[
                    np.searchsorted(input_ids, getattr(block, input_field))
                ]
                total[
                    np.searchsorted(output_ids, getattr(block, output_field))
                ] += block_fn(block, block_input)
            partition_ids = pa.repeat(packed["part"][0], len(output_ids))
            table = to_vector_table(output_ids, total).append_column(
                "part", partition_ids
            )
            return pa.Table.from_batches(table.to_batches(ENTRY_BATCH_SIZE))

        # Rename the key so that Spark can disambiguate the two sides of the cogroup.
        vectors = routed.withColumnRenamed("part", "task")
        cogrouped = self.blocks.groupBy("part").cogroup(vectors.groupBy("task"))
        return cogrouped.applyInArrow(process_partition, f"{VECTOR_SCHEMA}, part int")


def _sum_by_id(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each id's vectors in partition order, so that results are bitwise reproducible."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    ids = table["id"].to_numpy()
    partition_ids = table["part"].to_numpy()
    vectors = to_matrix(table["vector"], width)
    order = np.lexsort([partition_ids, ids])
    ids, counts = np.unique(ids, return_counts=True)
    starts = prefix_sums(counts)
    for id_slice in batch_slices(counts, ENTRY_BATCH_SIZE):
        row_indices = order[starts[id_slice.start] : starts[id_slice.stop]]
        offsets = prefix_sums(counts[id_slice]).astype(np.int32)
        yield pa.record_batch(
            {
                "id": ids[id_slice],
                "vector": to_list_array(
                    np.add.reduceat(vectors[row_indices], offsets[:-1])
                ),
                "parts": pa.ListArray.from_arrays(offsets, partition_ids[row_indices]),
            }
        )


def aggregate_matrix(
    vectors: DataFrame, width: int, agg_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``agg_fn`` over batches of rows into a small array, e.g. the Gram matrix ``m.T @ m``."""
    zero_value = agg_fn(np.zeros((0, width)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (agg_fn(to_matrix(batch["vector"], width)) for batch in batches), zero_value
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    result = zero_value.copy()
    for cell, value in cells.groupBy("cell").sum("value").collect():
        result.flat[cell] = value
    return result


def transform(vectors: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    """Multiply every vector by a small local matrix."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = to_matrix(batch["vector"], len(local_matrix)) @ local_matrix
            yield pa.record_batch({"id": batch["id"], "vector": to_list_array(product)})

    return vectors.mapInArrow(multiply_partition, VECTOR_SCHEMA)
