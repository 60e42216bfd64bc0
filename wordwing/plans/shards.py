"""Run any number of queries against a sharded index."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANY_SHARDS = 25

ShardHandler = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def first_pass_shard_count(n_shards: int) -> int:
    """Return how many shards a top-k search scans first to set a pruning threshold for the rest.

    With few shards, a second pass costs more than it saves, so all are scanned in the first.
    """
    return math.isqrt(n_shards) if n_shards >= MANY_SHARDS else n_shards


def _drain_batches(chunks: list[pa.Array]) -> pa.RecordBatch:
    """Concatenate a shard's buffered chunks and release them, so it is not held in memory twice."""
    batch = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunks))
    chunks.clear()
    pa.default_memory_pool().release_unused()
    return batch


def probe_shards(
    index: DataFrame,
    queries: DataFrame,
    n_shards: int,
    load: Callable[[pa.RecordBatch], ShardHandler],
    schema: str,
) -> DataFrame:
    """Load one ``shard`` of ``index`` per task, then process that shard's queries in batches.

    Shard ids are zero-based. ``load`` receives all rows of a shard and returns a handler for query
    batches. The index is shuffled once regardless of the number of queries, and only the shard has
    to fit in memory. Queries against an empty shard produce no output.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("shard", F.struct(*df.drop("shard").columns).alias(name))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, handler = [], None
        for batch in batches:
            if len(entries := batch["entry"].drop_null()):
                chunks.append(entries)
            if (chunks or handler) and len(query_rows := batch["question"].drop_null()):
                handler = handler or load(_drain_batches(chunks))
                yield from handler(pa.RecordBatch.from_struct_array(query_rows))

    combined = pack_as_struct(index, "entry").unionByName(
        pack_as_struct(queries, "question"), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(n_shards, F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions(F.col("entry").isNull()).mapInArrow(
        process_partition, schema
    )
