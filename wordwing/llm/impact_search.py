"""Exact top-k inner product search on an impact-ordered index (Anh and Moffat, 2006).

Vectors are dealt over *shards* of bounded size. In a shard, the postings of one dimension with the
same quantised *impact* form a *segment*. A query takes segments by descending weight times impact,
score at a time, and adds up an upper bound of each vector's score. The exact scores of the leaders
give a lower bound of the k-th score. Once the unread segments provably cannot lift more than a few
vectors to that bound, those few are scored exactly.

Each shard goes to a task of its own once, and the queries stream past it in batches. Where shards
are many, a few are searched first, and each query's k-th score in those is the bound with which it
comes to the others, so that they give out little.

Vectors are arrays of integers; see ``quantise``. One that is null or holds a null takes no part,
and a shorter one goes on with zeros. Ids follow ``corpus.one_row_per_id``; other columns are
ignored. A score that 64 bits cannot hold is an error. No vectors, or no queries, give no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.llm.corpus import deduplicate_by_id
from wordwing.plans import limits
from wordwing.plans.ordering import top_per_group
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.shards import ShardHandler, first_pass_shard_count, probe_shards

# Impacts are logarithmic, so that they need no scale: this many steps for each doubling.
_IMPACTS_PER_OCTAVE = 4
# The proof is tried after these shares of a shard's postings.
_PRUNING_CHECKPOINTS = (0.1, 0.5, 0.8, 0.9)
# It must rule out all but this share of the shard, beside the k best.
_RESCORE_FRACTION = 0.05

_NO_THRESHOLD = -(2**63)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class ImpactIndex:
    """The ``vectors`` with their ``shard``, and a row for each of the shards' ``segments``."""

    vectors: DataFrame
    segments: DataFrame
    n_shards: int


def quantise(embedding: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as a double; null where it is not finite."""

    def whole(component: Column) -> Column:
        x = component.cast("double")
        return F.when(F.abs(x) < float("inf"), F.floor(x * scale))

    return F.transform(embedding, whole)


def build_index(vectors: DataFrame) -> ImpactIndex:
    """Index all rows of ``vec_id`` and ``vector``."""
    vectors, size = materialize_and_measure(
        _filter_valid_vectors(vectors, "vec_id"),
        cells=F.count("*") * F.max(F.size("vector") + 1),
    )
    n_shards = limits.tasks_for(vectors.sparkSession, size["cells"])
    vectors = vectors.withColumn("shard", F.pmod(F.hash("id"), F.lit(n_shards)))
    value = F.col("value").cast("double")
    impact = F.signum(value) * (1 + F.floor(F.log2(F.abs(value)) * _IMPACTS_PER_OCTAVE))
    segments = (
        vectors.repartition(n_shards, "shard")
        .select("shard", "id", F.posexplode("vector").alias("dimension", "value"))
        .filter("value <> 0")
        .groupBy("shard", "dimension", impact.cast("int").alias("impact"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.collect_list("id").alias("postings"),
        )
    )
    return ImpactIndex(vectors, materialize(segments), n_shards)


def search(
    index: ImpactIndex, queries: DataFrame, k: int = 10, skip_own: bool = False
) -> DataFrame:
    """The ``k`` highest inner products for each row of ``query_id`` and ``vector``; all if fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    With ``skip_own``, the vector that has a query's own id is not among its candidates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries = materialize(_filter_valid_vectors(queries, "query_id"))
    entries = index.vectors.unionByName(index.segments, allowMissingColumns=True)

    def hits_in(first: int, end: int, asking: DataFrame) -> DataFrame:
        hits = probe_shards(
            entries.filter(F.col("shard").between(first, end - 1)),
            asking.withColumn(
                "shard", F.explode(F.sequence(F.lit(first), F.lit(end - 1)))
            ),
            end,
            partial(_load_shard, k=k + skip_own),
            _HITS_SCHEMA,
        )
        return hits.filter("query_id <> vec_id") if skip_own else hits

    def best(hits: DataFrame) -> DataFrame:
        return top_per_group(hits, ["query_id"], [F.col("score").desc(), "vec_id"], k)

    n_ahead = first_pass_shard_count(index.n_shards)
    found = best(hits_in(0, n_ahead, queries.withColumn("floor", F.lit(_NO_THRESHOLD))))
    if n_ahead < index.n_shards:
        found = materialize(found)
        floors = (
            found.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        further = hits_in(
            n_ahead, index.n_shards, queries.join(floors.hint("merge"), "id", "left")
        )
        found = best(found.drop("rank").unionByName(further))
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _load_shard(entries: pa.RecordBatch, k: int) -> ShardHandler:
    vectors, segments = (
        entries.filter(entries[name].is_valid()) for name in ("id", "postings")
    )
    matrix = _to_dense_matrix(vectors["vector"])
    shard = Shard(vectors["id"].to_numpy(), matrix, pa.table(segments))

    def answer(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        asked = _to_dense_matrix(queries["vector"], matrix.shape[1])
        hits = []
        floors = queries["floor"].fill_null(_NO_THRESHOLD).to_pylist()
        for query_id, query, floor in zip(queries["id"].to_pylist(), asked, floors):
            found, scores, _ = shard.top(query, k, floor)
            hits.append(np.column_stack([np.full_like(found, query_id), found, scores]))
        yield pa.record_batch(
            list(np.concatenate(hits).T), ["query_id", "vec_id", "score"]
        )

    return answer


class Shard:
    """One shard of the index, as a task holds it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: pa.Table):
        order = np.argsort(ids)
        postings = segments["postings"].combine_chunks()
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._dimensions = segments["dimension"].to_numpy()
        self._low, self._high = (
            segments[end].to_numpy().astype(float) for end in ("low", "high")
        )
        self._sizes = postings.value_lengths().to_numpy()
        rows = np.searchsorted(self._ids, postings.flatten().to_numpy())
        self._postings = np.split(rows, np.cumsum(self._sizes)[:-1])
        self._largest = np.abs(vectors.astype(float)).max(axis=0, initial=0)

    def top(
        self, query: np.ndarray, k: int, floor: int = _NO_THRESHOLD
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The ids and scores of the ``k`` best that reach ``floor``, and the postings read."""
        reach = np.abs(query.astype(float)) @ self._largest
        possible, n_read = np.arange(len(self._ids)), 0
        if len(possible) > k and reach:
            possible, n_read = self._possible_members(
                query.astype(float), k, floor, reach * 1e-9
            )
        exact = query if reach < 2**62 else query.astype(object)
        scores = (self._vectors[possible] @ exact).astype(np.int64)
        best = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores >= floor))
        ]
        return self._ids[possible[best]], scores[best], n_read

    def _possible_members(
        self, query: np.ndarray, k: int, floor: float, rounding: float
    ):
        """Read segments until few vectors are left that no proof excludes from the ``k`` best."""
        ends = query[self._dimensions] * np.stack([self._low, self._high])
        gains = ends.max(axis=0)
        impacts = np.abs(ends).max(axis=0)
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        n_read = np.cumsum(self._sizes[order])
        stops = np.searchsorted(n_read, n_read[-1] * np.array(_PRUNING_CHECKPOINTS))

        ceilings = np.zeros(len(self._ids))
        for start, stop in pairwise(np.unique([0, *stops, len(order)])):
            read, unread = order[start:stop], order[stop:]
            rows = np.concatenate(
                [self._postings[segment] for segment in read.tolist()]
            )
            ceilings += np.bincount(
                rows, np.repeat(gains[read], self._sizes[read]), len(ceilings)
            )

            # A vector has one posting per dimension, so it gains at most the best unread of each.
            to_come = np.zeros(len(query))
            np.maximum.at(to_come, self._dimensions[unread], gains[unread])
            floor = max(
                floor, (self._vectors[np.argpartition(ceilings, -k)[-k:]] @ query).min()
            )
            possible = np.flatnonzero(ceilings + to_come.sum() + rounding >= floor)
            if len(possible) <= k + _RESCORE_FRACTION * len(ceilings):
                break
        return possible, n_read[stop - 1]


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )
    return deduplicate_by_id(
        vectors.filter(F.forall("vector", F.isnotnull)), "id", "vector"
    )


def _to_dense_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors as rows, filled with zeros or cut to ``width``, which defaults to the longest."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
