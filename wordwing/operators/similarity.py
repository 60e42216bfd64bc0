"""Document similarity search that avoids an all-pairs comparison."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordwing.functions.arrays import prefix_sums, batch_slices, to_list_array
from wordwing.plans import limits
from wordwing.plans.ordering import top_per_group
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import (
    fan_out_join,
    ensure_min_partitions,
    count_rows_per_key,
    lookup_join,
    salted_join,
    max_tile_side,
    join_on_unique_keys,
)

# Maximum number of MinHash values per document. Each LSH band is a small random sample of them.
N_HASHES = 192
# Approximate probability that two unrelated documents collide on one MinHash value.
RANDOM_COLLISION_PROB = 0.015
# Target mean number of false positives per document and band, which determines the band width.
FALSE_POSITIVES_PER_BAND = 0.05
# Number of vector terms or band fingerprints that count as one row when sizing a task.
ENTRIES_PER_ROW = 4


def find_related_documents(top_index: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's ``k`` nearest neighbours by tf-idf dot product over ``top_index``.

    ``top_index`` must be truncated to a few documents per term, which bounds the work per term.
    """
    posting_lists = (
        top_index.filter(F.col("tfidf") > 0)
        .groupBy("term")
        .agg(F.collect_list(F.struct("line_id", "tfidf")).alias("listed"))
        .filter(F.size("listed") > 1)
    )
    # Copy each posting list to its documents so aggregation and ranking need no further shuffle.
    scores = (
        posting_lists.select(F.inline("listed"), "listed")
        .repartition("line_id")
        .select(
            "line_id", "tfidf", F.inline("listed").alias("other_line_id", "other_tfidf")
        )
        .filter(F.col("line_id") != F.col("other_line_id"))
        .groupBy("line_id", "other_line_id")
        .agg(F.sum(F.col("tfidf") * F.col("other_tfidf")).alias("score"))
    )
    top_k = top_per_group(
        scores, ["line_id"], [F.round("score", 6).desc(), "other_line_id"], k
    )
    return top_k.select("line_id", "rank", "other_line_id", "score")


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.7,
    recall: float = 0.97,
    band_width: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Find document pairs whose unit ``vectors`` have a ``cosine`` of at least ``threshold``.

    Candidates come from weighted MinHash LSH and are verified exactly, so there are no false
    positives. A pair at the threshold is found with a probability of about ``recall``, and more
    similar pairs almost always. Identical vectors are deduplicated before the search and expanded
    back to their documents at the end.

    ``band_width`` trades more hashing for fewer false candidates, and by default scales with the
    corpus size. The number of bands is chosen to give the same ``recall`` at every width.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    hashes = F.xxhash64("term_ids", "weights"), F.xxhash64("weights", "term_ids")
    digest = F.unhex(F.format_string("%016x%016x", *hashes))
    vectors = materialize(vectors.withColumn("digest", digest))
    unique_vectors, stats = materialize_and_measure(
        vectors.groupBy("digest", "term_ids", "weights").agg(
            F.min("line_id").alias("id"), F.count("*").alias("n_copies")
        ),
        vectors=F.count("*"),
    )
    bands = choose_bands(
        band_width or choose_band_width(stats["vectors"]), threshold, recall, seed
    )
    similar = _verify_candidates(
        materialize(_find_candidate_pairs(unique_vectors, bands)),
        unique_vectors,
        threshold,
    )
    duplicates = unique_vectors.filter(F.col("n_copies") > 1).select(
        "digest", "digest", F.lit(1.0)
    )
    return _expand_to_document_pairs(
        similar.union(duplicates), vectors.select("digest", "line_id")
    )


def choose_band_width(n_documents: int) -> int:
    """Choose a band width that keeps false candidates proportional to the corpus size."""
    min_width = math.log(FALSE_POSITIVES_PER_BAND / max(n_documents, 1)) / math.log(
        RANDOM_COLLISION_PROB
    )
    return max(2, math.ceil(min_width))


def choose_bands(width: int, threshold: float, recall: float, seed: int) -> np.ndarray:
    """Return the MinHash indices that make up each band, one band per row.

    Two vectors with cosine c collide on a MinHash value with a probability of about c^2 or more.
    """
    band_collision_prob = (0.95 * threshold**2) ** width
    n_bands = math.ceil(math.log1p(-recall) / math.log1p(-band_collision_prob))
    rng = np.random.default_rng(seed)
    return np.stack(
        [rng.choice(N_HASHES, width, replace=False) for _ in range(n_bands)]
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _compute_min_hashes(batch: pa.RecordBatch, hash_indices: np.ndarray) -> np.ndarray:
    """Sample one term per hash index and document, with probability equal to its squared weight.

    Each term gets the same exponential variate in all documents, divided by its squared weight in
    the document. The term with the smallest result is selected (Moulton and Jiang, 2018).
    """
    lengths = batch["term_ids"].value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    term_ids = batch["term_ids"].flatten().to_numpy().view(np.uint64)
    terms, term_indices = np.unique(term_ids, return_inverse=True)
    scales = batch["weights"].flatten().to_numpy() ** -2.0
    index_mask = np.int64((1 << len(terms).bit_length()) - 1)
    signatures = np.zeros((N_HASHES, len(lengths)), np.uint64)
    for row, salt in zip(hash_indices, _splitmix64(hash_indices.astype(np.uint64) + 1)):
        uniform = ((_splitmix64(terms ^ salt) >> np.uint64(12)) + 0.5) / 2.0**52
        variates = (-np.log(uniform))[term_indices] * scales
        # Positive floats sort like their bit patterns; pack the term index into the lowest bits.
        packed = (variates.view(np.int64) & ~index_mask) | term_indices
        signatures[row] = terms[np.minimum.reduceat(packed, starts) & index_mask]
    return signatures


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of vectors by total term count, which a row limit does not bound."""
    for batch in batches:
        lengths = batch["term_ids"].value_lengths().to_numpy()
        for row_slice in batch_slices(lengths, ENTRIES_PER_ROW * limits.ROWS_PER_BATCH):
            yield batch[row_slice]


def _assign_lsh_buckets(
    bands: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's bucket per band, with a two-byte fingerprint of each in ``marks``."""
    for batch in _slice_batches(batches):
        signatures = _compute_min_hashes(batch, np.unique(bands)).T
        buckets = np.arange(len(bands), dtype=np.uint64)
        for hash_indices in bands.T:
            buckets = _splitmix64(buckets ^ signatures[:, hash_indices])
        fingerprints = [row.tobytes() for row in buckets.astype(np.uint16)]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "buckets": to_list_array(buckets.view(np.int64)),
                "marks": fingerprints,
            }
        )


def _find_candidate_pairs(unique_vectors: DataFrame, bands: np.ndarray) -> DataFrame:
    """Return each pair of vectors that shares an LSH bucket once, with the ``tile`` it was found in.

    Large buckets are split into blocks. Each pair of blocks, including self-pairs, forms a tile.
    """
    vectors = ensure_min_partitions(
        unique_vectors.select("id", "term_ids", "weights"), "id"
    )
    schema = "id bigint, buckets array<bigint>, marks binary"
    hashed = materialize(
        vectors.mapInArrow(partial(_assign_lsh_buckets, bands), schema)
    )
    members = hashed.select("id", F.posexplode("buckets").alias("band", "bucket"))
    n_blocks = F.ceil(
        F.col("n_rows") / max(max_tile_side(unique_vectors.sparkSession) // 4, 2)
    )
    bucket_sizes, stats = materialize_and_measure(
        count_rows_per_key(members, ["bucket"])
        .filter("n_rows > 1")
        .withColumn("n_blocks", n_blocks),
        rows=F.sum(F.col("n_rows") * F.col("n_blocks")),
    )
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    other_block = F.col("other_block")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    tiles = (
        lookup_join(members, bucket_sizes, ["bucket"], counted_in="n_rows")
        .join(hashed.select("id", "marks").hint("merge"), "id")
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .select(
            "id",
            "band",
            "marks",
            tile.alias("tile"),
            F.signum(block - other_block).alias("side"),
        )
    )
    return _group_tiles_into_batches(
        tiles, stats["rows"] * len(bands) // ENTRIES_PER_ROW
    ).applyInArrow(_first_collision_pairs, "tile bigint, id bigint, other_id bigint")


def _group_tiles_into_batches(df: DataFrame, estimated_rows: int) -> GroupedData:
    """Group whole tiles into small batches that each task processes sequentially."""
    n_batches = limits.batch_count_for_rows(df.sparkSession, estimated_rows)
    n_tasks = min(n_batches, limits.task_count(df.sparkSession))
    batches = df.withColumn("batch", F.pmod("tile", F.lit(n_batches)).cast("int"))
    return batches.repartitionById(n_tasks, "batch").groupBy("batch")


def _first_collision_pairs(members: pa.Table) -> pa.Table:
    """Return the pairs in each tile whose fingerprints show no collision in an earlier band."""
    members = members.sort_by([("tile", "ascending"), ("side", "ascending")])
    ids, bands, tiles, sides = (
        members[name].to_numpy() for name in ("id", "band", "tile", "side")
    )
    fingerprints = np.frombuffer(
        b"".join(members["marks"].to_pylist()), np.uint16
    ).reshape(len(ids), -1)
    starts = np.searchsorted(tiles, tiles)
    left_counts = prefix_sums(sides < 0)
    rows = np.arange(len(ids))
    ends = np.where(sides == 0, rows, starts + left_counts[rows] - left_counts[starts])
    rows = rows[(sides >= 0) & (starts < ends)]
    matches = [np.empty(0, np.int64)]
    for row, start, end, band in zip(rows, starts[rows], ends[rows], bands[rows]):
        matches.append(
            ids[start:end][
                (fingerprints[start:end, :band] != fingerprints[row, :band]).all(axis=1)
            ]
        )
    rows = np.repeat(rows, [len(other_ids) for other_ids in matches[1:]])
    return pa.table(
        {"tile": tiles[rows], "id": ids[rows], "other_id": np.concatenate(matches)}
    )


def _verify_candidates(
    candidates: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the digest pairs that meet the cosine threshold, shuffling each vector once per tile."""
    both_ids = F.explode(F.array("id", "other_id")).alias("id")
    # Re-alias the column so Spark can disambiguate the two sides of the cogroup.
    tile_members = materialize(
        candidates.select(F.col("tile").alias("tile"), both_ids).distinct()
    )
    candidate_vectors, stats = materialize_and_measure(
        join_on_unique_keys(
            unique_vectors.drop("n_copies"),
            count_rows_per_key(tile_members, ["id"]),
            ["id"],
            "inner",
        ),
        entries=F.sum(F.size("term_ids") * F.col("n_rows")),
    )
    n_rows = stats["entries"] // ENTRIES_PER_ROW + candidates.count()
    pairs = _group_tiles_into_batches(candidates, n_rows)
    vectors = _group_tiles_into_batches(
        salted_join(tile_members, candidate_vectors, ["id"], counts=candidate_vectors),
        n_rows,
    )
    return pairs.cogroup(vectors).applyInArrow(
        lambda pair_batch, vector_batch: _compute_cosines(
            pair_batch, vector_batch, threshold
        ),
        "digest binary, other_digest binary, cosine double",
    )


def _compute_cosines(pairs: pa.Table, vectors: pa.Table, threshold: float) -> pa.Table:
    """Return the pairs that meet ``threshold``, densifying each left vector once for all its pairs."""
    ids, first_rows = np.unique(vectors["id"], return_index=True)
    vectors = vectors.select(["digest", "term_ids", "weights"]).take(first_rows)
    digests, term_ids, weights = (column.combine_chunks() for column in vectors.columns)
    terms, term_indices = np.unique(term_ids.flatten(), return_inverse=True)
    offsets = np.cumsum(term_ids.value_lengths())[:-1]
    term_indices, weights = np.split(term_indices, offsets), np.split(
        weights.flatten().to_numpy(), offsets
    )

    pairs = pairs.sort_by("id")
    left_rows, right_rows = (
        np.searchsorted(ids, pairs[name]) for name in ("id", "other_id")
    )
    dense, cosines = np.zeros(len(terms)), []
    for left, group in groupby(
        zip(left_rows.tolist(), right_rows.tolist()), itemgetter(0)
    ):
        dense[term_indices[left]] = weights[left]
        cosines += [dense[term_indices[right]] @ weights[right] for _, right in group]
        dense[term_indices[left]] = 0
    matches = np.flatnonzero(np.array(cosines) >= threshold)
    columns = [
        digests.take(left_rows[matches]),
        digests.take(right_rows[matches]),
        np.array(cosines)[matches],
    ]
    return pa.table(columns, ["digest", "other_digest", "cosine"])


def _expand_to_document_pairs(vector_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of vector digests into the corresponding document pairs."""
    left_expanded = fan_out_join(members, vector_pairs, ["digest"])
    expanded = fan_out_join(
        members.toDF("other_digest", "other_line_id"), left_expanded, ["other_digest"]
    )
    left_id = F.col("line_id")
    right_id = F.col("other_line_id")
    return expanded.filter(
        (F.col("digest") != F.col("other_digest")) | (left_id < right_id)
    ).select(
        F.least(left_id, right_id).alias("line_id"),
        F.greatest(left_id, right_id).alias("other_line_id"),
        "cosine",
    )
