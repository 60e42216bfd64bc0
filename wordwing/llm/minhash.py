"""Shingling, MinHash signatures, and task-local candidate generation and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordwing.functions.arrays import concat_ranges
from wordwing.llm import tokens

SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>,"
    " marks binary, parities binary"
)

# Per-task batch sizes for comparing pairs and permuting shingles.
_PAIR_BATCH_SIZE = 100_000
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A document is represented as its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are near-duplicates if their
    Jaccard similarity is at least ``percent`` percent. The false negative rate is at most
    ``miss_rate`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent lies in 1 to 100"
            )
        if self.min_matches < 1:
            raise ValueError(
                "too few coordinates to keep this miss rate at this similarity"
            )

    @property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.n_coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = tokens.split_words(pc.ascii_lower(texts)).hashed()
    shingles = tokens.window_hashes(words.values, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                sorted_shingles[tokens.find_run_starts(sorted_shingles)]
            )
        else:
            shingle_sets.append(
                tokens.window_hashes(words.values[start:end], end - start)
            )
    return shingle_sets


def shingle_holders(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each block's shingles with their document frequency ``n`` and a sample ``doc_id``."""
    for block in tokens.iter_text_blocks(batches):
        shingle_sets = compute_shingle_sets(block["text"], rule.shingle_words)
        shingles, first_indices, _, counts = np.unique_all(np.concatenate(shingle_sets))
        doc_ids = np.repeat(block["doc_id"], list(map(len, shingle_sets)))[
            first_indices
        ]
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "doc_id": doc_ids, "n": counts}
        )


def sign(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures from ``doc_id`` and ``text``, following ``SIGNATURES_SCHEMA``.

    ``marks`` holds a one-byte fingerprint of each coordinate. Equal coordinates have equal
    fingerprints, so comparing fingerprints never undercounts matches. ``parities`` is a bitmap in
    which each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    rng = np.random.default_rng(rule.seed)
    multipliers = rng.integers(
        0, 2**64, (rule.n_coordinates, 1), np.uint64
    ) | np.uint64(1)
    for block in tokens.iter_text_blocks(batches):
        shingle_sets = compute_shingle_sets(block["text"], rule.shingle_words)
        signatures = np.full((len(shingle_sets), rule.n_coordinates), ~np.uint64(0))
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        row_starts = np.arange(len(shingle_sets)) * rule.n_coordinates
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": tokens.to_list_array(
                    signatures.view(np.int64).ravel(), row_starts
                ),
                "marks": [
                    marks.tobytes() for marks in (signatures >> 16).astype(np.uint8)
                ],
                "parities": [
                    _build_parity_bitmap(shingles) for shingles in shingle_sets
                ],
            }
        )


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with 2-4 bits per shingle, sized to a power of two to allow XOR folding."""
    n_bits = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def find_candidates_in_tiles(postings: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return the probe-target pairs within each ``tile`` that collide on enough coordinates.

    A tile's postings are sorted by ``component``, nulls first. Each probe scans only the targets
    before its own component, so two components are compared once and none is compared with itself.

    Collision counts cannot separate true matches from pairs just below the threshold, and
    documents sharing a template produce quadratically many such false positives. Pairs that the
    parity bitmaps prove too different are therefore pruned here.
    """
    postings = postings.sort_by(
        [("tile", "ascending"), ("component", "ascending")], null_placement="at_start"
    )
    tiles, doc_ids, sizes = (
        postings[name].to_numpy() for name in ("tile", "doc_id", "n_shingles")
    )
    marks = np.frombuffer(
        b"".join(tokens.to_python_strings(postings["marks"])), np.uint8
    )
    marks = marks.reshape(len(postings), rule.n_coordinates)
    parities = tokens.to_python_strings(postings["parities"])

    candidates = [np.empty((2, 0), np.int64)]
    for pairs in _meetings(postings):
        smaller, larger = np.sort(sizes[pairs], axis=0)
        pairs = _filter_by_collisions(
            pairs[:, 100 * smaller >= rule.percent * larger], marks, rule
        )
        max_distance = (
            (100 - rule.percent) * sizes[pairs].sum(axis=0) // (100 + rule.percent)
        )
        candidates.append(pairs[:, _hamming_distances(pairs, parities) <= max_distance])
    pairs = np.concatenate(candidates, axis=1)
    low, high = np.sort(doc_ids[pairs], axis=0)
    bundles = postings["bundle"].take(pairs[0])
    return pa.table(
        {"high": high, "low": low, "bundle": bundles, "tile": tiles[pairs[0]]}
    )


def _meetings(postings: pa.Table) -> Iterator[np.ndarray]:
    """Yield the pairs to compare in bounded batches, as stacked probe and target row indices."""
    tiles = postings["tile"].to_numpy()
    component = postings["component"]
    tile_starts = tokens.find_run_starts(tiles)
    component_starts = tokens.find_run_starts(
        tiles, component.is_null().to_numpy(), component.fill_null(0).to_numpy()
    )
    probes, targets = (
        np.flatnonzero(postings[role].to_numpy()) for role in ("probes", "targeted")
    )
    target_starts, target_ends = (
        np.searchsorted(targets, starts[np.searchsorted(starts, probes, "right") - 1])
        for starts in (tile_starts, component_starts)
    )
    n_targets = target_ends - target_starts
    batch_starts = tokens.find_run_starts(np.cumsum(n_targets) // _PAIR_BATCH_SIZE)
    for batch in (slice(*bounds) for bounds in pairwise([*batch_starts, len(probes)])):
        batch_targets = targets[concat_ranges(target_starts[batch], n_targets[batch])]
        yield np.stack([np.repeat(probes[batch], n_targets[batch]), batch_targets])


def _filter_by_collisions(
    pairs: np.ndarray, marks: np.ndarray, rule: SimilarityConfig
) -> np.ndarray:
    """Compare coordinates in blocks, pruning a pair as soon as it cannot reach ``min_matches``."""
    max_mismatches = rule.n_coordinates - rule.min_matches
    mismatches = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, rule.n_coordinates, max_mismatches + 8):
        block = marks[:, start : start + max_mismatches + 8]
        mismatches = mismatches + np.count_nonzero(
            block[pairs[0]] != block[pairs[1]], axis=1
        )
        pairs = pairs[:, mismatches <= max_mismatches]
        mismatches = mismatches[mismatches <= max_mismatches]
    return pairs


def _hamming_distances(pairs: np.ndarray, parities: np.ndarray) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the longer bitmap to match the shorter."""
    rows, pairs = np.unique(pairs, return_inverse=True)
    bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in parities[rows]]
    widths = np.array([len(bitmap) for bitmap in bitmaps], int)[pairs].min(axis=0)
    distances = np.zeros(len(widths), np.int64)
    for width in np.unique(widths):
        bitmap_indices, (left, right) = np.unique(
            pairs[:, widths == width], return_inverse=True
        )
        folded = [
            np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width)) for i in bitmap_indices
        ]
        counts = (
            np.bitwise_count(word[left] ^ word[right])
            for word in np.stack(folded, axis=1)
        )
        distances[widths == width] = sum(counts, np.int64(0))
    return distances


def verify_pairs(pairs: pa.Table, texts: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return the ``pairs`` whose ``texts`` meet the Jaccard threshold on full shingle sets."""
    shingles_by_id = {}
    for block in tokens.iter_text_blocks(texts.to_batches()):
        shingle_sets = compute_shingle_sets(block["text"], rule.shingle_words)
        shingles_by_id.update(zip(block["doc_id"].to_pylist(), shingle_sets))

    def is_similar(high: int, low: int) -> bool:
        n_shared = len(
            np.intersect1d(
                shingles_by_id[high], shingles_by_id[low], assume_unique=True
            )
        )
        return 100 * n_shared >= rule.percent * (
            len(shingles_by_id[high]) + len(shingles_by_id[low]) - n_shared
        )

    mask = map(is_similar, pairs["high"].to_numpy(), pairs["low"].to_numpy())
    return pairs.select(["high", "low"]).filter(np.fromiter(mask, bool, len(pairs)))
