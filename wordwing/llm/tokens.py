"""The words of a batch of texts as flat arrays, for use inside tasks.

Words are dictionary encoded, so whatever is computed per word is computed once per distinct word.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordwing.functions.arrays import concat_ranges

# Tasks work on about this much text at a time, which bounds their memory.
BLOCK_BYTES = 3 * 1024 * 1024

# Two odd 64-bit numbers with well spread bits, for mixing hashes.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole rows with about ``BLOCK_BYTES`` in their ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // BLOCK_BYTES)
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class RaggedArray:
    """One value for each token of several texts: ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each token, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """The tokens from which ``width`` tokens of the same text follow each other."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def sum_per_text(self, amounts: np.ndarray) -> np.ndarray:
        """Add up one amount per token."""
        return np.bincount(self.owners, amounts, len(self.offsets) - 1).astype(float)


@dataclass(frozen=True)
class Tokens(RaggedArray):
    """Sequences whose values are places in a ``vocabulary`` of distinct strings."""

    vocabulary: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray | list[list[str]]) -> "Tokens":
        """Encode one list of tokens per text."""
        if isinstance(lists, list):
            lists = pa.array(lists, pa.list_(pa.string()))
        encoded = lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def refined(
        self, split: Callable[[str], list[str]], keep: pa.Array | None = None
    ) -> "Tokens":
        """Replace every token by the none, one or several tokens that ``split`` makes of it.

        ``keep`` marks the entries of the vocabulary that are known to stay as they are.
        """
        kept = (
            np.zeros(len(self.vocabulary), bool)
            if keep is None
            else np.asarray(keep, bool)
        )
        whole = to_list_array(
            self.vocabulary.filter(kept).cast(pa.string()), np.arange(kept.sum())
        )
        cut = pa.array(
            list(map(split, to_python_strings(self.vocabulary.filter(~kept)))),
            whole.type,
        )
        parts = self.of(pa.concat_arrays([whole, cut]))
        rows = (np.where(kept, np.cumsum(kept), len(whole) + np.cumsum(~kept)) - 1)[
            self.values
        ]
        n_parts = parts.lengths[rows]
        values = parts.values[concat_ranges(parts.offsets[rows], n_parts)]
        return type(self)(
            values, lengths_to_offsets(n_parts)[self.offsets], parts.vocabulary
        )

    def hashed(self) -> RaggedArray:
        """The same tokens as 64-bit hashes, which agree between batches."""
        return RaggedArray(string_hashes(self.vocabulary)[self.values], self.offsets)


def split_words(texts: pa.Array) -> Tokens:
    """The runs of anything but ASCII white space in texts, none of which may be null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = Tokens.of(pc.ascii_split_whitespace(trimmed))
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    values = words.values[np.repeat(has_words, words.lengths)]
    return Tokens(
        values, lengths_to_offsets(words.lengths * has_words), words.vocabulary
    )


def to_python_strings(column: pa.Array) -> np.ndarray:
    """An Arrow column as Python strings or bytes."""
    return column.to_numpy(zero_copy_only=False)


def string_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = to_python_strings(column.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(column))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    mixed = first * _HASH_MULTIPLIERS[0] + second
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring hashes, made by doubling the width.

    The last two halves may overlap, so the width is added to tell "a b c" from "a b b c".
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes + np.uint64(width)


def ngram_hashes(words: RaggedArray, width: int) -> np.ndarray:
    """The hashes of the windows that lie within one text, in the order of ``window_starts``."""
    return window_hashes(words.values, width)[words.window_starts(width)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column, the first row included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """An Arrow column of the lists into which ``starts`` cut ``values``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
