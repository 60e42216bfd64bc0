"""Vectorized text quality statistics, computed per batch on executors.

No statistic depends on a word list, so they apply equally to any space-delimited language.
Ratios with a zero denominator are 0, so the statistics are also defined for empty texts.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwing.llm import tokens
from wordwing.llm.tokens import RaggedArray, Tokens

CHARACTER_CLASSES = ("capital", "letter", "digit", "stop", "comma", "symbol")
# Sentence-ending and mid-sentence punctuation.
SENTENCE_TERMINATORS = ".!?…。！？"
COMMAS = ",;:、，"
SHORT_WORD_LENGTH = 3
REPEAT_WIDTHS = (2, 5)

STATISTICS = (
    "n_words",
    "word_length",
    "word_length_spread",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    *(f"repeated_{width}gram_share" for width in REPEAT_WIDTHS),
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Texts must be non-null."""
    words = tokens.split_words(texts)
    stats = _word_statistics(words) | _line_statistics(texts, words.lengths)
    word_ids = words.values.astype(np.uint64)
    hashed_words = RaggedArray(tokens.combine_hashes(word_ids, word_ids), words.offsets)
    for width in REPEAT_WIDTHS:
        n_windows = np.maximum(words.lengths - width + 1, 0)
        ngrams = RaggedArray(
            tokens.ngram_hashes(hashed_words, width),
            tokens.lengths_to_offsets(n_windows),
        )
        stats[f"repeated_{width}gram_share"] = _duplicate_ratio(ngrams)
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _word_statistics(words: Tokens) -> dict[str, np.ndarray]:
    """Compute word-level statistics from each text's distinct words and their counts."""
    pairs, counts = np.unique(words.owners << 32 | words.values, return_counts=True)
    text_indices = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    n_words = words.lengths

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(n_words))

    def mean_per_word(vocab_values: np.ndarray) -> np.ndarray:
        return _share(sum_per_text(vocab_values[word_ids] * counts), n_words)

    class_counts = _count_character_classes(words.vocabulary)
    lengths = sum(class_counts.values())
    mean_length = mean_per_word(lengths)
    top_count = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_count, text_indices, counts)
    # Integer sums are order-independent, so rounding keeps a text's entropy the same in any batch.
    scaled_surprisal = np.rint(1e6 * np.log2(n_words[text_indices] / counts))
    return {
        "n_words": n_words,
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_word(lengths**2) - mean_length**2, 0)
        ),
        **{
            f"{name}_share": _share(mean_per_word(n), mean_length)
            for name, n in class_counts.items()
        },
        "short_word_share": mean_per_word(lengths <= SHORT_WORD_LENGTH),
        "letterless_word_share": mean_per_word(
            class_counts["capital"] + class_counts["letter"] == 0
        ),
        "distinct_word_share": _share(sum_per_text(None), n_words),
        "top_word_share": _share(top_count, n_words),
        "word_entropy": _share(sum_per_text(scaled_surprisal * counts), n_words) / 1e6,
    }


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line-level statistics, ignoring blank lines."""
    all_lines = Tokens.of(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(all_lines.vocabulary)
    is_nonblank = (pc.binary_length(trimmed).to_numpy() > 0)[all_lines.values]
    lines = RaggedArray(
        all_lines.values[is_nonblank],
        tokens.lengths_to_offsets(is_nonblank)[all_lines.offsets],
    )
    is_terminated = pc.is_in(
        pc.utf8_slice_codeunits(trimmed, -1),
        pa.array(SENTENCE_TERMINATORS, trimmed.type),
    )
    n_terminated = lines.sum_per_text(np.asarray(is_terminated, bool)[lines.values])
    return {
        "words_per_line": _share(n_words, lines.lengths),
        "repeated_line_share": _duplicate_ratio(lines),
        "finished_line_share": _share(n_terminated, lines.lengths),
    }


def _count_character_classes(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters of each class in every vocabulary word."""
    code_points = np.frombuffer(
        "".join(tokens.to_python_strings(vocabulary)).encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int64)
    class_lookup[distinct_code_points] = [
        CHARACTER_CLASSES.index(_classify_character(chr(n)))
        for n in distinct_code_points
    ]
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy()
    )
    shape = len(CHARACTER_CLASSES), len(vocabulary)
    counts = np.bincount(
        class_lookup[code_points] * len(vocabulary) + word_ids, minlength=np.prod(shape)
    )
    return dict(zip(CHARACTER_CLASSES, counts.reshape(shape)))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return "capital" if character.isupper() else "letter"
    if category == "N":
        return "digit"
    return (
        "stop"
        if character in SENTENCE_TERMINATORS
        else "comma" if character in COMMAS else "symbol"
    )


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    """Return the fraction of each text's values that duplicate an earlier value in that text."""
    text_indices = items.owners
    keys = tokens.combine_hashes(
        text_indices.astype(np.uint64), items.values.astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_indices = order[1:][np.diff(keys[order]) == 0]
    return _share(
        np.bincount(text_indices[duplicate_indices], minlength=len(items.lengths)),
        items.lengths,
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
