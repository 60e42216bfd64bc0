"""Tokenizer adapters for splitting text into pre-tokens and counting their subword tokens.

Texts are split in two stages. ``chunks`` is vectorized over the bytes of many texts and splits at
unambiguous boundaries. ``pre_tokens`` splits further, and is only needed for the few chunks that
are not a single word.
"""

import re
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordwing.llm import tokens
from wordwing.llm.tokens import Tokens

# Unicode whitespace. A pre-token never extends from a non-whitespace character into one of these.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITESPACE = string.whitespace + "".join(map(chr, _UNICODE_SPACES))
# SentencePiece only recognizes the ASCII space and the meta symbol that represents it.
_SPACE_MARKERS = " \N{LOWER ONE EIGHTH BLOCK}"
# Sample text used to check that a tokenizer encodes each pre-token independently.
_VALIDATION_TEXT = "It's 1,024 o'clock:\n\n  don't  panic!\r\n\tÉté 42 km.\n) end "


class HuggingFaceTokenizer:
    """Adapter for a tokenizer from the Hugging Face ``tokenizers`` library."""

    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = (
            None if self._tokenizer.normalizer else self._tokenizer.pre_tokenizer
        )
        self._closers = "".join(
            char
            for char in string.punctuation
            if char not in "".join(["'", *special_tokens])
            and self.pre_tokens(f"a{char}") == ["a", char]
        )

    def chunks(self, texts: pa.Array) -> Tokens:
        """Split texts into words with their leading whitespace, separating trailing punctuation."""
        return _split_chunks(texts, _WHITESPACE, self._closers)

    def pre_tokens(self, chunk: str) -> list[str]:
        """Split a chunk with the tokenizer's own pre-tokenizer.

        The chunk is left unsplit if the tokenizer would first extract special tokens or normalize
        it. This is always safe, because the tokenizer splits it when counting.
        """
        if not self._splitter or self._special.search(chunk):
            return [chunk]
        return [
            chunk[start:end]
            for _, (start, end) in self._splitter.pre_tokenize_str(chunk)
        ]

    def count(self, text: str) -> int:
        """Return the number of subword tokens in ``text``."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class SentencePieceTokenizer:
    """Adapter for a SentencePiece model. ``chunks`` adds its dummy prefix space once per text."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        self._anchor = self._model.encode("a")
        self._prefix = " " if self._model.encode("a a") == self._anchor * 2 else ""

    def chunks(self, texts: pa.Array) -> Tokens:
        """Split texts into words with their leading spaces."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
        return _split_chunks(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), _SPACE_MARKERS
        )

    def pre_tokens(self, chunk: str) -> list[str]:
        """Return the chunk unsplit, since the model only splits at spaces."""
        return [chunk]

    def count(self, text: str) -> int:
        """Return the number of subword tokens in ``text``.

        Text with a leading space is encoded after a placeholder word so no extra space is added.
        """
        if text[0] in _SPACE_MARKERS:
            return len(self._model.encode(f"a{text}")) - len(self._anchor)
        return len(self._model.encode(text))


SubwordTokenizer = HuggingFaceTokenizer | SentencePieceTokenizer


def split(tokenizer: SubwordTokenizer, texts: pa.Array) -> Tokens:
    """Split texts into pre-tokens."""
    chunks = tokenizer.chunks(texts)
    is_word = pc.utf8_is_alpha(
        pc.replace_substring(chunks.vocabulary, " ", "", max_replacements=1)
    )
    return chunks.refined(tokenizer.pre_tokens, keep=is_word)


def make_tokenizer_loader(path: str) -> Callable[[], SubwordTokenizer]:
    """Read a ``.json`` or ``.model`` file and return a factory for per-task tokenizer instances.

    Raises ``ValueError`` if the token counts of a sample text's pre-tokens do not sum to the count
    for the whole text.
    """
    tokenizer_cls = (
        SentencePieceTokenizer if path.endswith(".model") else HuggingFaceTokenizer
    )
    loader = partial(tokenizer_cls, Path(path).read_bytes())
    tokenizer = loader()
    sample_tokens = split(tokenizer, pa.array([_VALIDATION_TEXT]))
    pre_tokens = sample_tokens.vocabulary.take(sample_tokens.values).to_pylist()
    if sum(map(tokenizer.count, pre_tokens)) != tokenizer.count("".join(pre_tokens)):
        raise ValueError(
            "this tokenizer's pieces depend on text beyond their own pre-token"
        )
    return loader


def _split_chunks(texts: pa.Array, spaces: str, punctuation: str = "") -> Tokens:
    """Split texts into chunks at whitespace and punctuation boundaries.

    A boundary falls before each run of ``spaces`` that starts with an ASCII character, and between
    an ASCII letter and a following ``punctuation`` character.
    """
    ascii_spaces = [ord(space) for space in spaces if space.isascii()]
    is_boundary, ends_multibyte_space = np.zeros((2, 256, 256), bool)
    is_boundary[:, ascii_spaces], is_boundary[ascii_spaces] = True, False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(punctuation.encode()))
    ] = True
    for space in set(spaces) - set(map(chr, ascii_spaces)):
        ends_multibyte_space[tuple(space.encode()[-2:])] = True

    joined = b"".join(tokens.to_python_strings(texts.cast(pa.large_binary())))
    data = np.frombuffer(joined, np.uint8)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    boundaries = np.flatnonzero(is_boundary.ravel()[byte_pairs])
    text_starts = tokens.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries + 1] = ~ends_multibyte_space.ravel()[byte_pairs[boundaries - 1]]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, joined))
    )
    return Tokens.of(
        tokens.to_list_array(chunks, np.searchsorted(starts, text_starts[:-1]))
    )
