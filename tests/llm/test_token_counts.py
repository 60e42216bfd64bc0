"""Test token counts against encoding each full text with the tokenizer library."""

import os
import random
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.compare import assert_rows
from tests.llm.samples import table, create_docs_with_edge_cases
from tests.settings import session_settings
from wordwing.llm.queries import document_token_counts
from wordwing.llm.token_counts import count_tokens
from wordwing.plans import limits

# Fragments used to build deliberately garbled test texts.
TEXT_FRAGMENTS = [
    *"word Word it's 'll '' 12 3.5 ! ?! _ é 木木 😀 ² ΟΔΟΣ <|endoftext|> <|endof".split(),
    *[" ", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "-" * 90],
    *map(chr, (0, 0x1C, 0x85, 0xA0, 0x301, 0x180E, 0x2028, 0x200B, 0x2581, 0x3000)),
    *map(chr, (0xFEFF, 0x1E5D0)),
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    return partial(Tokenizer.from_file(path).encode, add_special_tokens=False)


@pytest.mark.usefixtures("in_small_pieces")
@pytest.mark.parametrize(
    "name, n_bytes",
    [
        ("byte_bpe_50k.json", 3000),
        ("word_bpe_49k.json", 0),
        ("piece_bpe_32k.model", 10**7),
    ],
)
def test_counts_match_tokenizer_library(spark, name, n_bytes):
    rng = random.Random(0)
    encode = load_encoder(tokenizer_path(name))
    garbled_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    docs, texts = create_docs_with_edge_cases(
        spark, [*garbled_texts, "x" * 20_000, " " * 20_000]
    )
    expected = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    with session_settings(spark, {limits.BROADCAST_BYTES_KEY: str(n_bytes)}):
        assert_rows(count_tokens(docs, tokenizer_path(name)), expected)


def test_rejects_tokenizer_that_depends_on_context_outside_pre_token(
    no_documents, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/spaced.json")
    with pytest.raises(ValueError, match="beyond their own pre-token"):
        count_tokens(no_documents, f"{tmp_path}/spaced.json")


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61FF') AS text")
    encode = load_encoder(tokenizer_path("byte_bpe_50k.json"))
    assert_rows(count_tokens(docs), [(1, 4, len(encode("a\N{REPLACEMENT CHARACTER}")))])


def test_empty_input_returns_no_rows(no_documents):
    assert count_tokens(no_documents).collect() == []


def test_flags_documents_over_1024_tokens(spark, tmp_path):
    docs = table(spark, "documents", [(n, " the" * n) for n in (1024, 1025)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts_df = document_token_counts(spark, str(tmp_path))
    assert_rows(
        counts_df.select("n_tokens", "over_limit"), [(1024, False), (1025, True)]
    )
