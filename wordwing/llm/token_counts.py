"""Count tokens per document without materializing token ids.

A tokenizer splits a text into pre-tokens (roughly words), then splits each pre-token into subwords
independently. Subword counts are therefore computed once per distinct pre-token in the corpus,
joined to each document's pre-token frequencies, and summed.

A bounded number of the most frequent pre-tokens are broadcast joined and aggregated before any
shuffle. This covers most rows and every hot key; the remaining rows use a salted shuffle join.

Each text is loaded whole in a single task, however long it is. Empty input returns no rows.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import sum_or_zero
from wordwing.llm import tokens
from wordwing.llm.corpus import document_texts
from wordwing.llm.pieces import SubwordTokenizer, make_tokenizer_loader, split
from wordwing.plans import limits
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import salted_join
from wordwing.plans.workspace import workspace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum size of a broadcast row. The pre-token may use at most half of it.
_BROADCAST_ROW_BYTES = 128
_BANDS_PER_DOUBLING = 4

_FREQUENCIES_SCHEMA = "doc_id bigint, pre_token string, freq bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file, read
    on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the TOKENIZER_DIR directory. Counts match
    the tokenizer library's, with no special tokens, truncation or padding. Null text is treated as
    empty and counts as 0. Documents are read with ``corpus.document_texts``; other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = document_texts(docs)
    load = make_tokenizer_loader(
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    n_tokens = (F.col("freq") * F.col("n_pieces")).alias("n_tokens")
    with workspace(spark) as work:
        subword_counts = work.save(_count_subwords(texts, load))
        unmatched_key = F.when(F.col("n_pieces").isNull(), F.col("pre_token")).alias(
            "pre_token"
        )
        partial_sums = work.save(
            texts.mapInArrow(partial(_count_pre_tokens, load=load), _FREQUENCIES_SCHEMA)
            .join(
                F.broadcast(_select_frequent_pre_tokens(subword_counts)),
                "pre_token",
                "left",
            )
            .groupBy("doc_id", unmatched_key)
            .agg(F.sum("freq").alias("freq"), F.sum(n_tokens).alias("n_tokens"))
        )
        matched = partial_sums.filter("pre_token is null").select("doc_id", "n_tokens")
        unmatched = partial_sums.filter("pre_token is not null").drop("n_tokens")
        shuffle_joined = salted_join(
            unmatched, subword_counts, ["pre_token"], counts=subword_counts
        )
        counts = (
            texts.select("doc_id", F.octet_length("text").alias("n_bytes"))
            .unionByName(matched.union(shuffle_joined.select("doc_id", n_tokens)), True)
            .groupBy("doc_id")
            .agg(
                F.sum("n_bytes").alias("n_bytes"),
                sum_or_zero("n_tokens").alias("n_tokens"),
            )
        )
        return materialize(counts)


def _select_frequent_pre_tokens(subword_counts: DataFrame) -> DataFrame:
    """Select the pre-tokens in the highest frequency bands that together fit in a broadcast."""
    max_rows = (
        limits.broadcast_bytes(subword_counts.sparkSession) // _BROADCAST_ROW_BYTES
    )
    eligible = subword_counts.filter(
        F.octet_length("pre_token") <= _BROADCAST_ROW_BYTES // 2
    )
    band = F.floor(F.log2("n_rows") * _BANDS_PER_DOUBLING)
    band_sizes = dict(sorted(eligible.groupBy(band).count().collect(), reverse=True))
    top_bands = [
        band_id
        for band_id, total in zip(band_sizes, accumulate(band_sizes.values()))
        if total <= max_rows
    ]
    return eligible.filter(band.isin(top_bands)).select("pre_token", "n_pieces")


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], load: Callable[[], SubwordTokenizer]
) -> Iterator[pa.RecordBatch]:
    """Yield the pre-token frequencies of each document, one batch per text block."""
    tokenizer = load()
    for block in tokens.iter_text_blocks(batches):
        pre_tokens = split(tokenizer, block["text"])
        packed_keys, freqs = np.unique(
            pre_tokens.owners << 32 | pre_tokens.values, return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(packed_keys >> 32),
                "pre_token": pre_tokens.vocabulary.take(packed_keys.astype(np.int32)),
                "freq": freqs,
            }
        )


def _count_subwords(
    texts: DataFrame, load: Callable[[], SubwordTokenizer]
) -> DataFrame:
    """Return document frequency (``n_rows``) and subword count (``n_pieces``) per ``pre_token``."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for frequencies in _count_pre_tokens(batches, load):
            doc_freqs = frequencies["pre_token"].value_counts().flatten()
            yield pa.record_batch(doc_freqs, ["pre_token", "n_rows"])

    def add_subword_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load()
        for batch in batches:
            counts = [
                tokenizer.count(text)
                for text in tokens.to_python_strings(batch["pre_token"])
            ]
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    return (
        texts.mapInArrow(count_doc_frequencies, "pre_token string, n_rows bigint")
        .groupBy("pre_token")
        .agg(F.sum("n_rows").alias("n_rows"))
        .mapInArrow(
            add_subword_counts, "pre_token string, n_rows bigint, n_pieces bigint"
        )
    )
