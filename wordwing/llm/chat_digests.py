"""Digests of formatted conversations, used to verify that formatting neither drops nor leaks text."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.llm import chat
from wordwing.llm.chat_templates import INSTRUCT, ChatTemplate

_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, valid_order boolean"
)
_ROWS_PER_BATCH = 10_000


def format_and_digest(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Format ``conversations`` with ``chat.format_turns``, then parse and digest the output.

    ``turns_sha256`` hashes the role and text, each followed by a line feed, of the ``n_turns`` turns
    parsed from the markers. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the
    loss mask. ``formatted_chars`` is the output length, and ``valid_order`` is true if the state
    machine allowed every turn.

    SHA-256 is sequential, so each conversation is streamed through a single task without buffering
    all of its turns.
    """
    formatted_text = chat.concat_segments(F.col("segments"))
    loss_text = chat.concat_segments(
        F.filter("segments", lambda segment: segment["loss"])
    )
    return (
        chat.format_turns(conversations, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select(
            F.col("conv_id").cast("bigint"),
            "allowed",
            chat.parse_turns(formatted_text, template).alias("turns"),
            chat.unescape(loss_text).alias("trained"),
            F.length(formatted_text).alias("n_chars"),
        )
        .mapInArrow(_digest_batches, _DIGESTS_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest(*conversation) for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _digest(conv_id: int, rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for row in rows:
        for turn in row["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(row["trained"].encode())
        n_turns += len(row["turns"])
        loss_chars += len(row["trained"])
        formatted_chars += row["n_chars"]
        n_violations += not row["allowed"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid_order": not n_violations,
    }
