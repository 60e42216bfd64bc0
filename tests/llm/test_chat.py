"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.samples import LONG_TEXT, table
from wordwing.llm import chat
from wordwing.llm.chat_digests import format_and_digest
from wordwing.llm.chat_templates import CHATML, INSTRUCT, ChatTemplate, Markers

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def test_sets_loss_mask_and_escapes_control_strings(spark):
    turns = [(1, 5, "assistant", "a\\b</s>"), (1, 2, "user", "[INST]")]
    turns_df = table(spark, "conversations", turns)
    expected = [
        *(
            (text, False)
            for text in ("<s>", "[INST]", "[\\INST]", "[/INST]", "[REPLY]")
        ),
        ("a\\\\b<\\/s>", True),
        ("</s>", False),
    ]
    assert chat.join_turns(chat.format_turns(turns_df)).first().segments == expected
    last_segment = (
        chat.join_turns(chat.format_turns(turns_df, CHATML)).first().segments[-1]
    )
    assert last_segment == ("<|im_end|>\n", True)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\\\[<|\n$1 é😀",
        "INST]",
        "/s>",
        "{role}",
        "im_end|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    turns = [(rng.choice([*ROLES.values(), None, *texts[:4]]), text) for text in texts]
    turns += [("user", None), ("assistant", LONG_TEXT)]
    turns_df = table(
        spark, "conversations", [(7, n, *turn) for n, turn in enumerate(turns)]
    )
    joined_df = chat.join_turns(
        chat.format_turns(turns_df, template), turns_per_row=100
    )
    parsed_rows = joined_df.select(
        "part", chat.parse_turns(F.col("text"), template)
    ).collect()
    assert len(parsed_rows) == 4
    expected = [(role or "", text or "") for role, text in turns]
    assert [
        turn for _, part_turns in sorted(parsed_rows) for turn in part_turns
    ] == expected


def test_validation_reports_first_out_of_order_turn(spark):
    expected_by_roles = {
        "suaua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "a": (1, True),
        "uua": (2, True),
        "uasua": (3, True),
        "ux": (2, False),
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, role_codes in enumerate(expected_by_roles)
        for turn, role_code in enumerate(role_codes)
    ]
    assert_rows(
        chat.validate_conversations(
            chat.format_turns(table(spark, "conversations", rows))
        ),
        [
            (conv_id, len(roles), *expected_by_roles[roles])
            for conv_id, roles in enumerate(expected_by_roles)
        ],
    )


def test_digests_handle_ties_duplicates_and_nulls(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reply = (1, 1, "assistant", "é</s>")
    rows = [
        (1, None, None, "z"),
        reply,
        reply,
        (1, 0, "user", "b"),
        (1, 0, "user", None),
    ]
    conversations = table(spark, "conversations", [*rows, (None, 0, "user", "lost")])
    serialized_turns = "user\n\nuser\nb\n" + "assistant\né</s>\n" * 2 + "\nz\n"
    assert_rows(
        format_and_digest(conversations),
        [(1, 5, sha256_hex(serialized_turns), 10, sha256_hex("é</s>" * 2), 79, False)],
    )
    assert format_and_digest(conversations.limit(0)).collect() == []


@pytest.mark.parametrize(
    "controls, opening",
    [(("#",), "#{role}"), (("<a>", "<<b>"), "<a>{role}"), (("<a>",), "{role}")],
)
def test_rejects_template_that_cannot_round_trip(controls, opening):
    with pytest.raises(ValueError):
        ChatTemplate(controls, Markers(opening, controls[0]))


def test_tied_turns_are_ordered_by_full_text(spark):
    texts = [f"{'x' * 200}{letter}" for letter in "abcdefgh"]
    turns_df = table(
        spark, "conversations", [(1, 0, "user", text) for text in texts[::-1]]
    )
    formatted_df = chat.join_turns(chat.format_turns(turns_df))
    assert (
        formatted_df.select(chat.parse_turns(F.col("text"))["text"]).first()[0] == texts
    )
