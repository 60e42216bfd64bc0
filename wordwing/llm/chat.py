"""Format conversations for training, with a loss flag on every text segment.

A template's state machine (see ``chat_templates``) validates the order of roles. The state is the
previous turn's role, so each turn depends only on the one before it, and a conversation too long
for one task can be split across many. Conversations with an invalid order are still formatted, but
are flagged.

Control strings in a text are escaped with a backslash after their first character, and backslashes
are doubled. This prevents marker injection, and ``unescape`` restores the text exactly.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and
rows with a null ``conv_id`` are dropped. Rows are ordered by turn (nulls last), role and full text.
A null role or text is treated as empty, duplicate rows are kept as separate turns, and empty input
produces empty output.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.llm.chat_templates import ESCAPE, INSTRUCT, START, ChatTemplate, Markers
from wordwing.plans import limits
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import count_rows_per_key, lookup_join


def format_turns(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``position``, ``role``, ``allowed`` and ``segments``.

    ``position`` is 1-based, and ``allowed`` is true if the role is a valid transition from the
    previous state. Each segment has a ``text`` and a ``loss`` flag; concatenating the segments in
    order gives the formatted conversation.
    """
    role = F.col("role")
    state = F.coalesce("state", F.lit(START))
    allowed = F.lit(False)
    for from_state, next_roles in template.transitions.items():
        allowed |= (state == from_state) & role.isin(*next_roles)

    def make_segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    is_trained_role = role.isin(*template.trained_roles)
    opening, closing = _role_markers(role, template)
    segments = F.array(
        make_segment(F.when(F.col("position") == 1, template.begin), False),
        make_segment(opening, False),
        make_segment(escape(F.col("text"), template), is_trained_role),
        make_segment(closing, is_trained_role & F.lit(template.train_on_closing)),
    )
    return _with_turn_order(conversations).select(
        "conv_id",
        "position",
        "role",
        allowed.alias("allowed"),
        F.filter(segments, lambda segment: segment["text"] != "").alias("segments"),
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Return ``n_turns``, ``first_violation`` and ``complete`` for each conversation.

    ``turns`` is the output of ``format_turns``. ``first_violation`` is the position of the first
    disallowed turn, or null if there is none.
    """
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("allowed"), F.col("position"))).alias("first_violation"),
        F.max_by("role", "position").isin(*template.final_states).alias("complete"),
    )


def join_turns(turns: DataFrame, turns_per_row: int = 1000) -> DataFrame:
    """Concatenate the output of ``format_turns`` into training texts.

    Returns ``conv_id``, ``part``, ``text`` and ``segments``. A conversation with more than
    ``turns_per_row`` turns is split into multiple parts, numbered from 0.
    """
    part = F.expr(f"(position - 1) div {turns_per_row:d}").alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    parts = turns.groupBy("conv_id", part).agg(
        F.flatten(sorted_turns["segments"]).alias("segments")
    )
    return parts.select(
        "conv_id", "part", concat_segments(F.col("segments")).alias("text"), "segments"
    )


def concat_segments(segments: Column) -> Column:
    """Concatenate the text of all segments."""
    return F.array_join(segments["text"], "")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Escape backslashes and the template's control strings in ``text``."""
    control_patterns = [
        f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls
    ]
    return F.regexp_replace(
        text, "|".join([re.escape(ESCAPE), *control_patterns]), f"$0{re.escape(ESCAPE)}"
    )


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse each turn's ``role`` and ``text`` from a formatted text, using only its markers."""
    patterns = {
        role: _turn_pattern(markers) for role, markers in template.markers.items()
    }
    fallback_pattern = _turn_pattern(template.other)

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(F.regexp_extract(turn, fallback_pattern, group))
            for group in (1, 2)
        )
        for name, pattern in patterns.items():
            matches_role = turn.startswith(
                template.markers[name].opening.replace("{role}", name)
            )
            role = F.when(matches_role, name).otherwise(role)
            text = F.when(
                matches_role, unescape(F.regexp_extract(turn, pattern, 2))
            ).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    combined_pattern = F.lit("|".join([*patterns.values(), fallback_pattern]))
    return F.transform(F.regexp_extract_all(formatted, combined_pattern, 0), parse_turn)


def _with_turn_order(conversations: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``state`` (the previous role, or null for the first turn)."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role, text
    )
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    window = Window.partitionBy("conv_id").orderBy(*order)
    window_columns = {
        "position": F.row_number().over(window).cast("bigint"),
        "state": F.lag("role").over(window),
    }
    max_rows = limits.rows_per_task(turns.sparkSession)
    skewed_keys = count_rows_per_key(turns, ["conv_id"]).filter(
        F.col("n_rows") > max_rows
    )
    if skewed_keys.isEmpty():
        return turns.withColumns(window_columns)
    flagged_turns = lookup_join(
        turns, skewed_keys, ["conv_id"], "left", counted_in="n_rows"
    )
    unskewed_turns = flagged_turns.filter("n_rows is null").withColumns(window_columns)
    return unskewed_turns.unionByName(
        _range_partition(flagged_turns.filter("n_rows is not null"), order)
    )


def _range_partition(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Add ``position`` and ``state`` for conversations too long for one task.

    A unique row id breaks ties, so large numbers of duplicate rows are also spread across partitions.
    """
    df = materialize(df.withColumn("copy", F.monotonically_increasing_id()))
    turns = with_running_totals(
        df, ["conv_id"], [*order, "copy"], {"position": F.lit(1)}
    )
    turns = materialize(turns.drop("copy"))
    states = turns.select(
        "conv_id",
        (F.col("position") + 1).alias("position"),
        F.col("role").alias("state"),
    )
    return turns.join(states.hint("merge"), ["conv_id", "position"], "left")


def _role_markers(role: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return a role's opening and closing markers, escaping non-word characters in its name."""
    escaped_role = F.regexp_replace(role, "(?s)[^A-Za-z0-9_]", f"{re.escape(ESCAPE)}$0")

    def render_opening(markers: Markers) -> Column:
        return F.replace(F.lit(markers.opening), F.lit("{role}"), escaped_role)

    opening = render_opening(template.other)
    closing = F.lit(template.other.closing)
    for known_role, markers in template.markers.items():
        opening = F.when(role == known_role, render_opening(markers)).otherwise(opening)
        closing = F.when(role == known_role, markers.closing).otherwise(closing)
    return opening, closing


def _turn_pattern(markers: Markers) -> str:
    """Build a regex for one turn that captures the escaped role (empty if absent) and the text."""
    prefix, placeholder, suffix = map(re.escape, markers.opening.partition("{role}"))
    role_pattern = rf"(?:[A-Za-z0-9_]|{re.escape(ESCAPE)}.)*+" if placeholder else ""
    return f"(?s:{prefix}({role_pattern}){suffix}(.*?){re.escape(markers.closing)})"
