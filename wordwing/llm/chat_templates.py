"""Declarative chat templates: turn markers, allowed role transitions and loss masking."""

from collections.abc import Mapping
from dataclasses import dataclass, field

ESCAPE = "\\"
# The initial state, before a conversation's first turn. Every other state is the previous turn's role.
START = "<start>"

ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class Markers:
    """Delimiters around a turn's text. ``{role}`` in the opening is replaced by the role name."""

    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format.

    ``markers`` maps each role to its turn delimiters, and ``other`` is the fallback for unlisted
    roles. Markers are built from the control strings in ``controls``, which are escaped inside
    texts. ``transitions`` defines the state machine by mapping each state to the roles allowed next.
    A conversation is complete if it ends in one of the ``final_states``. The loss mask covers the
    texts of the ``trained_roles`` and, if ``train_on_closing`` is set, their closing markers, which
    teach the model when to stop.
    """

    controls: tuple[str, ...]
    other: Markers
    markers: Mapping[str, Markers] = field(default_factory=dict)
    begin: str = ""
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped, or overlaps another control"
                )
        for markers in (*self.markers.values(), self.other):
            if not all(
                marker.startswith(self.controls)
                for marker in (markers.opening, markers.closing)
            ):
                raise ValueError(f"both of {markers} must begin with a control string")
        if "{role}" not in self.other.opening:
            raise ValueError("the opening for other roles must hold {role}")


INSTRUCT = ChatTemplate(
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [/ROLE]".split()
    ),
    begin="<s>",
    markers={
        "system": Markers("[SYS]", "[/SYS]"),
        "user": Markers("[INST]", "[/INST]"),
        "assistant": Markers("[REPLY]", "</s>"),
    },
    other=Markers("[ROLE]{role}\n", "[/ROLE]"),
)

CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    other=Markers("<|im_start|>{role}\n", "<|im_end|>\n"),
    train_on_closing=True,
)
