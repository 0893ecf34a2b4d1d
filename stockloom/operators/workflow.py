"""Finite state machine for the chat workflow that staff use to enter a product.

A transition depends only on the draft's ``WorkflowState`` and the event's ``Signal``. Both sets are
small, so the transition table is precomputed once and Spark works with their integer indices.
"""

from __future__ import annotations

from typing import NamedTuple

INPUT_STATES = (
    "init",
    "sku",
    "name",
    "category",
    "price",
    "stock",
    "description",
    "specs",
    "images",
    "confirm",
)
FINAL_STATES = ("completed", "cancelled")
PAUSED = "paused"
STATES = (*INPUT_STATES, *FINAL_STATES, PAUSED)

BUTTONS = ("skip", "done", "confirm", "reject", "cancel", "restart", "pause", "resume")
MAX_PHOTOS = 5

# Reply text types and the patterns for the numeric ones. Each type also satisfies the types before it.
NO_TEXT, ANY_TEXT, DECIMAL, INTEGER = range(4)
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Maps each state that prompts for text to (required text type, next state).
INPUT_TRANSITIONS = {
    "sku": (ANY_TEXT, "name"),
    "name": (ANY_TEXT, "category"),
    "category": (ANY_TEXT, "price"),
    "price": (DECIMAL, "stock"),
    "stock": (INTEGER, "description"),
    "description": (ANY_TEXT, "specs"),
    "specs": (ANY_TEXT, "specs"),
}

# Maps each command to {current state: next state}. A command is a no-op in states not listed.
COMMAND_TRANSITIONS = {
    "start": {"init": "sku"},
    "skip": {"description": "specs", "specs": "images", "images": "confirm"},
    "done": {"specs": "images", "images": "confirm"},
    "confirm": {"confirm": "completed"},
    "reject": {"confirm": "cancelled"},
    "cancel": dict.fromkeys(STATES, "cancelled"),
    "restart": dict.fromkeys(STATES, "sku"),
}


class WorkflowState(NamedTuple):
    """A draft's current state, the state to resume if paused, and the photo count during the images step."""

    state: str
    paused_from: str | None = None
    photos: int = 0


class Signal(NamedTuple):
    """A state machine input: the event and, for a reply, its text type and whether it includes a photo."""

    event: str
    text: int = NO_TEXT
    photo: bool = False


def apply_transition(
    current: WorkflowState, signal: Signal
) -> tuple[WorkflowState, bool]:
    """Return the next state and whether the event's text or photo is saved to the draft."""
    if signal.event == "next":
        if (
            current.state in INPUT_TRANSITIONS
            and signal.text >= INPUT_TRANSITIONS[current.state][0]
        ):
            return WorkflowState(INPUT_TRANSITIONS[current.state][1]), True
        if current.state == "images" and signal.photo and current.photos < MAX_PHOTOS:
            return current._replace(photos=current.photos + 1), True
    elif signal.event == "pause" and current.state != PAUSED:
        return WorkflowState(PAUSED, current.state, current.photos), False
    elif signal.event == "resume" and current.state == PAUSED:
        return WorkflowState(current.paused_from, None, current.photos), False
    elif current.state in COMMAND_TRANSITIONS.get(signal.event, ()):
        return WorkflowState(COMMAND_TRANSITIONS[signal.event][current.state]), False
    return current, False


_INPUT_WORKFLOW_STATES = [
    WorkflowState(state, None, photos)
    for state in INPUT_STATES
    for photos in range(MAX_PHOTOS + 1 if state == "images" else 1)
]
WORKFLOW_STATES = (
    *_INPUT_WORKFLOW_STATES,
    *(
        WorkflowState(PAUSED, state, photos)
        for state, _, photos in _INPUT_WORKFLOW_STATES
    ),
    *map(WorkflowState, FINAL_STATES),
)

# Reply signals come first, at index 2 * text type, plus 1 if the reply has a photo.
SIGNALS = (
    *(
        Signal("next", text_type, has_photo)
        for text_type in (NO_TEXT, ANY_TEXT, DECIMAL, INTEGER)
        for has_photo in (False, True)
    ),
    *map(Signal, ("start", *BUTTONS)),
)
