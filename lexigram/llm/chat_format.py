"""Turning conversations into training text with a loss mask.

A template says how each role's turns are marked, which turns may follow which,
and whose words the model learns from.  A finite-state machine walks through a
conversation's turns, notes those out of order, and emits text segments, each
with a flag that says whether it counts towards the loss.

Text that happens to contain a marker is escaped, so markers in the output are
always the template's own and the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """The marks around a role's turns, and whether its words are learned."""

    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, and for each state the roles that may speak and the states they lead to.

    Turns of any other role are written with their role's name between the two
    marks of ``other_opening``.
    """

    turns: Mapping[str, Turn]
    order: Mapping[str, Mapping[str, str]]
    start: str = "start"
    other_opening: tuple[str, str] = ("[ROLE]", "[TEXT]")
    other_closing: str = "[/ROLE]"
    marks: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        marks = {*self.other_opening, self.other_closing}
        for turn in self.turns.values():
            marks |= {turn.opening, turn.closing} - {""}
        if any(mark[0] in mark[1:] or ESCAPE in mark for mark in marks):
            raise ValueError("a mark must not repeat its first character or hold a backslash")
        longest_first = sorted(marks, key=lambda mark: (-len(mark), mark))
        object.__setattr__(self, "marks", re.compile("|".join(map(re.escape, longest_first))))

    def escape(self, text: str) -> str:
        """``text`` with backslashes doubled and marks broken up after their first character."""
        text = text.replace(ESCAPE, ESCAPE * 2)
        return self.marks.sub(lambda found: f"{found[0][0]}{ESCAPE}.{found[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", lambda found: "" if found[1] == "." else found[1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's text segments with their loss flags."""
        turn = self.turns.get(role)
        if turn:
            parts = [(turn.opening, False), (self.escape(text), turn.learned), (turn.closing, False)]
        else:
            name, body = self.other_opening
            parts = [(f"{name}{self.escape(role)}{body}", False), (self.escape(text), False), (self.other_closing, False)]
        return [part for part in parts if part[0]]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        name, body = self.other_opening
        if formatted.startswith(name):
            role, text = formatted[len(name) : -len(self.other_closing)].split(body)
            return self.unescape(role), self.unescape(text)
        # An empty opening fits any turn, so it is tried last.
        for role, turn in sorted(self.turns.items(), key=lambda item: -len(item[1].opening)):
            if formatted.startswith(turn.opening) and formatted.endswith(turn.closing):
                return role, self.unescape(formatted[len(turn.opening) : len(formatted) - len(turn.closing)])
        raise ValueError("no turn of this template")

    def ends_turn(self, segment: str) -> bool:
        return segment == self.other_closing or any(segment == turn.closing for turn in self.turns.values())


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("", "</s>", learned=True),
    },
    order={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """The text segments of all conversations in ``turns`` (conv_id, turn, role, text).

    One row per segment: conv_id, ``turn_no`` and ``position`` (both from 0),
    ``text``, ``learned`` (the loss flag) and ``in_order`` (the template allows this
    turn here).  After a turn out of order the machine goes on from the state
    that the role leads to elsewhere.  Turns are sorted by number, those without
    one last; equal numbers by role and text.  Null roles and texts count as
    empty.  Conversations are streamed, so their length is not bounded by memory.
    """
    after = {role: state for moves in template.order.values() for role, state in moves.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turn_no, position, state = object(), 0, 0, template.start
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, turn_no, position, state = conv_id, 0, 0, template.start
                allowed = role in template.order.get(state, {})
                state = template.order[state][role] if allowed else after.get(role, state)
                for segment, learned in template.segments(role, text):
                    rows.append((conv_id, turn_no, position, segment, learned, allowed))
                    position += 1
                turn_no += 1
            names = ["conv_id", "turn_no", "position", "text", "learned", "in_order"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    filled = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    return placed.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, turn_no long, position long, text string, learned boolean, in_order boolean"
    )


def read_conversations(segments: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Reads formatted conversations back and sums them up, one row each.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask, unescaped;
    ``formatted_chars`` counts the formatted text and ``valid`` says that all turns
    were in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conv_id, text, learned, in_order in zip(
                *(batch[name].to_pylist() for name in ("conv_id", "text", "learned", "in_order"))
            ):
                if summary is None or summary.conv_id != conv_id:
                    done += [summary.row()] if summary else []
                    summary = _Summary(conv_id, template)
                summary.add(text, learned, in_order)
            yield pa.RecordBatch.from_pylist(done, _SUMMARY)
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row()], _SUMMARY)

    placed = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return placed.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean",
    )


_SUMMARY = pa.schema({
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
    "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "valid": pa.bool_(),
})


class _Summary:
    """Running digests of one conversation, fed segment by segment."""

    def __init__(self, conv_id: int, template: ChatTemplate) -> None:
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.valid, self.open = True, ""

    def add(self, text: str, learned: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        self.valid &= in_order
        self.open += text
        if learned:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        if self.template.ends_turn(text):
            self.turns.update("{}\n{}\n".format(*self.template.read_turn(self.open)).encode())
            self.n_turns += 1
            self.open = ""

    def row(self) -> dict[str, object]:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
            "valid": self.valid,
        }
