"""Conversations as training texts of limited length, with a mask of what to learn.

A turn is written as ``### role: text </turn>``.  Control strings inside roles and
texts are escaped with backslashes, so the turns can be read back.  A conversation
that exceeds the token budget is cut between turns.  Each later window starts with the
system turn and some turns of history; these are context, and only the assistant's texts
in the new turns are to be learned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256

from pyspark.sql import DataFrame

from .pieces import ChunkTable
from .tasks import map_rows

BUDGET, HISTORY = 2048, 512
#: Tokens that the marks of a turn count as.
MARKS = 8
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)|:(?= )")
_TURN = re.compile(r"### ((?:\\.|[^\\:]|:(?! ))*): ((?:\\.|[^\\<]|<(?!/turn>))*) </turn>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turns_of(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    return ((unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text))


class Windows:
    """Takes the turns of one conversation after another and gives their windows."""

    def __init__(self, count: Callable[[str], int], budget: int, history: int):
        self.count, self.budget, self.history = count, budget, history
        self.key: tuple | None = None
        self._begin()

    def _begin(self) -> None:
        self.number, self.system, self.seen = 0, None, False
        self.turns: list[tuple[str, str]] = []
        self.sums = [0]
        self.new = 0

    def __call__(self, conversation: int | None, role: str | None, text: str | None) -> list[tuple]:
        out = []
        if self.key != (conversation,):
            out = self.end()
            self.key = (conversation,)
            self._begin()
        turn = (role or "", text or "")
        size = self.count(turn[1]) + MARKS
        if not self.seen and turn[0] == "system":
            self.system = (turn, size)
        else:
            room = self.budget - (self.system[1] if self.system else 0)
            if len(self.turns) > self.new and self.sums[-1] - self.sums[0] + size > room:
                out.append(self._window())
                first = bisect_left(self.sums, self.sums[-1] - max(0, min(self.history, room - size)))
                self.turns, self.sums = self.turns[first:], self.sums[first:]
                self.new = len(self.turns)
            self.turns.append(turn)
            self.sums.append(self.sums[-1] + size)
        self.seen = True
        return out

    def end(self) -> list[tuple]:
        """The last window of the last conversation."""
        return [self._window()] if self.key and self.seen else []

    def _window(self) -> tuple:
        parts, mask, length, fresh = [], [], 0, 0
        system = [self.system[0]] if self.system else []
        for i, (role, text) in enumerate(system + self.turns, -len(system)):
            if i == self.new and self.number:
                fresh = length
            head, body = f"### {escape(role)}: ", escape(text)
            if role == "assistant" and i >= self.new:
                mask.append((length + len(head), length + len(head) + len(body)))
            parts.append(f"{head}{body} </turn>\n")
            length += len(parts[-1])
        self.number += 1
        return (self.key[0], self.number - 1, "".join(parts), fresh, [{"first": a, "end": b} for a, b in mask])


def format_conversations(turns: DataFrame, model: bytes, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations, in order within each task.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; equal turn numbers go by role
    and text, null ones first.  Null roles and texts count as empty, and rows without a
    conversation form one.  Returns ``conv_id``, ``window``, ``text``, ``fresh`` (where
    turns begin that no earlier window has) and ``learn`` (spans of ``text``; all positions
    are in characters).  A single turn above the budget gets a window that exceeds it.
    Tasks read the turns one by one and hold one window, so a conversation of any length fits.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(order).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")

    def start() -> Windows:
        table = ChunkTable(model)
        return Windows(lambda text: len(table.encode(text)), budget, history)

    return map_rows(rows, start, "conv_id long, window int, text string, fresh int, learn array<struct<first:int,end:int>>")


class Summary:
    """Reads windows back and sums up each conversation."""

    def __init__(self):
        self.key = None

    def __call__(self, conversation: int | None, window: int, text: str, fresh: int, learn: list[dict]) -> list[tuple]:
        out = []
        if window == 0:
            out = self.end()
            self.key = (conversation,)
            self.turns = self.learned = self.length = 0
            self.all, self.targets = sha256(), sha256()
        for role, said in turns_of(text[fresh:]):
            self.turns += 1
            self.all.update(f"{role}\n{said}\n".encode())
        for span in learn:
            target = unescape(text[span["first"]:span["end"]])
            self.learned += len(target)
            self.targets.update(target.encode())
        self.length += len(text)
        return out

    def end(self) -> list[tuple]:
        if self.key is None:
            return []
        return [(*self.key, self.turns, self.all.hexdigest(), self.learned, self.targets.hexdigest(), self.length)]


def summarize(windows: DataFrame) -> DataFrame:
    """One row for each conversation with counts and digests of what its windows hold.

    Takes the result of ``format_conversations`` as it is: a digest covers a
    conversation in order, so its windows must follow each other in one task.
    """
    return map_rows(windows.select("conv_id", "window", "text", "fresh", "learn"), Summary,
                    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
