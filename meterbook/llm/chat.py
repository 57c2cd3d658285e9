"""Chat training texts in windows of a token budget.

Every turn is written as a marked block. The running sum of the turns' tokens
cuts a conversation into windows that end between turns. Each window starts
with the conversation's system turn and repeats a few turns before it as
context, as far as the budget allows. Only assistant texts that appear for the
first time carry loss, so every target is learned once. Turns are never cut: one
that is longer than the budget has a window of its own, the only kind beyond it.

A backslash and the start of a control mark inside texts are escaped, so that
the windows can be read back exactly.

Defined cases: a null text or role is empty; rows that share a turn number
follow each other by role and text, and repeated rows stay; an empty table
gives no windows; columns besides those named are ignored, whatever their
names.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm import texts
from meterbook.llm.bpe import codec

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE, LASTING_ROLE = "assistant", "system"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def written_turn(role: str, text: str) -> str:
    """One turn; a line end in the role is escaped too."""
    name = escaped(role).replace("\n", "\\n")
    return f"{START}{name}\n{escaped(text)}{END}\n"


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns in a window."""
    for m in _TURN.finditer(text):
        yield unescaped(m[1]), unescaped(m[2])


@dataclass
class Turn:
    role: str
    text: str
    tokens: int

    def target(self) -> tuple[int, int]:
        """Where the turn's own text stands in its block."""
        start = self.text.index("\n") + 1
        return start, len(self.text) - len(END) - 1


@dataclass
class Windows:
    """Cuts the turns of one conversation; ``history`` earlier turns at most are repeated."""

    conv_id: int
    budget: int
    history: int
    system: Turn | None = None
    before: deque = field(default_factory=deque)
    context: list[Turn] = field(default_factory=list)
    new: list[Turn] = field(default_factory=list)
    total: int = 0
    made: int = 0
    seen: int = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if self.new and self.total + turn.tokens > self.budget:
            yield self.window()
            room = self.budget - turn.tokens
            lasting = [self.system] if self.system else []
            for earlier in [*lasting, *reversed(self.before)]:
                room -= earlier.tokens
                if room < 0:
                    break
                self.context.append(earlier)
            self.context[len(lasting) :] = reversed(self.context[len(lasting) :])
            self.total = sum(t.tokens for t in self.context)
        if not self.seen and turn.role == LASTING_ROLE:
            self.system = turn
        else:
            self.before.append(turn)
            if len(self.before) > self.history:
                self.before.popleft()
        self.seen += 1
        self.new.append(turn)
        self.total += turn.tokens

    def window(self) -> tuple:
        """(conv_id, window, repeated turns, tokens, text, loss spans); the next window starts empty."""
        at, spans = sum(len(t.text) for t in self.context), []
        for turn in self.new:
            if turn.role == TARGET_ROLE:
                spans.append([at + k for k in turn.target()])
            at += len(turn.text)
        row = (self.conv_id, self.made, len(self.context), self.total, "".join(t.text for t in [*self.context, *self.new]), spans)
        self.made, self.context, self.new, self.total = self.made + 1, [], [], 0
        return row


_WINDOW = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.list_(pa.int64())))]
)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``text`` is the place of a long column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text]) if text is not None else 64
        if size > texts.SLICE_BYTES:
            yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*held)))), schema)
            held, size = [], 0
    if held:
        yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*held)))), schema)


def chat_windows(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 2) -> DataFrame:
    """Training windows of conversations (conv_id, turn, role, text).

    ``loss`` lists the character spans of ``text`` that are learned,
    ``n_repeated`` counts the turns at its start that earlier windows hold.
    """

    def blocks(batch: pa.RecordBatch) -> list[str]:
        return [written_turn(r or "", t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]

    def counted(batches) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in texts.bounded_batches(big, "text", texts.SLICE_BYTES):
                counts = [len(ids) for part in texts.text_slices(pa.array(blocks(batch), pa.large_string())) for ids in codec(tokenizer).encode(part)]
                yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    def turns(batches) -> Iterator[tuple[int, Turn]]:
        for big in batches:
            for batch in texts.bounded_batches(big, "text", texts.SLICE_BYTES):
                roles = [r or "" for r in batch.column("role").to_pylist()]
                yield from zip(batch.column("conv_id").to_pylist(), map(Turn, roles, blocks(batch), batch.column("n_tokens").to_pylist()))

    def rows(batches) -> Iterator[tuple]:
        own = None
        for conv_id, turn in turns(batches):
            if own is None or own.conv_id != conv_id:
                if own is not None:
                    yield own.window()
                own = Windows(conv_id, budget, history)
            yield from own.add(turn)
        if own is not None:
            yield own.window()

    # Tokens are counted where the rows are read, so a long conversation is only cut in one task.
    ordered = (
        conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .mapInArrow(counted, "conv_id long, turn long, role string, text string, n_tokens long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(
        lambda batches: _in_batches(rows(batches), _WINDOW, 4), "conv_id long, window long, n_repeated int, n_tokens long, text string, loss array<array<long>>"
    )


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def window_digests(windows: DataFrame) -> DataFrame:
    """What windows hold of each conversation, read back from their texts and loss spans.

    Repeated turns are left out. ``turns_sha256`` covers role, line end, text
    and line end of every turn, ``loss_sha256`` the learned texts.
    """

    def rows(batches) -> Iterator[tuple]:
        nobody = object()  # differs from every conv_id, null included
        own, counts, turns, loss = nobody, np.zeros(3, np.int64), hashlib.sha256(), hashlib.sha256()
        summary = lambda: (own, int(counts[0]), turns.hexdigest(), int(counts[1]), loss.hexdigest(), int(counts[2]))
        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != own:
                    if own is not nobody:
                        yield summary()
                    own, counts, turns, loss = row["conv_id"], np.zeros(3, np.int64), hashlib.sha256(), hashlib.sha256()
                for k, (role, text) in enumerate(read_turns(row["text"])):
                    if k >= row["n_repeated"]:
                        counts[0] += 1
                        turns.update(f"{role}\n{text}\n".encode())
                for start, stop in row["loss"]:
                    learned = unescaped(row["text"][start:stop])
                    counts[1] += len(learned)
                    loss.update(learned.encode())
                counts[2] += len(row["text"])
        if own is not nobody:
            yield summary()

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        lambda batches: _in_batches(rows(batches), _DIGEST),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
