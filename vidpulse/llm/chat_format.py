"""Formatting conversations for training, with a loss mask over what the assistant says.

The template is a black box that turns a list of turns into text. To find where each turn ends up,
the conversation is rendered turn by turn and each output is compared with the one before: what
was added is the turn's span. A template that changes earlier text when a turn is added (say, one
that drops old reasoning) is noticed in the same way. The words of a turn are told from the marks
around it by rendering the turn with two different one-letter texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from vidpulse.llm.common import text_or_empty

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Templates that treat each turn alone render conversations in segments of so many turns at most.
SEGMENT_TURNS = 64


def treats_turns_alone(template: Template) -> Template:
    """Declare that what ``template`` writes for a turn never depends on other turns."""
    template.treats_turns_alone = True
    return template


def escape(text: str) -> str:
    """Make control strings in a text harmless: ``<|`` gets a backslash in between, and one that is
    already there gets one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@treats_turns_alone
def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, its role on a line of its own."""
    role = lambda r: escape(r).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"{TURN_START}{role(r)}\n{escape(t)}{TURN_END}\n" for r, t in turns)


def _read_role(text: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


def read_marked_turns(text: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given, read back from its output."""
    turns = text.split(TURN_START)[1:]  # the marks never occur inside a turn
    parts = (t.removesuffix(f"{TURN_END}\n").split("\n", 1) for t in turns)
    return [(_read_role(role), unescape(words)) for role, words in parts]


class Rendered(NamedTuple):
    text: str
    #: (start, end) of the assistant's words in ``text``.
    loss: list[tuple[int, int]]
    #: Turns at which the template changed what it had written for earlier ones.
    rewrites: list[int]


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    return len(os.path.commonprefix((a, b)))


def render_incrementally(turns: list[Turn], template: Template, learn_from: str = "assistant") -> Rendered:
    """Render ``turns`` and locate the words of every ``learn_from`` turn.

    Where a later turn changes earlier text, spans that reach behind the first change are no longer
    certain and leave the mask.
    """
    before, loss, rewrites = "", [], []
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            kept = _common(before, now)
            rewrites.append(k)
            loss = [s for s in loss if s[1] <= kept]
        if role == learn_from:
            one, other = (template([*turns[:k], (role, probe)]) for probe in "xy")
            start = _common(one, other)
            loss.append((start, len(now) - (len(one) - start - 1)))
        before = now
    return Rendered(before, loss, rewrites)


def _in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows of one ``conv_id`` next to each other and in order. Sorting spills, so that the longest
    conversation needs no more memory than others."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _segments(batches: Iterator[pa.RecordBatch], size: int | None) -> Iterator[tuple[object, int, list[Turn]]]:
    """Up to ``size`` consecutive turns of one conversation at a time, or all, with the segment's number."""
    now, number, turns = None, 0, []
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv != now or len(turns) == size):
                yield now, number, turns
                number, turns = (number + 1 if conv == now else 0), []
            now = conv
            turns.append((role, text))
    if turns:
        yield now, number, turns


def format_conversations(rows: DataFrame, template: Template = marked_turns,
                         segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Format every conversation: one row, or one for each ``segment_turns`` turns if the template is
    declared by ``treats_turns_alone``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored. Turns go by ``turn``, nulls
    first, then role and text; repeated rows are turns of their own. A null role or text is empty, and
    rows with a null ``conv_id`` are one conversation. Returns ``conv_id``, ``segment`` (from 0), ``formatted`` text,
    ``turns``, their number, ``loss`` spans (start and end in characters), and ``rewrites``, the number of turns at which
    the template changed earlier text. Rendering all beginnings of a conversation takes time by the square of
    its length, which segments avoid; other templates need to see the whole conversation. Without rows the
    result is empty.
    """
    size = segment_turns if getattr(template, "treats_turns_alone", False) else None
    conv_type = to_arrow_type(rows.schema["conv_id"].dataType)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", conv_type), ("segment", pa.int64()), ("formatted", pa.string()),
                        ("turns", pa.int64()), ("loss", spans), ("rewrites", pa.int64())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, number, turns in _segments(batches, size):
            done = render_incrementally(turns, template)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "segment": number, "formatted": done.text, "turns": len(turns),
                "loss": [{"start": s, "end": e} for s, e in done.loss], "rewrites": len(done.rewrites)}], schema)

    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        text_or_empty(F.col("role")).alias("role"), text_or_empty(F.col("text")).alias("text"))
    return _in_order(turns, F.asc_nulls_first("turn"), F.col("role"), F.col("text")).mapInArrow(
        render, from_arrow_schema(schema))


class _Digest:
    """Length and SHA-256 of a text that arrives in parts."""

    def __init__(self) -> None:
        self.length, self.sha256 = 0, hashlib.sha256()

    def add(self, text: str) -> None:
        self.length += len(text)
        self.sha256.update(text.encode("utf-8", "replace"))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id, n_turns, turns_sha256`` (of role and text, each
    followed by a line break), ``loss_chars, loss_sha256`` (of the unescaped text under the mask),
    ``formatted_chars`` and ``rewrites``, for the whole conversation."""
    schema = pa.schema([("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64()), ("rewrites", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        said = learnt = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] == 0:
                    said, learnt = _Digest(), _Digest()
                    done.append({"conv_id": row["conv_id"], "n_turns": 0, "formatted_chars": 0, "rewrites": 0})
                turns, text, last = read_marked_turns(row["formatted"]), row["formatted"], done[-1]
                said.add("".join(f"{r}\n{t}\n" for r, t in turns))
                learnt.add("".join(unescape(text[s["start"]:s["end"]]) for s in row["loss"]))
                last |= {"n_turns": last["n_turns"] + len(turns), "formatted_chars": last["formatted_chars"] + len(text),
                         "rewrites": last["rewrites"] + row["rewrites"], "turns_sha256": said.sha256.hexdigest(),
                         "loss_chars": learnt.length, "loss_sha256": learnt.sha256.hexdigest()}
            if done[:-1]:  # the last one may go on in the next batch
                yield pa.RecordBatch.from_pylist(done[:-1], schema)
                done = done[-1:]
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return _in_order(formatted, F.col("segment")).mapInArrow(read, from_arrow_schema(schema))
