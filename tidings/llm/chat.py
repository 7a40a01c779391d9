"""Formatting chats whose turns are made of typed parts: text, images, audio and documents.

A visitor walks a turn's parts in order. Text is escaped, so nothing a user wrote can pass for
markup; anything else becomes a numbered placeholder, its reference is recorded, and the tokens
it will take once a model's encoder has expanded it are counted. The result of each turn is a
piece of the chat's training text and can be formatted wherever its row lies; the pieces in turn
order are the whole."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|turn|>", "\n", "<|end|>\n"
#: Markup of this and of other common chat templates. A backslash after its first character
#: turns it into plain text; further backslashes there keep the way back unambiguous.
_MARKUP = r"(?=(?:/?s>|\|[^|<>\s]*\|>|/?INST\]|</?SYS>|/?SYS>))"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _MARKUP)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _MARKUP)
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<position:int,kind:string,ref:string,n_tokens:int>"
FORMATTED = {
    "formatted": "string",
    "loss_start": "int",
    "loss_end": "int",
    "attachments": f"array<{ATTACHMENT}>",
    "attachment_tokens": "bigint",
}
SUMMARY = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Flattener:
    """Visits the parts of one turn and gathers its text and attachments."""

    patch: int = 14
    audio_rate: float = 25.0
    page_tokens: int = 256
    pieces: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def visit_unknown(self, part: dict) -> None:
        self._attach({**part, "kind": "unknown"}, 0)

    def _attach(self, part: dict, size: int) -> None:
        self._write_texts()
        position = len(self.attachments) + 1
        self.pieces.append(f"<|{part['kind']}:{position}|>")
        self.attachments.append(
            {"position": position, "kind": part["kind"], "ref": part["ref"], "n_tokens": max(size, 1)}
        )


    def _write_texts(self) -> None:
        # Neighbouring texts are escaped as one, or markup could be put together from several.
        self.pieces.append(escape("".join(self.texts)))
        self.texts.clear()

    def body(self) -> str:
        self._write_texts()
        return "".join(self.pieces)


def format_turn(role: str | None, parts: Iterable[dict] | None, learn_from: frozenset[str]) -> tuple:
    """The formatted turn, the code points a model learns from, and what is attached."""
    flat = Flattener()
    for part in [] if parts is None else parts:
        if part is not None:
            flat.visit(part)
    head = START + escape_role(role or "") + BODY
    body = flat.body()
    start = len(head)
    end = start + (len(body) if role in learn_from else 0)
    n = sum(a["n_tokens"] for a in flat.attachments)
    return head + body + END, start, end, flat.attachments, n


def text_part(text: Column) -> Column:
    """A turn that is just text, as an array of parts."""
    rest = ("ref", "width", "height", "seconds", "pages")
    fields = [F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(c) for c in rest)]
    return F.array(F.struct(*fields)).cast(f"array<{PART}>")


def format_chats(
    turns: DataFrame,
    role: str = "role",
    parts: str = "parts",
    learn_from: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """`turns` with each row's `formatted` text, the range [loss_start, loss_end) of its code
    points to learn from (empty unless the role is in `learn_from`), and its attachments.

    Null parts, texts and roles are empty; a part of an unknown kind keeps its place and
    reference. Input columns of the added names are replaced."""
    turns = turns.drop(*FORMATTED)
    learn = frozenset(learn_from)

    fields = ",".join(f"{name}:{kind}" for name, kind in FORMATTED.items())

    @F.pandas_udf(f"struct<{fields}>")
    def formatted(roles: pd.Series, lists: pd.Series) -> pd.DataFrame:
        made = [format_turn(r, p, learn) for r, p in zip(roles, lists, strict=True)]
        return pd.DataFrame(made, columns=list(FORMATTED))

    return turns.withColumn("_f", formatted(role, parts)).select(*turns.columns, "_f.*")


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted chat; attachments stay placeholders."""
    for turn in _TURN.finditer(formatted):
        yield unescape_role(turn[1]), unescape(turn[2])


class _Summary:
    """What one chat's formatted text says when it is read back, turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        learnt = unescape(formatted[start:end])
        self.loss_chars += len(learnt)
        self.loss.update(learnt.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        digests = self.turns.hexdigest(), self.loss.hexdigest()
        return self.conv_id, self.n_turns, digests[0], self.loss_chars, digests[1], self.chars


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(done: list[_Summary]) -> pa.RecordBatch:
        names = [c.split(" ")[0] for c in SUMMARY.split(", ")]
        columns = zip(*(s.row() for s in done), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    own = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own is None or own.conv_id != conv_id:
                done += [own] if own else []
                own = _Summary(conv_id)
            own.read(*turn)
        if done:
            yield packed(done)
    if own:
        yield packed([own])


def summarise_chats(turns: DataFrame) -> DataFrame:
    """Formats plain-text chats (conv_id, turn, role, text) and reads the result back.

    Per chat: its turns with a digest of roles and texts, the characters under the loss mask with
    theirs, and the formatted length. Turns go by `turn`, equal ones by role and text. A chat is
    read as a sorted stream, so its length is no limit."""
    formatted = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    order = ["conv_id", "turn", "role", "text"]
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(_summaries, SUMMARY)
    )
