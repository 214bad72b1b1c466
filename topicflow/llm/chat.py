"""Format conversations whose messages hold text, images, audio and documents.

A message is a list of typed parts.  A visitor turns each part into text:
written text with its control strings escaped, attachments into one placeholder
each, in order.  It records what every placeholder refers to and how many
tokens the model's encoder puts in its place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strings that tokenizers or this template read as control tokens.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|image|>", "<|audio|>", "<|document|>", "<|attachment|>",
            "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")

# any number of backslashes may stand after the first character; escaping adds one, reading takes one away
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

PART = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("ref", T.StringType()), T.StructField("width", T.IntegerType()),
                     T.StructField("height", T.IntegerType()), T.StructField("seconds", T.DoubleType()),
                     T.StructField("pages", T.IntegerType())])
_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ATTACHED = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()),
                                      T.StructField("ref", T.StringType()), T.StructField("tokens", T.LongType())]))


def escape(text: str) -> str:
    """`text` without control strings; `unescape` gives it back exactly."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def text_part(text: Column) -> Column:
    """A message's parts for a plain text column; null is an empty text."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in PART.fields[2:]]
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *empty))


@dataclass
class PartVisitor:
    """Collects the text of parts in `out` and attachments with the place of their placeholder.

    Images take one token per square of `patch` pixels, audio `audio_rate`
    tokens a second and documents `page_tokens` a page.  A size that is null
    counts as none.
    """

    patch: int = 28
    audio_rate: float = 25.0
    page_tokens: int = 1024
    out: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    said: list[str] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def end_text(self) -> None:
        """Write the text parts since the last attachment; escaped together, as a control string may lie across them."""
        self.write(escape("".join(self.said)))
        self.said.clear()

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part[s] or 0) / self.patch) for s in ("width", "height")]
        self.attach("image", part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.page_tokens)

    def visit_other(self, part: dict) -> None:
        self.attach("attachment", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"start": self.length, "kind": kind, "ref": part["ref"], "tokens": tokens})
        self.write(f"<|{kind}|>")


def format_turns(turns: Iterable[dict], learn_role: str) -> tuple[str, list[dict], list[dict]]:
    """The conversation's text, the spans to learn from and its attachments."""
    visitor, spans = PartVisitor(), []
    for turn in turns:
        role = turn["role"] or ""
        visitor.write(f"<|im_start|>{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n")
        start = visitor.length
        for part in turn["parts"] or ():
            visitor.visit(part)
        visitor.end_text()
        if role == learn_role:
            spans.append({"start": start, "end": visitor.length})
        visitor.write("<|im_end|>\n")
    return "".join(visitor.out), spans, visitor.attachments


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, placeholders left in place."""
    def role(raw: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(raw))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


def format_chats(messages: DataFrame, learn_role: str = "assistant", chat_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: id, `text`, `loss_spans`, `attachments` and `attachment_tokens`.

    `messages` has one row per turn; `parts_col` is an array of `PART`.  Turns
    are sorted by number, equal numbers by role and content, null first;
    repeated rows are turns of their own.  Spans count characters of `text` and
    cover what `learn_role` says, without marks.  A null role or text is empty,
    and an unknown kind of part gets a general placeholder.  The rows of one
    conversation meet in one task, as its text is one value.
    """
    chats = (messages.groupBy(F.col(chat_col)).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(parts_col).alias("parts")))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        attached = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("ref", pa.string()),
                                       ("tokens", pa.int64())]))
        for batch in batches:
            made = [format_turns(turns, learn_role) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], span),
                 pa.array([m[2] for m in made], attached),
                 pa.array([sum(a["tokens"] for a in m[2]) for m in made], pa.int64())],
                names=[chat_col, "text", "loss_spans", "attachments", "attachment_tokens"])

    return chats.mapInArrow(run, T.StructType([
        messages.schema[chat_col], T.StructField("text", T.StringType()), T.StructField("loss_spans", _SPAN),
        T.StructField("attachments", _ATTACHED), T.StructField("attachment_tokens", T.LongType())]))
