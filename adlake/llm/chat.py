"""Format conversations with typed content parts into one training string each.

A visitor flattens the parts of a turn in order: text stays text, and every image, audio
or document part becomes a placeholder whose reference and expanded token count are
recorded. Control strings inside texts are escaped reversibly, so a text can neither end
its turn nor start another. The loss mask covers the assistants' content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:long,end:long>>"
PART = "struct<type:string,text:string,ref:string,width:long,height:long,seconds:double,pages:long>"
ATTACHMENT = "struct<type:string,ref:string,position:long,tokens:long>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")


def escape(text: str) -> str:
    """One more backslash inside every ``<|``, ``<\\|``, ...: no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


@dataclass
class TokenRates:
    """How many model tokens an attachment stands for."""

    image_patch: int = 28
    audio_per_second: float = 12.5
    document_per_page: int = 1024


@dataclass
class PartVisitor:
    """Flattens content parts in order; one method for each type of part."""

    rates: TokenRates
    text: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def put(self, piece: str) -> None:
        self.text.append(piece)
        self.length += len(piece)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.put(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        side = self.rates.image_patch
        self._attach(part, math.ceil((part["width"] or side) / side) * math.ceil((part["height"] or side) / side))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.rates.audio_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * self.rates.document_per_page)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown type of content part: {part['type']}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "position": self.length, "tokens": tokens})
        self.put(f"<|{part['type']}|>")


def format_turns(turns: list[tuple[str | None, str | None, list[dict] | None]], rates: TokenRates) -> dict:
    """Format (role, text, parts) turns; a turn's text comes before its parts."""
    seen = PartVisitor(rates)
    loss = []
    for role, text, parts in turns:
        seen.put(f"<|im_start|>{_role_line(role or '')}\n")
        start = seen.length
        for part in [{"type": "text", "text": text}, *(p for p in parts or () if p)]:
            seen.visit(part)
        if role == "assistant":
            loss.append({"start": start, "end": seen.length})
        seen.put("<|im_end|>\n")
    return {"formatted": "".join(seen.text), "loss_spans": loss, "attachments": seen.attachments,
            "attachment_tokens": sum(a["tokens"] for a in seen.attachments)}


def format_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", parts: str | None = None, rates: TokenRates | None = None) -> DataFrame:
    """One row per conversation: its formatted string, loss spans and attachments.

    ``parts`` names an optional column of content parts (an array of ``PART``). Offsets
    count characters of ``formatted``. Other columns are ignored.

    Null texts and roles are empty ones. Turns with the same number, repeated rows included,
    all stay, ordered by role and text. Rows without a conversation id form one conversation
    with a null id. An empty table gives no rows.
    """
    rates = rates or TokenRates()
    rows = turns.select(F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text"),
                        (F.col(parts) if parts else F.lit(None)).cast(f"array<{PART}>").alias("parts"))
    schema = (f"id {dict(rows.dtypes)['id']}, formatted string, loss_spans {SPAN}, "
              f"attachments array<{ATTACHMENT}>, attachment_tokens long")
    kinds = turns.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        in_order = (row for batch in batches for row in batch.to_pylist())
        for key, of in groupby(in_order, key=lambda r: r["id"]):
            out = format_turns([(r["role"], r["text"], r["parts"]) for r in of], rates)
            yield pa.RecordBatch.from_pylist([{"id": key, **out}], schema=to_arrow_schema(kinds))

    # Sorted rows stream through the task, so only one conversation is held at a time.
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(run, schema).withColumnRenamed("id", conv_id))


def read_turns(formatted: str, loss_spans: list[dict]) -> dict:
    """Turns and masked text of a formatted string, unescaped and without placeholders."""
    plain = lambda content: "".join(unescape(piece) for piece in _PLACEHOLDER.split(content))
    return {"turns": [{"role": _role_of(m[1]), "text": plain(m[2])} for m in _TURN.finditer(formatted)],
            "loss_text": "".join(plain(formatted[s["start"]:s["end"]]) for s in loss_spans)}


def read_formatted(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_text`` read back from formatted conversations."""
    back = "struct<turns:array<struct<role:string,text:string>>,loss_text:string>"
    read = F.udf(read_turns, back, useArrow=True)
    return conversations.withColumn("back", read("formatted", "loss_spans")).select("*", "back.*").drop("back")
