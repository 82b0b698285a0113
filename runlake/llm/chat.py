"""Chat formatting for turns made of typed content parts.

A visitor flattens the text, image, audio and document parts of a turn into one string:
texts are escaped, every other part becomes a numbered placeholder whose attachment is
recorded with the tokens that it expands to.  Each turn is formatted on its own, so a
conversation is the turns' strings in order and no conversation is ever gathered in one row.

The template marks a turn as ``<|turn|>role<|says|>...<|over|>``.  Control strings within
texts and roles are escaped by a backslash and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

TURN, SAYS, OVER = "<|turn|>", "<|says|>", "<|over|>"
_PART_FIELDS = ("type", "text", "ref", "width", "height", "seconds", "pages")
_ATTACHMENT = pa.struct([("placeholder", pa.string()), ("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int32())])
_FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|over\|>", re.S)


def escaped(text: str) -> str:
    """Breaks every possible control string apart; backslashes are doubled so that this can be undone."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that attachments expand to."""

    image_tile: int = 512  # pixels along a tile's side
    tokens_per_tile: int = 170
    tokens_per_second: float = 25.0
    tokens_per_page: int = 800


@dataclass
class PartVisitor:
    """Flattens the parts of one turn, in order."""

    costs: TokenCosts
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """Calls the method for the part's type; an unknown type is kept as an attachment without tokens."""
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escaped(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        tiles = math.ceil((part["width"] or 1) / self.costs.image_tile) * math.ceil((part["height"] or 1) / self.costs.image_tile)
        self._attach("image", part, tiles * self.costs.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["seconds"] or 0) * self.costs.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 1) * self.costs.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        placeholder = f"<|{kind}:{len(self.attachments)}|>"
        self.attachments.append({"placeholder": placeholder, "kind": kind, "ref": part["ref"],
                                 "at": sum(map(len, self.pieces)), "tokens": tokens})
        self.pieces.append(placeholder)


def text_part(text: Column) -> Column:
    """A single text part holding a plain text column."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", costs: TokenCosts = TokenCosts(), trained_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_col``, ``turn_col``, ``formatted``, ``attachments``, ``extra_tokens`` and the loss mask.

    ``parts_col`` is an array of structs with ``type``, ``text``, ``ref``, ``width``, ``height``,
    ``seconds`` and ``pages``; absent fields count as null.  ``loss_start`` and ``loss_end`` bound the part
    of ``formatted`` to train on: what ``trained_role`` says, nothing for other roles.

    A null role is the empty role, null or empty parts say nothing, and a null text is empty.
    Other columns are ignored.  Repeated turns are formatted each time.  An empty table gives an empty result.
    """
    source = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                          F.to_json(F.col(parts_col)).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                visitor = PartVisitor(costs)
                for part in json.loads(parts or "[]"):
                    visitor.visit(dict.fromkeys(_PART_FIELDS) | (part or {}))
                said, head = "".join(visitor.pieces), TURN + escaped(role or "") + SAYS
                trained = role == trained_role
                for attachment in visitor.attachments:
                    attachment["at"] += len(head)
                rows.append((head + said + OVER, visitor.attachments, sum(a["tokens"] for a in visitor.attachments),
                             len(head), len(head) + len(said) * trained))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["conv", "turn", "formatted", "attachments", "extra_tokens", "loss_start", "loss_end"]
    types = [pa.string(), pa.list_(_ATTACHMENT), pa.int64(), pa.int32(), pa.int32()]
    keys = ", ".join(f"{n} {source.schema[n].dataType.simpleString()}" for n in ("conv", "turn"))
    return source.mapInArrow(run, f"{keys}, formatted string, attachments array<struct<placeholder:string,kind:string,ref:string,at:int,tokens:int>>, "
                                  "extra_tokens bigint, loss_start int, loss_end int").withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted string, unescaped; placeholders stay as they are."""
    return [(unescaped(role), unescaped(said)) for role, said in _FORMATTED.findall(formatted)]


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Reads formatted turns back and sums up each conversation.

    Returns ``conv_col``, ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.  The turns of a conversation stream through one task in order, hash by
    hash, so that a very long conversation needs no more memory than a short one.
    Turns with equal numbers follow each other by their formatted text.
    """
    source = formatted.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end")
    ordered = source.repartition("conv").sortWithinPartitions("conv", "turn", "formatted").drop("turn")

    class Summary:
        def __init__(self, conv):
            self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
            self.all, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text: str, start: int, end: int) -> None:
            for role, said in parse_turns(text):
                self.turns += 1
                self.all.update(f"{role}\n{said}\n".encode())
            trained = unescaped(text[start:end])
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)
            self.chars += len(text)

        def row(self) -> tuple:
            return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars

    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows_of(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conv_type = None, None
        for batch in batches:
            done, conv_type = [], batch.schema.field(0).type
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv != current.conv:
                    if current is not None:
                        done.append(current.row())
                    current = Summary(conv)
                current.add(text, start, end)
            if done:
                yield rows_of(done, conv_type)
        if current is not None:
            yield rows_of([current.row()], conv_type)

    conv_type = source.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv {conv_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                   "loss_sha256 string, formatted_chars bigint").withColumnRenamed("conv", conv_col)
