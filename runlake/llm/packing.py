"""Packs token sequences of documents into training sequences of fixed length.

Documents are cut into full sequences and one remainder.  How the remainders share sequences
is a cutting-stock problem over their length histogram: a linear program over patterns of
lengths, whose columns are priced by a knapsack dynamic program.  The rounded patterns are
then dealt to the pieces by each piece's rank within its length class.

Only the histogram (one number per length) and the patterns reach the driver; their size
depends on the sequence length alone.  From them and a piece's rank follow its sequence and all
pieces ahead of it there, so every piece is placed where it lies, without moving its tokens.
"""

from __future__ import annotations

import base64
import functools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from runlake.sinks.scratch import stored

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_END_OF_TEXT = "<|endoftext|>"
# White space so long that the split pattern would exhaust its stack; the class is Unicode's.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@functools.lru_cache(maxsize=4)
def load_encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """Reads a byte-level vocabulary's rank file; ``path`` is one that every machine can open.

    The first encoding splits texts into words, the second takes a text as one word.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return (tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)}),
            tiktoken.Encoding("words", pat_str=r"(?s:.)+", mergeable_ranks=ranks, special_tokens={}))


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The ids of a text of any length.

    A run of white space is one word, but for its last character if other text follows.  Very
    long runs are cut out as such words here.
    """
    by_words, whole = load_encodings(ranks)
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text) and not text.startswith(_END_OF_TEXT, run.end()))
        parts += [by_words.encode_to_numpy(text[start:run.start()], allowed_special="all"), whole.encode_to_numpy(text[run.start():end])]
        start = end
    parts.append(by_words.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(parts)


def token_pieces(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
                 end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every document's token ids, ``end_id`` last, cut into full pieces of ``size`` and a remainder.

    Returns ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and the task and the
    running number within the task and length that place the piece; ``ids`` too if asked for.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "task", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            rows, owners, pieces = [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", ranks), end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
                    owners.append(i)
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            table = np.asarray(rows, np.int64).reshape(-1, len(names))
            columns = [batch.column(0).take(pa.array(owners, pa.int64())), *(pa.array(c) for c in table.T)]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", *names, *["ids"] * with_ids])

    schema = f"id {id_type}, " + ", ".join(f"{n} bigint" for n in names) + ", ids array<int>" * with_ids
    return source.mapInArrow(cut, schema)


def _dearest_pattern(worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of lengths of most worth that fits ``capacity``; ``worth[l]`` is for length ``l``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        gains = best[room - 1::-1] + worth[1:room + 1]  # after one piece of length 1, 2, ... room
        take = int(gains.argmax())
        best[room], last[room] = (gains[take], take + 1) if gains[take] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        pattern[last[room]] += last[room] > 0
        room -= max(1, int(last[room]))
    return float(best[capacity]), pattern


def cutting_patterns(demand: np.ndarray, capacity: int, rounds: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows, counts per length) and how often to use each, covering ``demand`` exactly.

    ``demand[l]`` pieces have length ``l`` (1 to ``capacity``).  The linear program is solved by
    column generation in revised simplex steps, and its solution is rounded down; what is left,
    at most a few pieces for each pattern, goes longest first into patterns of its own.
    """
    left = np.asarray(demand, np.int64).copy()
    lengths = np.flatnonzero(left)
    patterns, uses = [], []
    if len(lengths):
        fits = capacity // lengths
        inverse, amount = np.diag(1.0 / fits), left[lengths] / fits
        columns = np.diag(fits)
        for _ in range(rounds):
            worth = np.zeros(capacity + 1)
            worth[lengths] = inverse.sum(axis=0)
            value, pattern = _dearest_pattern(worth, capacity)
            if value <= 1 + 1e-9:
                break
            entering = inverse @ pattern[lengths]
            ratio = np.where(entering > 1e-9, amount / np.where(entering > 1e-9, entering, 1), np.inf)
            leaving = int(ratio.argmin())
            step = max(0.0, ratio[leaving])
            amount = np.maximum(amount - step * entering, 0)
            amount[leaving] = step
            inverse[leaving] /= entering[leaving]
            others = entering.copy()
            others[leaving] = 0
            inverse -= np.outer(others, inverse[leaving])
            columns[:, leaving] = pattern[lengths]
        for column, times in zip(columns.T, np.floor(amount + 1e-6).astype(np.int64), strict=True):
            full = np.zeros(capacity + 1, np.int64)
            full[lengths] = column
            times = min(int(times), int((left[lengths][column > 0] // column[column > 0]).min()))
            if times:
                patterns.append(full)
                uses.append(times)
                left -= times * full
    while left.any():
        full, room = np.zeros(capacity + 1, np.int64), capacity
        for length in np.flatnonzero(left)[::-1]:
            full[length] = min(left[length], room // length)
            room -= full[length] * length
        times = int((left[full > 0] // full[full > 0]).min())
        patterns.append(full)
        uses.append(times)
        left -= times * full
    return np.asarray(patterns, np.int64).reshape(-1, capacity + 1), np.asarray(uses, np.int64)


@dataclass(frozen=True)
class Plan:
    """Where every piece lies, by its length and its rank among the pieces of that length.

    Pieces of one class follow each other by length.  A share is what one pattern takes of a
    class: ``each`` pieces for every sequence from ``sequence`` on, beginning with rank ``first``.
    """

    grid: int
    before: np.ndarray  # per length, the shorter pieces of its class
    counts: np.ndarray  # per length
    shares: np.ndarray  # class, first, each, sequence; in this order
    ahead: np.ndarray  # per share, the pattern's longer shares: class, first, each

    @classmethod
    def of(cls, counts: np.ndarray, grid: int) -> Plan:
        """``counts[l]`` pieces have length ``l``; lengths count as multiples of ``grid``, which divides the greatest."""
        size = len(counts) - 1
        capacity = size // grid
        by_class = counts[1:].reshape(capacity, grid)
        before = np.append(0, (np.cumsum(by_class, axis=1) - by_class).ravel())
        patterns, uses = cutting_patterns(np.append(0, by_class.sum(axis=1)), capacity)
        shares, ahead, dealt, sequence = [], [], np.zeros(capacity + 1, np.int64), 0
        for pattern, times in zip(patterns, uses, strict=True):
            longer: list[tuple] = []
            for length in np.flatnonzero(pattern)[::-1]:
                share = int(length), int(dealt[length]), int(pattern[length])
                shares.append((*share, sequence))
                ahead.append(list(longer))
                longer.append(share)
                dealt[length] += share[2] * times
            sequence += int(times)
        widest = max(map(len, ahead), default=0)
        padded = np.array([a + [(1, 0, 0)] * (widest - len(a)) for a in ahead], np.int64).reshape(len(ahead), widest, 3)
        table = np.array(shares, np.int64).reshape(-1, 4)
        order = np.lexsort((table[:, 1], table[:, 0]))
        return cls(grid, before, counts, table[order], padded[order])

    def tokens(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Tokens in the first ``ranks`` pieces of each class."""
        total = np.zeros(len(classes), np.int64)
        for length in ((classes - 1) * self.grid + 1 + i for i in range(self.grid)):
            total += length * np.clip(ranks - self.before[length], 0, self.counts[length])
        return total

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, longer ones of a sequence first."""
        classes = -(-lengths // self.grid)
        ranks = ranks + self.before[lengths]
        share = np.zeros(len(lengths), np.int64)
        for c in np.unique(classes):
            own, first = classes == c, np.searchsorted(self.shares[:, 0], c)
            last = np.searchsorted(self.shares[:, 0], c, "right")
            share[own] = first + np.searchsorted(self.shares[first:last, 1], ranks[own], "right") - 1
        _, first, each, sequence = self.shares[share].T
        turn, place = np.divmod(ranks - first, each)
        offset = self.tokens(classes, ranks) - self.tokens(classes, ranks - place)
        for c, first, each in (self.ahead[share, i].T for i in range(self.ahead.shape[1])):
            start = first + turn * each
            offset += self.tokens(c, start + each) - self.tokens(c, start)
        return sequence + turn, offset


def pack(pieces: DataFrame, size: int = 1024, grid: int = 4, sent_rows: int = 2_000_000) -> DataFrame:
    """``pieces`` (a stored table, as ``token_pieces`` gives it) with ``sequence_id`` and ``offset``.

    Lengths are rounded up to multiples of ``grid`` for planning only; pieces lie without gaps.
    Each task that cut pieces has a row per length with its first rank.  Up to ``sent_rows`` of
    these are sent to all tasks; more are joined by a shuffle.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    key = (F.col("task") * (size + 1) + F.col("length")).alias("piece_key")
    firsts = stored(per_task.select("length", "n", key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_rank")), "first-ranks")
    counts = np.zeros(size + 1, np.int64)
    for row in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = Plan.of(counts, math.gcd(size, grid))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.place(length.to_numpy(), rank.to_numpy()), strict=True)))

    firsts = firsts.select("piece_key", "first_rank")
    ranked = pieces.withColumn("piece_key", key).join(F.broadcast(firsts) if firsts.count() <= sent_rows else firsts, "piece_key")
    placed = ranked.withColumn("placed", place("length", F.col("first_rank") + F.col("number")))
    return placed.select(*pieces.columns, "placed.*")


def pack_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
                   end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    Each token id lies in exactly one piece, and the pieces of a sequence fill it from offset 0
    on without gaps.  ``with_ids`` adds the token ids themselves.

    Null and empty texts are one piece holding ``end_id``.  Other columns are ignored; repeated
    rows are packed each time.  An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, ranks, id_col, text_col, size, end_id, with_ids), "pieces")
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return pack(pieces, size).select(names).withColumnRenamed("id", id_col)
