"""Byte-pair encoding and decoding in batched numpy merge rounds.

The distinct words of many texts lie in one flat array of symbols.  Each round looks up all
neighbouring pairs at once by binary search over the sorted pair keys, and merges in every
word the pairs of lowest rank; words without a known pair leave the array.  A very long word
would need thousands of rounds of its own, so its pairs merge one by one from a heap.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

# The split pattern of byte-level vocabularies: contractions, letters, numbers, signs, white space.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_KEY = 1 << 20  # a pair's key is left * _KEY + right
_CHUNK_CHARS = 2_000_000
_LONG_WORD = 2_000  # bytes


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others follow from code point 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Tables of one byte-level BPE vocabulary, as arrays."""

    byte_ids: np.ndarray  # the symbol of each byte
    keys: np.ndarray  # sorted pair keys
    ranks: np.ndarray  # of the pairs, in the order of keys
    merged: np.ndarray  # the symbols that the pairs become
    token_bytes: list[bytes]
    special: dict[str, int]

    @functools.cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and resulting symbol by pair key."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer JSON file; ``path`` is one that every machine can open."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, byte_of = spec["model"]["vocab"], _printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    token_bytes = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        token_bytes[i] = bytes(byte_of[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    byte_ids = np.zeros(256, np.int64)
    for char, b in byte_of.items():
        byte_ids[b] = vocab[char]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] * _KEY + vocab[b] for a, b in pairs], np.int64)
    merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return Vocabulary(byte_ids, keys[order], order.astype(np.int64), merged[order], token_bytes, special)


def merge_long_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The ids of one word, merged pair by pair: lowest rank first, then leftmost."""
    merges = vocabulary.merges
    symbols = vocabulary.byte_ids[np.frombuffer(word, np.uint8)].tolist()
    end = len(symbols)
    symbols.append(-1)  # no pair has a symbol below zero
    left, right = list(range(-1, end)), [*range(1, end + 1), end]

    def found(i: int) -> tuple[int, int] | None:
        a, b = symbols[i], symbols[right[i]]
        return merges.get(a * _KEY + b) if a >= 0 and b >= 0 else None

    heap = [(pair[0], i) for i in range(end) if (pair := found(i))]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        pair = found(i)
        if pair is None or pair[0] != rank:
            continue  # one of its symbols has merged since
        gone = right[i]
        symbols[i], symbols[gone] = pair[1], -1
        right[i] = right[gone]
        left[right[i]] = i
        for start in (left[i], i):
            if start >= 0 and (pair := found(start)):
                heapq.heappush(heap, (pair[0], start))
    return [s for s in symbols if s >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and where each word starts (with the end last)."""
    long = [i for i, word in enumerate(words) if len(word) > _LONG_WORD]
    done_symbols = [np.array(merge_long_word(words[i], vocabulary), np.int64) for i in long]
    done_owners = [np.full(len(ids), i) for i, ids in zip(long, done_symbols, strict=True)]
    words = [b"" if len(word) > _LONG_WORD else word for word in words]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    none = len(vocabulary.keys)
    while len(symbols):
        keys = symbols[:-1] * _KEY + symbols[1:]
        at = np.searchsorted(vocabulary.keys, keys)
        at[at == none] = 0
        known = (vocabulary.keys[at] == keys) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, vocabulary.ranks[at], none), none)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = np.diff(np.append(starts, len(owner)))
        lowest = np.minimum.reduceat(rank, starts)
        active = np.repeat(lowest < none, lengths)
        merge = active & (rank == np.repeat(lowest, lengths))
        # In a run such as "aaa" the pairs overlap: every second one from the left merges.
        hits = np.flatnonzero(merge)
        run_start = np.append(True, np.diff(hits) > 1)[:len(hits)]
        place = np.arange(len(hits))
        hits = hits[(place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0]
        symbols[hits] = vocabulary.merged[at[hits]]
        keep = active.copy()
        keep[hits + 1] = False
        done_symbols.append(symbols[~active])
        done_owners.append(owner[~active])
        symbols, owner = symbols[keep], owner[keep]
    if not done_owners:
        return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
    owners = np.concatenate(done_owners)
    counts = np.bincount(owners, minlength=len(words))
    return np.concatenate(done_symbols)[np.argsort(owners, kind="stable")], np.append(0, np.cumsum(counts))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and where each text starts (with the end last)."""
    number: dict[str, int] = {}
    codes: list[int] = []
    ends = [0]
    special = vocabulary.special
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    for text in texts:
        parts = cut.split(text) if cut and any(s in text for s in special) else [text]
        for part in parts:
            pieces = [part] if part in special else _SPLIT.findall(part)
            codes += [number.setdefault(p, len(number)) for p in pieces]
        ends.append(len(codes))
    ids, starts = merge_words([b"" if w in special else w.encode("utf-8") for w in number], vocabulary)
    for token, i in special.items():
        if token in number:  # it has no symbols so far
            at = starts[number[token]]
            ids = np.insert(ids, at, i)
            starts[number[token] + 1:] += 1
    code = np.asarray(codes, np.int64)
    sizes = np.diff(starts)[code]
    offsets = np.append(0, np.cumsum(sizes))
    gather = np.arange(offsets[-1]) + np.repeat(starts[code] - offsets[:-1], sizes)
    return ids[gather].astype(np.int32), offsets[np.asarray(ends)]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of bounded total length, with the position of each run."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= _CHUNK_CHARS:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of token ids) for every row, as the vocabulary's own library encodes.

    Special tokens written out in a text become their ids; none are added.  Null and empty
    texts have no ids.  Other columns are ignored; repeated rows are encoded each time.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer)
        for batch in batches:
            for start, texts in _chunks(batch.column(1).to_pylist()):
                ids, offsets = encode_texts(texts, vocabulary)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], ["id", "ids"])

    return source.mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids, special tokens included.

    Null ids give an empty text; bytes that are no valid UTF-8 become replacement characters.
    """
    @F.pandas_udf("string")
    def text_of(ids):
        token = load_vocabulary(tokenizer).token_bytes.__getitem__
        return ids.map(lambda x: "" if x is None else b"".join(map(token, x.tolist())).decode("utf-8", "replace"))

    return encoded.withColumn(out_col, text_of(F.col(ids_col)))
