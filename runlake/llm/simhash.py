"""Near duplicates by SimHash fingerprints, with pigeonring filtering of the candidates.

A fingerprint has four segments of 16 bits in a ring.  If two fingerprints differ in at most
``max_bits`` bits, then from some segment on every chain of 1, 2, 3, 4 consecutive segments
stays within its share of the budget: at most ``length * max_bits / 4`` differing bits.  For
up to 3 bits the first segment is therefore equal and the second differs by one bit at most,
so one of the second's halves is equal too.  Those 24 bits are the join key; the chains are
checked on the candidates before the full distance is.

Candidates of one key meet in blocks of bounded size.  A pair of blocks returns a spanning
forest of its links, never all of them, which leaves the components as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from runlake.llm.components import connected_components
from runlake.sinks.scratch import stored

SEGMENTS = 4
_SEGMENT_BITS = 16


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].astype("<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return total


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one whole text: a bit is set if it is in over half the shingle hashes.

    A-Z is lower-cased and words are separated by ASCII white space.  Repeated shingles count
    each time; a text of fewer words is one shingle, and one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, size = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    spread = [words[i:len(words) - size + 1 + i] for i in range(size)]
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in zip(*spread, strict=True)), np.uint64,
                         len(words) - size + 1)
    return int(np.packbits(2 * _bits_set(hashes) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(mark, f"id {id_type}, fingerprint bigint")


def _segment_distances(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Differing bits of each segment, for every pair of the two sides."""
    differing = left[:, None] ^ right[None, :]
    return [np.bitwise_count((differing >> np.uint64(_SEGMENT_BITS * i)) & np.uint64(0xFFFF))
            for i in range(SEGMENTS)]


def linked_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within ``max_bits`` whose chains from segment ``first`` keep their budgets."""
    segments = _segment_distances(left, right)
    passed, total = None, np.zeros((len(left), len(right)), dtype=np.int64)
    for length in range(1, SEGMENTS + 1):
        total += segments[(first + length - 1) % SEGMENTS]
        within = total * SEGMENTS <= length * max_bits
        passed = within if passed is None else passed & within
    return np.nonzero(passed)  # the chain of all segments is the full distance


def _forest(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The links that join two trees, in the order given."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in links:
        if (ra := root(a)) != (rb := root(b)):
            parent[rb] = ra
            kept.append((a, b))
    return kept


def fingerprint_links(marks: DataFrame, max_bits: int = 3, block_rows: int = 1024) -> DataFrame:
    """Links ``u``, ``v`` that join all distinct ``fingerprint`` values within ``max_bits`` (0 to 3) of each other."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be 0 to 3: beyond that the first segment of a chain may differ")
    segment = [F.shiftrightunsigned("fingerprint", _SEGMENT_BITS * i).bitwiseAND(0xFFFF) for i in range(SEGMENTS)]
    keys = []
    for i in range(SEGMENTS):
        following = segment[(i + 1) % SEGMENTS]
        for half in (0, 1):
            part = F.shiftright(following, 8 * half).bitwiseAND(0xFF)
            keys.append((F.lit(2 * i + half) * (1 << 24) + segment[i] * 256 + part).cast("bigint"))
    keyed = marks.select("fingerprint", F.explode(F.array(*keys)).alias("key"))

    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    placed = keyed.join(sizes.select("key", blocks.alias("blocks")), "key").withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    # Each block meets every block of its key once; nearly all keys have a single block.
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = meeting.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("block") == F.least("block", "other"), F.col("fingerprint"))).alias("left"),
        F.collect_list(F.when(F.col("block") == F.greatest("block", "other"), F.col("fingerprint"))).alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, left, right in zip(batch["key"], batch["left"], batch["right"], strict=True):
                a, b = np.asarray(left, np.int64), np.asarray(right, np.int64)
                i, j = linked_pairs(a.view(np.uint64), b.view(np.uint64), max_bits, int(key) >> 25)
                apart = a[i] != b[j]
                found += _forest(zip(a[i[apart]].tolist(), b[j[apart]].tolist(), strict=True))
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return pairs.select("key", "left", "right").mapInPandas(compare, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ
    in at most ``max_bits`` bits.  Equal fingerprints are one class and are never paired.

    Null, empty and blank texts have fingerprint zero and are linked like any other.  Other
    columns are ignored, whatever their names.  Repeated rows are separate rows of the result.
    An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    joined = connected_components(fingerprint_links(classes, max_bits))
    groups = (classes.join(joined, classes["fingerprint"] == joined["node"], "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = groups.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(answers, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
