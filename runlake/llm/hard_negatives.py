"""Hard negatives for contrastive training, by angular triangle filtering.

Every vector stores its angles to a few reference directions, which are at right angles to one
another.  By the triangle inequality the angles a and b of two vectors to one direction put the
angle between them within ``|a - b|`` and ``a + b``, so its cosine within ``cos a cos b - sin a sin b``
and ``cos a cos b + sin a sin b``.  Each further direction turns a part of what is uncertain into a
known product.  Times both lengths, this bounds the inner product of the vectors; only where the
bounds reach into a wanted window of scores are they scored, in whole numbers.

Anchors and rows meet in blocks of bounded size, and each meeting returns a few best rows for
each anchor, so that no anchor's rows are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from runlake.sinks.scratch import stored

SCALE = 256
# Components are cut off here: inner products of up to 2,000 such components still fit a long.
_LARGEST = 1 << 26
NONE = -(1 << 62)  # below every score


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Each component as ``floor(256 * x)``, worked out in double precision."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return F.transform(scaled, lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), x)).cast("int"))


def reference_directions(rows: DataFrame, count: int = 16, sample_rows: int = 2_000) -> np.ndarray:
    """The main directions of at most ``sample_rows`` rows (``numbers``), as unit vectors at right angles.

    They only decide how tight the bounds are, never what is found.
    """
    found = [r[0] for r in rows.select("numbers").limit(sample_rows).collect()]
    sample = _matrix(pa.array(found, pa.list_(pa.int32())))
    lengths = np.linalg.norm(sample, axis=1)
    return np.linalg.svd(sample[lengths > 0] / lengths[lengths > 0, None], full_matrices=False)[2][:count]


def packed_blocks(rows: DataFrame, references: np.ndarray, block_rows: int) -> DataFrame:
    """``rows`` (``id``, ``label``, ``numbers``, more arrays of longs) in blocks, with norms and angles.

    A block is a struct of arrays; its rows are neighbours in their partition, so nothing is shuffled.
    Each batch is sorted by label, so that a block has few labels and most blocks share none.
    """
    extra = [c for c in rows.columns if c not in ("id", "label", "numbers")]
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            batch = batch.sort_by("label")
            for start in range(0, len(batch), block_rows):
                part = batch.slice(start, block_rows)
                numbers = _matrix(part.column(2))
                norms = np.sqrt((numbers ** 2).sum(axis=1))
                shared = min(numbers.shape[1], references.shape[1])
                cosines = numbers[:, :shared] @ references[:, :shared].T / np.where(norms > 0, norms, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                ends = np.arange(len(part) + 1, dtype=np.int32) * angles.shape[1]
                columns = [part.column(0), part.column(1), pa.array(norms), pa.ListArray.from_arrays(ends, angles.ravel()), *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(task << 32) + number]), *(pa.ListArray.from_arrays([0, len(part)], c) for c in columns)],
                    ["block", "id", "label", "norm", "angles", "numbers", *extra])
                number += 1

    schema = (f"block bigint, id array<{id_type}>, label array<bigint>, norm array<double>, angles array<array<double>>, "
              "numbers array<array<int>>" + "".join(f", {c} array<array<bigint>>" for c in extra))
    return rows.select("id", "label", "numbers", *extra).mapInArrow(pack, schema)


def _matrix(lists: pa.Array, size: int | None = None) -> np.ndarray:
    """Rows of numbers as doubles; shorter ones are filled up with zeros, which add nothing to a product."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(size or 0, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Block:
    """One side of a meeting, as arrays."""

    def __init__(self, columns: dict[str, pa.ListArray], row: int):
        value = {name: column[row].values for name, column in columns.items()}
        self.ids = value["id"].to_numpy(zero_copy_only=False)
        self.labels, self.norms = value["label"].to_numpy(), value["norm"].to_numpy()
        self.angles = _matrix(value["angles"])
        self.numbers = _matrix(value["numbers"])
        self.extra = {n: v for n, v in value.items() if n not in ("id", "label", "norm", "angles", "numbers")}


def score_bounds(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every anchor with every row.

    Slack for the rounding of angles and products keeps every true score within the bounds.
    """
    a, r = np.cos(anchors.angles), np.cos(rows.angles)
    rest_a, rest_r = (np.sqrt(np.maximum(0, 1 - (side ** 2).sum(axis=1)) + 1e-9) for side in (a, r))
    known = (a * anchors.norms[:, None]) @ (r * rows.norms[:, None]).T
    unsure = np.outer((rest_a + 1e-4) * anchors.norms, (rest_r + 1e-4) * rows.norms)
    return known - unsure, known + unsure


def scores(anchors: Block, rows: Block, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number inner products of the ``wanted`` pairs; ``NONE`` for all others.

    Only anchors and rows of any wanted pair are in the result, after their places.
    """
    line, column = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    size = min(anchors.numbers.shape[1], rows.numbers.shape[1])
    left, right = anchors.numbers[line, :size], rows.numbers[column, :size]
    if anchors.norms.max(initial=0) * rows.norms.max(initial=0) < 1 << 52:  # doubles hold every partial sum exactly
        products = (left @ right.T).astype(np.int64)
    else:
        products = left.astype(np.int64) @ right.astype(np.int64).T
    return line, column, np.where(wanted[np.ix_(line, column)], products, NONE)


def best_scores(score: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``keep`` highest scores of each line, ties by smaller id."""
    least = NONE + 1
    if score.shape[1] > keep:
        least = np.maximum(least, -np.partition(-score, keep - 1, axis=1)[:, keep - 1:keep])
    line, column = np.divmod(np.flatnonzero(score >= least), max(1, score.shape[1]))
    order = np.lexsort((ids[column], -score[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < keep
    return line[first], column[first]


def meet(anchors: DataFrame, rows: DataFrame, compare: Callable[[Block, Block], Iterator[tuple]], schema: str, slots: int,
         share_label: bool = False) -> DataFrame:
    """Runs ``compare`` on every block of ``anchors`` with every block of ``rows``, or with those that ``share_label``.

    Row blocks are dealt to ``slots``, and each slot is sent all anchor blocks once.  Both sides are
    shuffled: copied for every slot, the anchors are far larger than Spark's estimate, by which it
    would gather them on the driver and broadcast them.
    """
    dealt = rows.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int"))
    sent = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    left = [F.col(f"anchors.{c}").alias(f"a_{c}") for c in anchors.columns if c != "block"]
    right = [F.col(f"held.{c}").alias(f"r_{c}") for c in rows.columns if c != "block"]
    pairs = sent.alias("anchors").join(dealt.alias("held").hint("merge"), F.col("anchors.slot") == F.col("held.slot"))
    if share_label:
        pairs = pairs.filter(F.arrays_overlap("anchors.label", "held.label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [{n[2:]: batch.column(n) for n in batch.schema.names if n.startswith(side)} for side in ("a_", "r_")]
            for row in range(len(batch)):
                for columns in compare(*(Block(side, row) for side in sides)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [part.split()[0] for part in schema.split(", ")])

    return pairs.select(*left, *right).mapInArrow(run, schema)


def _first(found: DataFrame, group: list[str], id_col: str, score: str, keep: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", lower: int = 50, upper: int = 95,
                   block_rows: int = 2048) -> DataFrame:
    """For each anchor and each of its nearest rows of its label, the nearest rows of other labels in a window.

    Scores are inner products of ``floor(256 * x)``; higher ones come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows with its label.  Negatives have another
    label and ``lower`` to ``upper`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without positives, and positives without negatives, have no rows.

    Rows with a null label, a null vector or a null or non-finite component take no part.  Shorter
    vectors count as filled up with zeros.  Other columns are ignored.  Rows that repeat an id are rows
    of their own, but never partners of their own id.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.filter(F.col(label_col).isNotNull() & usable(F.col(vector_col)))
    rows = stored(usable_rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("bigint").alias("label"),
                                     whole_numbers(F.col(vector_col)).alias("numbers"), is_anchor.alias("anchor")), "whole-vectors")
    id_type = rows.schema["id"].dataType.simpleString()
    references = reference_directions(rows)
    held = stored(packed_blocks(rows.drop("anchor"), references, block_rows), "vector-blocks")
    slots = max(1, min(held.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    anchors = rows.filter("anchor").drop("anchor")
    tasks = anchors.count() // 4096 + 1  # few anchors in each of many partitions would make many small blocks

    def nearest_alike(a: Block, r: Block) -> Iterator[tuple]:
        alike = (a.labels[:, None] == r.labels) & (a.ids[:, None] != r.ids)
        least, most = score_bounds(a, r)
        if len(r.ids) > positives:  # rows that are surely behind as many others need no score
            alike &= most >= -np.partition(np.where(alike, -least, np.inf), positives - 1, axis=1)[:, positives - 1:positives]
        line, column, score = scores(a, r, alike)
        i, j = best_scores(score, r.ids[column], positives)
        yield a.ids[line[i]], r.ids[column[j]], score[i, j]

    found = meet(packed_blocks(anchors.repartition(tasks), references, 256), held, nearest_alike,
                 f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint", slots, share_label=True)
    pairs = stored(_first(found, ["anchor_id"], "positive_id", "positive_score", positives), "positives")

    # Equal scores share a window, so an anchor searches each of its scores once.
    targets = pairs.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("targets"))
    seeking = anchors.join(targets.hint("merge"), anchors["id"] == targets["anchor_id"]).select("id", "label", "numbers", "targets")

    def nearest_other(a: Block, r: Block) -> Iterator[tuple]:
        targets = a.extra["targets"].to_pylist()
        aims = np.array([t + [-1] * (positives - len(t)) for t in targets], np.int64)
        low, high = -(-lower * aims // 100), upper * aims // 100
        least, most = score_bounds(a, r)
        some = low <= high  # windows of negative and missing targets are empty
        lowest, highest = np.where(some, low, -NONE).min(axis=1), np.where(some, high, NONE).max(axis=1)
        reached = (most >= lowest[:, None]) & (least <= highest[:, None])
        line, column, score = scores(a, r, reached & (a.labels[:, None] != r.labels))
        for aim, lo, hi in zip(aims[line].T, low[line].T, high[line].T, strict=True):
            i, j = best_scores(np.where(score <= hi[:, None], score, NONE), r.ids[column], negatives)
            inside = score[i, j] >= lo[i]
            i, j = i[inside], j[inside]
            yield a.ids[line[i]], aim[i], r.ids[column[j]], score[i, j]

    near = meet(packed_blocks(seeking.repartition(tasks), references, 256), held, nearest_other,
                f"anchor_id {id_type}, positive_score bigint, negative_id {id_type}, negative_score bigint", slots)
    chosen = _first(near, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return pairs.drop("rank").join(chosen.hint("merge"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
