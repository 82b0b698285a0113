"""Approximate nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised apart, so that ``centroids`` squared cells need
only ``2 * centroids`` centroids.  For a query, a heap walks the pairs of centroids by their
summed distance until the cells seen hold a given share of all vectors; those entries are
then ranked by their exact distance.

Entries and queries meet by the first half's centroid, in blocks of bounded size.  The cells
that a query visits under one first centroid are the bits of a single number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from runlake.sinks.scratch import stored

CENTROIDS = 64  # one bit each of a long


@dataclass(frozen=True)
class Codebook:
    """Centroids of the first and the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def size(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its centroids."""
        halves = vectors[:, :self.first.shape[1]], vectors[:, self.first.shape[1]:]
        return tuple(((half[:, None, :] - book[None]) ** 2).sum(axis=2) if len(half) < 64 else np.maximum(
            (half ** 2).sum(axis=1)[:, None] - 2 * half @ book.T + (book ** 2).sum(axis=1), 0)
            for half, book in zip(halves, (self.first, self.second), strict=True))


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centroids(rows: np.ndarray, count: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.choice(len(distinct), min(count, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        for i in range(len(centres)):
            if (own := nearest == i).any():
                centres[i] = rows[own].mean(axis=0)
    return centres


def fit_codebook(vectors: DataFrame, rows: int, sample_rows: int = 20_000, rounds: int = 12, seed: int = 5) -> Codebook | None:
    """K-means on at most ``sample_rows`` random rows of ``vectors`` (``vector``), ``rows`` in all; None without rows."""
    drawn = vectors.select("vector")
    if rows > sample_rows:
        drawn = drawn.sample(0.9 * sample_rows / rows, seed)
    found = [r[0] for r in drawn.limit(sample_rows).collect()]
    if not found:
        return None
    sizes = [len(v) for v in found]
    usual = max(set(sizes), key=lambda s: (sizes.count(s), s))
    sample = np.array([v for v in found if len(v) == usual], dtype=np.float64)
    half, rng = (usual + 1) // 2, np.random.default_rng(seed)
    return Codebook(_centroids(sample[:, :half], CENTROIDS, rounds, rng), _centroids(sample[:, half:], CENTROIDS, rounds, rng))


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: float) -> dict[int, int]:
    """Walks the cells by summed distance until they hold ``enough`` entries.

    Returns, for each first centroid met, its second centroids as bits.
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[by_first].tolist(), second[by_second].tolist()
    reach = [0] * len(a)  # per row, how many of its cells have been popped
    heap, seen, cells = [(a[0] + b[0], 0, 0)], 0, {}
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        reach[i] = j + 1
        row, column = int(by_first[i]), int(by_second[j])
        if counts[row, column]:
            seen += int(counts[row, column])
            cells[row] = cells.get(row, 0) | 1 << column
        if j + 1 < len(b) and (i == 0 or reach[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reach[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return cells


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(rows: DataFrame, key: str, block_rows: int, values: list[str], name: str) -> DataFrame:
    """Rows of a key gathered in blocks of about ``block_rows``, however many the key has."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    # One row per first centroid.
    placed = rows.join(F.broadcast(sizes), key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    return placed.groupBy(key, "block").agg(F.collect_list(F.struct(*values)).alias(name)).drop("block")


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", share: float = 0.5, block_rows: int = 4096) -> DataFrame:
    """The nearest vectors found for each row where ``is_query`` holds, among all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  Each query visits cells until they hold
    ``share`` of all vectors and 20 for every neighbour wanted.

    Vectors that are null, zero, of an unusual length or hold null or non-finite components take
    no part.  Other columns are ignored.  Rows that repeat an id are candidates each, but never
    for their own id.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).filter(usable(F.col("vector")))
    id_type = rows.schema["id"].dataType.simpleString()
    total = rows.count()
    result = f"query_id {id_type}, {id_col} {id_type}, score double"
    book = fit_codebook(rows, total)
    if book is None:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), id_col, "score")
    rows = rows.filter(F.size("vector") == book.size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = book.distances(_matrix(batch.column(1), book.size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first.argmin(axis=1).astype(np.int32)),
                                              pa.array(second.argmin(axis=1).astype(np.int32))], [*batch.schema.names, "c1", "c2"])

    index = stored(rows.mapInArrow(place, f"id {id_type}, vector array<double>, asks boolean, c1 int, c2 int"), "multi-index")
    counts = np.zeros((len(book.first), len(book.second)), np.int64)
    for cell in index.groupBy("c1", "c2").count().collect():  # at most one row per cell
        counts[cell["c1"], cell["c2"]] = cell["count"]
    enough = share * counts.sum() + 20 * neighbours

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = book.distances(_matrix(batch.column(1), book.size))
            owners, centroids, masks = [], [], []
            for i in range(len(batch)):
                for centroid, mask in visited_cells(first[i], second[i], counts, enough).items():
                    owners.append(i)
                    centroids.append(centroid)
                    masks.append(mask)
            taken = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(centroids, pa.int32()),
                 pa.array(np.array(masks, np.uint64).view(np.int64))], ["id", "vector", "c1", "cells"])

    visits = index.filter("asks").select("id", "vector").mapInArrow(visit, f"id {id_type}, vector array<double>, c1 int, cells bigint")
    pairs = _blocks(visits, "c1", block_rows // 8, ["id", "cells", "vector"], "queries").join(
        _blocks(index, "c1", block_rows, ["id", "c2", "vector"], "entries"), "c1")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked, held = batch.column(0)[row].values, batch.column(1)[row].values
                points, ids = _matrix(held.field("vector"), book.size), held.field("id").to_numpy(zero_copy_only=False)
                bits = np.uint64(1) << held.field("c2").to_numpy().astype(np.uint64)
                masks = asked.field("cells").to_numpy().view(np.uint64)
                found = []
                for query, mask, vector in zip(asked.field("id").to_numpy(zero_copy_only=False), masks,
                                               _matrix(asked.field("vector"), book.size), strict=True):
                    near = np.flatnonzero((bits & mask != 0) & (ids != query))
                    if not len(near):
                        continue
                    score = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                    if len(near) > neighbours:
                        close = score <= np.partition(score, neighbours - 1)[neighbours - 1]
                        near, score = near[close], score[close]
                    best = np.lexsort((ids[near], score))[:neighbours]
                    found.append((np.full(len(best), query), ids[near[best]], score[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     ["query_id", id_col, "score"])

    found = pairs.select("queries", "entries").mapInArrow(rerank, result)
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", id_col, "score")
