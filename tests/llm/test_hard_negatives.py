"""Hard negatives against a plain search of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from runlake.llm.hard_negatives import hard_negatives, meet, packed_blocks

_SCHEMA = "vec_id bigint, embedding array<float>, label int, id int"


def _expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    numbers = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, label in rows}
    labels, out = {i: label for i, _, label in rows}, set()
    for a in anchors & numbers.keys():
        score = {i: sum(x * y for x, y in zip(numbers[a], v)) for i, v in numbers.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            window = [i for i in ranked if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(window[:3], 1)}
    return out


def test_equals_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.6).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(900)]
    rows += [(900 + i, rows[0][1], i % 2) for i in range(200)]  # copies of one vector: ties
    table = spark.createDataFrame([(*r, 0) for r in rows], _SCHEMA).repartition(5)
    found = hard_negatives(table, F.col("vec_id") % 50 == 0, block_rows=128)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, set(range(0, 1100, 50)))


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (3, [0.7], 2), (4, None, 2), (5, [0.7, nan], 2), (6, [0.7, None], 2),
            (7, [0.7, 0.0], None), (8, [0.0, 0.0], 2), (9, [], 2), (10, [3e38, 0.0], 3)]
    table = spark.createDataFrame([(*r, 0) for r in rows], _SCHEMA)
    found = hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 3)]
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_blocks_are_never_broadcast(spark):
    rows = spark.createDataFrame([(i, 1, [i, 1]) for i in range(100)], "id bigint, label bigint, numbers array<int>")
    blocks = packed_blocks(rows, np.eye(2), 10)
    met = meet(blocks, blocks, lambda a, r: iter([(a.ids[:1], r.ids[:1])]), "a bigint, r bigint", slots=4)
    plans = met._jdf.queryExecution()
    firsts = sorted(block[0] for block in blocks.select("id").toLocalIterator() for block in block)
    assert sorted(map(tuple, met.collect())) == [(a, r) for a in firsts for r in firsts]
    assert "Broadcast" not in plans.executedPlan().toString()


def test_blocks_without_a_common_label_do_not_meet(spark):
    rows = spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(100)], "id bigint, label bigint, numbers array<int>").coalesce(1)
    blocks = packed_blocks(rows, np.eye(2), 50)
    met = meet(blocks, blocks, lambda a, r: iter([(a.labels[:1], r.labels[-1:])]), "a bigint, r bigint", slots=2, share_label=True)
    assert sorted(map(tuple, met.collect())) == [(0, 0), (1, 1)]


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (2, [0.6, 0.0], 2), (3, [-1.0, 0.0], 1)]
    found = hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], _SCHEMA), F.col("vec_id") == 0).collect()
    wanted = [(0, 1, rank, 2, 256 * 256, 256 * number) for rank, number in ((1, 179), (2, 179), (3, 153))]
    assert sorted(map(tuple, found)) == sorted(wanted * 4)  # two anchor rows, each near two rows of id 1
