"""Neighbours against brute force, and records rebuilt from the archive."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from runlake.llm import multi_index, warc

_SCHEMA = "vec_id bigint, embedding array<float>, id int"


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], _SCHEMA)
    found: dict[int, dict[int, float]] = {}
    for r in multi_index.nearest_vectors(rows, F.col("vec_id") % 100 == 0, block_rows=500).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for query in range(0, 6000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert len(found[query]) == 10 and all(abs(distance[i] - s) < 1e-12 for i, s in found[query].items())
        hits += len(found[query].keys() & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_odd_vectors_ties_and_repeated_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, 1.0]), (4, [0.0, 1.0]), (4, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [None, 1.0]), (10, []), (11, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], _SCHEMA)
    found = multi_index.nearest_vectors(table, F.lit(True), neighbours=3).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == [2, 3, 4]
    assert {r.query_id for r in found} == {0, 2, 3, 4}
    assert all(r.vec_id != r.query_id for r in found)
    assert multi_index.nearest_vectors(table.limit(0), F.lit(True)).collect() == []


def test_archive_returns_exact_records(spark, tmp_path):
    long = "<p>é</p>" * 30
    pages = spark.createDataFrame([(3, "http://a\r\nx", long, 1), (1, "http://b", long, 1), (2, None, "short", 1), (4, "http://c", "short", 1),
                                   (5, "http://d\u2028WARC-Refers-To: <urn:record:9>", None, 1)], "page_id bigint, url string, html string, digest int")
    warc.write_archive(pages, f"{tmp_path}/archive")
    records = warc.read_archive(spark, f"{tmp_path}/archive")
    rows = {r.uri: r for r in records.select("*", warc.header_field(F.col("header"), "WARC-Record-ID").alias("uri"),
                                              warc.record_bytes(F.col("header"), F.col("payload")).alias("record"),
                                              warc.header_field(F.col("header"), "WARC-Refers-To").alias("refers"),
                                              warc.record_payload(warc.original_record(F.col("header"), F.col("payload")), F.col("header")).alias("body")).collect()}
    assert len(rows) == 5
    for page in pages.collect():
        row, body = rows[f"<urn:record:{page.page_id}>"], (page.html or "").encode()
        assert bytes(row.payload) == body and row.digest == hashlib.sha256(body).hexdigest() and row["size"] == len(body)
        revisit = page.page_id == 3
        assert row.refers == ("<urn:record:1>" if revisit else None) and bytes(row.body) == body
        assert f"WARC-Type: {'revisit' if revisit else 'response'}\r\n" in row.header
        assert ("WARC-Refers-To: <urn:record:1>\r\n" in row.header) == revisit
        assert bytes(row.record) == row.header.encode() + (b"" if revisit else body) + b"\r\n\r\n"
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    warc.write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert warc.read_archive(spark, f"{tmp_path}/empty").collect() == []
