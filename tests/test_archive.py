"""The archive's pieces of made-up run files."""

from __future__ import annotations

import pytest

from runlake.operators import archive as A

from helpers import doc_row, meta, run_docs

LINES_DDL = "path string, line_no bigint, line string"


@pytest.fixture()
def tables(spark):
    """Two folders with one run id, a series that has no listed folder, and lines that come twice or lack a number."""
    docs = [doc_row("results", "a", "metadata.json", meta("one"), minute=1), doc_row("results", "a", "metadata.json", "old"),
            doc_row("results", "a", "notes.txt", "of a"), doc_row("results", "b", "metadata.json", meta("one")),
            doc_row("results", "b", "notes.txt", None), doc_row("results", "c", "metrics.json", "{}"), doc_row(None, "d", "x.json", "{}")]
    lines = [("results/a/timeseries.csv", 0, "time,p0"), ("results/a/timeseries.csv", 0, "time,p0"), ("results/a/timeseries.csv", 70_000, "1,2"),
             ("results/a/timeseries.csv", None, "?"), ("results_ci/e f/timeseries.csv", 0, "time"), ("loose.csv", 0, "x"), ("other.csv", 0, "x")]
    return run_docs(spark, docs), spark.createDataFrame(lines, LINES_DDL)


def test_each_file_is_kept_once_from_the_greatest_folder(tables):
    found = [(r.run_id, r.rel_path, r.run_dir, r.piece_no, r.text[:7]) for r in A.archive_pieces(*tables).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, [
        ("one", "metadata.json", "results/b", 0, '{"L": 1'), ("one", "notes.txt", "results/a", 0, "of a"),
        ("one", "timeseries.csv", "results/a", 0, "time,p0"), ("one", "timeseries.csv", "results/a", 70_000, "1,2"),
        ("one", "timeseries.csv", "results/a", None, "?"), ("c", "metrics.json", "results/c", 0, "{}"),
        ("e f", "timeseries.csv", "results_ci/e f", 0, "time"), ("", "", "/", 0, "x")]))


def test_texts_are_shuffled_once(spark, tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        nodes, shuffles = [A.archive_pieces(*tables)._jdf.queryExecution().executedPlan().initialPlan()], 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    while nodes:
        node = nodes.pop()
        shuffles += node.nodeName() == "Exchange" and "text#" in node.output().mkString(" ")
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert shuffles == 1
