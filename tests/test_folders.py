"""Run folders on disk, catalog versions and time series, all made up, against answers worked out by hand."""

import json
import math
import os

from pyspark.sql import functions as F

from helpers import doc_row, meta, metrics, run_docs
from runlake.operators import catalog as K
from runlake.plans import catalog
from runlake.sources.folders import read_folders, read_series_files


def test_folders_load_once_and_serve_other_jobs(spark, tmp_path):
    files = {
        "results/run é 1/metadata.json": json.dumps(meta("r1")), "results/run é 1/metrics.json": json.dumps(metrics(mx=2.0)),
        "results/run é 1/timeseries.csv": "time,p0\r\n0,1\n\n", "results/copy/metadata.json": json.dumps(meta("r1")),
        "results/copy/metrics.json": json.dumps(metrics()), "results_ci/bad/metadata.json": "{", "results_ci/bad/metrics.json": "",
        "results_ci/only/.hidden": "x", "loose.txt": "not in a folder"}
    root, tables = str(tmp_path / "store"), str(tmp_path / "tables")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    for out in (tables, None):  # a second load of the same root gives the same rows
        found = {r.run_dir: tuple(r)[1:] for r in catalog.load_run_folders(spark, root, out, str(tmp_path / "catalog")).collect()}
        assert found == {
            "results/run é 1": (True, True, True, 4, "ingested", "r1", True),
            "results/copy": (True, True, False, 0, "ingested", "r1", False),
            "results_ci/bad": (True, True, False, 0, "unreadable", "bad", False),
            "results_ci/only": (False, False, False, 0, "incomplete", None, False)}
    lines = read_series_files(read_folders(spark, root), root).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["time,p0\r", "0,1", "", ""]
    assert [(r.run_id, r.max_temperature) for r in catalog.list_runs(spark, tables).collect()] == [("r1", 2.0)]


def test_catalog_changes_list_added_runs_and_changed_values(spark):
    old = [doc_row("results", "a", "metadata.json", meta("a", gone=1)), doc_row("results", "a", "metrics.json", metrics(mx=1.0)),
           doc_row("results", "same", "metadata.json", meta("same")), doc_row("results", "same", "metrics.json", metrics())]
    new = [doc_row("results", "a", "metadata.json", meta("a", alpha=0.2), minute=5), doc_row("results", "a", "metrics.json", metrics(mx=3.0), minute=5),
           doc_row("results", "b", "metadata.json", meta("b")), doc_row("results", "b", "metrics.json", metrics())]
    before, after = (K.ingest(run_docs(spark, rows)) for rows in (old, old + new))
    tables = [{"runs": r.runs, "parameters": r.parameters, "metrics": r.metrics} for r in (before, after)]
    assert {tuple(r) for r in K.catalog_changes(*tables).collect()} == {
        ("b", "run", "added", None, None, None, None), ("a", "param:alpha", "changed", "0.1", "0.2", None, None),
        ("a", "param:gone", "changed", "1", None, None, None), ("a", "max_temperature", "changed", None, None, 1.0, 3.0)}
    assert K.catalog_changes(tables[1], tables[1]).collect() == []


def test_many_small_files_are_read_by_many_tasks(spark, tmp_path):
    for i in range(60):
        os.makedirs(f"{tmp_path}/results/run {i}")
        with open(f"{tmp_path}/results/run {i}/timeseries.csv", "w") as file:
            file.write("time,p0\n0,1")
    listing = read_folders(spark, str(tmp_path))
    for found, rows in ((listing, 60), (read_series_files(listing, str(tmp_path)), 120)):
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == rows and len(tasks) > 1
