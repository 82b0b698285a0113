"""Planned sweeps simulated, matched with stored runs and restored, on made-up tables and plain Python answers."""

import json
import math
import os

import pytest

from helpers import doc_row, meta, metrics, run_docs
from runlake.operators import solver
from runlake.plans import archive
from runlake.sources.run_docs import parsed_folders


def write_table(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def sweep_tables(spark, folder, axes, base):
    write_table(spark.createDataFrame(axes, "sweep_id bigint, sweep_name string, axis_no int, param_name string, vals array<string>"), folder, "sweep_axes")
    write_table(spark.createDataFrame(base, "sweep_id bigint, param_name string, value_json string"), folder, "sweep_base")


def plain_solver(length, points, alpha, dt, steps):
    """The last profile, point by point."""
    u = [math.exp(-100 * (length * i / (points - 1) - 0.5) ** 2) for i in range(points)]
    r = alpha * dt / (length / (points - 1)) ** 2
    for _ in range(steps):
        u = [0.0] + [u[i] + r * (u[i + 1] - 2 * u[i] + u[i - 1]) for i in range(1, points - 1)] + [0.0]
    return u


def test_root_finding_reaches_the_target(spark):
    targets = spark.createDataFrame([(0.2,), (0.2,), (5.0,), (None,), (float("nan"),)], "target_temp double")
    rows = {r.target_temp: r for r in solver.calibrate_material(targets, points=20).collect()}
    assert set(rows) == {0.2, 5.0}
    assert rows[0.2].status == "found" and solver.peak_after(rows[0.2].alpha, 0.5, 1.0, 20) == pytest.approx(0.2, abs=1e-6)
    assert (rows[5.0].status, rows[5.0].alpha) == ("out_of_range", None)


def test_runs_are_restored_as_files_and_read_back(spark, tmp_path):
    odd = "../up/é +%2F"
    docs = [doc_row("results", "a", "metadata.json", meta("a", note=None)), doc_row("results", "a", "metrics.json", "{"), doc_row("results", "a", "notes.txt", "x"),
            doc_row("results", "b", "metadata.json", meta(odd)), doc_row("results", "c", "metadata.json", meta("c"))]
    write_table(run_docs(spark, docs), tmp_path, "run_docs")
    lines = ["time,p1,p0\r", "0.0,1,2\r", "", "0.5,,nan", "0.1,3,4\r", ""]
    write_table(spark.createDataFrame([("results/a/timeseries.csv", i, x) for i, x in enumerate(lines)], "path string, line_no bigint, line string"), tmp_path, "series_lines")
    asked = [(1, "run", " a\n"), (2, "run", "a"), (3, "run", odd), (4, "run", "unknown"), (5, "run", None), (6, "metrics", "c")]
    write_table(spark.createDataFrame(asked, "request_id bigint, kind string, run_id string"), tmp_path, "lookups")
    for _ in range(2):  # restoring again gives the same
        rows = {r.run_id: r for r in archive.restore_run_contents(spark, str(tmp_path), str(tmp_path / "archive"), str(tmp_path / "out")).collect()}
        assert set(rows) == {"a", odd}
        a = rows["a"]
        assert a.metadata["alpha"] == "0.1" and a.metadata["note"] is None and "note" in a.metadata and a.metrics is None
        assert (a.n_profiles, a.final_time, a.final_profile) == (3, 0.1, [4.0, 3.0])
        assert (rows[odd].metadata["run_id"], rows[odd].n_profiles, rows[odd].final_profile) == (odd, 0, None)
    assert (tmp_path / "out" / "restored" / "a" / "timeseries.csv").read_bytes() == "\n".join(lines).encode()
    assert len(os.listdir(tmp_path / "out" / "restored")) == 2


def test_a_later_archive_batch_replaces_only_its_own_files(spark, tmp_path):
    for number, rows in enumerate([[doc_row("results", "a", "metadata.json", "{}"), doc_row("results", "a", "notes.txt", "first")],
                                   [doc_row("results", "a", "notes.txt", "later text")]]):
        folder = tmp_path / str(number)
        write_table(run_docs(spark, rows), folder, "run_docs")
        write_table(spark.createDataFrame([], "path string, line_no bigint, line string"), folder, "series_lines")
        sizes = archive.archive_runs(spark, str(folder), str(tmp_path / "archive"), batch=str(number))
    assert {tuple(r) for r in sizes.collect()} == {("a", "metadata.json", 2), ("a", "notes.txt", 10)}
