"""Streamed jobs against the same work done in one batch."""

import datetime
import json
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import RUN_DOCS_DDL, doc_row, meta, metrics
from runlake.plans import catalog as PC


def rows_batches():
    a = [doc_row("results", "run_a", "metadata.json", meta("run_a"), minute=1),
         doc_row("results", "run_a", "metrics.json", metrics(mx=2.0), minute=9)]
    b = [doc_row("results", "run_a", "metrics.json", metrics(mx=1.0), minute=2),  # older version, arrives later
         doc_row("results", "run_b", "metadata.json", meta("run_a", alpha=0.2), minute=3),
         doc_row("results", "run_b", "metrics.json", metrics(mx=5.0), minute=3),
         doc_row("results_ci", "run_c", "metadata.json", meta("run_c"), minute=3)]
    c = [doc_row("results_ci", "run_c", "metrics.json", metrics(mx=float("nan")), minute=4),
         doc_row("results", "run_b", "metadata.json", meta("run_b", alpha=0.2), minute=8), b[1]]
    return [a, b, c]


def write_file(spark, rows, path):
    """One Parquet file (not a folder), as a file shipper would drop it."""
    table = pa.Table.from_pandas(spark.createDataFrame(rows, RUN_DOCS_DDL).toPandas(), preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)


def norm(rows):
    return sorted(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_new_run_folders_are_picked_up_once(spark, tmp_path):
    storage, out = tmp_path / "a store", str(tmp_path / "catalog")

    def appear(folder, run_id, peak, year=2025):
        (storage / folder).mkdir(parents=True)
        for name, document in (("metadata.json", meta(run_id, platform=folder)), ("metrics.json", metrics(mx=peak)), ("notes.json", {})):
            (storage / folder / name).write_text(json.dumps(document))
            moment = datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc).timestamp()
            os.utime(storage / folder / name, (moment, moment))

    def runs():
        return sorted((r.root, r.run_id, r.platform) for r in PC.watch_run_folders(spark, str(storage), out).collect())

    appear("results/run é+1 %", "a", 1.0)
    appear("results_ci/c", "c", 1.0)
    (storage / "results_ci/c/metrics.json").write_bytes(b"\xff{}")
    (storage / "metadata.json").write_text("{}")
    first = runs()
    assert first == [("results", "a", "results/run é+1 %")]
    assert runs() == first  # nothing new
    appear("results/old", "b", 2.0, year=2001)
    appear("results/zero", "a", 3.0)
    assert runs() == [("results", "a", "results/zero"), ("results", "b", "results/old")]


def test_run_folders_are_watched_at_a_full_uri(spark, tmp_path):
    for folder in ("run_a", ".moving", "_moving"):  # the last two are still being written
        (tmp_path / "store/results" / folder).mkdir(parents=True)
        for name, document in (("metadata.json", meta(folder)), ("metrics.json", metrics())):
            (tmp_path / "store/results" / folder / name).write_text(json.dumps(document))
    found = PC.watch_run_folders(spark, f"file://{tmp_path}/store", str(tmp_path / "catalog"))
    assert [(r.root, r.run_id) for r in found.collect()] == [("results", "run_a")]


def test_streamed_stage_timings_equal_batch_aggregation(spark, small_dir, tmp_path):
    from runlake.plans import logs as PL

    streamed = PL.stream_stage_timings(spark, small_dir, out_dir=str(tmp_path / "timings"))
    records = PL.read_logs(spark, small_dir).filter(F.col("event").isNotNull() & F.col("timestamp").isNotNull())
    timed = F.col("duration_ms").isNotNull() & ~F.isnan("duration_ms")
    batch = records.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), "event").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(timed, F.lit(1))).alias("n_timed"),
        F.avg(F.when(timed, F.col("duration_ms"))).alias("mean_ms"))
    got = {(r.window_start, r.event): r for r in streamed.collect()}
    want = {(r.window_start, r.event): r for r in batch.collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g.n, g.n_timed) == (w.n, w.n_timed)
        assert (g.mean_ms is None and w.mean_ms is None) or abs(g.mean_ms - w.mean_ms) < 1e-9


def test_streamed_error_counts_read_files_and_folders_of_parts(spark, tmp_path):
    # Made-up log lines, some of them errors, as one file and as a folder of part files.
    from runlake.plans import logs as PL

    lines = [("node-1/logs/api-2025-01-01.log", i, json.dumps({
        "timestamp": f"2025-01-01T00:{i % 30:02}:00Z", "level": "ERROR" if i % 2 else "INFO", "run_id": None if i % 5 == 0 else f"r{i % 3}"}),
        datetime.datetime(2025, 1, 1)) for i in range(90)]
    table = spark.createDataFrame(lines, "source string, line_no bigint, line string, arrived_at timestamp")
    want: dict[int, list] = {}
    for i in range(1, 90, 2):
        want.setdefault(i % 30 // 10 * 10, []).append(None if i % 5 == 0 else i % 3)
    expected = {m: (len(runs), len(set(runs) - {None})) for m, runs in want.items()}
    table.repartition(3).write.parquet(f"{tmp_path}/parts/log_lines.parquet")
    os.makedirs(f"{tmp_path}/single")
    pq.write_table(pa.Table.from_pandas(table.toPandas()), f"{tmp_path}/single/log_lines.parquet", coerce_timestamps="us")
    for kind in ("parts", "single"):
        found = PL.stream_error_counts(spark, f"{tmp_path}/{kind}", out_dir=f"{tmp_path}/out-{kind}").collect()
        assert {r.window_start.minute: (r.n_errors, r.n_runs) for r in found} == expected, kind
