"""Catalog ingest, upserts and queries over made-up run folders."""

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import doc_row, meta, metrics, run_docs
from runlake.operators import catalog as K
from runlake.operators import registry as G
from runlake.plans import catalog as PC
from runlake.plans import insights as PI


def folders(spark):
    rows = []
    for i, (alpha, nx, dt_, ratio, mx) in enumerate([
        (0.1, 50, 0.0001, 0.45, 1.2), (0.1, 100, None, 0.45, 1.1), (1.0, 50, 0.001, 0.6, 2.0),
        (0.01, 20, 1e-05, 0.3, None), (0.1, "50", 0.0001, 0.2, 0.9), (1, 50.0, 0.0001, 0.55, 1.5),
    ]):
        rid = f"run_{i:08x}"
        rows.append(doc_row("results", rid, "metadata.json", meta(rid, alpha, nx, dt_)))
        rows.append(doc_row("results", rid, "metrics.json", metrics(mx=mx, ratio=ratio)))
    # Odd folders (made up): a truncated document, a missing metrics file, an array root,
    # a rewrite of one file and an exact duplicate listing.
    rows.append(doc_row("results", "broken", "metadata.json", '{"alpha": 0.1'))
    rows.append(doc_row("results", "broken", "metrics.json", metrics()))
    rows.append(doc_row("results", "half", "metadata.json", meta("half")))
    rows.append(doc_row("results", "arr", "metadata.json", "[1, 2]"))
    rows.append(doc_row("results", "arr", "metrics.json", metrics()))
    rows.append(doc_row("results", "run_00000000", "metrics.json", metrics(mx=3.0, ratio=0.1), minute=5))
    rows.append(rows[0])
    # The same run id claimed by a second folder, in another root and in the same root.
    rows.append(doc_row("results", "zz_copy", "metadata.json", meta("run_00000002", 0.5, 10)))
    rows.append(doc_row("results", "zz_copy", "metrics.json", metrics(mx=9.0)))
    return run_docs(spark, rows)


def test_outcomes_and_winner(spark):
    result = K.ingest(folders(spark))
    outcomes = {r.run_dir: r.outcome for r in result.outcomes.collect()}
    assert outcomes["results/broken"] == "unreadable" and outcomes["results/half"] == "incomplete"
    assert outcomes["results/arr"] == "unreadable" and outcomes["results/run_00000000"] == "ingested"
    m = {r.run_id: r for r in result.metrics.collect()}
    assert m["run_00000000"].max_temperature == 3.0  # the rewritten file is current
    assert m["run_00000002"].max_temperature == 9.0  # greatest run_dir wins the shared id
    params = {(r.run_id, r.param_name): r.param_value for r in result.parameters.collect()}
    assert params[("run_00000004", "nx")] == "50" and params[("run_00000005", "nx")] == "50.0"
    assert params[("run_00000001", "dt")] == "None" and params[("run_00000003", "dt")] == "1e-05"
    assert params[("run_00000002", "alpha")] == "0.5" and ("run_00000000", "run_id") not in params


def plain(table):
    return sorted(map(repr, table.select(*sorted(table.columns)).collect()))


def stored_folder(spark, tmp_path, docs):
    docs.write.parquet(f"{tmp_path}/in/run_docs.parquet")
    return f"{tmp_path}/in"


def test_sql_over_the_stored_catalog(spark, tmp_path):
    source = stored_folder(spark, tmp_path, folders(spark))
    found = {}
    for r in PC.catalog_sql(spark, source).collect():
        found.setdefault((r.statement, r.position), {})[r.column_name] = r.text if r.number is None else r.number
    for name, job in (("list_runs", PC.list_runs), ("aggregate_by_parameter", PC.aggregate_by_parameter), ("top_stable_variants", PC.top_stable_variants)):
        rows = [r.asDict() for r in job(spark, source).collect()]
        assert len(rows) == sum(k[0] == name for k in found)
        for row in rows:
            place = row.pop("position", None)
            place = row.pop("rank") - 1 if place is None else place
            if row.get("timestamp"):
                row["timestamp"] = row["timestamp"].isoformat(timespec="microseconds")
            assert found[name, place] == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in row.items()}
    own = PC.catalog_sql(spark, source, {"one": "SELECT 1 AS a, 'x' AS a", "none": "SELECT * FROM runs WHERE false"}).collect()
    assert {tuple(r) for r in own} == {("one", 0, "a", None, 1.0), ("one", 0, "a", "x", None)}


def test_writers_at_once_lose_no_runs(spark, tmp_path):
    rows = [row for root in ("results", "results_smoke", "results_ci") for i in range(5) for row in (
        doc_row(root, f"d{i}", "metadata.json", meta("shared" if i == 0 else f"{root}-{i}")), doc_row(root, f"d{i}", "metrics.json", metrics(mx=i)))]
    source = stored_folder(spark, tmp_path, run_docs(spark, rows))
    for _ in range(2):
        found = {r.run_id: r for r in PC.concurrent_ingest(spark, source, catalog_dir=f"{tmp_path}/catalog").collect()}
        assert len(found) == 13 and found["shared"].run_dir == "results_smoke/d0" and found["results-3"].n_parameters == 6


def test_replace_parameters_drops_removed_keys(spark):
    old = spark.createDataFrame([("r1", "alpha", "0.1"), ("r1", "gone", "1"), ("r2", "alpha", "0.2")],
                                "run_id string, param_name string, param_value string")
    new = spark.createDataFrame([("r1", "alpha", "0.3")], "run_id string, param_name string, param_value string")
    got = sorted(K.replace_parameters(old, new, new.select("run_id")).collect())
    assert [tuple(r) for r in got] == [("r1", "alpha", "0.3"), ("r2", "alpha", "0.2")]


def test_aggregate_by_parameter(spark):
    """Made-up runs; the expected rows are worked out by hand."""
    m = spark.createDataFrame([("a", 1.0, 0.4), ("b", 3.0, 0.6), ("c", None, None), ("d", 9.0, 0.5)],
                              "run_id string, max_temperature double, stability_ratio double")
    p = spark.createDataFrame([("a", "nx", "20"), ("b", "nx", "20"), ("c", "nx", "100"), ("d", "nx", "20.0"), ("a", "dt", "None"),
                               ("a", "L", "1.0"), ("gone", "nx", "20")], "run_id string, param_name string, param_value string")
    assert sorted(map(tuple, G.aggregate_by_parameter(m, p).collect())) == [
        (0, "dt", "None", 1, 1.0, 1.0, 1.0, 0.4, 0), (1, "nx", "100", 1, None, None, None, None, 0),
        (2, "nx", "20", 2, 2.0, 1.0, 3.0, 0.5, 1), (3, "nx", "20.0", 1, 9.0, 9.0, 9.0, 0.5, 0)]


def test_top_stable_variants_ties_break_by_run_id(spark):
    m = spark.createDataFrame([("b", 1.0, 0.5, 1.0), ("a", 1.0, 0.4, 1.0), ("c", 2.0, 0.6, 1.0),
                               ("d", None, 0.1, 1.0), ("e", float("nan"), 0.1, 1.0)],
                              "run_id string, max_temperature double, stability_ratio double, energy_like_metric double")
    p = spark.createDataFrame([("a", "alpha", "0.1")], "run_id string, param_name string, param_value string")
    got = [r.run_id for r in G.top_stable_variants(m, p, 3).orderBy("rank").collect()]
    assert got == ["e", "a", "b"]  # NaN ranks above every number
    assert G.filter_by_metric(m).filter(F.col("run_id") == "c").count() == 0


def test_replay_changes_the_requested_runs_only(spark, tmp_path):
    def run(name, day, peak, **values):
        rows = [doc_row("results", name, "metadata.json", meta(name)), doc_row("results", name, "metrics.json", metrics(mx=peak, **values))]
        return [(*r[:-1], datetime.datetime(2025 + (day > 0), 2, 1)) for r in rows]

    rows = [*run("a", 0, 1.0), *run("a", 1, 2.0), *run("b", 0, 1.0), *run("b", 1, 2.0), *run("c", 1, 3.0), *run("d", 1, 3.0), *run("e", 1, 0.1, mn=0.5)]
    source = stored_folder(spark, tmp_path, run_docs(spark, rows))
    asked = [(i, "run", r) for i, r in enumerate(["a", "a", "c", "e", "x", None])] + [(9, "metrics", "b")]
    spark.createDataFrame(asked, "request_id bigint, kind string, run_id string").write.parquet(f"{source}/lookups.parquet")
    for _ in range(2):
        found = PI.replay_runs(spark, source, catalog_dir=f"{tmp_path}/catalog", out_dir=f"{tmp_path}/out").collect()
        assert {r.run_id: (r.replayed, r.reported, r.max_temperature) for r in found} == {
            "a": (True, True, 2.0), "b": (False, False, 1.0), "c": (True, True, 3.0), "e": (True, False, 0.1)}
        assert sorted(p.name for p in (tmp_path / "out/files/results/a").glob("[!.]*")) == ["canonical_metrics.json", "insights.json", "insights.md"]
