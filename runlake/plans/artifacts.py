"""Jobs over raw run artifacts: JSON documents, time series, metrics, summaries, payloads.

Each job takes a SparkSession and the folder holding the input tables (``run_docs``,
``series_lines`` and friends, one Parquet table each) and returns a DataFrame.  Jobs with
side outputs write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runlake.functions import json_values as J
from runlake.operators import contracts as C
from runlake.operators import metrics as M
from runlake.operators import summary as SM
from runlake.schemas import DEFAULT_ROOT, METRIC_NAMES
from runlake.session import scratch_path
from runlake.sinks import files as FS
from runlake.sinks.scratch import stored
from runlake.sources import run_docs as R
from runlake.sources import series as S
from runlake.sources.folders import read_series_files
from runlake.sources.tables import Tables


def read_run_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current metadata/metrics file parsed into a text map of its top-level keys."""
    return R.read_run_json(Tables(spark, tables_dir).run_docs)


def discover_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run folder under each root and which artifacts it holds."""
    t = Tables(spark, tables_dir)
    return R.discover_runs(t.run_docs, t.series_lines)


def complete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders with their missing JSON artifacts listed."""
    return R.complete_runs(Tables(spark, tables_dir).run_docs)


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved profile of every run, parsed against its own file's header."""
    return S.read_snapshots(Tables(spark, tables_dir).series_lines)


def final_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last saved profile of each run in file order."""
    return S.final_snapshot(Tables(spark, tables_dir).series_lines)


def profile_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min and mean of each final profile."""
    return M.profile_stats(S.final_snapshot(Tables(spark, tables_dir).series_lines))


def profile_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy-like metric of each final profile with dx from the folder's metadata."""
    t = Tables(spark, tables_dir)
    return M.profile_energy(S.final_snapshot(t.series_lines), M.folder_metadata(t.run_docs))


def stability_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha*dt/dx^2 of each folder with readable metadata."""
    return M.stability_ratio(M.folder_metadata(Tables(spark, tables_dir).run_docs))


def recompute_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five metrics rebuilt from each run's series; rewrites each run's metrics.json.

    The rewritten documents go under ``out_dir`` (default: a new folder under the shared
    checkpoint folder) as ``<root>/<dir_name>/metrics.json``.
    """
    t = Tables(spark, tables_dir)
    result = stored(M.recompute_metrics(t.run_docs, t.series_lines), "recomputed-metrics")
    out = out_dir or scratch_path(spark, "recomputed")
    ok = result.filter(F.col("error").isNull())
    docs = ok.select(
        F.concat("run_dir", F.lit("/metrics.json")).alias("rel"),
        J.struct_json(F.struct(*METRIC_NAMES), METRIC_NAMES).alias("text"),
    )
    FS.write_named_files(docs, out, "rel", "text").count()
    return result


def metrics_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose stored metrics disagree with metrics recomputed from their series."""
    t = Tables(spark, tables_dir)
    saved = R.parsed_folders(t.run_docs).filter("metrics_ok").select("run_dir", "metrics_doc")
    return M.metrics_drift(saved, M.recompute_metrics(t.run_docs, t.series_lines))


def flatten_runs(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The 18-column summary of each complete run of a root."""
    return SM.flatten_runs(Tables(spark, tables_dir).run_docs, root)


def top_runs_by_energy(spark: SparkSession, tables_dir: str, n: int = 5, root: str = DEFAULT_ROOT) -> DataFrame:
    """The n lowest-energy runs of the summary."""
    return SM.top_runs_by_energy(flatten_runs(spark, tables_dir, root), n)


def sweep_series(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Energy-against-alpha scatter points, one series per grid size."""
    return SM.sweep_series(flatten_runs(spark, tables_dir, root))


def summary_markdown(spark: SparkSession, tables_dir: str, n: int = 5, root: str = DEFAULT_ROOT,
                     out_dir: str | None = None) -> DataFrame:
    """Markdown lines of all runs and of the top runs; writes summary.md and top_runs.md."""
    summary = flatten_runs(spark, tables_dir, root)
    lines = SM.summary_markdown(summary, SM.top_runs_by_energy(summary, n))
    out = out_dir or scratch_path(spark, "summary")
    write_markdown(spark, lines, out, SM.MARKDOWN_COLUMNS)
    return lines


def write_markdown(spark: SparkSession, lines: DataFrame, out: str, columns: list[str]) -> None:
    """Write each section's lines, after a table header, under ``summary.md`` and ``top_runs.md``.

    Each is a folder of text parts that follow one another by name, so a long table is written
    by many tasks.
    """
    header = SM.markdown_header(columns)
    for section, name in (("all", "summary.md"), ("top", "top_runs.md")):
        head = spark.createDataFrame([(i - len(header), h) for i, h in enumerate(header)], "position bigint, line string")
        body = lines.filter(F.col("section") == section).select("position", "line")
        head.unionByName(body).orderBy("position").select("line").write.mode("overwrite").text(f"{out}/{name}")


def write_summary_csv(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                      out_dir: str | None = None) -> DataFrame:
    """Write the summary as CSV (header, 15 fixed columns) and return the file read back."""
    summary = flatten_runs(spark, tables_dir, root)
    out = (out_dir or scratch_path(spark, "summary")) + "/summary.csv"
    cells = SM.csv_cells(summary)
    (cells.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out))
    schema = ", ".join(f"{c} string" for c in SM.CSV_COLUMNS)
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').csv(out))


def summary_report(spark: SparkSession, tables_dir: str, n: int = 5, root: str = DEFAULT_ROOT,
                   out_dir: str | None = None) -> DataFrame:
    """summary.csv, summary.md and top_runs.md for a root; returns the top runs by energy."""
    out = out_dir or scratch_path(spark, "summary")
    summary = flatten_runs(spark, tables_dir, root)
    top = SM.top_runs_by_energy(summary, n)
    write_summary_csv(spark, tables_dir, root, out)
    write_markdown(spark, SM.summary_markdown(summary, top), out, SM.MARKDOWN_COLUMNS)
    return top.select("rank", "run_id", "run_dir", "nx", "alpha", "t_max", "energy_like_metric", "stability_ratio",
                      "max_temperature")


def canonical_metrics(spark: SparkSession, tables_dir: str, clock: str | None = None) -> DataFrame:
    """The nested canonical payload of every run folder."""
    p = C.canonical_metrics(Tables(spark, tables_dir).run_docs, clock)
    return p.select("run_dir", "run_id", *C.PAYLOAD_SECTIONS, "error")


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract check of every extracted payload."""
    checked = C.payload_checks(C.canonical_metrics(Tables(spark, tables_dir).run_docs))
    return checked.filter(F.col("error").isNull()).select(
        "run_dir", F.col("contract_error").isNull().alias("ok"), F.col("contract_error").alias("error"))


def validate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered rule codes of every contract-valid payload."""
    checked = C.payload_checks(C.canonical_metrics(Tables(spark, tables_dir).run_docs))
    passed = checked.filter(F.col("error").isNull() & F.col("contract_error").isNull())
    return passed.select("run_dir", (F.size("rule_errors") == 0).alias("valid"), F.col("rule_errors").alias("errors"))


def payload_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split payloads into valid documents and a quarantine with error codes.

    Valid payloads are written as ``<out>/payloads/<root>/<dir_name>/canonical_metrics.json``;
    invalid and failed runs go to the ``<out>/quarantine`` Parquet table.
    """
    checked = C.payload_validation(C.canonical_metrics(Tables(spark, tables_dir).run_docs))
    out = out_dir or scratch_path(spark, "payloads")
    valid = checked.filter(F.col("status") == "valid").select(
        F.concat("run_dir", F.lit("/canonical_metrics.json")).alias("rel"),
        C.payload_json(checked).alias("text"))
    FS.write_named_files(valid, f"{out}/payloads", "rel", "text").count()
    (checked.filter(F.col("status") != "valid").select("run_dir", "run_id", "status", "errors")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return checked.select("run_dir", "run_id", "status", "errors")


def metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three labelled rows per payload: Max Temp, Mean Temp and Stability."""
    p = C.canonical_metrics(Tables(spark, tables_dir).run_docs).filter(F.col("error").isNull())
    pm = F.col("performance_metrics")
    wide = p.select("run_dir", pm["max_temperature"].alias("Max Temp"), pm["mean_temperature"].alias("Mean Temp"),
                    pm["stability_ratio"].alias("Stability"))
    return wide.unpivot("run_dir", ["Max Temp", "Mean Temp", "Stability"], "metric", "value")


def write_run_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each readable JSON artifact back as one object per file (nulls and the spelling of
    numbers kept), replacing earlier files, and return the written files read back as text maps."""
    docs = R.current_docs(Tables(spark, tables_dir).run_docs.filter(F.col("file_name").isin(R.JSON_ARTIFACTS)))
    parsed = R.with_parsed(docs.withColumn("written", J.written_numbers(F.col("content"))), "content", "j").filter("j_ok")
    literals = J.as_written(F.col("j_doc"), F.col("written"), "lit")
    out = out_dir or scratch_path(spark, "run-json")
    FS.write_named_files(parsed.select("path", FS.object_text(literals).alias("text")), out, "path", "text").count()
    back = FS.read_whole_files(spark, out, "*.json")
    listing = back.select(
        F.col("rel_path").alias("path"), F.regexp_extract("rel_path", r"^([^/]+)/", 1).alias("root"),
        F.regexp_extract("rel_path", r"^[^/]+/(.*)/[^/]+$", 1).alias("dir_name"),
        F.regexp_extract("rel_path", r"([^/]+)$", 1).alias("file_name"), "content",
        F.length("content").cast("bigint").alias("size_bytes"), F.current_timestamp().alias("modified_at"))
    return R.read_run_json(listing).select("path", "fields")


def write_snapshots_wide(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's parsed profiles as a wide ``timeseries.csv`` at its path and return
    the written files parsed back."""
    snapshots = stored(S.read_snapshots(Tables(spark, tables_dir).series_lines), "snapshots")  # parsed once for widths and lines
    out = out_dir or scratch_path(spark, "series")
    lines = FS.wide_csv_lines(snapshots)
    written = stored(FS.write_named_files(lines, out, "path", "line", order="line_no", arranged=True), "series-names")
    listing = written.select(F.col("rel_path").alias("path"), F.substring_index("rel_path", "/", -1).alias("file_name"))
    return S.read_snapshots(stored(read_series_files(listing, out), "series-lines"))


def physics_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's whole time series checked for decay, negative temperatures and warm ends."""
    return M.physics_audit(read_snapshots(spark, tables_dir))


def check_payload_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Checks every payload file under ``folder``, whoever wrote it; ``run_dir`` is the file's folder there."""
    files = FS.read_whole_files(spark, folder, glob).select(F.regexp_replace("rel_path", "/[^/]*$", "").alias("run_dir"), "content")
    return C.check_payload_texts(files).drop("content")


def grid_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the grids of otherwise equal runs are fine enough: results by grid size and their change."""
    return SM.grid_convergence(stored(R.parsed_folders(Tables(spark, tables_dir).run_docs), "parsed-folders"))
