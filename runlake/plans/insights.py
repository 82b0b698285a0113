"""Jobs producing and serving model-written run reports.

Model calls are at-least-once under Spark's lazy evaluation and task retries, so the audit
of every planned call is written first, calls are driven from the written audit, replies
are written once per run, and a restarted job skips runs whose reply is already stored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import replace
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from runlake.operators import catalog as K
from runlake.operators import contracts as C
from runlake.operators import insights as I
from runlake.operators import logs as L
from runlake.operators import lookups as LK
from runlake.plans import catalog as PC
from runlake.plans.lookups import chosen_payloads
from runlake.schemas import DEFAULT_ROOT, METRIC_NAMES
from runlake.session import scratch_path
from runlake.sinks import files as FS
from runlake.sinks.catalog_store import CatalogStore
from runlake.sinks.scratch import stored
from runlake.sources import run_docs as R
from runlake.sources.logs import read_logs
from runlake.sources.tables import Tables

DEFAULT_DEPLOYMENT = "insight-model"


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()


def valid_payloads(t: Tables) -> DataFrame:
    """run_dir, run_id and compact payload JSON of every folder whose payload is valid."""
    checked = C.payload_validation(C.canonical_metrics(t.run_docs))
    return checked.filter(F.col("status") == "valid").select("run_dir", "run_id",
                                                              C.payload_json(checked).alias("payload_json"))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report prompts for valid runs only."""
    return I.build_prompts(valid_payloads(Tables(spark, tables_dir)))


def write_audit(prompts: DataFrame, out: str, clock: str, deployment: str, mock: bool) -> DataFrame:
    """Adds the calls planned for ``prompts`` to the audit and returns them; earlier entries stay."""
    planned = stored(I.prompt_audit(prompts, clock, deployment, mock), "planned-calls")
    planned.write.mode("append").parquet(out)
    return planned


def prompt_audit(spark: SparkSession, tables_dir: str, clock: str | None = None,
                 deployment: str = DEFAULT_DEPLOYMENT, mock: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write the audit of every planned call (before any call) and return it read back."""
    out = (out_dir or scratch_path(spark, "insights")) + "/audit"
    return write_audit(build_prompts(spark, tables_dir), out, clock or _now(), deployment, mock)


def mock_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A deterministic offline report for every valid run."""
    return I.mock_insights(build_prompts(spark, tables_dir))


Client = Callable[[str, str, float], str]


def _call_model(client_factory: Callable[[], Client]):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            responses, errors = [], []
            for system, user, temp in zip(batch["system_prompt"], batch["user_prompt"], batch["temperature"]):
                try:
                    responses.append(client(system, user, float(temp)))
                    errors.append(None)
                except Exception as exc:  # one failed call affects only its own run
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"run_dir": batch["run_dir"], "run_id": batch["run_id"],
                                "deployment": batch["deployment"], "response": responses, "error": errors})
    return call


def generate_insights(spark: SparkSession, tables_dir: str, client_factory: Callable[[], Client] | None = None,
                      deployment: str = DEFAULT_DEPLOYMENT, clock: str | None = None,
                      out_dir: str | None = None, calls_per_task: int = 64, commits: int = 20) -> DataFrame:
    """One model call per valid run, keeping the raw reply or the call error.

    ``client_factory`` builds, once per task, a callable ``(system, user, temperature) ->
    reply``.  Without one, replies come from the offline mock and no call is made.  Replies
    already stored under ``out_dir`` are not requested again.  They are stored in ``commits``
    steps, so that a job that fails repeats the calls of one step at most.
    """
    out = out_dir or scratch_path(spark, "insights")
    mock = client_factory is None
    prompts = stored(build_prompts(spark, tables_dir), "prompts")  # checked apart from the join below
    try:
        done = spark.read.parquet(f"{out}/replies").select("run_dir")
        prompts = prompts.join(done, "run_dir", "left_anti")
    except AnalysisException:  # no reply is stored yet
        pass
    audit = write_audit(prompts, f"{out}/audit", clock or _now(), deployment, mock)
    planned = audit.select("run_dir", "run_id", "system_prompt", "user_prompt",
                          F.col("model_config.temperature").alias("temperature"),
                          F.col("model_config.deployment").alias("deployment"))
    if mock:
        planned.select("run_dir", "run_id", "deployment", I.mock_response(F.col("run_id")).alias("response"),
                       F.lit(None).cast("string").alias("error")).write.mode("append").parquet(f"{out}/replies")
    else:
        tasks = max(1, planned.count() // (calls_per_task * commits))
        for step in range(commits):
            due = planned.filter(F.pmod(F.xxhash64("run_dir"), F.lit(commits)) == step)
            due.repartition(tasks, "run_dir").mapInPandas(
                _call_model(client_factory), "run_dir string, run_id string, deployment string, response string, error string",
            ).write.mode("append").parquet(f"{out}/replies")
    return spark.read.parquet(f"{out}/replies")


def validate_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored reply classified as call_error, bad_json, bad_schema or accepted."""
    return I.validate_insights(Tables(spark, tables_dir).model_responses)


def insights_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown of every accepted reply."""
    return I.insights_markdown(I.classify_replies(Tables(spark, tables_dir).model_responses))


def report_rows(t: Tables) -> DataFrame:
    """Replies for runs with a valid payload, classified, rendered and marked as the report."""
    return classified_replies(t, stored(valid_payloads(t), "payloads"))


def classified_replies(t: Tables, payloads: DataFrame) -> DataFrame:
    """``report_rows`` for given valid ``payloads``, a stored table: the checks that make them are
    planned and run once, apart from those of the replies."""
    classified = I.classify_replies(t.model_responses.join(payloads.select("run_dir"), "run_dir", "left_semi"))
    rendered = classified.withColumn(
        "markdown", F.when(F.col("status") == I.STATUS_ACCEPTED, I.report_markdown(F.col("doc"))))
    return I.choose_reports(rendered)


def insight_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted reports with Markdown for valid runs, plus the audit, report files and
    rejection list written under ``out_dir``."""
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_path(spark, "reports")
    payloads = stored(valid_payloads(t), "payloads")
    prompts = I.build_prompts(payloads).select("run_dir", "system_prompt", "user_prompt")
    audit = t.model_responses.join(prompts, "run_dir").select(
        "response_id", "run_dir", "run_id", "requested_at", "deployment", "temperature", "system_prompt", "user_prompt")
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    classified_replies(t, payloads).write.mode("overwrite").parquet(f"{out}/replies")
    kept = spark.read.parquet(f"{out}/replies")
    reports = kept.filter("is_report").select(
        "run_dir", F.regexp_extract("run_dir", r"([^/]*)$", 1).alias("name"),
        F.to_json(F.col("doc")).alias("json"), "markdown")
    files = reports.select(F.concat("run_dir", F.lit("/insights/"), "name", F.lit(".insights.json")).alias("rel"),
                           F.col("json").alias("text")).unionByName(
        reports.select(F.concat("run_dir", F.lit("/insights/"), "name", F.lit(".insights.md")).alias("rel"),
                       F.col("markdown").alias("text")))
    FS.write_named_files(files, f"{out}/files", "rel", "text").count()
    kept.filter(F.col("status") != I.STATUS_ACCEPTED).select("response_id", "run_dir", "run_id", "status").write.mode(
        "overwrite").parquet(f"{out}/rejected")
    return kept.select("response_id", "run_dir", "run_id", "status", "markdown", "is_report")


def stored_reports(t: Tables) -> DataFrame:
    """The chosen report of each run folder: root, dir_name, parsed reply and Markdown."""
    rows = report_rows(t).filter("is_report")
    return rows.select(F.regexp_extract("run_dir", r"^([^/]*)/", 1).alias("root"),
                       F.regexp_extract("run_dir", r"^[^/]*/(.*)$", 1).alias("dir_name"),
                       "run_id", "doc", "markdown")


def lookup_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each insights request answered with the stored report of the highest-priority root."""
    t = Tables(spark, tables_dir)
    reports = stored_reports(t).withColumn("rank", LK.root_rank(F.col("root")))
    best = reports.groupBy("dir_name").agg(
        F.min_by(F.struct(F.to_json("doc").alias("report_json"), "markdown"), "rank").alias("r"))
    requests = t.lookups.filter(F.col("kind") == "insights").select("request_id", "run_id")
    joined = requests.join(best, requests["run_id"] == best["dir_name"], "left")
    found = F.col("r").isNotNull()
    return joined.select(
        "request_id", "run_id",
        F.when(found, F.lit(LK.STATUS_OK)).otherwise(F.lit(LK.STATUS_NOT_FOUND)).alias("status"),
        F.col("r.report_json").alias("report_json"),
        F.when(found, F.coalesce(F.col("r.markdown"), F.lit(""))).alias("markdown"))


def run_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scorecard per metrics request with a valid run, noting whether a report exists."""
    t = Tables(spark, tables_dir)
    reported = report_rows(t).filter("is_report").select("run_id")
    return LK.run_scorecard(t.lookups, chosen_payloads(t, "metrics"), reported)


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports to write again, since their run's metrics changed after the request."""
    t = Tables(spark, tables_dir)
    return I.stale_reports(report_rows(t).filter("is_report"), t.run_docs)


def report_fact_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number that the accepted reports cite, checked against the payloads of their runs."""
    t = Tables(spark, tables_dir)
    payloads = stored(valid_payloads(t), "payloads")
    reports = stored(classified_replies(t, payloads).filter("is_report").select("response_id", "run_dir", "response"), "reports")
    sections = stored(C.canonical_metrics(t.run_docs).select("run_dir", *C.PAYLOAD_SECTIONS), "payload-sections")
    return I.fact_check(reports, sections)


def reconcile_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulations, ingests and reports that are logged as done but missing, or exist without such a log."""
    t = Tables(spark, tables_dir)
    folders = stored(K.folder_outcomes(R.parsed_folders(t.run_docs)).filter("has_metadata AND has_metrics").select("run_id", "outcome"), "folders")
    reports = report_rows(t).filter("is_report").select("run_id", F.lit("ai_generation").alias("stage"))
    results = folders.select("run_id", F.lit("simulation").alias("stage")).unionByName(
        folders.filter("outcome = 'ingested'").select("run_id", F.lit("ingest_run").alias("stage"))).unionByName(reports)
    stages = ["simulation", "ingest_run", "ai_generation"]
    return L.reconcile(L.run_timeline(read_logs(t.log_lines)).filter(F.col("family").isin(stages)), results)


def replay_runs(spark: SparkSession, tables_dir: str, cut: str = PC.DEFAULT_CUT, root: str = DEFAULT_ROOT, catalog_dir: str | None = None,
                out_dir: str | None = None, clock: str | None = None) -> DataFrame:
    """Processes the requested runs again, on a catalog that holds the files from before ``cut``.

    Their rows are replaced in all tables of the catalog, and those with a valid payload get a new
    payload file, prompt audit and report under ``out_dir``.  All other runs stay as they are.
    Returns every run of the resulting catalog with its metrics, and whether it was ``replayed`` and
    ``reported``.
    """
    t, out = Tables(spark, tables_dir), out_dir or scratch_path(spark, "replayed")
    store = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog"))
    before = f"{root}:before:{cut}"
    if not store.has_batch(before):
        store.commit(PC.parsed_once(t.run_docs.filter(F.col("modified_at") < F.lit(cut).cast("timestamp")), root), batch=before)
    wanted = t.lookups.filter("kind = 'run' AND run_id IS NOT NULL").select("run_id").distinct()
    made = PC.parsed_once(t.run_docs, root)
    replayed = stored(made.folders.join(wanted, "run_id", "left_semi"), "replayed-runs")
    # The store takes the rows of these folders' runs only.
    store.commit(replace(made, folders=replayed), batch=f"{root}:replay")

    payloads = stored(valid_payloads(t), "payloads").join(replayed.select("run_dir"), "run_dir", "left_semi")
    FS.write_named_files(payloads.select(F.concat("run_dir", F.lit("/canonical_metrics.json")).alias("rel"), F.col("payload_json").alias("text")),
                         f"{out}/files", "rel", "text").count()
    audit = write_audit(I.build_prompts(payloads), f"{out}/audit", clock or _now(), DEFAULT_DEPLOYMENT, mock=True)
    replies = audit.select("run_dir", "run_id", I.mock_response(F.col("run_id")).alias("response"))
    reports = stored(replies.withColumn("markdown", I.report_markdown(F.try_parse_json("response"))), "reports")
    files = [reports.select(F.concat("run_dir", F.lit(f"/insights.{kind}")).alias("rel"), F.col(text).alias("text"))
             for kind, text in (("json", "response"), ("md", "markdown"))]
    FS.write_named_files(files[0].unionByName(files[1]), f"{out}/files", "rel", "text").count()

    done = replayed.join(reports.select("run_dir", F.lit(True).alias("reported")), "run_dir", "left").select("run_id", F.lit(True).alias("replayed"), "reported")
    return store.read()["metrics"].join(done, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("replayed", "reported")], *METRIC_NAMES)
