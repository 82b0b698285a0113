"""The run catalog: registry, parameter and metric tables built from run folders.

A folder is ingested when both JSON artifacts are current JSON objects.  Its registry row,
its parameter rows (every non-system metadata key, as Python prints the value) and its
metric row all come from the same winning folder of its run id, so a run is in all three
tables or in none.  When several folders claim one run id, the greatest ``run_dir`` wins;
the choice is one aggregation keyed by run id that combines map-side, so a heavily shared
id does not load one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions import json_values as J
from runlake.schemas import DEFAULT_ROOT, METRIC_NAMES, SYSTEM_KEYS
from runlake.sources.run_docs import metadata_run_id, parsed_folders


@dataclass
class IngestResult:
    """Outcome per folder, the folder that supplies each run, and the three catalog tables of one batch."""

    outcomes: DataFrame
    folders: DataFrame
    runs: DataFrame
    parameters: DataFrame
    metrics: DataFrame


def folder_outcomes(folders: DataFrame) -> DataFrame:
    """Per parsed folder: outcome (incomplete, unreadable, ingested), run_id and error."""
    incomplete = ~F.col("has_metadata") | ~F.col("has_metrics")
    unreadable = ~F.col("meta_ok") | ~F.col("metrics_ok")
    missing = F.array_compact(F.array(
        F.when(~F.col("has_metadata"), F.lit("metadata.json")), F.when(~F.col("has_metrics"), F.lit("metrics.json"))
    ))
    problems = F.concat_ws("; ",
                           F.when(~F.col("meta_ok"), F.concat(F.lit("metadata.json: "), F.col("meta_error"))),
                           F.when(~F.col("metrics_ok"), F.concat(F.lit("metrics.json: "), F.col("metrics_error"))))
    outcome = F.when(incomplete, F.lit("incomplete")).when(unreadable, F.lit("unreadable")).otherwise(F.lit("ingested"))
    run_id = (
        F.when(incomplete, F.lit(None).cast("string"))
        .when(F.col("meta_ok"), metadata_run_id(F.col("meta_doc"), F.col("dir_name")))
        .otherwise(F.col("dir_name"))
    )
    error = (
        F.when(incomplete, F.concat(F.lit("missing "), F.array_join(missing, ", ")))
        .when(unreadable, problems)
    )
    return folders.withColumns({"outcome": outcome, "run_id": run_id, "error": error})


def winners(outcomes: DataFrame) -> DataFrame:
    """One row per run id among ingested folders: the folder with the greatest run_dir."""
    ingested = outcomes.filter(F.col("outcome") == "ingested")
    best = F.max_by(F.struct("run_dir", "dir_name", "meta_doc", "metrics_doc"), F.col("run_dir"))
    return ingested.groupBy("run_id").agg(best.alias("w")).select("run_id", "w.*")


def runs_rows(won: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    meta = F.col("meta_doc")
    created = J.field(meta, "created_at", "text")
    return won.select(
        *(id_cols or ["run_id"]),
        created.try_cast("timestamp").alias("timestamp"),
        F.lit("SUCCESS").alias("status"),
        F.lit(0.0).alias("duration_ms"),
        J.field(meta, "git_commit_hash", "text").alias("git_commit_hash"),
        J.field(meta, "platform", "text").alias("platform"),
        J.field(meta, "python_version", "text").alias("python_version"),
    )


def parameter_rows(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """One text row per non-system metadata key of ``meta_doc``."""
    system = F.array(*[F.lit(k) for k in SYSTEM_KEYS])
    params = F.map_filter("meta_doc", lambda k, v: ~F.array_contains(system, k))
    return df.select(*id_cols, F.explode(params).alias("param_name", "v")).select(
        *id_cols, "param_name", J.facet(F.col("v"), "py").alias("param_value")
    )


def metric_value(doc: str, name: str):
    """A stored metric: Python float of the value, with NaN, absent and null all NULL."""
    v = J.field(F.col(doc), name, "flt")
    return F.when(~F.isnan(v), v).alias(name)


def metrics_rows(won: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    return won.select(*(id_cols or ["run_id"]), *[metric_value("metrics_doc", m) for m in METRIC_NAMES])


def whole_rows(won: DataFrame, parameters: tuple[str, ...] = ()) -> DataFrame:
    """Registry, metrics and the named parameters of each run in one row, read in one pass.

    All three tables come from the same winning folder, so nothing has to be joined.
    """
    texts = [J.facet(F.col("meta_doc")[name], "py").alias(name) for name in parameters]
    values = [metric_value("metrics_doc", m) for m in METRIC_NAMES]
    return runs_rows(won.withColumns({"_docs": F.struct(*values, *texts)}), ["run_id", "_docs"]).select("*", "_docs.*").drop("_docs")


def metrics_with_parameters(won: DataFrame, names: list[str]) -> DataFrame:
    """The inner join of the metrics and parameters tables restricted to ``names``, built
    in one pass over the winning folders: both tables come from the same winner row, so no
    join or second scan is needed."""
    wanted = F.array(*[F.lit(n) for n in names])
    params = F.map_filter("meta_doc", lambda k, v: F.array_contains(wanted, k))
    return won.select("run_id", *[metric_value("metrics_doc", m) for m in METRIC_NAMES],
                      F.explode(params).alias("param_name", "v")).select(
        "run_id", *METRIC_NAMES, "param_name", J.facet(F.col("v"), "py").alias("param_value"))


def ingest(run_docs: DataFrame, root: str | None = DEFAULT_ROOT) -> IngestResult:
    """Ingest every folder of one root, or of all without one: outcomes and the runs, parameters and metrics tables."""
    return ingest_outcomes(folder_outcomes(parsed_folders(run_docs, root)))


def ingest_outcomes(outcomes: DataFrame) -> IngestResult:
    """The tables that ``folder_outcomes`` give; a job that writes all of them stores the outcomes first."""
    won = winners(outcomes)
    return IngestResult(
        outcomes=outcomes.select("run_dir", "run_id", "outcome", "error"),
        folders=won.select("run_id", "run_dir"),
        runs=runs_rows(won),
        parameters=parameter_rows(won, ["run_id"]),
        metrics=metrics_rows(won),
    )


def unpivot_parameters(run_docs: DataFrame) -> DataFrame:
    """Parameter rows of every folder (all roots) with a current metadata object."""
    folders = parsed_folders(run_docs).filter("meta_ok")
    with_id = folders.withColumn("run_id", metadata_run_id(F.col("meta_doc"), F.col("dir_name")))
    return parameter_rows(with_id, ["run_dir", "run_id"])


def upsert_by_run_id(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose run id is not in ``new`` (replace by key)."""
    return old.join(new.select("run_id").distinct(), "run_id", "left_anti").unionByName(new)


def replace_parameters(old: DataFrame, new: DataFrame, new_run_ids: DataFrame) -> DataFrame:
    """All new parameter rows plus old rows of runs not ingested in the new batch.

    ``new_run_ids`` lists every run ingested in the new batch, so a run that now has no
    parameters still loses its old rows.
    """
    return old.join(new_run_ids.select("run_id").distinct(), "run_id", "left_anti").unionByName(new)


def run_id_collisions(run_docs: DataFrame) -> DataFrame:
    """Run ids claimed by two or more folders (all roots), with the folder the catalog keeps."""
    from runlake.operators.grid import params_json_of_meta

    folders = parsed_folders(run_docs).filter("meta_ok")
    claims = folders.select(
        metadata_run_id(F.col("meta_doc"), F.col("dir_name")).alias("run_id"), "run_dir",
        params_json_of_meta(F.col("meta_doc")).alias("params_json"),
    )
    grouped = claims.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folders"),
        F.max("run_dir").alias("winner"),
        F.countDistinct("params_json").alias("_np"),
    ).filter(F.col("n_folders") >= 2)
    # Folder lists are collected only for ids that really collide.
    folders_of = claims.join(grouped.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.array_sort(F.collect_list("run_dir")).alias("folders")
    )
    return grouped.join(folders_of, "run_id").select(
        "run_id", "n_folders", "folders", "winner", (F.col("_np") == 1).alias("same_params")
    )


def _items(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the three tables as (run_id, item, text, number); metrics are numbers, all others text."""
    def value(item: str, column: Column, number: bool) -> Column:
        return F.struct(F.lit(item).alias("item"), (F.lit(None) if number else column).cast("string").alias("text"),
                        (column if number else F.lit(None)).cast("double").alias("number"))

    runs = tables["runs"]
    stamp = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    texts = [value(c, stamp if c == "timestamp" else F.col(c), False) for c in runs.columns if c != "run_id"]
    numbers = [value(c, F.col(c), True) for c in METRIC_NAMES]
    parameters = tables["parameters"].select("run_id", F.concat(F.lit("param:"), "param_name").alias("item"),
                                             F.col("param_value").alias("text"), F.lit(None).cast("double").alias("number"))
    return runs.select("run_id", F.inline(F.array(*texts))).unionByName(
        tables["metrics"].select("run_id", F.inline(F.array(*numbers)))).unionByName(parameters)


def catalog_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Runs that only ``after`` has, and every value that differs in runs that both have.

    Both are stored catalog versions: the tables ``runs``, ``parameters`` and ``metrics``.
    """
    known, now = before["runs"].select("run_id"), after["runs"].select("run_id")
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("old_text", "string"), ("new_text", "string"), ("old_number", "double"), ("new_number", "double"))]
    added = now.join(known, "run_id", "left_anti").select("run_id", F.lit("run").alias("item"), F.lit("added").alias("change"), *empty)
    old, new = (_items(t).withColumnsRenamed({"text": f"{n}_text", "number": f"{n}_number"}) for n, t in (("old", before), ("new", after)))
    both = old.join(new, ["run_id", "item"], "full").join(known.intersect(now), "run_id", "left_semi")
    same = F.col("old_text").eqNullSafe(F.col("new_text")) & F.col("old_number").eqNullSafe(F.col("new_number"))
    return added.unionByName(both.filter(~same).select("run_id", "item", F.lit("changed").alias("change"), "old_text", "new_text",
                                                        "old_number", "new_number"))
