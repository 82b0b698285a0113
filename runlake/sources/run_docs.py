"""Run folders and their JSON artifacts, read from a listing table of files.

The listing (``run_docs``) has one row per file seen, possibly several per path when a file
was rewritten.  The current file of a path is the row with the latest ``modified_at``, ties
broken by the greatest content.  Folder-level views take the current ``metadata.json`` and
``metrics.json`` of each folder in one aggregation keyed by folder, whose partial
aggregation keeps a folder with many rewrites from loading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions import json_values as J

METADATA = "metadata.json"
METRICS = "metrics.json"
JSON_ARTIFACTS = [METADATA, METRICS]


def run_dir_col(root: Column | str = "root", dir_name: Column | str = "dir_name") -> Column:
    return F.concat(F.col(root) if isinstance(root, str) else root, F.lit("/"),
                    F.col(dir_name) if isinstance(dir_name, str) else dir_name)


def current_docs(run_docs: DataFrame) -> DataFrame:
    """One row per path: the current version of each file."""
    order = F.struct("modified_at", "content")
    latest = F.max_by(F.struct("root", "dir_name", "file_name", "content", "size_bytes", "modified_at"), order)
    return (
        run_docs.groupBy("path").agg(latest.alias("d"))
        .select("path", "d.*")
        .withColumn("run_dir", run_dir_col())
    )


def parse_status(content: Column, doc: Column) -> Column:
    """Why a document is not a JSON object: empty, malformed or not_object; NULL when it is."""
    return (
        F.when(doc.isNotNull(), F.lit(None).cast("string"))
        .when(content.isNull(), F.lit("malformed"))
        .when(F.trim(content) == "", F.lit("empty"))
        .when(F.try_parse_json(content).isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def with_parsed(df: DataFrame, content: str, prefix: str) -> DataFrame:
    """Adds ``{prefix}_doc`` (``map<string,variant>``, read with ``json_values.field``),
    ``{prefix}_ok`` and ``{prefix}_error``; the content column is dropped."""
    doc = f"{prefix}_doc"
    return (
        df.withColumn(doc, J.parse_object(F.col(content)))
        .withColumn(f"{prefix}_error", parse_status(F.col(content), F.col(doc)))
        .withColumn(f"{prefix}_ok", F.col(doc).isNotNull())
        .drop(content)
    )


def read_run_json(run_docs: DataFrame) -> DataFrame:
    """Each current metadata/metrics file as a text map of its top-level keys.

    Strings are unquoted, numbers keep the spelling of the file, JSON null is a NULL
    value under a present key, nested values are JSON text.  ``ok`` is false and ``error``
    names the problem when the content is not a JSON object.
    """
    docs = current_docs(run_docs.filter(F.col("file_name").isin(JSON_ARTIFACTS)))
    parsed = with_parsed(docs.withColumn("written", J.written_numbers(F.col("content"))), "content", "j")
    return parsed.select(
        "path", "root", "dir_name", "file_name",
        F.col("j_ok").alias("ok"),
        J.as_written(F.col("j_doc"), F.col("written"), "text").alias("fields"),
        F.col("j_error").alias("error"),
    )


def run_folders(run_docs: DataFrame, root: str | None = None) -> DataFrame:
    """One row per folder (root, dir_name) with any listed file.

    Columns: root, dir_name, run_dir, has_metadata, has_metrics, meta_content, metrics_content,
    meta_modified, metrics_modified; content is that of the current file.
    """
    docs = run_docs if root is None else run_docs.filter(F.col("root") == root)
    is_meta = F.col("file_name") == METADATA
    is_metrics = F.col("file_name") == METRICS
    order = F.struct("modified_at", "content")
    return (
        docs.groupBy("root", "dir_name")
        .agg(
            F.bool_or(is_meta).alias("has_metadata"),
            F.bool_or(is_metrics).alias("has_metrics"),
            F.max_by(F.when(is_meta, F.col("content")), F.when(is_meta, order)).alias("meta_content"),
            F.max_by(F.when(is_metrics, F.col("content")), F.when(is_metrics, order)).alias("metrics_content"),
        )
        .withColumn("run_dir", run_dir_col())
    )


def parsed_folders(run_docs: DataFrame, root: str | None = None) -> DataFrame:
    """``run_folders`` with both documents parsed: meta_doc/meta_ok/meta_error and
    metrics_doc/metrics_ok/metrics_error."""
    folders = run_folders(run_docs, root)
    folders = with_parsed(folders, "meta_content", "meta")
    return with_parsed(folders, "metrics_content", "metrics")


def metadata_run_id(meta: Column, dir_name: Column) -> Column:
    """Run id as the catalog keys it: metadata ``run_id`` when a non-empty string, else the folder."""
    text = J.field(meta, "run_id", "text")
    return F.when(J.is_string(meta, "run_id") & (text != ""), text).otherwise(dir_name)


def present_or_default_run_id(meta: Column, dir_name: Column) -> Column:
    """Run id as a lookup with a default gives it: the stored value when the key exists
    (NULL for JSON null), else the folder name."""
    return F.when(J.present(meta, "run_id"), J.field(meta, "run_id", "text")).otherwise(dir_name)


def discover_runs(run_docs: DataFrame, series_lines: DataFrame) -> DataFrame:
    """Every folder named by a listed file or a time-series path, with the artifacts it holds."""
    docs = run_docs.groupBy("root", "dir_name").agg(
        F.bool_or(F.col("file_name") == METADATA).alias("has_metadata"),
        F.bool_or(F.col("file_name") == METRICS).alias("has_metrics"),
    ).withColumn("has_timeseries", F.lit(False))
    series = series_folders(series_lines).select(
        "root", "dir_name", F.lit(False).alias("has_metadata"), F.lit(False).alias("has_metrics"),
        F.lit(True).alias("has_timeseries"),
    )
    return (
        docs.unionByName(series)
        .groupBy("root", "dir_name")
        .agg(F.bool_or("has_metadata").alias("has_metadata"), F.bool_or("has_metrics").alias("has_metrics"),
             F.bool_or("has_timeseries").alias("has_timeseries"))
        .select("root", "dir_name", run_dir_col().alias("run_dir"), "has_metadata", "has_metrics",
                "has_timeseries", F.col("dir_name").startswith("run_").alias("run_like"))
    )


SERIES_PATH = r"^([^/]+)/(.+)/([^/]+)$"


def series_folders(series_lines: DataFrame) -> DataFrame:
    """Distinct (path, root, dir_name) of time-series files."""
    return (
        series_lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
        .select("path", F.regexp_extract("path", SERIES_PATH, 1).alias("root"),
                F.regexp_extract("path", SERIES_PATH, 2).alias("dir_name"), "n_lines")
    )


# Folder inventory and completeness as SQL over the raw listing tables; tests run these in
# a second engine and compare.
DISCOVER_RUNS_SQL = r"""
WITH docs AS (
  SELECT root, dir_name,
         bool_or(file_name = 'metadata.json') AS has_metadata,
         bool_or(file_name = 'metrics.json') AS has_metrics
  FROM run_docs GROUP BY root, dir_name
), series AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/(.+)/([^/]+)$', 1) AS root,
                  regexp_extract(path, '^([^/]+)/(.+)/([^/]+)$', 2) AS dir_name
  FROM series_lines
)
SELECT coalesce(d.root, s.root) AS root, coalesce(d.dir_name, s.dir_name) AS dir_name,
       coalesce(d.root, s.root) || '/' || coalesce(d.dir_name, s.dir_name) AS run_dir,
       coalesce(d.has_metadata, false) AS has_metadata, coalesce(d.has_metrics, false) AS has_metrics,
       s.root IS NOT NULL AS has_timeseries,
       starts_with(coalesce(d.dir_name, s.dir_name), 'run_') AS run_like
FROM docs d FULL OUTER JOIN series s ON d.root = s.root AND d.dir_name = s.dir_name
"""

COMPLETE_RUNS_SQL = r"""
SELECT root, dir_name,
       bool_or(file_name = 'metadata.json') AND bool_or(file_name = 'metrics.json') AS complete,
       list_filter([CASE WHEN NOT bool_or(file_name = 'metadata.json') THEN 'metadata.json' END,
                    CASE WHEN NOT bool_or(file_name = 'metrics.json') THEN 'metrics.json' END],
                   lambda x: x IS NOT NULL) AS missing
FROM run_docs
GROUP BY root, dir_name
"""


def complete_runs(run_docs: DataFrame) -> DataFrame:
    """Folders with any listed file; complete when both JSON artifacts exist."""
    folders = run_docs.groupBy("root", "dir_name").agg(
        F.bool_or(F.col("file_name") == METADATA).alias("m1"),
        F.bool_or(F.col("file_name") == METRICS).alias("m2"),
    )
    missing = F.array_compact(F.array(F.when(~F.col("m1"), F.lit(METADATA)), F.when(~F.col("m2"), F.lit(METRICS))))
    return folders.select("root", "dir_name", (F.col("m1") & F.col("m2")).alias("complete"), missing.alias("missing"))
