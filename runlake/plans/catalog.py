"""Jobs that load the run catalog and query it.

``ingest_batch`` writes the runs, parameters and metrics tables to a stored catalog.  Given the
folder of one (``catalog_dir``), the query jobs read its tables and no run files.  Without it they
build the same tables from the input folder, in a single plan from raw files to the answer.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from runlake.operators import catalog as K
from runlake.operators import registry as G
from runlake.operators import statements as Q
from runlake.schemas import DEFAULT_ROOT, METRIC_NAMES, ROOT_PRIORITY
from runlake.session import scratch_path
from runlake.sinks.catalog_store import CatalogStore
from runlake.sinks.scratch import stored
from runlake.sources.folders import SERIES_FILE, read_folders, read_new_documents, read_series_files
from runlake.sources.run_docs import JSON_ARTIFACTS, parsed_folders
from runlake.sources.series import series_run_dir
from runlake.sources.tables import Tables, table_path

DEFAULT_CUT = "2026-01-01T00:00:00Z"


def catalog_tables(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> dict[str, DataFrame]:
    """The runs, parameters and metrics tables: those of a stored catalog, or else made from the run files of ``root``."""
    if catalog_dir:
        return CatalogStore(spark, catalog_dir).read()
    made = K.ingest(Tables(spark, tables_dir).run_docs, root)
    return {"runs": made.runs, "parameters": made.parameters, "metrics": made.metrics}


def parsed_once(run_docs: DataFrame, root: str | None) -> K.IngestResult:
    """The tables of a batch for jobs that write them: its files are parsed once and stored."""
    return K.ingest_outcomes(stored(K.folder_outcomes(parsed_folders(run_docs, root)), "folder-outcomes"))


def ingest_batch(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                 catalog_dir: str | None = None) -> DataFrame:
    """Load every folder of a root into a committed catalog version; one outcome per folder."""
    result = parsed_once(Tables(spark, tables_dir).run_docs, root)
    store = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog"))
    store.commit(result, batch=f"{root}:all")
    return result.outcomes


def _before(run_docs: DataFrame, cut: str) -> DataFrame:
    return run_docs.filter(F.col("modified_at") < F.lit(cut).cast("timestamp"))


def incremental_ingest(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, cut: str = DEFAULT_CUT,
                       catalog_dir: str | None = None) -> DataFrame:
    """Two batches split at ``cut`` upserted into one catalog; returns the final metrics table.

    Each batch commits once under its own name, so a restart skips batches already applied
    and replaying a batch leaves the tables unchanged.
    """
    docs = Tables(spark, tables_dir).run_docs
    store = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog"))
    for name, batch_docs in ((f"{root}:before:{cut}", _before(docs, cut)), (f"{root}:all", docs)):
        if store.has_batch(name):
            continue
        store.commit(parsed_once(batch_docs, root), batch=name)
    return store.read()["metrics"]


def _old_new(spark: SparkSession, tables_dir: str, cut: str, root: str) -> tuple[K.IngestResult, K.IngestResult]:
    docs = Tables(spark, tables_dir).run_docs
    return parsed_once(_before(docs, cut), root), parsed_once(docs, root)


def upsert_runs(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, root: str = DEFAULT_ROOT) -> DataFrame:
    """Registry rows of the earlier batch replaced by run id with those of the full batch."""
    old, new = _old_new(spark, tables_dir, cut, root)
    return stored(K.upsert_by_run_id(old.runs, new.runs), "runs")


def replace_parameters(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, root: str = DEFAULT_ROOT) -> DataFrame:
    """Parameter rows of the earlier batch, replaced per incoming run."""
    old, new = _old_new(spark, tables_dir, cut, root)
    return stored(K.replace_parameters(old.parameters, new.parameters, new.runs.select("run_id")), "parameters")


def upsert_metrics(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, root: str = DEFAULT_ROOT) -> DataFrame:
    """Metric rows of the earlier batch replaced by run id with those of the full batch."""
    old, new = _old_new(spark, tables_dir, cut, root)
    return stored(K.upsert_by_run_id(old.metrics, new.metrics), "metrics")


def unpivot_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per non-system metadata key of every folder."""
    return K.unpivot_parameters(Tables(spark, tables_dir).run_docs)


def run_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ids claimed by more than one folder and the folder the catalog keeps."""
    return K.run_id_collisions(Tables(spark, tables_dir).run_docs)


def aggregate_by_parameter(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """Per stored value of alpha, nx and dt: run count, peak temperature and stability.

    Straight from the run files, metrics and parameters come from the same winning folder
    row, so they are produced together in one pass instead of being joined.
    """
    if catalog_dir:
        c = CatalogStore(spark, catalog_dir).read()
        return G.aggregate_by_parameter(c["metrics"], c["parameters"])
    outcomes = K.folder_outcomes(parsed_folders(Tables(spark, tables_dir).run_docs, root))
    joined = K.metrics_with_parameters(K.winners(outcomes), G.AGGREGATED_PARAMETERS)
    return G.aggregate_joined(joined)


def registered_runs(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """One row per registered run with its metrics."""
    if catalog_dir:
        c = CatalogStore(spark, catalog_dir).read()
        return c["runs"].join(c["metrics"], "run_id", "left")
    outcomes = K.folder_outcomes(parsed_folders(Tables(spark, tables_dir).run_docs, root))
    return K.whole_rows(K.winners(outcomes))


def list_runs(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """Registered runs newest first with peak temperature and stability ratio."""
    return G.newest_first(registered_runs(spark, tables_dir, root, catalog_dir))


def run_counts(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Folders per ingest outcome and the number of listed runs."""
    made = K.ingest(Tables(spark, tables_dir).run_docs, root)
    return G.run_counts(made.outcomes, made.runs)


def get_run(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """The registry row of each run lookup request."""
    c = catalog_tables(spark, tables_dir, root, catalog_dir)
    return G.get_run(c["runs"], Tables(spark, tables_dir).lookups)


def pivot_parameters(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """Each metrics row with its alpha and nx parameter texts."""
    c = catalog_tables(spark, tables_dir, root, catalog_dir)
    return G.pivot_parameters(c["metrics"], c["parameters"])


def top_stable_variants(spark: SparkSession, tables_dir: str, n: int = 10, root: str = DEFAULT_ROOT,
                        catalog_dir: str | None = None) -> DataFrame:
    """The ten stable runs with the highest peak temperature."""
    if catalog_dir:
        c = CatalogStore(spark, catalog_dir).read()
        return G.top_stable_variants(c["metrics"], c["parameters"], n)
    outcomes = K.folder_outcomes(parsed_folders(Tables(spark, tables_dir).run_docs, root))
    best = G.hottest_stable(K.whole_rows(K.winners(outcomes), ("alpha", "nx")), n)
    return best.select("rank", "run_id", "max_temperature", "stability_ratio", "alpha", "nx", "energy_like_metric")


def filter_by_parameter(spark: SparkSession, tables_dir: str, name: str = "alpha", op: str = ">",
                        threshold: float = 0.05, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """Runs whose named parameter passes a numeric comparison."""
    return G.filter_by_parameter(catalog_tables(spark, tables_dir, root, catalog_dir)["parameters"], name, op, threshold)


def filter_by_metric(spark: SparkSession, tables_dir: str, metric: str = "stability_ratio", op: str = "<=",
                     threshold: float = 0.5, root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """Runs whose metric passes a threshold (default: stable runs)."""
    return G.filter_by_metric(catalog_tables(spark, tables_dir, root, catalog_dir)["metrics"], metric, op, threshold)


def stability_by_status(spark: SparkSession, tables_dir: str, status: str = "SUCCESS",
                        root: str = DEFAULT_ROOT, catalog_dir: str | None = None) -> DataFrame:
    """run_id and stability ratio of listed runs of one status."""
    return G.stability_by_status(registered_runs(spark, tables_dir, root, catalog_dir), status)


def stream_ingest(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, out_dir: str | None = None,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Keep the catalog current from run_docs files arriving as a stream; returns the final
    metrics table of ``root``.  Restarting with the same ``out_dir`` resumes from its
    checkpoint."""
    from runlake.streaming.catalog import run_docs_stream, stream_into_catalog

    out = out_dir or scratch_path(spark, "stream-catalog")
    stream = run_docs_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    catalog = stream_into_catalog(stream, f"{out}/state", f"{out}/checkpoint")
    metrics = catalog.table("metrics").filter(F.col("root") == root)
    return metrics.select("run_id", "max_temperature", "min_temperature", "mean_temperature", "energy_like_metric",
                          "stability_ratio")


def watch_run_folders(spark: SparkSession, storage_root: str, out_dir: str | None = None) -> DataFrame:
    """Adds the run folders that appeared under ``storage_root`` since the last call to a catalog kept in ``out_dir``.

    Returns the registry rows of all runs so far, with their ``root``.  Each path is read once, so
    files must appear whole (written elsewhere, then moved in).  Files rewritten in place are picked
    up by loading the folders again.
    """
    from runlake.streaming.catalog import WatchedCatalog

    kept = WatchedCatalog(spark, f"{out_dir or scratch_path(spark, 'watched-catalog')}/state")
    kept.apply(read_new_documents(spark, storage_root, kept.table("docs").select("path")), uuid.uuid4().hex)
    return kept.table("runs")


def catalog_changes(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, root: str = DEFAULT_ROOT,
                    catalog_dir: str | None = None) -> DataFrame:
    """What an ingest of the files after ``cut`` added to the stored catalog and changed in it."""
    store = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog"))
    old, new = _old_new(spark, tables_dir, cut, root)
    before = store.commit(old, batch=f"{root}:before:{cut}")
    after = store.commit(new, batch=f"{root}:all")
    return K.catalog_changes(store.read(before), store.read(after))


def catalog_sql(spark: SparkSession, tables_dir: str, statements: dict[str, str] | None = None, root: str = DEFAULT_ROOT,
                catalog_dir: str | None = None) -> DataFrame:
    """Loads the run files of a root into the stored catalog and answers SQL statements from it.

    ``statements`` are SELECTs by name over ``runs``, ``parameters`` and ``metrics``; the default ones
    list the runs, sum up the parameters and find the best stable runs.  Returns a row per
    ``statement``, ``position`` and ``column_name`` with the value as ``text`` or ``number``.
    """
    folder = catalog_dir or scratch_path(spark, "catalog")
    ingest_batch(spark, tables_dir, root, folder)
    CatalogStore(spark, folder).open_to_sql()
    return Q.answers(spark, Q.STATEMENTS if statements is None else statements)


def concurrent_ingest(spark: SparkSession, tables_dir: str, roots: list[str] = ROOT_PRIORITY, catalog_dir: str | None = None) -> DataFrame:
    """Loads every root by a writer of its own, all at once, into one stored catalog.

    Returns the final catalog's runs, each with the folder that supplies it.  A writer that fails
    raises its error here once the others are done.
    """
    store, docs = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog")), Tables(spark, tables_dir).run_docs
    with ThreadPoolExecutor(len(roots)) as writers:
        loads = [writers.submit(lambda root: store.commit(parsed_once(docs, root), batch=f"{root}:all"), root) for root in roots]
    for load in loads:
        load.result()
    tables = store.read()
    counts = tables["parameters"].groupBy("run_id").agg(F.count(F.lit(1)).alias("n_parameters"))
    return store.folders().join(counts, "run_id", "left").join(tables["metrics"], "run_id").select(
        "run_id", "run_dir", F.coalesce("n_parameters", F.lit(0)).alias("n_parameters"), *METRIC_NAMES)


def load_run_folders(spark: SparkSession, storage_root: str, tables_out: str | None = None,
                     catalog_dir: str | None = None) -> DataFrame:
    """Reads the run folders under ``storage_root`` into tables and loads the catalog from them.

    ``tables_out``, a folder that does not exist yet, then holds ``run_docs`` and ``series_lines``
    and serves every other job as its input.  Returns one row per run folder.
    """
    out = tables_out or scratch_path(spark, "run-tables")
    read_folders(spark, storage_root).write.parquet(table_path(out, "run_docs"))
    t = Tables(spark, out)
    read_series_files(t.run_docs, storage_root).write.parquet(table_path(out, "series_lines"))

    store = CatalogStore(spark, catalog_dir or scratch_path(spark, "catalog"))
    loaded = parsed_once(t.run_docs, root=None)
    store.commit(loaded, batch=out)

    outcomes = stored(loaded.outcomes, "outcomes")
    winners = outcomes.filter("outcome = 'ingested'").groupBy("run_id").agg(F.max("run_dir").alias("run_dir"))
    held = winners.join(store.read()["runs"], "run_id", "left_semi").select("run_dir", F.lit(True).alias("held"))
    files = t.run_docs.groupBy(F.concat("root", F.lit("/"), "dir_name").alias("run_dir")).agg(
        *[F.bool_or(F.col("file_name") == n).alias(f"has_{n.split('.')[0]}") for n in (*JSON_ARTIFACTS, SERIES_FILE)])
    lengths = t.series_lines.groupBy(series_run_dir(F.col("path")).alias("run_dir")).agg(F.count(F.lit(1)).alias("n_lines"))
    return files.join(lengths, "run_dir", "left").join(outcomes, "run_dir").join(held, "run_dir", "left").select(
        "run_dir", "has_metadata", "has_metrics", "has_timeseries", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "outcome", "run_id",
        F.coalesce("held", F.lit(False)).alias("in_catalog"))
