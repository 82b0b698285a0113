"""An archive of run files keyed by run id and file name.

Files are stored as pieces of text: a JSON document is one piece, a time series one piece
per line in line order.  A long series therefore never becomes one oversized row, and a
file's byte length is the sum of its pieces plus the newlines between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from runlake.sinks.scratch import stored
from runlake.sources.run_docs import METADATA, METRICS, current_docs, metadata_run_id, parsed_folders, read_run_json
from runlake.sources.series import DEFAULT_CHUNK_LINES, final_snapshot

ARCHIVE_SCHEMA = "run_id string, rel_path string, run_dir string, piece_no bigint, text string"
SERIES_FILE = "timeseries.csv"


def folder_run_ids(run_docs: DataFrame) -> DataFrame:
    """(run_dir, run_id): metadata run_id when readable, else the folder name."""
    folders = parsed_folders(run_docs)
    run_id = F.when(F.col("meta_ok"), metadata_run_id(F.col("meta_doc"), F.col("dir_name"))).otherwise(F.col("dir_name"))
    return folders.select("run_dir", "root", "dir_name", run_id.alias("run_id"))


def archive_pieces(run_docs: DataFrame, series_lines: DataFrame) -> DataFrame:
    """Pieces of every current file of every folder, keyed by (run_id, rel_path); when two
    folders give the same key, the greatest run_dir wins.

    Which files win is settled on their names alone, so texts are shuffled once, in chunks of
    bounded size.  Of a series line that comes twice, one copy is kept.
    """
    chunk = F.floor(F.col("piece_no") / DEFAULT_CHUNK_LINES).alias("chunk")
    docs = current_docs(run_docs).filter(F.col("content").isNotNull()).select(
        "run_dir", "dir_name", F.col("file_name").alias("rel_path"), F.lit(0).cast("bigint").alias("piece_no"),
        F.col("content").alias("text"), F.col("path").alias("doc_path"))
    pattern = r"^([^/]+)/(.+)/([^/]+)$"
    root, dir_name, rel_path = (F.regexp_extract("path", pattern, group) for group in (1, 2, 3))
    series = series_lines.select(
        F.concat(root, F.lit("/"), dir_name).alias("run_dir"), dir_name.alias("dir_name"), rel_path.alias("rel_path"),
        F.col("line_no").alias("piece_no"), F.col("line").alias("text"), F.lit(None).cast("string").alias("doc_path"))
    pieces = docs.unionByName(series).withColumn("chunk", F.coalesce(chunk, F.lit(-1)))
    ids = folder_run_ids(run_docs).select("run_dir", "run_id")
    named = pieces.select("run_dir", "dir_name", "rel_path", "chunk").distinct().join(ids, "run_dir", "left")
    files = stored(named.select("run_dir", "rel_path", "chunk", F.coalesce("run_id", "dir_name").alias("run_id")), "archive-files")
    winners = files.groupBy("run_id", "rel_path").agg(F.max("run_dir").alias("run_dir"))
    # Merge joins: the stored names are far larger in memory than Spark's estimate, by which it would broadcast them.
    chosen = files.join(winners.hint("merge"), ["run_id", "rel_path", "run_dir"], "left_semi")
    # This one also brings the pieces of a chunk together, so that copies are found without another shuffle.
    once = pieces.join(chosen.hint("merge"), ["run_dir", "rel_path", "chunk"]).groupBy(
        "run_id", "rel_path", "piece_no", "run_dir", "chunk", "doc_path").agg(F.first("text").alias("text"))
    return once.select("run_id", "rel_path", "run_dir", "piece_no", "text")


def current_pieces(pieces: DataFrame) -> DataFrame:
    """Of all pieces ever archived, with the batch number ``v``, those of each file's newest copy."""
    newest = pieces.groupBy("run_id", "rel_path").agg(F.max("v").alias("v"))
    return pieces.join(newest, ["run_id", "rel_path", "v"], "left_semi").drop("v")


def file_sizes(archive: DataFrame) -> DataFrame:
    """One row per archived file with its byte length."""
    return archive.groupBy("run_id", "rel_path").agg(
        (F.sum(F.octet_length("text")) + F.count(F.lit(1)) - 1).cast("bigint").alias("size_bytes"))


def requested_ids(lookups: DataFrame) -> DataFrame:
    """Distinct ids that requests of kind ``run`` name, without surrounding white space."""
    return lookups.filter((F.col("kind") == "run") & F.col("run_id").isNotNull()).select(
        F.regexp_replace("run_id", r"^\s+|\s+$", "").alias("run_id")).distinct()


def restore_summary(archive: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per requested run id: whether the archive holds files for it, how many, and whether
    the time series is among them."""
    ids = requested_ids(lookups)
    files = archive.join(ids, "run_id", "left_semi").select("run_id", "rel_path").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.bool_or(F.col("rel_path") == SERIES_FILE).alias("has_series"))
    joined = ids.join(files, "run_id", "left")
    return joined.select("run_id", F.col("n_files").isNotNull().alias("found"),
                         F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                         F.coalesce("has_series", F.lit(False)).alias("has_series"))


def folder_of(run_id: Column) -> Column:
    """A folder name for any run id: the id itself, but for characters that would lead elsewhere."""
    name = F.replace(F.replace(run_id, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    return F.when(name.isin(".", ".."), F.replace(name, F.lit("."), F.lit("%2E"))).otherwise(name)


def run_id_of(folder: Column) -> Column:
    """The run id that ``folder_of`` turned into a folder name."""
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def restored_pieces(archive: DataFrame, run_ids: DataFrame) -> DataFrame:
    """(path, piece_no, text) of all archived files of the given runs; the path is ``restored/run/file``."""
    wanted = archive.join(run_ids.select("run_id").distinct(), "run_id", "left_semi")
    return wanted.select(F.concat(F.lit("restored/"), folder_of(F.col("run_id")), F.lit("/"), "rel_path").alias("path"), "piece_no", "text")


def run_contents(listing: DataFrame, series_lines: DataFrame) -> DataFrame:
    """Per run folder of restored files: metadata and metrics as text maps, and the last saved profile."""
    documents = read_run_json(listing)
    maps = [F.first(F.when(F.col("file_name") == name, F.col("fields")), ignorenulls=True).alias(column)
            for name, column in ((METADATA, "metadata"), (METRICS, "metrics"))]
    profiles = final_snapshot(series_lines).select(
        F.regexp_extract("path", r"^[^/]+/(.*)/[^/]+$", 1).alias("dir_name"), (F.col("row_no") + 1).alias("n_profiles"),
        F.col("time").alias("final_time"), F.col("u").alias("final_profile"))
    runs = listing.select("dir_name").distinct()
    return runs.join(documents.groupBy("dir_name").agg(*maps), "dir_name", "left").join(profiles, "dir_name", "left").select(
        run_id_of(F.col("dir_name")).alias("run_id"), "metadata", "metrics", F.coalesce("n_profiles", F.lit(0)).cast("bigint").alias("n_profiles"),
        "final_time", "final_profile")
