"""Jobs storing run files in a keyed archive and fetching them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlake.operators import archive as A
from runlake.session import scratch_path
from runlake.sinks.files import full_uri, open_filesystem, write_named_files
from runlake.sinks.scratch import stored
from runlake.sinks.versioned import VersionedTable
from runlake.sources.folders import read_folders, read_series_files
from runlake.sources.tables import Tables


def archived(spark: SparkSession, tables_dir: str, archive_dir: str | None = None, batch: str = "all") -> DataFrame:
    """The pieces of every file in the archive, after ``batch`` has been added to it.

    A batch adds only its own files; their earlier copies stay stored but are no longer read.
    A batch that was committed before is not added again.
    """
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, archive_dir or scratch_path(spark, "archive"))
    if not table.has_batch(batch):
        table.commit(A.archive_pieces(t.run_docs, t.series_lines), batch, sort_keys=["run_id", "rel_path", "piece_no"])
    return A.current_pieces(table.read_all(A.ARCHIVE_SCHEMA))


def archive_runs(spark: SparkSession, tables_dir: str, archive_dir: str | None = None,
                 batch: str = "all") -> DataFrame:
    """Store every file of every run under (run_id, file name), replacing earlier copies;
    returns each archived file's byte length.  Repeating a committed batch changes nothing."""
    return A.file_sizes(archived(spark, tables_dir, archive_dir, batch))


def restore_runs(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Per requested run id: found, number of archived files and whether its series is there."""
    return A.restore_summary(archived(spark, tables_dir, archive_dir), Tables(spark, tables_dir).lookups)


def restore_run_contents(spark: SparkSession, tables_dir: str, archive_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Writes the archived files of every requested run under ``out_dir/restored/run id`` and reads them back.

    One row per run found: its metadata and metrics as text maps, the number of saved profiles
    and the last one.  Restoring again replaces the files by equal ones.
    """
    pieces = A.restored_pieces(archived(spark, tables_dir, archive_dir), A.requested_ids(Tables(spark, tables_dir).lookups))
    out = out_dir or scratch_path(spark, "restored-runs")
    filesystem, base = open_filesystem(full_uri(spark, out))
    filesystem.create_dir(f"{base}/restored", recursive=True)  # there even if no run is found
    written = stored(write_named_files(pieces, out, "path", "text", order="piece_no").select("rel_path"), "restored-names")
    listing = read_folders(spark, out)
    listing = stored(listing.join(written, listing["path"] == written["rel_path"], "left_semi"), "restored-files")
    return A.run_contents(listing, stored(read_series_files(listing, out), "restored-lines"))
