"""Real run folders ``ROOT/DIR/`` of a storage root, read into the listing and series tables.

The driver lists only the roots.  Tasks list the folders of a root, then the files of each
folder, and read them through Arrow's filesystem layer, which also finds hidden files and
keeps every name as it is.
"""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlake.schemas import RUN_DOCS_SCHEMA
from runlake.sinks.files import full_uri, open_filesystem
from runlake.sources.run_docs import JSON_ARTIFACTS

SERIES_FILE = "timeseries.csv"
_LINES = 20_000  # lines handed on at a time
_FILES = 100  # texts handed on at a time
_HIDDEN = r"^(\.|_[^=]*$)"


def _inside(filesystem, folder: str) -> list:
    from pyarrow import fs

    return sorted(filesystem.get_file_info(fs.FileSelector(folder)), key=lambda f: f.base_name)


def list_files(spark: SparkSession, storage_root: str) -> DataFrame:
    """One ``run_docs`` row per file, without its content."""
    uri = full_uri(spark, storage_root)
    filesystem, base = open_filesystem(uri)
    roots = [(f.base_name,) for f in _inside(filesystem, base) if not f.is_file]

    def folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        for batch in batches:
            for root in batch["root"]:
                names = [f.base_name for f in _inside(filesystem, f"{base}/{root}") if not f.is_file]
                yield pd.DataFrame({"root": root, "dir_name": names}, dtype=object)

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        for batch in batches:
            rows = [(f"{root}/{name}/{f.base_name}", root, name, f.base_name, None, f.size,
                     (f.mtime or dt.datetime.fromtimestamp(0, dt.timezone.utc)).replace(microsecond=0))
                    for root, name in zip(batch["root"], batch["dir_name"], strict=True)
                    for f in _inside(filesystem, f"{base}/{root}/{name}") if f.is_file]
            yield pd.DataFrame(rows, columns=RUN_DOCS_SCHEMA.fieldNames())

    listed = spark.createDataFrame(roots, "root string").mapInPandas(folders, "root string, dir_name string")
    return spread(listed, "root", "dir_name").mapInPandas(files, RUN_DOCS_SCHEMA)


def with_texts(listing: DataFrame, storage_root: str) -> DataFrame:
    """``listing`` with the ``content`` of its JSON artifacts, null where it is no text."""
    uri = full_uri(listing.sparkSession, storage_root)

    def text(filesystem, path: str) -> str | None:
        with filesystem.open_input_stream(path) as stream:
            try:
                return stream.read().decode("utf-8")
            except UnicodeDecodeError:
                return None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        for batch in batches:
            for start in range(0, len(batch), _FILES):
                part = batch.iloc[start:start + _FILES]
                texts = [text(filesystem, f"{base}/{path}") if name in JSON_ARTIFACTS else None
                         for path, name in zip(part["path"], part["file_name"], strict=True)]
                yield part.assign(content=pd.Series(texts, part.index, dtype=object))

    return listing.mapInPandas(read, RUN_DOCS_SCHEMA)


def read_folders(spark: SparkSession, storage_root: str) -> DataFrame:
    """One ``run_docs`` row per file; ``content`` is that of JSON artifacts, null where it is no text."""
    return with_texts(list_files(spark, storage_root), storage_root)


def read_new_documents(spark: SparkSession, storage_root: str, known: DataFrame) -> DataFrame:
    """``run_docs`` rows of the JSON artifacts whose ``path`` is not in ``known``; no other file is opened.

    Folders whose names start with ``.`` or ``_`` are still being written and left out.
    """
    hidden = F.col("root").rlike(_HIDDEN) | F.col("dir_name").rlike(_HIDDEN)
    found = list_files(spark, storage_root).filter(F.col("file_name").isin(JSON_ARTIFACTS) & ~hidden)
    return with_texts(spread(found.join(known, "path", "left_anti"), "path"), storage_root)


def spread(names: DataFrame, *columns: str) -> DataFrame:
    """``names`` dealt to all shuffle partitions.

    Without a number, Spark would join these small rows to one partition, whose task then reads all the files.
    """
    return names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def read_series_files(listing: DataFrame, storage_root: str) -> DataFrame:
    """``series_lines`` of every listed time series; a long file is streamed, never held whole."""
    uri = full_uri(listing.sparkSession, storage_root)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        for batch in batches:
            for path in batch["path"]:
                with filesystem.open_input_stream(f"{base}/{path}") as stream:
                    reader = io.TextIOWrapper(io.BufferedReader(stream), "utf-8", errors="replace", newline="\n")
                    first, run, ended = 0, [], True
                    for line in reader:
                        run.append(line.removesuffix("\n"))
                        ended = line.endswith("\n")
                        if len(run) == _LINES:
                            yield pd.DataFrame({"path": path, "line_no": range(first, first + len(run)), "line": run})
                            first, run = first + len(run), []
                    run += [""] * ended  # what follows the last newline is a line too
                    yield pd.DataFrame({"path": path, "line_no": range(first, first + len(run)), "line": run})

    series = spread(listing.filter(F.col("file_name") == SERIES_FILE).select("path"), "path")
    return series.mapInPandas(lines, "path string, line_no bigint, line string")
