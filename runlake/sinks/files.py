"""Writers of named per-run files (JSON documents, wide CSV series) and readers of them.

Run artifacts live at fixed names inside run folders, which Spark's own writers cannot
produce (they name part files).  Rows are therefore written by Arrow's filesystem layer
inside ``mapInPandas`` tasks, which reaches local, HDFS and object-store URIs alike.  Each
task writes only its own rows; the rows of one file arrive sorted and contiguous, so a long
file is streamed line by line and never held whole in memory.
"""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlake.functions import json_values as J
from runlake.functions.text import decoded_path


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark itself would resolve it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri().toString()
    return re.sub(r"^file:/+", "file:///", uri)


def open_filesystem(uri: str):
    """Arrow's filesystem for a full URI, and the path within it."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(uri)
    return filesystem, base.rstrip("/")


def object_text(literals: Column) -> Column:
    """JSON literals by key as one JSON object text, keys in the map's order."""
    entries = F.transform(F.map_entries(literals), lambda e: F.concat(J.json_quote(e["key"]), F.lit(": "), e["value"]))
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


def by_file(rows: DataFrame, rel_path: str, order: str | None = None) -> DataFrame:
    """``rows`` with those of one file side by side in one partition, in ``order``."""
    return rows.repartition(rel_path).sortWithinPartitions(rel_path, *([order] if order else []))


def write_named_files(df: DataFrame, root: str, rel_path: str, text: str, order: str | None = None,
                      arranged: bool = False) -> DataFrame:
    """Write ``text`` rows to ``root/<rel_path>``, overwriting; rows of one file are joined by
    newlines in ``order``.  Rows that are ``arranged`` as by ``by_file`` are not shuffled again.
    Returns (rel_path, bytes) per written file."""
    uri = full_uri(df.sparkSession, root)
    staged = df.select(F.col(rel_path).alias("_rel"), F.col(text).alias("_text"),
                       *([F.col(order).alias("_ord")] if order else []))
    staged = staged if arranged else by_file(staged, "_rel", "_ord" if order else None)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        current, stream, written, sizes = None, None, 0, []

        def close():
            if stream is not None:
                stream.close()
                sizes.append((current, written))

        for batch in batches:
            for rel, body in zip(batch["_rel"], batch["_text"]):
                if rel != current:
                    close()
                    current, written = rel, 0
                    target = f"{base}/{rel}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    stream = filesystem.open_output_stream(target)
                    first = True
                data = ("" if first else "\n") + (body or "")
                raw = data.encode("utf-8")
                stream.write(raw)
                written += len(raw)
                first = False
        close()
        yield pd.DataFrame(sizes, columns=["rel_path", "size_bytes"])

    return staged.mapInPandas(write, "rel_path string, size_bytes bigint")


def read_whole_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(rel_path, content) of every file under ``root`` whose name matches ``glob``."""
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
          .text(root, wholetext=True).select(F.col("_metadata.file_path").alias("uri"), F.col("value").alias("content")))
    base = root.rstrip("/")
    rel = F.regexp_replace(decoded_path(F.col("uri")), r"^.*?" + re.escape(base) + "/", "")
    return df.select(rel.alias("rel_path"), "content")


def wide_csv_lines(snapshots: DataFrame) -> DataFrame:
    """(path, line_no, line) of a wide CSV per path, arranged as by ``by_file``: header
    ``time,p0..p{n-1}`` for the widest profile, then one line per row in row order, shorter
    profiles padded with empty cells.  Numbers use the shortest text that reads back to the
    same double; they are shuffled as doubles, and turned into text where the file is written."""
    headers = snapshots.groupBy("path").agg(F.coalesce(F.max(F.size("u")), F.lit(0)).alias("width")).withColumn("line_no", F.lit(0).cast("bigint"))
    rows = snapshots.select("path", (F.col("row_no") + 1).alias("line_no"), "time", "u")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 0  # of the file at hand: its header comes before its rows
        for batch in batches:
            times, cells = number_texts(batch.column("time")), number_texts(batch.column("u").flatten())
            ends = np.cumsum(batch.column("u").value_lengths().fill_null(0).to_numpy()).tolist()
            text = []
            for time, start, end, header in zip(times, [0, *ends], ends, batch.column("width").to_pylist()):
                if header is None:
                    text.append(",".join([time, *cells[start:end]]) + "," * (width - end + start))
                else:
                    width = header
                    text.append(",".join(["time", *(f"p{i}" for i in range(width))]))
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("line_no"), pa.array(text, pa.string())],
                                             ["path", "line_no", "line"])

    together = by_file(rows.unionByName(headers, allowMissingColumns=True), "path", "line_no")
    return together.mapInArrow(lines, "path string, line_no bigint, line string")


def number_texts(numbers: pa.Array) -> list[str]:
    """Python's ``repr`` of each double; nulls are empty."""
    texts = list(map(repr, numbers.fill_null(0.0).to_numpy().tolist()))
    for i in np.flatnonzero(numbers.is_null().to_numpy(zero_copy_only=False)) if numbers.null_count else ():
        texts[i] = ""
    return texts
