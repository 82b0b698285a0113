"""Text files read line by line with exact line numbers.

Spark's text reader splits large files across tasks and does not number lines.  Each split
is read in order by one task, so a line's number is its index inside its split plus the
number of lines in earlier splits of the same file.  Per-split counts are one small row per
split, so no task ever holds a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from runlake.functions.text import decoded_path


def read_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(rel_path, line_no, line) of every file under ``root`` whose name matches ``glob``."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
           .select(decoded_path(F.col("_metadata.file_path")).alias("uri"),
                   F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("mid")))
    splits = raw.groupBy("uri", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets.select("uri", "block", "offset", "first"), ["uri", "block"])
    base = root.rstrip("/")
    rel = F.regexp_replace("uri", r"^.*?" + re.escape(base) + "/", "")
    return numbered.select(rel.alias("rel_path"),
                           (F.col("offset") + F.col("mid") - F.col("first")).cast("bigint").alias("line_no"), "line")
