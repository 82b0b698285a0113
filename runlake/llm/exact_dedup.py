"""Exact duplicates by progressive refinement, in DataFrame operations only.

Documents are grouped by length first, then by a hash of their first characters; the whole
text is hashed only where both agree with another document's.  Texts never enter a shuffle:
only lengths, hashes and ids do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from runlake.sinks.scratch import stored

# White space that differs from one plain space: the only runs that normalising changes.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text: the same for equal documents only."""
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256,
                     buckets: int = 1 << 16, digest_all: bool = False) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Documents are equal when their normalised texts are; one row of each group is
    kept, which has the group's smallest id.
    ``text_sha256`` is null where no full hash was needed, unless ``digest_all`` asks for it.

    Surviving (length, prefix hash) groups reach the second scan as at most ``buckets``
    bucket numbers, so what is broadcast never grows with the data; a bucket shared by chance
    only means a full hash that was not needed.

    Null texts equal empty ones.  Other columns are ignored, whatever their names.  Rows that
    repeat an id are separate rows of the result; at most one of those with equal texts is kept.
    An empty table gives an empty result.
    """
    text = normalised(F.col(text_col))
    bucket = F.pmod(F.xxhash64("length", "prefix"), F.lit(buckets)).cast("int")
    outlined = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"))
    outlines = stored(outlined.drop("text"), "text-outlines")

    same_length = outlines.groupBy("length").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Counted before the join, so that a length shared by most documents is a few rows there.
    same_prefix = (outlines.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n"))
                   .join(same_length.drop("n"), "length", "left_semi").filter("n > 1"))
    candidates = same_prefix.select(bucket.alias("bucket")).distinct().withColumn("candidate", F.lit(True))

    full = text_digest(F.col("text"))
    hashed = stored(
        outlined.withColumn("bucket", bucket).join(F.broadcast(candidates), "bucket", "left").select(
            "id", "length", F.coalesce("candidate", F.lit(False)).alias("candidate"),
            (full if digest_all else F.when(F.col("candidate"), full)).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row")),  # fixed once written; tells repeated rows apart
        "text-hashes")

    # Only real groups are joined back.  Written first, they leave the join free to split the
    # rows of a group that holds most of them.
    groups = stored(
        hashed.filter("candidate").groupBy("length", "text_sha256")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1").select("length", "text_sha256", "group_size", F.col("keep.id").alias("keep_id"),
                                         F.col("keep.row").alias("keep_row")), "copies")
    answered = hashed.join(groups, ["length", "text_sha256"], "left")
    return answered.select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("row") == F.coalesce("keep_row", "row")).alias("kept"), "text_sha256")
