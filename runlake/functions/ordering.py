"""Exact row positions without moving a whole table or group into one task.

``row_number()`` over an unpartitioned window sorts everything in a single task, and over a
window partitioned by a hot key it sorts that key's rows in a single task.  Here the rows
are range-partitioned by a global sort and written once, each with its partition and its
index there.  A row's position is that index plus the number of rows (of its group) in
earlier partitions.  Both are derived from the written rows, so they always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from runlake.sinks.scratch import stored


def with_position(df: DataFrame, order: list[Column | str], group: list[str] | None = None,
                  name: str = "position") -> DataFrame:
    """Adds ``name``: 0-based position in ``order`` (within each ``group`` if given)."""
    group = list(group or [])
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    return numbered(df.orderBy(*keys), group, name)


def numbered(ordered: DataFrame, group: list[str] | None = None, name: str = "position") -> DataFrame:
    """Adds ``name``: the 0-based place of each row (within its ``group``) in a table that is in order already."""
    group = list(group or [])
    ranked = stored(ordered.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()), "sorted-rows")
    counts = ranked.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    own = {k: f"_of_{k}" for k in ("_pid", *group)}
    offsets = offsets.select(*[F.col(k).alias(v) for k, v in own.items()], "_off", "_first")
    if not group:
        # One row per partition of the sort: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = ranked.join(offsets, [F.col(k).eqNullSafe(F.col(v)) for k, v in own.items()])
    return joined.select(*ordered.columns, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint").alias(name))


def top_n(df: DataFrame, order: list[Column | str], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n plus a final merge of n rows per
    partition, so the window that numbers them sees at most n rows.
    """
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    head = df.orderBy(*keys).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))
