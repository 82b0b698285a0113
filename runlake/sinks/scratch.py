"""Intermediate tables written to the shared checkpoint folder.

A written table cuts the lineage, is read by every executor, survives lost ones and gives
every reader the same rows in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from runlake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
