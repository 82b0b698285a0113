"""A Parquet table of committed versions: the newest one replaces the others or adds to them.

Each write goes to a new version folder and becomes current only when its commit marker is
appended, so readers never see a half-written table and a job stopped mid-write leaves the
previous version current.  Markers carry a batch name so a restarted job can skip work that
was already committed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> list[tuple[int, str]]:
        """(version, batch) of every commit, oldest first; one small row per commit."""
        try:
            rows = self.spark.read.schema("version bigint, batch string, committed_at string").json(
                f"{self.path}/_commits").orderBy("version").collect()
        except AnalysisException:
            return []
        return [(r.version, r.batch) for r in rows]

    def latest(self) -> int | None:
        versions = [v for v, _ in self.commits()]
        return max(versions) if versions else None

    def has_batch(self, batch: str) -> bool:
        return any(b == batch for _, b in self.commits())

    def read(self, empty_schema) -> DataFrame:
        version = self.latest()
        if version is None:
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def read_all(self, empty_schema) -> DataFrame:
        """The rows of every committed version, with its number ``v``."""
        versions = [v for v, _ in self.commits()]
        if not versions:
            return self.spark.createDataFrame([], empty_schema).withColumn("v", F.lit(0))
        return self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/v={v}" for v in versions])

    def commit(self, df: DataFrame, batch: str, sort_keys: list[str] | None = None) -> int:
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        out = df.sortWithinPartitions(*sort_keys) if sort_keys else df
        out.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return self.commit_marker(version, batch)

    def commit_marker(self, version: int, batch: str) -> int:
        """Make an already written ``v=version`` folder current."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()
        marker = self.spark.createDataFrame([(version, batch, now)], "version bigint, batch string, committed_at string")
        marker.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        return version
