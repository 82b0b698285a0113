"""Stored tables that a batch changes only in part, safe for several writers at once.

Each table is split into buckets by its key.  A batch writes new files for the buckets that it
touches; all other buckets stay as they were.  A commit is one small file that names, for every
bucket, the write that holds it.  Commit files are numbered, and creating one succeeds only if no
other writer has taken its number; the loser applies its batch again to what the winner left.

Files are never changed once written.  Readers take the newest commit and keep seeing it whole,
and a writer that stops midway leaves nothing but files that no commit names.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlake.sinks.files import full_uri


@dataclass(frozen=True)
class Replacement:
    """``rows`` take the place of all rows that share a key with ``keys``, and have no other keys."""

    keys: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """The tables as one commit left them."""

    store: BucketedTables
    version: int = -1
    writes: dict[str, dict[str, str]] = field(default_factory=dict)  # per table and bucket

    def table(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A whole table, or only some of its buckets."""
        spark, schema = self.store.spark, self.store.schemas[name]
        held: dict[str, list[int]] = {}
        for bucket, write in self.writes.get(name, {}).items():
            if buckets is None or int(bucket) in buckets:
                held.setdefault(write, []).append(int(bucket))
        if not held:
            return spark.createDataFrame([], schema)
        folder = f"{self.store.path}/{name}"
        rows = spark.read.schema(f"{schema}, write string, bucket int").option("basePath", folder).parquet(*[f"{folder}/write={w}" for w in held])
        live = [(F.col("write") == w) & F.col("bucket").isin(b) for w, b in held.items()]
        wanted = live[0]
        for other in live[1:]:
            wanted |= other
        return rows.filter(wanted).drop("write", "bucket")

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows that share a key with ``keys``; only their buckets are read."""
        return self.table(name, self.store.buckets_of(name, keys)).join(keys, self.store.keys[name], "left_semi")


class BucketedTables:
    """``schemas`` (as DDL) and ``keys`` of the tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], keys: dict[str, list[str]], buckets: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.schemas, self.keys, self.buckets = schemas, keys, buckets

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.keys[name]), F.lit(self.buckets)).cast("int")

    def buckets_of(self, name: str, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self._bucket(name)).distinct().collect()]

    def _commits(self) -> tuple:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_commits")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The tables at the newest commit, or at an earlier one."""
        if version is None:
            files, folder = self._commits()
            names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
            version = max((int(n.split(".")[0]) for n in names if n.endswith(".json") and n[0] != "."), default=-1)
        if version < 0:
            return Snapshot(self)
        return Snapshot(self, version, json.loads(self.spark.read.text(f"{self.path}/_commits/{version:012}.json").first()[0])["writes"])

    def has_batch(self, batch: str) -> bool:
        files, folder = self._commits()
        return files.exists(folder) and not self.spark.read.schema("batch string").json(f"{self.path}/_commits").filter(F.col("batch") == batch).isEmpty()

    def commit(self, batch: str, change: Callable[[Snapshot], dict[str, Replacement]]) -> int:
        """Applies ``change`` to all its tables or to none, and returns the new version.

        ``change`` is called again with a newer snapshot if another writer was faster.
        """
        while True:
            base, write = self.snapshot(), f"w{uuid.uuid4().hex}"
            writes = {name: dict(base.writes.get(name, {})) for name in self.schemas}
            found: dict[tuple, list[int]] = {}  # tables with the same keys touch the same buckets
            for name, new in change(base).items():
                same = id(new.keys), *self.keys[name]
                touched = found[same] = found.get(same) or self.buckets_of(name, new.keys)
                kept = base.table(name, touched)
                if base.writes.get(name):
                    kept = kept.join(new.keys.select(*self.keys[name]), self.keys[name], "left_anti")
                rows = kept.unionByName(new.rows.select(*kept.columns)).withColumn("bucket", self._bucket(name))
                (rows.repartition("bucket").sortWithinPartitions("bucket", *self.keys[name])
                 .write.partitionBy("bucket").parquet(f"{self.path}/{name}/write={write}"))
                writes[name] |= {str(b): write for b in touched}
            if self._create_commit(base.version + 1, json.dumps({"batch": batch, "writes": writes})):
                return base.version + 1

    def _create_commit(self, version: int, text: str) -> bool:
        """Creates a commit file with its whole text at once; false if its number is taken."""
        files, folder = self._commits()
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        draft, target = path(folder, f".{uuid.uuid4().hex}.tmp"), path(folder, f"{version:012}.json")
        stream = files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        try:
            uri = full_uri(self.spark, folder.toString())
            if not uri.startswith("file:"):
                return files.rename(draft, target)  # refused where the target exists
            local = self.spark._jvm.java.io.File(self.spark._jvm.java.net.URI(uri)).getPath()
            os.link(f"{local}/{draft.getName()}", f"{local}/{target.getName()}")
            return True
        except FileExistsError:
            return False
        finally:
            files.delete(draft, False)
