"""A Parquet table in hash buckets whose changes commit all at once.

A change writes the buckets it touches to a new folder and then publishes a
numbered commit that names the current folder of every bucket. Readers follow the
latest commit, so a crash leaves either the old table or the new one, and what an
unfinished change wrote is never read. The number of buckets is fixed when the
table is created and kept in its commits.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BucketedTable:
    """The table under ``root``, with rows dealt out by a hash of ``key``.

    Commits are renamed into place, which takes a file system where renaming a
    file is atomic. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = lambda *parts: path("/".join([self.root, *parts]))
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())
        self._replaced: list[str] = []  # bucket folders that this object wrote and a later commit replaced
        self._written: set[str] = set()

    def latest(self) -> dict | None:
        """The latest commit: its number, ``buckets`` and ``folders``; None before the first."""
        if not self._fs.exists(self._path("commits")):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path("commits"))]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json")]
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.root}/commits/{max(numbers):010}.json").first().value
        return json.loads(text) | {"number": max(numbers)}

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Write the first version, unless the table has one."""
        if self.latest() is None:
            self._commit(rows, -1, buckets, {})

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        folders = self.latest()["folders"]
        return self.spark.read.parquet(*[f"{self.root}/data/{folder}" for b, folder in folders.items()
                                         if only is None or int(b) in only])

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold, or would hold, the keys of ``rows``."""
        return [r.bucket for r in rows.select(self.bucket(self.latest()["buckets"]).alias("bucket")).distinct().collect()]

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows in the buckets that they fall in."""
        state = self.latest()
        self._commit(rows, state["number"], state["buckets"], state["folders"])

    def _commit(self, rows: DataFrame, number: int, buckets: int, folders: dict[str, str]) -> None:
        version = uuid.uuid4().hex
        (rows.withColumn("bucket", self.bucket(buckets)).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/data/{version}"))
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path("data", version))]
        new = {n.removeprefix("bucket="): f"{version}/{n}" for n in names if n.startswith("bucket=")}
        draft, final = self._path("commits", f"{version}.draft"), self._path("commits", f"{number + 1:010}.json")
        out = self._fs.create(draft)
        out.write(json.dumps({"buckets": buckets, "folders": folders | new}).encode())
        out.close()
        if not self._fs.rename(draft, final):
            raise RuntimeError(f"another writer has published commit {number + 1} of {self.root}")
        # Readers of the commit before this one may still need what this one replaced.
        for folder in self._replaced:
            self._fs.delete(self._path("data", folder), True)
        self._replaced = [folders[b] for b in new if folders.get(b) in self._written]
        self._written |= set(new.values())
