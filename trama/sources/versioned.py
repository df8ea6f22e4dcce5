"""Tables replaced atomically: each write is a new version, then a commit.

A version's files are written under ``<root>/v=<n>/<part>``; the version
becomes visible only when a row is appended to the commit log
``<root>/_commits``. A job that stops half-way leaves an uncommitted version
that readers ignore and the next write overwrites. Works on any file system
Spark writes to, with DataFrame reads and writes only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except Exception as err:  # no commit yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        v = self.version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}/{part}")

    def commit(self, parts: dict[str, DataFrame],
               write: Callable[[DataFrame, str], None] = lambda df, path: df.write.mode("overwrite").parquet(path)) -> int:
        """Write every part of a new version, then publish it."""
        current = self.version()
        v = 0 if current is None else current + 1
        for name, df in parts.items():
            write(df, f"{self.root}/v={v}/{name}")
        self.spark.createDataFrame([(v,)], "version long").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_commits")
        return v
