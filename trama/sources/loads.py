"""Tables that grow by loads, each applied once and published whole.

A load adds a version that holds its own rows and its name, so it rewrites
nothing. Every FOLD-th version also holds what the versions since the last such
one hold, every FOLD * FOLD-th what those hold, and so on. So a row is rewritten
once for each power of FOLD, however many loads there are, and a reader needs
few versions. Which rows matter is the caller's `reduce`: it takes rows and
returns those that any later result can depend on. Versions are reduced when
they are folded, and all rows when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trama.sources.versioned import VersionedTable

FOLD = 16


def folded(version: int) -> int:
    """The last version before those that this one holds."""
    span = 1
    while version % (span * FOLD) == 0:
        span *= FOLD
    return version - span


def needed(last: int, after: int = -1) -> list[int]:
    """Versions that together hold all loads after version `after`, up to the last."""
    found = []
    while last > after:
        found.append(last)
        last = folded(last) if last else -1
    return found


class LoadedTable:
    def __init__(self, spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.reduce = spark, reduce
        self.versions = VersionedTable(spark, root)

    def _stored(self, part: str, after: int = -1) -> DataFrame | None:
        last = self.versions.version()
        if last is None:
            return None
        return self.spark.read.parquet(*[f"{self.versions.root}/v={v}/{part}" for v in needed(last, after)])

    def new(self, names: DataFrame) -> DataFrame:
        """Those of the loads (column carga) that were not applied yet."""
        applied = self._stored("cargas")
        return names if applied is None else names.join(applied, "carga", "left_anti")

    def add(self, rows: DataFrame, names: DataFrame) -> None:
        """Apply the rows of new loads and note the loads' names, with one commit."""
        last = self.versions.version()
        if last is not None and (last + 1) % FOLD == 0:
            after = folded(last + 1)
            rows = self.reduce(self._stored("filas", after).unionByName(rows))
            names = self._stored("cargas", after).union(names)
        self.versions.commit({"filas": rows, "cargas": names})

    def add_once(self, rows: DataFrame, name: str) -> None:
        """Apply rows as one load, unless one of this name was applied."""
        names = self.new(self.spark.createDataFrame([(name,)], "carga string"))
        if not names.isEmpty():
            self.add(rows, names)

    def read(self) -> DataFrame | None:
        """All rows that matter; None before the first load."""
        rows = self._stored("filas")
        return None if rows is None else self.reduce(rows)
