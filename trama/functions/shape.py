"""Reshaping helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_rows(names: list[str], rows: list[list[Column]]) -> Column:
    """A generator column (use in select) that emits one row per entry.

    Every row gets the same field names, so the rows stack into one table.
    """
    return F.inline(F.array(*[
        F.struct(*[v.alias(n) for n, v in zip(names, row)]) for row in rows]))
