"""Running positions, previous values and running sums per key, split by time.

A plain window partitioned by author puts all posts of one author in one task;
an account holding a large share of all posts would then stall the job. Here
each key's rows are cut into time buckets. Each (key, bucket) is scanned on
its own, a small table of per-bucket totals gives every bucket the totals of
the buckets before it, and the two are joined back. The result equals the
plain window exactly, while the largest task holds one key's rows of one
bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trama.sources.tables import saved


def time_bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("long")


def running_scan(df: DataFrame, key: str, ts: str, tiebreak: list[str],
                 sums: dict[str, Column] | None = None,
                 position: str | None = None, previous: str | None = None,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Add per-key running columns over rows ordered by (ts, *tiebreak).

    * ``position``: 1-based row number within the key.
    * ``previous``: ts of the previous row within the key (NULL on the first).
    * ``sums``: name -> numeric column; each becomes its running sum up to and
      including the row.

    Rows with NULL ts must be filtered out beforehand.
    """
    sums = sums or {}
    b = "_bucket"
    staged = df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    order = [F.col(ts)] + [F.col(c) for c in tiebreak]
    local = Window.partitionBy(key, b).orderBy(*order)
    local_cum = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {"_local_pos": F.row_number().over(local),
            "_local_prev": F.lag(F.col(ts)).over(local)}
    for name in sums:
        cols[f"_local_{name}"] = F.sum(F.col(f"_v_{name}")).over(local_cum)
    staged = staged.withColumns(cols)

    per_bucket = staged.groupBy(key, b).agg(
        F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last"),
        *[F.sum(F.col(f"_v_{name}")).alias(f"_s_{name}") for name in sums])
    before = Window.partitionBy(key).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        key, b,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior_n"),
        F.lag("_last").over(Window.partitionBy(key).orderBy(b)).alias("_prior_last"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_prior_{name}") for name in sums])

    joined = staged.join(prior, [key, b], "inner")
    out = {}
    if position:
        out[position] = (F.col("_prior_n") + F.col("_local_pos")).cast("long")
    if previous:
        out[previous] = F.coalesce(F.col("_local_prev"), F.col("_prior_last"))
    for name in sums:
        out[name] = F.coalesce(F.col(f"_prior_{name}"), F.lit(0)) + F.col(f"_local_{name}")
    helper = [c for c in joined.columns if c.startswith("_")]
    return joined.withColumns(out).drop(*helper)


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, name: str = "sesion",
               bucket_seconds: int = 3600) -> DataFrame:
    """Number each key's sessions: a new one starts at the key's first row and
    after every pause longer than ``gap_seconds``.

    One bucketed pass: inside a (key, bucket) the pauses between neighbours
    are local; whether a bucket's first row starts a session depends only on
    the previous bucket's last time, which the small per-bucket table holds.
    Rows with NULL ts must be filtered out beforehand.
    """
    b = "_bucket"
    secs = F.unix_seconds(F.col(ts))
    staged = df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    local = Window.partitionBy(key, b).orderBy(F.col(ts))
    prev = F.lag(secs).over(local)
    staged = staged.withColumn("_inner", F.when(prev.isNotNull() & (secs - prev > gap_seconds), 1)
                               .otherwise(0))
    staged = staged.withColumn("_inner_cum", F.sum("_inner").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = staged.groupBy(key, b).agg(
        F.min(secs).alias("_first"), F.max(secs).alias("_last"),
        F.sum("_inner").alias("_inner_n"))
    order = Window.partitionBy(key).orderBy(b)
    prev_last = F.lag("_last").over(order)
    first_flag = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_seconds), 1).otherwise(0)
    with_flag = per_bucket.withColumn("_first_flag", first_flag)
    prior = with_flag.select(
        key, b, "_first_flag",
        F.coalesce(F.sum(F.col("_first_flag") + F.col("_inner_n")).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_prior"))
    joined = staged.join(prior, [key, b], "inner")
    number = (F.col("_prior") + F.col("_first_flag") + F.col("_inner_cum")).cast("long")
    helper = [c for c in joined.columns if c.startswith("_")]
    return joined.withColumn(name, number).drop(*helper)


def with_place(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add 1 plus the number of rows with a greater value; equal values share a place.

    Values are counted and dealt out in ranges, so no task holds more than one
    range of them; the ranges' totals are as few as shuffle partitions.
    """
    counts = saved(df.groupBy(value).count().repartitionByRange(F.col(value).desc()).withColumn("_range", F.spark_partition_id()), "values")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("count").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_more"))
    within = Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("_above", F.coalesce(F.sum("count").over(within), F.lit(0))).join(F.broadcast(ranges), "_range")
    return df.join(places.select(value, (F.col("_above") + F.col("_more") + 1).alias(name)), value)
