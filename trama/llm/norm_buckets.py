"""Exact top-k inner products: vectors in buckets of similar length, pruned by what each bucket can still reach.

A first look at the longest vectors gives each query a score to beat. That
score, over the lengths of the query and of a bucket's longest vector, is the
least cosine that can matter there. Above one, the query isn't sent to the
bucket; if high, only vectors that agree with the query in its largest
coordinate are multiplied; if low, all that are long enough are. Queries that
need vectors of about the same length form a group, and a bucket goes only to
groups that may find something in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trama.llm.arrow_text import stored

#: Vectors of a bucket and queries of a group, roughly.
BUCKET, GROUP = 4096, 1024
#: From this cosine on, one coordinate rules out most vectors.
BY_COORDINATE = 0.7
FOUND = "query_id long, vec_id long, score long"


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def search(k: int):
    """Compare a group of queries with a bucket."""
    def run(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        width = max((int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (queries, bucket)))
        q, v = matrix(queries["vector"], width), matrix(bucket["vector"], width)
        ids, lengths = bucket["vec_id"].to_numpy(), bucket["length"].to_numpy()
        longest = lengths.max(initial=0)
        unit = v / np.maximum(lengths, 1e-300)[:, None]
        as_floats = v.astype(np.float64)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, length, beat, vector in zip(queries["vec_id"].to_pylist(), queries["length"].to_pylist(),
                                                  queries["beat"].to_pylist(), q, strict=True):
            rows = slice(None)
            if beat is not None and beat > 0:
                if length * longest < beat * (1 - 1e-9):
                    continue
                cosine = beat / (length * longest)
                if cosine >= BY_COORDINATE:
                    at = int(np.abs(vector).argmax())
                    share = abs(vector[at]) / length
                    reach = (max(0.0, 1 - cosine**2) * max(0.0, 1 - share**2)) ** 0.5 + 1e-6
                    along = unit[:, at] * np.sign(vector[at])
                    fits = along >= share * cosine - reach
                    if share < cosine:
                        fits &= along <= share * cosine + reach
                    rows = np.flatnonzero(fits)
                else:
                    rows = np.flatnonzero(lengths * length >= beat * (1 - 1e-9))
            exact = length * longest < 2**52
            score = (as_floats[rows] @ vector.astype(np.float64)).astype(np.int64) if exact else v[rows] @ vector
            own = ids[rows]
            keep = own != query_id
            if beat is not None:
                keep &= score >= beat
            score, own = score[keep], own[keep]
            if len(score) > k:
                high = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
                score, own = score[high], own[high]
                best = np.lexsort((own, -score))[:k]
                score, own = score[best], own[best]
            out.append((np.full(len(own), query_id, np.int64), own, score))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def reachable(queries: DataFrame, vectors: DataFrame, groups: int) -> DataFrame:
    """A row for each query and bucket whose longest vector may give a product as high as the query's score to beat."""
    needed = F.when((F.col("beat") > 0) & (F.col("length") > 0), F.col("beat") * (1 - 1e-9) / F.col("length")).otherwise(0.0)
    ranges = stored(queries.withColumn("needed", needed).repartitionByRange(groups, "needed", "vec_id").withColumn("range", F.spark_partition_id()), "ranges")
    # A session may deal out more ranges than asked for; every group takes a bucket's vectors once more, so there must not be more of these.
    most = (ranges.agg(F.max("range")).first()[0] or 0) + 1
    grouped = ranges.withColumn("group", F.floor(F.col("range") * min(groups, most) / most).cast("int")).drop("range")
    # One row for each bucket of thousands of vectors.
    longest = vectors.groupBy("bucket").agg(F.max("length").alias("longest"))
    return grouped.join(F.broadcast(longest), F.col("longest") >= F.col("needed")).drop("longest", "needed")


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score: each query's k highest inner products.

    Both tables hold vec_id and vector (array of long). Equal scores go by the
    smaller vec_id; a vector with the query's own id is no candidate. Repeated
    rows count once, rows without an id or a vector don't count, and shorter
    vectors end in zeros. A query without candidates gives no rows.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector")
        return rows.dropDuplicates().withColumn("length", length)

    vectors = stored(prepared(vectors), "vectors")
    buckets = max(1, -(-vectors.count() // BUCKET))
    # Equal lengths are told apart by id, so no bucket outgrows the others.
    vectors = stored(vectors.repartitionByRange(buckets, F.desc("length"), "vec_id")
                     .withColumn("bucket", F.spark_partition_id()), "norm-buckets")
    queries = stored(prepared(queries), "queries")
    groups = max(1, -(-queries.count() // GROUP))

    def compared(asked: DataFrame) -> DataFrame:
        """asked: queries with their group, and a row for each bucket that they look into."""
        wanted = asked.select(F.col("bucket").alias("bucket"), F.col("group").alias("group")).distinct()
        return (asked.groupBy("bucket", "group").cogroup(vectors.join(wanted, "bucket").groupBy("bucket", "group"))
                .applyInArrow(search(k), FOUND))

    look = queries.withColumns({"beat": F.lit(None).cast("long"), "bucket": F.lit(0), "group": F.pmod(F.hash("vec_id"), F.lit(groups))})
    first = stored(compared(look), "first-look")
    beat = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("beat")).where(F.col("n") == k)
    asked = queries.join(beat.select(F.col("query_id").alias("vec_id"), "beat"), "vec_id", "left")
    found = first
    if buckets > 1:
        found = first.union(compared(stored(reachable(asked, vectors.where("bucket > 0"), groups), "asked")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
