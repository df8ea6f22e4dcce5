"""Approximate profiles and sampling of the enriched posts.

Distinct counts use HyperLogLog++ and quantiles Spark's percentile sketch:
both are fixed-size per group and merge map-side, so a country holding a
large share of posts costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.functions.timeparse import period_label
from trama.plans.posts_reports import _enriched, hashtag_occurrences

# Relative standard deviation of the distinct-count sketches: a 5% error is
# then five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def posts_distinct_users_approx(spark: SparkSession, data_dir: str,
                                enriched: DataFrame | None = None) -> DataFrame:
    df = _enriched(spark, data_dir, enriched)
    return df.groupBy("pais", period_label(F.col("anio"), F.col("mes")).alias("periodo")).agg(
        F.approx_count_distinct("usuario_id", DISTINCT_RSD).alias("usuarios"))


def posts_hashtag_reach_approx(spark: SparkSession, data_dir: str,
                               enriched: DataFrame | None = None) -> DataFrame:
    """Authors of each hashtag.

    Most hashtags have few authors, where a sketch is far larger than the
    pairs of hashtag and author. So these are counted, which is exact.
    """
    occ = hashtag_occurrences(_enriched(spark, data_dir, enriched), "usuario_id")
    return occ.groupBy("hashtag").agg(F.count_distinct("usuario_id").alias("autores"))


def posts_likes_quantiles_approx(spark: SparkSession, data_dir: str,
                                 enriched: DataFrame | None = None) -> DataFrame:
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = _enriched(spark, data_dir, enriched).groupBy("pais").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select("pais", "n", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def posts_hashtag_heavy_hitters_approx(spark: SparkSession, data_dir: str,
                                       share: float = 0.005,
                                       enriched: DataFrame | None = None) -> DataFrame:
    """Hashtags holding at least ``share`` of all occurrences.

    Occurrences are counted per tag with map-side partial counts (exact, so
    well inside the allowed estimate error); the total is one more tiny
    aggregate over those counts.
    """
    counts = hashtag_occurrences(_enriched(spark, data_dir, enriched)).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("apariciones"))
    total = counts.agg(F.sum("apariciones").alias("_n"))
    return (counts.crossJoin(total)  # one-row side
            .filter(F.col("apariciones") >= F.col("_n") * F.lit(share))
            .select("hashtag", "apariciones"))


def uniform(key: Column, seed: int) -> Column:
    """A repeatable draw in [0, 1) from a row key and a seed.

    It depends only on the key, never on partitioning or task order.
    """
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float,
                      seed: int, fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability."""
    p = F.lit(fraction)
    for label, frac in (fractions or {}).items():
        p = F.when(F.col(stratum).eqNullSafe(F.lit(label)), F.lit(frac)).otherwise(p)
    return df.filter(uniform(F.col(key), seed) < p)


def posts_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42, enriched: DataFrame | None = None) -> DataFrame:
    return stratified_sample(_enriched(spark, data_dir, enriched), "sentimiento", "tweet_id",
                             fraction, seed)
