"""How posts, authors and hashtags develop over time: versions of re-delivered posts, sessions by country, returning authors, trends."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trama.functions.timeparse import period_label
from trama.operators.ordered_scan import sessionize
from trama.operators.posts_cleaning import CLEAN_COLUMNS, delivery_order, normalize, passes_row_checks
from trama.plans.posts_reports import hashtag_occurrences, posts_clean, raw_posts
from trama.sources.tables import saved


def posts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each post: the clean columns, and the landing files from and until which it held.

    The rows without ``hasta`` are the clean table. Deliveries that change
    nothing make no version.
    """
    in_file = Window.partitionBy("tweet_id", "archivo").orderBy(*delivery_order())
    kept = (raw_posts(spark, data_dir).filter(passes_row_checks())
            .withColumn("_entrega", F.row_number().over(in_file)).filter("_entrega = 1"))
    by_file = Window.partitionBy("tweet_id").orderBy("archivo")
    # Compared column by column: a struct of the row would be shuffled beside the row itself.
    unchanged = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(by_file)) for c in CLEAN_COLUMNS])
    versions = normalize(kept, "archivo").withColumn("_igual", unchanged).filter("not _igual")
    return versions.select(*CLEAN_COLUMNS, F.col("archivo").alias("desde"), F.lead("archivo").over(by_file).alias("hasta"))


def posts_user_sessions_by_country(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per country of their first post and month of their start, with mean seconds and posts."""
    timed = saved(posts_clean(spark, data_dir).filter("fecha_ts is not null")
                  .select("usuario_id", "fecha_ts", "tweet_id", "pais"), "timed-posts")
    sessions = (sessionize(timed, "usuario_id", "fecha_ts", gap_seconds, name="n").groupBy("usuario_id", "n")
                .agg(F.min(F.struct("fecha_ts", "tweet_id", "pais")).alias("primera"), F.max("fecha_ts").alias("fin"),
                     F.count("*").alias("publicaciones")))
    start = F.col("primera.fecha_ts")
    return sessions.groupBy(F.col("primera.pais").alias("pais"), F.year(start).alias("anio"), F.month(start).alias("mes")).agg(
        F.count("*").alias("sesiones"), F.avg(F.unix_seconds("fin") - F.unix_seconds(start)).alias("duracion_media"),
        F.avg("publicaciones").alias("publicaciones_media"))


def posts_author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors still posting so many months after the month of their first post, per joining month."""
    month = F.year("fecha_ts") * 12 + F.month("fecha_ts") - 1
    active = posts_clean(spark, data_dir).filter("fecha_ts is not null").select("usuario_id", month.alias("m")).distinct()
    joined = active.withColumn("alta", F.min("m").over(Window.partitionBy("usuario_id")))
    label = period_label(F.floor(F.col("alta") / 12).cast("int"), F.col("alta") % 12 + 1)
    return joined.groupBy("alta", (F.col("m") - F.col("alta")).alias("meses_despues")).agg(
        F.count("*").alias("autores")).select(label.alias("cohorte"), "meses_despues", "autores")


def posts_hashtag_trends(spark: SparkSession, data_dir: str, k: int = 10, days: int = 7) -> DataFrame:
    """The k hashtags of each day that most authors use beyond their mean over the days before.

    Authors count once a day, so a busy account doesn't make a trend.
    """
    timed = posts_clean(spark, data_dir, ["usuario_id", "texto", "fecha_ts"]).filter("fecha_ts is not null")
    daily = (hashtag_occurrences(timed, F.to_date("fecha_ts").alias("dia"), "usuario_id").distinct()
             .groupBy("dia", "hashtag").agg(F.count("*").alias("autores")))
    # One row per hashtag and day: bounded by the calendar, not by posts.
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("dia")).rangeBetween(-days, -1)
    scored = daily.withColumn("autores_previos", F.coalesce(F.sum("autores").over(before), F.lit(0)))
    scored = scored.withColumn("puntos", days * F.col("autores") - F.col("autores_previos")).filter("puntos > 0")
    best = Window.partitionBy("dia").orderBy(F.desc("puntos"), "hashtag")
    return scored.withColumn("puesto", F.row_number().over(best)).filter(F.col("puesto") <= k).select(
        "dia", "puesto", "hashtag", "autores", "autores_previos", "puntos")
