"""Post reports: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored tables (``posts_raw.parquet``). Every report
starts from the clean or enriched table, derived lazily, so Catalyst prunes
the raw columns a report does not need and pushes its filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trama.functions.numeric import (mean_of_rounded, percentage, round_mean,
                                     scaled_units)
from trama.functions.shape import fixed_rows
from trama.functions.text import code_points, hashtag_token_count, hashtags
from trama.functions.timeparse import landing_day, parse_post_time, period_label
from trama.operators.ordered_scan import running_scan, sessionize
from trama.operators.posts_cleaning import (CLEAN_COLUMNS, RAW_COLUMNS,
                                            SENTIMENT_LABELS, clean_posts,
                                            passes_row_checks, quarantine_reasons,
                                            rank_deliveries)
from trama.operators.posts_features import VIRAL_TIERS, BASE_TIER, enrich_posts
from trama.session import fresh_work_dir
from trama.sources.tables import read_table, saved, use_utc


# ---------------------------------------------------------------- base tables

def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "posts_raw")


def posts_clean(spark: SparkSession, data_dir: str, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """14-column clean table, or some of its columns, one row per tweet_id."""
    return clean_posts(raw_posts(spark, data_dir), columns)


def posts_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """22-column enriched table."""
    return enrich_posts(posts_clean(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str, enriched: DataFrame | None) -> DataFrame:
    """The enriched table: the one handed in (e.g. cached), else derived."""
    return enriched if enriched is not None else posts_enrich(spark, data_dir)


def posts_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows cleaning rejects, with the first reason that applies, written as a table and read back."""
    dest = out_dir or fresh_work_dir(spark, "posts_quarantine")
    quarantine_reasons(raw_posts(spark, data_dir)).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def posts_stage_counts(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    """Rows loaded, rows left after cleaning, viral rows."""
    loaded = raw_posts(spark, data_dir).agg(F.count(F.lit(1)).alias("cargados"))
    enriched = _enriched(spark, data_dir, enriched).agg(
        F.count(F.lit(1)).alias("limpios"),
        F.count(F.when(F.col("nivel_viral") == "viral", 1)).alias("virales"))
    both = loaded.crossJoin(enriched)  # two single-row aggregates
    return both.select(fixed_rows(["etapa", "registros"], [
        [F.lit(stage), F.col(stage)] for stage in ("cargados", "limpios", "virales")]))


# ------------------------------------------------------------ monthly trends

def posts_monthly(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    """Per observed (anio, mes): posts, likes, mean engagement, rank by date."""
    monthly = _enriched(spark, data_dir, enriched).groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.sum(F.col("likes").cast("long")).alias("total_likes"),
        F.sum(scaled_units(F.col("tasa_engagement"), 4)).alias("_eng"),
        F.count("tasa_engagement").alias("_eng_n"))
    # One row per month: the unpartitioned window sees a few hundred rows.
    chrono = Window.orderBy(F.col("anio").asc_nulls_first(), F.col("mes").asc_nulls_first())
    return monthly.select(
        "anio", "mes", period_label(F.col("anio"), F.col("mes")).alias("periodo"),
        "total_tweets", "total_likes",
        mean_of_rounded(F.col("_eng"), F.col("_eng_n"), 4).alias("avg_engagement"),
        F.row_number().over(chrono).alias("ranking_mensual"))


def posts_month_change(spark: SparkSession, data_dir: str, months: int = 36,
                       enriched: DataFrame | None = None) -> DataFrame:
    """Change in post volume against the previous observed month."""
    monthly = posts_monthly(spark, data_dir, enriched=enriched)
    chrono = Window.orderBy("ranking_mensual")
    prev = F.lag("total_tweets").over(chrono)
    with_prev = monthly.withColumn("tweets_mes_anterior", prev)
    change = F.when(F.col("tweets_mes_anterior") > 0, percentage(
        F.col("total_tweets") - F.col("tweets_mes_anterior"), F.col("tweets_mes_anterior")))
    return (with_prev.filter(F.col("ranking_mensual") <= months)
            .select("periodo", "total_tweets", "tweets_mes_anterior",
                    change.alias("variacion_pct"), "avg_engagement"))


# ------------------------------------------------------------- group reports

def _top_groups(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first()).limit(k)


def posts_by_language(spark: SparkSession, data_dir: str, k: int = 10,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("idioma").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.sum(F.col("likes").cast("long")).alias("_likes"),
        F.sum(F.col("retweets").cast("long")).alias("_rts"))
    return _top_groups(grouped, "idioma", "total_tweets", k).select(
        "idioma", "total_tweets",
        round_mean(F.col("_likes"), F.col("total_tweets"), 2).alias("promedio_likes"),
        round_mean(F.col("_rts"), F.col("total_tweets"), 2).alias("promedio_retweets"))


def posts_by_country(spark: SparkSession, data_dir: str, k: int = 10,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("pais").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.sum(F.col("likes").cast("long")).alias("total_likes"))
    return _top_groups(grouped, "pais", "total_tweets", k)


DESCRIBED = ["likes", "retweets", "respuestas", "longitud_texto", "tasa_engagement"]


def posts_describe(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    """count, mean, sample deviation, min and max of the numeric measures."""
    df = _enriched(spark, data_dir, enriched)
    aggs = []
    for c in DESCRIBED:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    names = ["variable", "n", "media", "desviacion", "minimo", "maximo"]
    return one.select(fixed_rows(names, [
        [F.lit(c)] + [F.col(f"{c}__{s}") for s in ("n", "mean", "sd", "min", "max")]
        for c in DESCRIBED]))


def posts_by_device(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    return _enriched(spark, data_dir, enriched).groupBy("dispositivo").agg(
        F.count(F.lit(1)).alias("total"))


def posts_by_daypart(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("franja_horaria").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum(F.col("likes").cast("long")).alias("_l"))
    return grouped.select("franja_horaria", "tweets",
                          round_mean(F.col("_l"), F.col("tweets"), 2).alias("avg_likes"))


def posts_sentiment_share(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("sentimiento").agg(
        F.count(F.lit(1)).alias("cantidad"),
        F.sum(F.col("likes").cast("long")).alias("_l"),
        F.sum(F.col("retweets").cast("long")).alias("_r"),
        F.sum(scaled_units(F.col("tasa_engagement"), 4)).alias("_e"),
        F.count("tasa_engagement").alias("_en"))
    # One row per label: the grand total is a window over a handful of rows.
    total = F.sum("cantidad").over(Window.partitionBy())
    return grouped.select(
        "sentimiento", "cantidad",
        round_mean(F.col("_l"), F.col("cantidad"), 2).alias("avg_likes"),
        round_mean(F.col("_r"), F.col("cantidad"), 2).alias("avg_retweets"),
        mean_of_rounded(F.col("_e"), F.col("_en"), 4).alias("avg_engagement"),
        percentage(F.col("cantidad"), total).alias("porcentaje"))


def posts_sentiment_pivot(spark: SparkSession, data_dir: str, k: int = 5,
        enriched: DataFrame | None = None) -> DataFrame:
    """Per-label counts for the k countries with most posts; zero is NULL."""
    counts = _enriched(spark, data_dir, enriched).groupBy("pais").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.nullif(F.count_if(F.col("sentimiento") == label), F.lit(0)).alias(label) for label in SENTIMENT_LABELS))
    return _top_groups(counts, "pais", "n", k).select("pais", *SENTIMENT_LABELS)


def posts_sentiment_by_tier(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    return _enriched(spark, data_dir, enriched).groupBy("sentimiento", "nivel_viral").agg(
        F.count(F.lit(1)).alias("count"))


def posts_country_sentiment(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("pais", "sentimiento").agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("likes").cast("long")).alias("_l"))
    return grouped.select("pais", "sentimiento", "total",
                          round_mean(F.col("_l"), F.col("total"), 2).alias("avg_likes"))


def posts_repost_share(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("pais").agg(
        F.count(F.lit(1)).alias("publicaciones"),
        F.count(F.when(F.col("es_retweet"), 1)).alias("reposts"))
    return grouped.withColumn("pct_reposts",
                              percentage(F.col("reposts"), F.col("publicaciones")))


def posts_viral_monthly_pivot(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    df = _enriched(spark, data_dir, enriched).withColumn(
        "periodo", period_label(F.col("anio"), F.col("mes")))
    tiers = [BASE_TIER] + sorted(t for t, _ in VIRAL_TIERS)
    return df.groupBy("periodo").agg(*[
        F.count(F.when(F.col("nivel_viral") == t, 1)).alias(t) for t in tiers])


def posts_engagement_by_hashtag_use(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("tiene_hashtag").agg(
        F.count(F.lit(1)).alias("publicaciones"),
        F.sum(F.col("likes").cast("long")).alias("_l"),
        F.sum(scaled_units(F.col("tasa_engagement"), 4)).alias("_e"),
        F.count("tasa_engagement").alias("_en"))
    return grouped.select(
        "tiene_hashtag", "publicaciones",
        round_mean(F.col("_l"), F.col("publicaciones"), 2).alias("avg_likes"),
        mean_of_rounded(F.col("_e"), F.col("_en"), 4).alias("avg_engagement"))


def posts_top_users_by_likes(spark: SparkSession, data_dir: str, k: int = 100,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("usuario_id").agg(
        F.sum(F.col("likes").cast("long")).alias("total_likes"),
        F.count(F.lit(1)).alias("publicaciones"))
    order = [F.col("total_likes").desc(), F.col("usuario_id").asc()]
    top = grouped.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("puesto"),
                      "usuario_id", "total_likes", "publicaciones")


def posts_country_language_rollup(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    rolled = _enriched(spark, data_dir, enriched).rollup("pais", "idioma").agg(
        F.count(F.lit(1)).alias("publicaciones"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "detalle").when(F.col("_g") == 1, "pais")
             .otherwise("total"))
    return rolled.select(level.alias("nivel"), "pais", "idioma", "publicaciones")


def posts_hour_weekday_grid(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = (_enriched(spark, data_dir, enriched).filter(F.col("fecha_ts").isNotNull())
               .groupBy("dia_semana", "hora").agg(
                   F.count(F.lit(1)).alias("publicaciones"),
                   F.sum(scaled_units(F.col("tasa_engagement"), 4)).alias("_e"),
                   F.count("tasa_engagement").alias("_en")))
    return grouped.select("dia_semana", "hora", "publicaciones",
                          mean_of_rounded(F.col("_e"), F.col("_en"), 4).alias("avg_engagement"))


# ------------------------------------------------------------------ hashtags

def hashtag_occurrences(enriched: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence, with the requested post columns."""
    return enriched.select(*keep, F.explode(hashtags(F.col("texto"))).alias("hashtag"))


def posts_hashtag_counts(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    occ = hashtag_occurrences(_enriched(spark, data_dir, enriched))
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("apariciones"))


def posts_hashtag_top20(spark: SparkSession, data_dir: str, k: int = 20,
                        enriched: DataFrame | None = None) -> DataFrame:
    order = [F.col("apariciones").desc(), F.col("hashtag").asc()]
    top = posts_hashtag_counts(spark, data_dir, enriched=enriched).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("posicion"),
                      "hashtag", "apariciones")


def posts_hashtag_monthly_top(spark: SparkSession, data_dir: str, k: int = 10,
        enriched: DataFrame | None = None) -> DataFrame:
    occ = hashtag_occurrences(_enriched(spark, data_dir, enriched), "anio", "mes")
    counts = occ.groupBy(period_label(F.col("anio"), F.col("mes")).alias("periodo"),
                         "hashtag").agg(F.count(F.lit(1)).alias("apariciones"))
    w = Window.partitionBy("periodo").orderBy(F.col("apariciones").desc(), F.col("hashtag").asc())
    return (counts.withColumn("puesto", F.row_number().over(w))
            .filter(F.col("puesto") <= k)
            .select("periodo", "puesto", "hashtag", "apariciones"))


def posts_hashtag_pairs(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    """Posts per unordered pair of distinct hashtags used together.

    Pairs are formed inside each post's own (sorted, distinct) tag array, so
    no join or shuffle happens before the partial aggregation of pair counts.
    """
    tags = F.array_sort(F.array_distinct(hashtags(F.col("texto"))))
    posts = _enriched(spark, data_dir, enriched).select(tags.alias("t")).filter(F.size("t") > 1)
    idx = F.sequence(F.lit(0), F.size("t") - 2)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("t"), i + 2, F.size("t")),
        lambda b: F.struct(F.element_at(F.col("t"), i + 1).alias("tag_a"), b.alias("tag_b")))))
    return (posts.select(F.inline(pairs))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("publicaciones")))


# ------------------------------------------------------------- per-author

def posts_user_activity(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    grouped = _enriched(spark, data_dir, enriched).groupBy("usuario_id").agg(
        F.count(F.lit(1)).alias("publicaciones"),
        F.sum(F.col("likes").cast("long")).alias("total_likes"),
        F.sum(F.col("retweets").cast("long")).alias("total_retweets"),
        F.min("fecha_ts").alias("primera"), F.max("fecha_ts").alias("ultima"),
        F.count(F.when(F.col("es_retweet"), 1)).alias("_rp"))
    return grouped.select("usuario_id", "publicaciones", "total_likes", "total_retweets",
                          "primera", "ultima",
                          percentage(F.col("_rp"), F.col("publicaciones")).alias("pct_reposts"))


def posts_user_top_posts(spark: SparkSession, data_dir: str, k: int = 3,
        enriched: DataFrame | None = None) -> DataFrame:
    w = Window.partitionBy("usuario_id").orderBy(F.col("likes").desc(), F.col("tweet_id").asc())
    ranked = _enriched(spark, data_dir, enriched).select(
        "usuario_id", "tweet_id", "likes", "fecha_ts").withColumn("puesto", F.row_number().over(w))
    return ranked.filter(F.col("puesto") <= k).select(
        "usuario_id", "puesto", "tweet_id", "likes", "fecha_ts")


def posts_user_post_gaps(spark: SparkSession, data_dir: str,
        enriched: DataFrame | None = None) -> DataFrame:
    timed = saved(_enriched(spark, data_dir, enriched).filter(F.col("fecha_ts").isNotNull()).select(
        "tweet_id", "usuario_id", "fecha_ts", "likes"), "timed-posts")
    scanned = running_scan(timed, "usuario_id", "fecha_ts", ["tweet_id"],
                           sums={"likes_acumulados": F.col("likes").cast("long")},
                           position="numero", previous="anterior")
    return scanned.select(
        "tweet_id", "usuario_id", "fecha_ts", "numero", "anterior",
        (F.unix_seconds("fecha_ts") - F.unix_seconds("anterior")).alias("segundos"),
        "likes_acumulados")


def posts_user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800,
        enriched: DataFrame | None = None) -> DataFrame:
    timed = saved(_enriched(spark, data_dir, enriched).filter(F.col("fecha_ts").isNotNull()).select(
        "usuario_id", "fecha_ts", "likes"), "timed-posts")
    numbered = sessionize(timed, "usuario_id", "fecha_ts", gap_seconds, name="_session")
    return numbered.groupBy("usuario_id", "_session").agg(
        F.min("fecha_ts").alias("inicio"), F.max("fecha_ts").alias("fin"),
        F.count(F.lit(1)).alias("publicaciones"),
        F.sum(F.col("likes").cast("long")).alias("total_likes")).drop("_session")


def posts_daily_country_rolling(spark: SparkSession, data_dir: str, days: int = 7,
        enriched: DataFrame | None = None) -> DataFrame:
    daily = saved(_enriched(spark, data_dir, enriched).filter(F.col("fecha_ts").isNotNull())
                  .groupBy("pais", F.to_date("fecha_ts").alias("dia"))
                  .agg(F.count(F.lit(1)).alias("n")), "daily-posts")
    spans = daily.groupBy("pais").agg(F.min("dia").alias("a"), F.max("dia").alias("b"))
    calendar = spans.select("pais", F.explode(F.sequence("a", "b")).alias("dia"))
    # NULL pais is a group of its own, so the join matches it null-safely.
    cal, day = calendar.alias("c"), daily.alias("d")
    filled = cal.join(day, F.col("c.pais").eqNullSafe(F.col("d.pais"))
                      & (F.col("c.dia") == F.col("d.dia")), "left").select(
        F.col("c.pais").alias("pais"), F.col("c.dia").alias("dia"),
        F.coalesce(F.col("d.n"), F.lit(0)).alias("publicaciones"))
    # One row per country and day: bounded by the calendar, not by posts.
    trailing = (Window.partitionBy("pais").orderBy(F.unix_date("dia"))
                .rangeBetween(-(days - 1), 0))
    return filled.withColumn("suma_7_dias", F.sum("publicaciones").over(trailing))


# ------------------------------------------------------------- data quality

def posts_text_metrics_check(spark: SparkSession, data_dir: str) -> DataFrame:
    df = posts_clean(spark, data_dir).select(
        "tweet_id", "num_hashtags", hashtag_token_count(F.col("texto")).alias("hashtags_texto"),
        "longitud_texto", code_points(F.col("texto")).alias("longitud_real"))
    differs = (~F.col("num_hashtags").eqNullSafe(F.col("hashtags_texto"))
               | ~F.col("longitud_texto").eqNullSafe(F.col("longitud_real")))
    return df.filter(differs)


def posts_late_arrivals(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    raw = raw_posts(spark, data_dir).filter(passes_row_checks())
    timed = raw.select("archivo", "tweet_id",
                       parse_post_time(F.col("fecha_publicacion")).alias("fecha_ts"),
                       landing_day(F.col("archivo")).alias("dia_llegada"))
    late = timed.withColumn("dias_retraso",
                            F.datediff("dia_llegada", F.to_date("fecha_ts")).cast("int"))
    return late.filter(F.col("fecha_ts").isNotNull() & (F.col("dias_retraso") >= min_days))


def posts_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = raw_posts(spark, data_dir).filter(passes_row_checks())
    stats = (checked.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("entregas"), F.countDistinct("archivo").alias("archivos"),
        F.min("likes").alias("likes_min"), F.max("likes").alias("likes_max"))
        .filter(F.col("entregas") >= 2))
    kept = rank_deliveries(checked).filter(F.col("_entrega") == 1).select(
        "tweet_id", F.col("likes").alias("likes_final"))
    return stats.join(kept, "tweet_id", "inner")


def posts_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_posts(spark, data_dir)
    rules = {
        "fecha_publicacion": parse_post_time(F.col("fecha_publicacion")).isNull(),
        "likes": F.col("likes") < 0, "retweets": F.col("retweets") < 0,
        "respuestas": F.col("respuestas") < 0, "num_hashtags": F.col("num_hashtags") < 0,
        "longitud_texto": F.col("longitud_texto") < 1,
        "sentimiento": ~F.btrim(F.lower("sentimiento"), F.lit(" ")).isin(*SENTIMENT_LABELS),
    }
    columns = [c for c in RAW_COLUMNS if c != "archivo"]
    aggs = [F.count(F.lit(1)).alias("_filas")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulos"))
        if c in rules:
            aggs.append(F.count(F.when(F.col(c).isNotNull() & rules[c], 1)).alias(f"{c}__inv"))
    one = raw.agg(*aggs)
    return one.select(fixed_rows(["columna", "filas", "nulos", "invalidos"], [
        [F.lit(c), F.col("_filas"), F.col(f"{c}__nulos"),
         F.col(f"{c}__inv") if c in rules else F.lit(None).cast("long")]
        for c in columns]))


__all__ = [n for n in dir() if n.startswith("posts_")] + ["CLEAN_COLUMNS"]
