"""Validate, normalize and deduplicate raw posts.

The clean table has one row per tweet_id. When a post is delivered more than
once the delivery from the latest landing file wins; among deliveries in the
same file the first one in the order of the remaining raw columns wins, so the
choice never depends on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trama.functions.timeparse import parse_post_time

RAW_COLUMNS = [
    "archivo", "tweet_id", "usuario_id", "texto", "fecha_publicacion", "likes",
    "retweets", "respuestas", "idioma", "pais", "dispositivo", "sentimiento",
    "es_retweet", "num_hashtags", "longitud_texto",
]

CLEAN_COLUMNS = [
    "tweet_id", "usuario_id", "texto", "likes", "retweets", "respuestas",
    "idioma", "pais", "dispositivo", "sentimiento", "es_retweet",
    "num_hashtags", "longitud_texto", "fecha_ts",
]

SENTIMENT_LABELS = ["positivo", "negativo", "neutro"]


def has_keys() -> Column:
    """Both ids present."""
    return F.col("tweet_id").isNotNull() & F.col("usuario_id").isNotNull()


def valid_counts() -> Column:
    """likes and retweets present and not negative."""
    return F.coalesce((F.col("likes") >= 0) & (F.col("retweets") >= 0), F.lit(False))


def valid_length() -> Column:
    """longitud_texto present and positive."""
    return F.coalesce(F.col("longitud_texto") > 0, F.lit(False))


def passes_row_checks() -> Column:
    """The per-row rules of cleaning, before deduplication."""
    return has_keys() & valid_counts() & valid_length()


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs stay."""
    return F.btrim(c, F.lit(" "))


def repost_flag(c: Column) -> Column:
    """True only when the lower-cased text is exactly 'true'; NULL gives false."""
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def delivery_order(columns: list[str] = CLEAN_COLUMNS) -> list[Column]:
    """Order of deliveries of one post: latest file first, then raw columns.

    It ends with the last raw column that the given clean columns need:
    deliveries that are equal up to there give the same values.
    """
    needed = {"fecha_publicacion" if c == "fecha_ts" else c for c in columns}
    others = [c for c in RAW_COLUMNS if c not in ("archivo", "tweet_id")]
    while others and others[-1] not in needed:
        others.pop()
    return [F.col("archivo").desc()] + [F.col(c).asc_nulls_last() for c in others]


def rank_deliveries(checked: DataFrame, name: str = "_entrega", columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Number the deliveries of each tweet_id; 1 is the one cleaning keeps.

    A row_number filter on this window is planned with a partial group limit
    before the shuffle, so a post delivered very many times does not load a
    single task with all of its copies.
    """
    w = Window.partitionBy("tweet_id").orderBy(*delivery_order(columns))
    return checked.withColumn(name, F.row_number().over(w))


def latest_deliveries(checked: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """The delivery of each post that cleaning keeps. Of more rows it can only be one of those kept of each part."""
    return rank_deliveries(checked, columns=columns).filter(F.col("_entrega") == 1).drop("_entrega")


def normalize(df: DataFrame, *keep: str) -> DataFrame:
    """Typed and normalized clean columns from raw ones, after the raw columns in ``keep``."""
    return df.select(
        *keep,
        "tweet_id", "usuario_id", "texto", "likes", "retweets", "respuestas",
        strip_spaces(F.lower("idioma")).alias("idioma"),
        strip_spaces(F.upper("pais")).alias("pais"),
        strip_spaces(F.col("dispositivo")).alias("dispositivo"),
        strip_spaces(F.lower("sentimiento")).alias("sentimiento"),
        repost_flag(F.col("es_retweet")).alias("es_retweet"),
        "num_hashtags", "longitud_texto",
        parse_post_time(F.col("fecha_publicacion")).alias("fecha_ts"),
    )


def clean_posts(raw: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """The 14-column clean table, or some of its columns: checked, deduplicated, normalized."""
    return normalize(latest_deliveries(raw.filter(passes_row_checks()), columns)).select(*columns)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning rejects, with the first reason that applies.

    Duplicates are all checked rows but the ones kept. They are counted, not
    ranked, so a post delivered very many times does not load a single task.
    """
    reason = (F.when(~has_keys(), "sin_clave")
              .when(~valid_counts(), "conteo_invalido")
              .when(~valid_length(), "longitud_invalida"))
    shown = ["archivo", "tweet_id", "usuario_id"]
    failed = raw.withColumn("motivo", reason).filter(F.col("motivo").isNotNull()).select(*shown, "motivo")
    checked = raw.filter(passes_row_checks())
    dups = checked.select(shown).exceptAll(latest_deliveries(checked).select(shown))
    return failed.unionByName(dups.withColumn("motivo", F.lit("duplicado")))
