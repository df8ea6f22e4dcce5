"""Derived columns of the enriched posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.functions.numeric import round_ratio
from trama.functions.timeparse import period_label

# Virality tiers by repost count: (tier, lowest retweets), highest first.
VIRAL_TIERS = [("viral", 10000), ("trending", 1000), ("popular", 100)]
BASE_TIER = "normal"

# Parts of the day by hour: (label, first hour, last hour); other hours,
# and posts without a time, are 'madrugada'.
DAYPARTS = [("mañana", 6, 11), ("tarde", 12, 17), ("noche", 18, 23)]
NIGHT = "madrugada"

ENRICHED_EXTRA = ["anio", "mes", "dia_semana", "hora", "tasa_engagement",
                  "nivel_viral", "tiene_hashtag", "franja_horaria"]


def engagement_rate(likes: Column, retweets: Column, replies: Column,
                    length: Column) -> Column:
    """(likes + retweets + replies) / max(length, 1), 4 decimals, no overflow."""
    total = likes.cast("long") + retweets.cast("long") + replies.cast("long")
    return round_ratio(total, F.greatest(length.cast("long"), F.lit(1)), 4)


def viral_tier(retweets: Column, tiers=VIRAL_TIERS, base: str = BASE_TIER) -> Column:
    expr = None
    for name, low in tiers:
        expr = F.when(retweets >= low, name) if expr is None else expr.when(retweets >= low, name)
    return expr.otherwise(base)


def daypart(hour: Column, bands=DAYPARTS, other: str = NIGHT) -> Column:
    expr = None
    for name, lo, hi in bands:
        cond = (hour >= lo) & (hour <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(other)


def enrich_posts(clean: DataFrame) -> DataFrame:
    """Add calendar parts, engagement, tier, hashtag flag and daypart."""
    ts = F.col("fecha_ts")
    return clean.withColumns({
        "anio": F.year(ts),
        "mes": F.month(ts),
        "dia_semana": F.dayofweek(ts),
        "hora": F.hour(ts),
        "tasa_engagement": engagement_rate(F.col("likes"), F.col("retweets"),
                                           F.col("respuestas"), F.col("longitud_texto")),
        "nivel_viral": viral_tier(F.col("retweets")),
        "tiene_hashtag": F.col("num_hashtags") > 0,
    }).withColumn("franja_horaria", daypart(F.col("hora")))


def with_period(df: DataFrame, name: str = "periodo") -> DataFrame:
    return df.withColumn(name, period_label(F.col("anio"), F.col("mes")))
