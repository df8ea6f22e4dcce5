"""Batch jobs over posts: exports, the whole pipeline, incremental loads and
the synthetic post generator."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from trama.functions.text import code_points, hashtag_token_count
from trama.functions.timeparse import landing_day
from trama.operators.posts_cleaning import CLEAN_COLUMNS, RAW_COLUMNS, latest_deliveries, normalize, passes_row_checks
from trama.operators.posts_features import enrich_posts
from trama.plans import posts_reports as R
from trama.session import fresh_work_dir
from trama.sources.loads import LoadedTable
from trama.sources.results import EXACT_CSV, write_report
from trama.sources.tables import read_table, saved, use_utc

log = logging.getLogger(__name__)

ENRICHED_ORDER = CLEAN_COLUMNS + ["anio", "mes", "dia_semana", "hora", "tasa_engagement",
                                  "nivel_viral", "tiene_hashtag", "franja_horaria"]


# ------------------------------------------------------------------ exports

def write_viral(enriched: DataFrame, path: str) -> int:
    """Overwrite the viral posts dataset; returns the number of rows written."""
    enriched.filter(F.col("nivel_viral") == "viral").write.mode("overwrite").parquet(path)
    written = enriched.sparkSession.read.parquet(path).count()
    log.info("wrote %d viral posts to %s", written, path)
    return written


def write_partitioned(enriched: DataFrame, path: str, by=("pais", "anio")) -> None:
    """Overwrite the enriched table partitioned by country, then year.

    Rebalancing gathers the rows of a partition, but lets Spark split a large
    one over as many writers as its size asks for.
    """
    enriched.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the partitioned export back with the enriched column types."""
    return spark.read.schema(schema).parquet(path).select(*ENRICHED_ORDER)


def write_summary_csv(summary: DataFrame, path: str, order: list[str]) -> None:
    """Overwrite one headed CSV file; the summary is small by construction."""
    (summary.orderBy(*[F.col(c).asc_nulls_first() for c in order]).coalesce(1)
     .write.mode("overwrite").options(**EXACT_CSV).csv(path))


def posts_export_viral(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    dest = out_dir or fresh_work_dir(spark, "posts_viral")
    written = write_viral(R.posts_enrich(spark, data_dir), dest)
    write_report(spark, dest, filas_escritas=written)
    return spark.read.parquet(dest)


def posts_export_partitioned(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    dest = out_dir or fresh_work_dir(spark, "posts_partitioned")
    enriched = R.posts_enrich(spark, data_dir)
    write_partitioned(enriched, dest)
    return read_partitioned(spark, dest, enriched.schema)


def posts_country_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            enriched: DataFrame | None = None) -> DataFrame:
    """Posts and mean likes per (pais, sentimiento), also written as one CSV."""
    summary = R.posts_country_sentiment(spark, data_dir, enriched=enriched)
    write_summary_csv(summary, out_dir or fresh_work_dir(spark, "posts_country_sentiment"),
                      ["pais", "sentimiento"])
    return summary


# ------------------------------------------------------------- whole pipeline

REPORTS = {
    "posts_by_language": R.posts_by_language,
    "posts_by_country": R.posts_by_country,
    "posts_describe": R.posts_describe,
    "posts_by_device": R.posts_by_device,
    "posts_by_daypart": R.posts_by_daypart,
    "posts_sentiment_share": R.posts_sentiment_share,
    "posts_sentiment_pivot": R.posts_sentiment_pivot,
    "posts_sentiment_by_tier": R.posts_sentiment_by_tier,
    "posts_hashtag_top20": R.posts_hashtag_top20,
    "posts_month_change": R.posts_month_change,
}


def posts_full_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, clean, enrich and cache once; ten reports; three exports.

    Returns one row per step with the number of rows it produced.
    """
    dest = out_dir or fresh_work_dir(spark, "posts_full_run")
    raw = R.raw_posts(spark, data_dir)
    enriched = enrich_posts(R.posts_clean(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = [("cargados", raw.count()), ("limpios", enriched.count())]
        for name, report in REPORTS.items():
            steps.append((name, report(spark, data_dir, enriched=enriched).count()))
        steps.append(("virales", write_viral(enriched, f"{dest}/virales")))
        summary = posts_country_sentiment(spark, data_dir, f"{dest}/resumen", enriched=enriched)
        steps.append(("resumen_pais_sentimiento", summary.count()))
        write_partitioned(enriched, f"{dest}/particionado")
        steps.append(("particionado", spark.read.parquet(f"{dest}/particionado").count()))
    finally:
        enriched.unpersist()
    return spark.createDataFrame(steps, "paso string, filas long")


# --------------------------------------------------------- incremental loads

def posts_table(spark: SparkSession, table_root: str) -> LoadedTable:
    """The persistent posts table: for each post, the delivery that cleaning keeps, as it was delivered."""
    return LoadedTable(spark, table_root, lambda rows: latest_deliveries(rows).select(*RAW_COLUMNS))


def add_files(rows: DataFrame, table_root: str) -> None:
    """Apply landing files, given as all their raw rows, that the table doesn't hold yet."""
    table = posts_table(rows.sparkSession, table_root)
    # Rows are checked against the stored names, which are few, so they are read once and not shuffled.
    new = table.new(rows.filter("archivo is not null").withColumn("carga", F.col("archivo")))
    table.add(new.filter(passes_row_checks()).drop("carga"), new.select("carga").distinct())


def clean_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The persistent table as clean posts."""
    rows = posts_table(spark, table_root).read()
    return normalize(spark.createDataFrame([], raw_schema()) if rows is None else rows)


def raw_schema() -> StructType:
    ints = {"likes", "retweets", "respuestas", "num_hashtags", "longitud_texto"}
    return StructType([StructField(c, IntegerType() if c in ints else StringType()) for c in RAW_COLUMNS])


def posts_incremental_upsert(spark: SparkSession, data_dir: str,
                             table_root: str | None = None) -> DataFrame:
    """Merge the landing files into a persistent clean table, in one load for each year of arrival."""
    use_utc(spark)
    root = table_root or fresh_work_dir(spark, "posts_table")
    raw = read_table(spark, data_dir, "posts_raw")
    # Days are read from the names of files once, not for every post in every load.
    files = saved(raw.select("archivo").distinct().withColumn("anio", F.year(landing_day(F.col("archivo")))), "landing-files")
    for (arrived,) in sorted(files.select("anio").distinct().collect(), key=lambda r: (r[0] is None, r[0])):
        add_files(raw.join(files.filter(F.col("anio").eqNullSafe(F.lit(arrived))), "archivo", "left_semi"), root)
    return clean_table(spark, root)


# ---------------------------------------------------------------- generator

# Labels of generated posts and their weights, where none were measured.
GEN_LABELS = {
    "idioma": {"es": 1, "en": 1, "pt": 1, "fr": 1, "de": 1},
    "pais": {"CO": 1, "MX": 1, "AR": 1, "US": 1, "BR": 1, "ES": 1, "FR": 1, "DE": 1, "UK": 1, "JP": 1},
    "dispositivo": {"Android": 1, "iPhone": 1, "Web": 1, "iPad": 1, "TweetDeck": 1},
    "sentimiento": {"positivo": 45, "negativo": 30, "neutro": 25},
}
GEN_START = "2022-01-01 00:00:00"
GEN_END = "2024-12-31 00:00:00"
SYLLABLES = ["ka", "lo", "mi", "ta", "re", "su", "no", "va", "di", "pe", "ra", "to"]


def _draw(seed: int, name: str, *extra: Column) -> Column:
    """A repeatable non-negative 63-bit draw from (seed, row id, field)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name), *extra), F.lit(1 << 62))


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def _weighted(weights: dict[str, int], draw: Column) -> Column:
    """One of the values, each as often as its weight asks for."""
    ends, total = [], 0
    for value, weight in weights.items():
        total += weight
        ends.append(F.struct(F.lit(total).cast("long").alias("end"), F.lit(value).alias("value")))
    rest = F.pmod(draw, F.lit(total))
    return F.filter(F.array(*ends), lambda x: x["end"] > rest)[0]["value"]


def measured_labels(clean: DataFrame, most: int = 50) -> dict[str, dict[str, int]]:
    """How often each label column of clean posts holds its `most` commonest values."""
    counts = clean.select(F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in GEN_LABELS])).alias("x")).groupBy("x.columna", "x.valor").count()
    rank = F.row_number().over(Window.partitionBy("columna").orderBy(F.desc("count"), "valor"))
    labels: dict[str, dict[str, int]] = {}
    for column, value, n, _ in counts.filter("valor is not null").withColumn("k", rank).filter(F.col("k") <= most).orderBy("columna", "k").collect():
        labels.setdefault(column, {})[value] = n
    return GEN_LABELS | labels


def _vocabulary(words: int, seed_offset: int = 0) -> list[str]:
    """Pronounceable synthetic words built from a fixed syllable set."""
    out = []
    n = len(SYLLABLES)
    for i in range(words):
        k = i + seed_offset
        out.append(SYLLABLES[k % n] + SYLLABLES[(k // n) % n] + SYLLABLES[(k * 7 + 3) % n])
    return out


def generate_posts(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None,
                   words: int = 35, tags: int = 20, labels: dict[str, dict[str, int]] = GEN_LABELS) -> DataFrame:
    """Synthetic raw posts (14 columns) whose labels are as frequent as given.

    Every value is a hash of (seed, row id, field), so the table is the same
    for a seed whatever the partitioning.
    """
    vocab = _vocabulary(words)
    hashtags_ = ["#" + w for w in _vocabulary(tags, seed_offset=words)]
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    h1, h2 = _draw(seed, "id1"), _draw(seed, "id2")
    hexed = F.lower(F.concat(F.lpad(F.hex(h1), 16, "0"), F.lpad(F.hex(h2), 16, "0")))
    uuid = F.concat_ws("-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4),
                       F.substring(hexed, 13, 4), F.substring(hexed, 17, 4),
                       F.substring(hexed, 21, 12))
    n_words = F.pmod(_draw(seed, "nw"), F.lit(21)) + 5
    body = F.transform(F.sequence(F.lit(1), n_words.cast("int")),
                       lambda i: _pick(vocab, _draw(seed, "w", i)))
    n_tags = F.pmod(_draw(seed, "nt"), F.lit(4)).cast("int")
    start = F.pmod(_draw(seed, "t0"), F.lit(tags))
    step = F.element_at(F.array(*[F.lit(v) for v in (1, 3, 7, 9, 11, 13, 17, 19)]),
                        (F.pmod(_draw(seed, "ts"), F.lit(8)) + 1).cast("int"))
    chosen = F.transform(F.sequence(F.lit(0), F.greatest(n_tags - 1, F.lit(-1))),
                         lambda j: _pick(hashtags_, start + j * step))
    text = F.array_join(F.concat(body, F.when(n_tags > 0, chosen).otherwise(F.array())), " ")
    t0 = F.unix_seconds(F.lit(GEN_START).cast("timestamp"))
    t1 = F.unix_seconds(F.lit(GEN_END).cast("timestamp"))
    ts = F.timestamp_seconds(t0 + F.pmod(_draw(seed, "fecha"), t1 - t0 + 1))
    likes = F.pmod(_draw(seed, "likes"), F.lit(50001))
    df = base.select(
        uuid.alias("tweet_id"),
        F.concat(F.lit("user_"), (F.pmod(_draw(seed, "user"), F.lit(500000)) + 1).cast("string"))
        .alias("usuario_id"),
        text.alias("texto"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("fecha_publicacion"),
        likes.cast("int").alias("likes"), F.col("id"))
    df = df.withColumn("retweets", F.pmod(_draw(seed, "rt"), F.col("likes") + 1).cast("int"))
    df = df.withColumn("respuestas", F.pmod(_draw(seed, "resp"),
                                            F.floor(F.col("retweets") / 2) + 2).cast("int"))
    return df.select(
        "tweet_id", "usuario_id", "texto", "fecha_publicacion", "likes", "retweets", "respuestas",
        *[_weighted(labels[c], _draw(seed, c)).alias(c) for c in GEN_LABELS],
        F.when(F.pmod(_draw(seed, "rtf"), F.lit(10)) < 3, "True").otherwise("False").alias("es_retweet"),
        hashtag_token_count(F.col("texto")).alias("num_hashtags"),
        code_points(F.col("texto")).alias("longitud_texto"))


def posts_generate(spark: SparkSession, data_dir: str, scale: float = 1.0, seed: int = 42) -> DataFrame:
    """Synthetic posts, ``scale`` times as many as are stored, with the labels of the clean posts in their proportions."""
    n = int(read_table(spark, data_dir, "posts_raw").count() * scale)
    return generate_posts(spark, n, seed, labels=measured_labels(R.posts_clean(spark, data_dir)))
