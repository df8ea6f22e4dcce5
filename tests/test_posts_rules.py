"""Cleaning and enrichment rules on small rows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trama.functions.numeric import round_ratio
from trama.functions.text import hashtag_token_count, hashtags
from trama.functions.timeparse import parse_post_time
from trama.operators.posts_cleaning import RAW_COLUMNS, clean_posts, quarantine_reasons
from trama.operators.posts_features import enrich_posts
from trama.operators.ordered_scan import running_scan
from trama.plans.posts_jobs import generate_posts, posts_generate
from trama.plans.posts_reports import posts_clean
from trama.plans.posts_sketches import stratified_sample
from pyspark.sql import Window

SCHEMA = ", ".join(f"{c} {'int' if c in ('likes', 'retweets', 'respuestas', 'num_hashtags', 'longitud_texto') else 'string'}"
                   for c in RAW_COLUMNS)


def raw(spark, rows):
    base = dict(archivo="landing/tweets/2024/01/08/a.csv", tweet_id="t1", usuario_id="u1",
                texto="hola #AI", fecha_publicacion="2024-01-07 10:00:00", likes=1, retweets=0,
                respuestas=0, idioma="es", pais="CO", dispositivo="Web", sentimiento="positivo",
                es_retweet="False", num_hashtags=1, longitud_texto=8)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in RAW_COLUMNS) for r in rows], SCHEMA)


def test_row_rules_and_reasons(spark):
    df = raw(spark, [dict(tweet_id=None), dict(tweet_id="a", usuario_id=None),
                     dict(tweet_id="b", likes=-1), dict(tweet_id="c", likes=None),
                     dict(tweet_id="d", retweets=-1), dict(tweet_id="e", longitud_texto=0),
                     dict(tweet_id="f", respuestas=None), dict(tweet_id="g", respuestas=-5)])
    kept = {r.tweet_id for r in clean_posts(df).collect()}
    assert kept == {"f", "g"}
    reasons = sorted((r.tweet_id or "", r.motivo) for r in quarantine_reasons(df).collect())
    assert reasons == [("", "sin_clave"), ("a", "sin_clave"), ("b", "conteo_invalido"),
                       ("c", "conteo_invalido"), ("d", "conteo_invalido"), ("e", "longitud_invalida")]


@pytest.mark.parametrize("columns", [["tweet_id"], ["usuario_id", "texto", "fecha_ts"], ["pais", "likes"], ["fecha_ts", "longitud_texto"]])
def test_some_clean_columns_hold_what_the_clean_table_holds(spark, columns):
    """Deliveries made up here, which differ in one column each, or in none."""
    changes = [dict(), dict(), dict(usuario_id="u0"), dict(texto=None), dict(texto="a"), dict(fecha_publicacion=None), dict(fecha_publicacion="x"),
               dict(likes=0), dict(pais=None), dict(pais="AR"), dict(longitud_texto=1), dict(archivo="a"), dict(archivo="z")]
    rows = [dict(tweet_id=f"{i}-{j}", **c) for i, a in enumerate(changes) for j, b in enumerate(changes) for c in (a, b)]
    df = raw(spark, rows).repartition(3)
    assert sorted(map(repr, clean_posts(df, columns).collect())) == sorted(map(repr, clean_posts(df).select(*columns).collect()))


def test_dedup_latest_file_then_column_order_any_partitioning(spark):
    rows = [dict(archivo="landing/tweets/2024/01/08/a.csv", likes=5),
            dict(archivo="landing/tweets/2024/01/09/b.csv", likes=9),
            dict(archivo="landing/tweets/2024/01/09/b.csv", likes=7),
            dict(archivo="landing/tweets/2024/01/09/b.csv", likes=7)]
    df = raw(spark, rows)
    for parts in (1, 3):
        out = clean_posts(df.repartition(parts)).collect()
        assert len(out) == 1 and out[0].likes == 7
    q = quarantine_reasons(df).collect()
    assert sorted(r.motivo for r in q) == ["duplicado"] * 3


def test_normalization_and_flags(spark):
    df = raw(spark, [dict(tweet_id="a", pais=" co ", idioma=" ES", sentimiento="Neutro ",
                          dispositivo=" iPhone ", es_retweet="TRUE"),
                     dict(tweet_id="b", pais="\tco", es_retweet=" true"),
                     dict(tweet_id="c", es_retweet=None), dict(tweet_id="d", es_retweet="1")])
    got = {r.tweet_id: r for r in clean_posts(df).collect()}
    assert (got["a"].pais, got["a"].idioma, got["a"].sentimiento, got["a"].dispositivo) == \
        ("CO", "es", "neutro", "iPhone")
    assert got["b"].pais == "\tCO"
    assert [got[k].es_retweet for k in "abcd"] == [True, False, False, False]


def test_strict_time_parse(spark):
    texts = ["2024-01-07 10:11:12", "bad", "2024-02-30 01:02:03", "2024-1-5 1:02:03",
             "2024-01-07 24:00:00", "2024-01-07 10:11:60", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_post_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 7, 10, 11, 12)
    assert got[1:] == [None] * 7


def test_enrichment_parts(spark):
    df = raw(spark, [dict(tweet_id=str(h), fecha_publicacion=f"2024-01-07 {h:02d}:00:00",
                          retweets=r, likes=max(r, 1))
                     for h, r in [(5, 99), (6, 100), (11, 999), (12, 1000), (17, 9999), (18, 10000), (23, 0)]]
                 + [dict(tweet_id="x", fecha_publicacion="")])
    got = {r.tweet_id: r for r in enrich_posts(clean_posts(df)).collect()}
    assert [got[k].franja_horaria for k in ("5", "6", "11", "12", "17", "18", "23", "x")] == \
        ["madrugada", "mañana", "mañana", "tarde", "tarde", "noche", "noche", "madrugada"]
    assert [got[k].nivel_viral for k in ("5", "6", "11", "12", "17", "18")] == \
        ["normal", "popular", "popular", "trending", "trending", "viral"]
    assert got["6"].dia_semana == 1 and got["x"].anio is None and got["x"].hora is None


def test_engagement_rounding_and_overflow(spark):
    df = raw(spark, [dict(tweet_id="a", likes=57, retweets=0, respuestas=0, longitud_texto=800),
                     dict(tweet_id="b", likes=2147483647, retweets=1, respuestas=0),
                     dict(tweet_id="c", respuestas=None)])
    got = {r.tweet_id: r.tasa_engagement for r in enrich_posts(clean_posts(df)).collect()}
    assert got["a"] == 0.0713
    assert got["b"] == round(2147483648 / 8, 4)
    assert got["c"] is None


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [0.13, -0.13, 2.5, -2.5, 0.67]


def test_hashtag_tokens(spark):
    df = spark.createDataFrame([("#AI #ai #AI, # a#b",), ("#x #y",), (None,), ("#Á\t#b\u001c#c",)], "t string")
    got = df.select(hashtags(F.col("t")), hashtag_token_count(F.col("t"))).collect()
    assert got[0][0] == ["#ai", "#ai", "#ai,"] and got[0][1] == 4
    assert got[1][0] == ["#x", "#y"]
    assert got[2][0] == [] and got[2][1] is None
    assert got[3][0] == ["#á", "#b", "#c"]


def test_running_scan_equals_plain_window(spark):
    # made-up posting times, with ties and one author spread over many hours
    rows = [(f"p{i}", f"u{i % 3}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * (i // 2)), i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "tweet_id string, usuario_id string, fecha_ts timestamp, likes long")
    scanned = running_scan(df, "usuario_id", "fecha_ts", ["tweet_id"], sums={"acc": F.col("likes")},
                           position="n", previous="prev", bucket_seconds=3600)
    w = Window.partitionBy("usuario_id").orderBy("fecha_ts", "tweet_id")
    plain = df.select("tweet_id", F.row_number().over(w).cast("long").alias("n"),
                      F.lag("fecha_ts").over(w).alias("prev"),
                      F.sum("likes").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("acc"))
    a = sorted(scanned.select("tweet_id", "n", "prev", "acc").collect())
    b = sorted(plain.collect())
    assert a == b


def test_generator_is_repeatable_and_partition_independent(spark):
    a = generate_posts(spark, 500, seed=7, partitions=1)
    b = generate_posts(spark, 500, seed=7, partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert all(0 <= r.retweets <= r.likes <= 50000 for r in rows)
    assert all(0 <= r.respuestas <= r.retweets // 2 + 1 for r in rows)
    assert {r.sentimiento for r in rows} <= {"positivo", "negativo", "neutro"}
    assert clean_posts(a.withColumn("archivo", F.lit("x"))).count() == 500


def test_stratified_sample_is_repeatable_and_within_bounds(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"),
                                   (F.col("id") % 3).cast("string").alias("g"))
    one = stratified_sample(df, "g", "k", 0.05, 3)
    two = stratified_sample(df.repartition(7), "g", "k", 0.05, 3)
    assert sorted(one.collect()) == sorted(two.collect())
    for row in one.groupBy("g").count().collect():
        n = 20000 / 3
        assert abs(row["count"] - 0.05 * n) <= 4 * (0.05 * n) ** 0.5 + 2


def test_sessionize_equals_plain_window(spark):
    from trama.operators.ordered_scan import sessionize
    # made-up posting times: pauses just under, at and over the gap, crossing buckets
    steps = [0, 100, 1800, 1801, 50, 3000, 10, 1799, 1801, 7200, 5, 5]
    rows, t = [], 0
    for i, s in enumerate(steps * 3):
        t += s
        rows.append((f"u{i % 2}", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "usuario_id string, fecha_ts timestamp")
    got = sessionize(df, "usuario_id", "fecha_ts", 1800, bucket_seconds=600)
    w = Window.partitionBy("usuario_id").orderBy("fecha_ts")
    gap = F.unix_seconds("fecha_ts") - F.unix_seconds(F.lag("fecha_ts").over(w))
    start = F.when(gap.isNull() | (gap > 1800), 1).otherwise(0)
    plain = df.withColumn("_s", start).withColumn(
        "sesion", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    assert sorted(got.collect()) == sorted(plain.drop("_s").collect())


def test_generated_labels_follow_the_stored_posts(spark, small_dir):
    made, stored = posts_generate(spark, small_dir, scale=5), posts_clean(spark, small_dir)
    for column in ("pais", "sentimiento"):
        share = [{r[0]: r[1] / n for r in df.filter(F.col(column).isNotNull()).groupBy(column).count().collect()}
                 for df, n in ((made, made.count()), (stored, stored.filter(F.col(column).isNotNull()).count()))]
        assert set(share[0]) <= set(share[1]) and all(abs(share[0].get(k, 0) - v) < 0.04 for k, v in share[1].items())
