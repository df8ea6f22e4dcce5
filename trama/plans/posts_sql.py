"""Reference SQL (DuckDB dialect) stating what the post queries return.

Each constant is a complete query over the stored tables registered as views
under their names (``posts_raw``). Tests run it next to the Spark job and
compare the results; it is written independently of the Spark code.
"""

# Clean table: checked rows, latest file wins, then raw column order.
CLEAN_POSTS_CTE = """
checked AS (
  SELECT * FROM posts_raw
  WHERE tweet_id IS NOT NULL AND usuario_id IS NOT NULL
    AND coalesce(likes >= 0 AND retweets >= 0, false)
    AND coalesce(longitud_texto > 0, false)
), delivered AS (
  SELECT *, row_number() OVER (
    PARTITION BY tweet_id ORDER BY archivo DESC,
      usuario_id ASC NULLS LAST, texto ASC NULLS LAST, fecha_publicacion ASC NULLS LAST,
      likes ASC NULLS LAST, retweets ASC NULLS LAST, respuestas ASC NULLS LAST,
      idioma ASC NULLS LAST, pais ASC NULLS LAST, dispositivo ASC NULLS LAST,
      sentimiento ASC NULLS LAST, es_retweet ASC NULLS LAST, num_hashtags ASC NULLS LAST,
      longitud_texto ASC NULLS LAST) AS entrega
  FROM checked
), clean AS (
  SELECT tweet_id, usuario_id, texto, likes, retweets, respuestas,
    trim(lower(idioma), ' ') AS idioma, trim(upper(pais), ' ') AS pais,
    trim(dispositivo, ' ') AS dispositivo, trim(lower(sentimiento), ' ') AS sentimiento,
    coalesce(lower(es_retweet) = 'true', false) AS es_retweet,
    num_hashtags, longitud_texto,
    CASE WHEN regexp_full_match(fecha_publicacion,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(fecha_publicacion, '%Y-%m-%d %H:%M:%S') END AS fecha_ts
  FROM delivered WHERE entrega = 1
)"""

ENRICHED_POSTS_CTE = CLEAN_POSTS_CTE + """, eng AS (
  SELECT *, CAST(likes AS HUGEINT) + retweets + respuestas AS inter,
         CAST(greatest(longitud_texto, 1) AS HUGEINT) AS len1
  FROM clean
), enriched AS (
  SELECT tweet_id, usuario_id, texto, likes, retweets, respuestas, idioma, pais,
    dispositivo, sentimiento, es_retweet, num_hashtags, longitud_texto, fecha_ts,
    CAST(year(fecha_ts) AS INT) AS anio, CAST(month(fecha_ts) AS INT) AS mes,
    CAST(dayofweek(fecha_ts) + 1 AS INT) AS dia_semana, CAST(hour(fecha_ts) AS INT) AS hora,
    CAST(sign(inter) * ((2 * abs(inter) * 10000 + len1) // (2 * len1)) AS DOUBLE) / 10000
      AS tasa_engagement,
    CASE WHEN retweets >= 10000 THEN 'viral' WHEN retweets >= 1000 THEN 'trending'
         WHEN retweets >= 100 THEN 'popular' ELSE 'normal' END AS nivel_viral,
    num_hashtags > 0 AS tiene_hashtag,
    CASE WHEN hour(fecha_ts) BETWEEN 6 AND 11 THEN 'mañana'
         WHEN hour(fecha_ts) BETWEEN 12 AND 17 THEN 'tarde'
         WHEN hour(fecha_ts) BETWEEN 18 AND 23 THEN 'noche' ELSE 'madrugada' END
      AS franja_horaria
  FROM eng
)"""


def _half_up(num: str, den: str, digits: int) -> str:
    """SQL for num/den rounded half away from zero (den > 0)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    scale = 10 ** digits
    return (f"(CAST(sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})) AS DOUBLE)"
            f" / {scale})")


def _mean_rounded_rate(col: str) -> str:
    """Mean of 4-decimal rates, rounded to 4 decimals; NULL when none."""
    total = f"sum(CAST(round({col} * 10000) AS HUGEINT))"
    return f"CASE WHEN count({col}) > 0 THEN {_half_up(total, f'count({col})', 0)} / 10000 END"


POSTS_CLEAN_SQL = "WITH " + CLEAN_POSTS_CTE + " SELECT * FROM clean"

POSTS_ENRICH_SQL = "WITH " + ENRICHED_POSTS_CTE + " SELECT * FROM enriched"

POSTS_QUARANTINE_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT archivo, tweet_id, usuario_id,
  CASE WHEN tweet_id IS NULL OR usuario_id IS NULL THEN 'sin_clave'
       WHEN NOT coalesce(likes >= 0 AND retweets >= 0, false) THEN 'conteo_invalido'
       ELSE 'longitud_invalida' END AS motivo
FROM posts_raw
WHERE NOT (tweet_id IS NOT NULL AND usuario_id IS NOT NULL
    AND coalesce(likes >= 0 AND retweets >= 0, false) AND coalesce(longitud_texto > 0, false))
UNION ALL
SELECT archivo, tweet_id, usuario_id, 'duplicado' FROM delivered WHERE entrega > 1
"""

POSTS_STAGE_COUNTS_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT 'cargados' AS etapa, (SELECT count(*) FROM posts_raw) AS registros
UNION ALL SELECT 'limpios', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'virales', (SELECT count(*) FROM enriched WHERE nivel_viral = 'viral')
"""

MONTHLY_CTE = ENRICHED_POSTS_CTE + f""", monthly AS (
  SELECT anio, mes,
    CASE WHEN anio IS NOT NULL THEN lpad(CAST(anio AS VARCHAR), 4, '0') || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') END AS periodo,
    count(*) AS total_tweets, CAST(sum(likes) AS BIGINT) AS total_likes,
    {_mean_rounded_rate('tasa_engagement')} AS avg_engagement
  FROM enriched GROUP BY anio, mes
), ranked_months AS (
  SELECT *, CAST(row_number() OVER (ORDER BY anio ASC NULLS FIRST, mes ASC NULLS FIRST) AS INT)
    AS ranking_mensual FROM monthly
)"""

POSTS_MONTHLY_SQL = "WITH " + MONTHLY_CTE + " SELECT * FROM ranked_months"

POSTS_MONTH_CHANGE_SQL = "WITH " + MONTHLY_CTE + f""", lagged AS (
  SELECT *, lag(total_tweets) OVER (ORDER BY ranking_mensual) AS prev FROM ranked_months
)
SELECT periodo, total_tweets, prev AS tweets_mes_anterior,
  CASE WHEN prev > 0 THEN {_half_up('(total_tweets - prev) * 100', 'prev', 2)} END AS variacion_pct,
  avg_engagement
FROM lagged WHERE ranking_mensual <= 36
"""

POSTS_BY_LANGUAGE_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT idioma, count(*) AS total_tweets,
  {_half_up('sum(likes)', 'count(*)', 2)} AS promedio_likes,
  {_half_up('sum(retweets)', 'count(*)', 2)} AS promedio_retweets
FROM enriched GROUP BY idioma ORDER BY total_tweets DESC, idioma ASC NULLS FIRST LIMIT 10
"""

POSTS_BY_COUNTRY_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT pais, count(*) AS total_tweets, CAST(sum(likes) AS BIGINT) AS total_likes
FROM enriched GROUP BY pais ORDER BY total_tweets DESC, pais ASC NULLS FIRST LIMIT 10
"""

POSTS_DESCRIBE_SQL = "WITH " + ENRICHED_POSTS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS media, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS desviacion, CAST(min({c}) AS DOUBLE) AS minimo, "
    f"CAST(max({c}) AS DOUBLE) AS maximo FROM enriched"
    for c in ["likes", "retweets", "respuestas", "longitud_texto", "tasa_engagement"])

POSTS_BY_DEVICE_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT dispositivo, count(*) AS total FROM enriched GROUP BY dispositivo"""

POSTS_BY_DAYPART_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT franja_horaria, count(*) AS tweets, {_half_up('sum(likes)', 'count(*)', 2)} AS avg_likes
FROM enriched GROUP BY franja_horaria"""

POSTS_SENTIMENT_SHARE_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT sentimiento, count(*) AS cantidad,
  {_half_up('sum(likes)', 'count(*)', 2)} AS avg_likes,
  {_half_up('sum(retweets)', 'count(*)', 2)} AS avg_retweets,
  {_mean_rounded_rate('tasa_engagement')} AS avg_engagement,
  {_half_up('count(*) * 100', '(SELECT count(*) FROM enriched)', 2)} AS porcentaje
FROM enriched GROUP BY sentimiento"""

POSTS_SENTIMENT_PIVOT_SQL = "WITH " + ENRICHED_POSTS_CTE + """, top AS (
  SELECT pais FROM enriched GROUP BY pais ORDER BY count(*) DESC, pais ASC NULLS FIRST LIMIT 5
)
SELECT e.pais,
  nullif(count(*) FILTER (WHERE sentimiento = 'positivo'), 0) AS positivo,
  nullif(count(*) FILTER (WHERE sentimiento = 'negativo'), 0) AS negativo,
  nullif(count(*) FILTER (WHERE sentimiento = 'neutro'), 0) AS neutro
FROM enriched e JOIN top t ON e.pais = t.pais GROUP BY e.pais"""

POSTS_SENTIMENT_BY_TIER_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT sentimiento, nivel_viral, count(*) AS count FROM enriched GROUP BY sentimiento, nivel_viral"""

POSTS_COUNTRY_SENTIMENT_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT pais, sentimiento, count(*) AS total, {_half_up('sum(likes)', 'count(*)', 2)} AS avg_likes
FROM enriched GROUP BY pais, sentimiento"""

POSTS_REPOST_SHARE_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT pais, count(*) AS publicaciones, count(*) FILTER (WHERE es_retweet) AS reposts,
  {_half_up('count(*) FILTER (WHERE es_retweet) * 100', 'count(*)', 2)} AS pct_reposts
FROM enriched GROUP BY pais"""

PERIOD = ("CASE WHEN anio IS NOT NULL THEN lpad(CAST(anio AS VARCHAR), 4, '0') || '-' || "
          "lpad(CAST(mes AS VARCHAR), 2, '0') END")

POSTS_VIRAL_MONTHLY_PIVOT_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT {PERIOD} AS periodo,
  count(*) FILTER (WHERE nivel_viral = 'normal') AS normal,
  count(*) FILTER (WHERE nivel_viral = 'popular') AS popular,
  count(*) FILTER (WHERE nivel_viral = 'trending') AS trending,
  count(*) FILTER (WHERE nivel_viral = 'viral') AS viral
FROM enriched GROUP BY 1"""

POSTS_ENGAGEMENT_BY_HASHTAG_USE_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT tiene_hashtag, count(*) AS publicaciones,
  {_half_up('sum(likes)', 'count(*)', 2)} AS avg_likes,
  {_mean_rounded_rate('tasa_engagement')} AS avg_engagement
FROM enriched GROUP BY tiene_hashtag"""

POSTS_TOP_USERS_BY_LIKES_SQL = "WITH " + ENRICHED_POSTS_CTE + """, u AS (
  SELECT usuario_id, CAST(sum(likes) AS BIGINT) AS total_likes, count(*) AS publicaciones
  FROM enriched GROUP BY usuario_id
)
SELECT CAST(row_number() OVER (ORDER BY total_likes DESC, usuario_id) AS INT) AS puesto, *
FROM u ORDER BY total_likes DESC, usuario_id LIMIT 100"""

POSTS_COUNTRY_LANGUAGE_ROLLUP_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT 'detalle' AS nivel, pais, idioma, count(*) AS publicaciones FROM enriched GROUP BY pais, idioma
UNION ALL SELECT 'pais', pais, NULL, count(*) FROM enriched GROUP BY pais
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM enriched"""

POSTS_HOUR_WEEKDAY_GRID_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT dia_semana, hora, count(*) AS publicaciones,
  {_mean_rounded_rate('tasa_engagement')} AS avg_engagement
FROM enriched WHERE fecha_ts IS NOT NULL GROUP BY dia_semana, hora"""

# Hashtags: split on Unicode white space (plus U+001C..U+001F), keep '#x...'.
HASHTAG_CTE = ENRICHED_POSTS_CTE + r""", tokens AS (
  SELECT e.*, unnest(regexp_split_to_array(coalesce(texto, ''),
    '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS tok
  FROM enriched e
), tags AS (
  SELECT *, lower(tok) AS hashtag FROM tokens WHERE tok LIKE '#%' AND length(tok) > 1
)"""

POSTS_HASHTAG_COUNTS_SQL = "WITH " + HASHTAG_CTE + """
SELECT hashtag, count(*) AS apariciones FROM tags GROUP BY hashtag"""

POSTS_HASHTAG_TOP20_SQL = "WITH " + HASHTAG_CTE + """, c AS (
  SELECT hashtag, count(*) AS apariciones FROM tags GROUP BY hashtag
)
SELECT CAST(row_number() OVER (ORDER BY apariciones DESC, hashtag) AS INT) AS posicion, hashtag, apariciones
FROM c ORDER BY apariciones DESC, hashtag LIMIT 20"""

POSTS_HASHTAG_MONTHLY_TOP_SQL = "WITH " + HASHTAG_CTE + f""", c AS (
  SELECT {PERIOD} AS periodo, hashtag, count(*) AS apariciones FROM tags GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY periodo ORDER BY apariciones DESC, hashtag) AS INT) AS puesto FROM c
)
SELECT periodo, puesto, hashtag, apariciones FROM r WHERE puesto <= 10"""

POSTS_HASHTAG_PAIRS_SQL = "WITH " + HASHTAG_CTE + """, d AS (
  SELECT DISTINCT tweet_id, hashtag FROM tags
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS publicaciones
FROM d a JOIN d b ON a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
GROUP BY 1, 2"""

POSTS_USER_ACTIVITY_SQL = "WITH " + ENRICHED_POSTS_CTE + f"""
SELECT usuario_id, count(*) AS publicaciones, CAST(sum(likes) AS BIGINT) AS total_likes,
  CAST(sum(retweets) AS BIGINT) AS total_retweets, min(fecha_ts) AS primera, max(fecha_ts) AS ultima,
  {_half_up('count(*) FILTER (WHERE es_retweet) * 100', 'count(*)', 2)} AS pct_reposts
FROM enriched GROUP BY usuario_id"""

POSTS_USER_TOP_POSTS_SQL = "WITH " + ENRICHED_POSTS_CTE + """, r AS (
  SELECT usuario_id, CAST(row_number() OVER (PARTITION BY usuario_id ORDER BY likes DESC, tweet_id) AS INT) AS puesto,
    tweet_id, likes, fecha_ts FROM enriched
)
SELECT * FROM r WHERE puesto <= 3"""

POSTS_USER_POST_GAPS_SQL = "WITH " + ENRICHED_POSTS_CTE + """, w AS (
  SELECT tweet_id, usuario_id, fecha_ts,
    row_number() OVER o AS numero, lag(fecha_ts) OVER o AS anterior,
    CAST(sum(likes) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS likes_acumulados
  FROM enriched WHERE fecha_ts IS NOT NULL
  WINDOW o AS (PARTITION BY usuario_id ORDER BY fecha_ts, tweet_id)
)
SELECT tweet_id, usuario_id, fecha_ts, numero, anterior,
  CAST(epoch(fecha_ts) - epoch(anterior) AS BIGINT) AS segundos, likes_acumulados FROM w"""

POSTS_USER_SESSIONS_SQL = "WITH " + ENRICHED_POSTS_CTE + """, g AS (
  SELECT usuario_id, fecha_ts, likes,
    CASE WHEN lag(fecha_ts) OVER o IS NULL OR epoch(fecha_ts) - epoch(lag(fecha_ts) OVER o) > 1800
         THEN 1 ELSE 0 END AS start
  FROM enriched WHERE fecha_ts IS NOT NULL
  WINDOW o AS (PARTITION BY usuario_id ORDER BY fecha_ts, tweet_id)
), s AS (
  SELECT *, sum(start) OVER (PARTITION BY usuario_id ORDER BY fecha_ts, start DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT usuario_id, min(fecha_ts) AS inicio, max(fecha_ts) AS fin, count(*) AS publicaciones,
  CAST(sum(likes) AS BIGINT) AS total_likes
FROM s GROUP BY usuario_id, sid"""

POSTS_DAILY_COUNTRY_ROLLING_SQL = "WITH " + ENRICHED_POSTS_CTE + """, d AS (
  SELECT pais, CAST(fecha_ts AS DATE) AS dia, count(*) AS n FROM enriched
  WHERE fecha_ts IS NOT NULL GROUP BY 1, 2
), span AS (SELECT pais, min(dia) AS a, max(dia) AS b FROM d GROUP BY pais
), cal AS (
  SELECT pais, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dia FROM span
), f AS (
  SELECT c.pais, c.dia, coalesce(d.n, 0) AS publicaciones
  FROM cal c LEFT JOIN d ON c.pais IS NOT DISTINCT FROM d.pais AND c.dia = d.dia
)
SELECT pais, dia, publicaciones,
  CAST(sum(publicaciones) OVER (PARTITION BY pais ORDER BY dia
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS suma_7_dias
FROM f"""

POSTS_TEXT_METRICS_CHECK_SQL = "WITH " + CLEAN_POSTS_CTE + r""", m AS (
  SELECT tweet_id, num_hashtags,
    CASE WHEN texto IS NOT NULL THEN CAST(len(list_filter(regexp_split_to_array(texto,
      '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
      lambda t: t LIKE '#%')) AS INT) END AS hashtags_texto,
    longitud_texto, CAST(length(texto) AS INT) AS longitud_real
  FROM clean
)
SELECT * FROM m WHERE num_hashtags IS DISTINCT FROM hashtags_texto
   OR longitud_texto IS DISTINCT FROM longitud_real"""

VALID_ROW = """tweet_id IS NOT NULL AND usuario_id IS NOT NULL
    AND coalesce(likes >= 0 AND retweets >= 0, false) AND coalesce(longitud_texto > 0, false)"""

POSTS_LATE_ARRIVALS_SQL = f"""WITH v AS (
  SELECT archivo, tweet_id,
    CASE WHEN regexp_full_match(fecha_publicacion, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(fecha_publicacion, '%Y-%m-%d %H:%M:%S') END AS fecha_ts,
    try_strptime(regexp_extract(archivo, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d')::DATE AS dia_llegada
  FROM posts_raw WHERE {VALID_ROW}
)
SELECT archivo, tweet_id, fecha_ts, dia_llegada,
  CAST(dia_llegada - CAST(fecha_ts AS DATE) AS INT) AS dias_retraso
FROM v WHERE fecha_ts IS NOT NULL AND dia_llegada - CAST(fecha_ts AS DATE) >= 2"""

POSTS_REDELIVERY_CHANGES_SQL = "WITH " + CLEAN_POSTS_CTE + """, s AS (
  SELECT tweet_id, count(*) AS entregas, count(DISTINCT archivo) AS archivos,
    min(likes) AS likes_min, max(likes) AS likes_max
  FROM checked GROUP BY tweet_id HAVING count(*) >= 2
)
SELECT s.*, c.likes AS likes_final FROM s JOIN clean c USING (tweet_id)"""

_TS_OK = ("CASE WHEN regexp_full_match(fecha_publicacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} "
          "[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(fecha_publicacion, '%Y-%m-%d %H:%M:%S') END")
_RULES = {
    "fecha_publicacion": f"({_TS_OK}) IS NULL",
    "likes": "likes < 0", "retweets": "retweets < 0", "respuestas": "respuestas < 0",
    "num_hashtags": "num_hashtags < 0", "longitud_texto": "longitud_texto < 1",
    "sentimiento": "trim(lower(sentimiento), ' ') NOT IN ('positivo', 'negativo', 'neutro')",
}
POSTS_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS columna, count(*) AS filas, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_RULES[c]})" if c in _RULES else "CAST(NULL AS BIGINT)")
    + " AS invalidos FROM posts_raw"
    for c in ["tweet_id", "usuario_id", "texto", "fecha_publicacion", "likes", "retweets",
              "respuestas", "idioma", "pais", "dispositivo", "sentimiento", "es_retweet",
              "num_hashtags", "longitud_texto"])

# Exports and incremental / streamed tables equal these tables.
POSTS_EXPORT_VIRAL_SQL = "WITH " + ENRICHED_POSTS_CTE + " SELECT * FROM enriched WHERE nivel_viral = 'viral'"

POSTS_EXPORT_PARTITIONED_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT * REPLACE (nullif(pais, '') AS pais) FROM enriched"""

POSTS_STREAM_MONTHLY_SQL = "WITH " + ENRICHED_POSTS_CTE + """
SELECT anio, mes, count(*) AS total_tweets, CAST(sum(likes) AS BIGINT) AS total_likes
FROM enriched GROUP BY anio, mes"""

POSTS_STREAM_HOURLY_ON_TIME_SQL = f"""WITH q AS (
  SELECT tweet_id, trim(upper(pais), ' ') AS pais,
    CASE WHEN regexp_full_match(fecha_publicacion, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(fecha_publicacion, '%Y-%m-%d %H:%M:%S') END AS ts,
    CAST(try_strptime(regexp_extract(archivo, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d') AS TIMESTAMP) AS llegada
  FROM posts_raw WHERE {VALID_ROW}
)
SELECT date_trunc('hour', ts) AS ventana_inicio, pais, count(DISTINCT tweet_id) AS publicaciones
FROM q WHERE ts IS NOT NULL AND ts >= llegada - INTERVAL 48 HOUR
GROUP BY 1, 2"""
