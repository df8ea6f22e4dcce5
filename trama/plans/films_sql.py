"""Reference SQL (DuckDB dialect) stating what the graph queries return.

Written as plain joins over the triples table, independently of the pattern
operators, so tests can compare the two.
"""

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
CINE = "http://example.org/cine#"
DC = "http://purl.org/dc/elements/1.1/"
SCHEMA = "https://schema.org/"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# The graph as a set, the films, and one view per property of interest.
GRAPH_CTE = f"""
g AS (SELECT DISTINCT s, p, o, o_kind, o_type, lower(o_lang) AS o_lang FROM triples),
films AS (SELECT DISTINCT s AS f FROM g
          WHERE p = '{RDF_TYPE}' AND o = '{CINE}Pelicula' AND o_kind = 'iri')"""


def prop(name: str, iri: str) -> str:
    return (f", {name} AS (SELECT s, o, o_kind, o_type, o_lang FROM g WHERE p = '{iri}')")


PROPS = (prop("title", DC + "title") + prop("dur", CINE + "duracionMinutos")
         + prop("rel", CINE + "fechaEstreno") + prop("dist", CINE + "distribuidora")
         + prop("genre", CINE + "genero") + prop("rating", CINE + "clasificacion")
         + prop("minage", CINE + "edadMinima") + prop("director", CINE + "director")
         + prop("in3d", CINE + "disponible3D") + prop("showing", CINE + "enCartelera")
         + prop("label", RDFS + "label") + prop("name", SCHEMA + "name")
         + prop("nat", SCHEMA + "nationality") + prop("actor", SCHEMA + "actor"))

BASE = "WITH " + GRAPH_CTE + PROPS


def as_int(a: str) -> str:
    return (f"(CASE WHEN {a}.o_kind = 'literal' AND {a}.o_type = '{XSD}integer' "
            f"AND regexp_full_match({a}.o, '[+-]?[0-9]+') THEN TRY_CAST({a}.o AS BIGINT) END)")


def as_bool(a: str) -> str:
    return (f"(CASE WHEN {a}.o_kind = 'literal' AND {a}.o_type = '{XSD}boolean' THEN "
            f"CASE WHEN {a}.o IN ('true', '1') THEN true WHEN {a}.o IN ('false', '0') THEN false END END)")


def as_date(a: str) -> str:
    return (f"(CASE WHEN {a}.o_kind = 'literal' AND {a}.o_type = '{XSD}date' "
            f"AND regexp_full_match({a}.o, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({a}.o AS DATE) END)")


def links(a: str, b: str) -> str:
    """Object term of a equals the subject term of b."""
    return (f"{a}.o = {b}.s AND {a}.o_type = '' AND {a}.o_lang = '' AND "
            f"{a}.o_kind = CASE WHEN {b}.s LIKE '\\_:%' ESCAPE '\\' THEN 'bnode' ELSE 'iri' END")


FILMS_LISTING_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, {as_int('d')} AS duracion, di.o AS distribuidora,
  {as_date('r')} AS "fechaEstreno"
FROM films x JOIN title t ON t.s = x.f JOIN dur d ON d.s = x.f JOIN dist di ON di.s = x.f
JOIN rel r ON r.s = x.f"""

FILMS_FOR_AGE_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, l.o AS "generoLabel", {as_int('d')} AS duracion
FROM films x JOIN title t ON t.s = x.f JOIN dur d ON d.s = x.f JOIN rating c ON c.s = x.f
JOIN minage e ON {links('c', 'e')} JOIN genre ge ON ge.s = x.f JOIN label l ON {links('ge', 'l')}
WHERE {as_int('e')} <= 12"""

FILMS_3D_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, di.o AS distribuidora
FROM films x JOIN title t ON t.s = x.f JOIN in3d b ON b.s = x.f JOIN dist di ON di.s = x.f
WHERE {as_bool('b')}"""

FILMS_BY_DURATION_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, {as_int('d')} AS duracion
FROM films x JOIN title t ON t.s = x.f JOIN dur d ON d.s = x.f"""

FILMS_DURATION_STATS_SQL = BASE + f""", sol AS (
  SELECT {as_int('d')} AS v FROM films x JOIN dur d ON d.s = x.f
)
SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN count(*) > count(v) THEN NULL
            ELSE avg(v) END::DOUBLE AS promedio, count(*) AS total FROM sol"""

FILMS_HAS_TITLE_SQL = BASE + f"""
SELECT EXISTS (SELECT 1 FROM films x JOIN title t ON t.s = x.f
  WHERE t.o = 'El Faro de Niebla' AND t.o_kind = 'literal' AND t.o_type = '{XSD}string'
    AND t.o_lang = '') AS existe"""

FILMS_DIRECTORS_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, n.o AS "nombreDirector",
  coalesce(na.o, '(no registrada)') AS nacionalidad
FROM films x JOIN title t ON t.s = x.f JOIN director r ON r.s = x.f JOIN name n ON {links('r', 'n')}
LEFT JOIN nat na ON na.s = n.s"""

FILMS_PER_GENRE_SQL = BASE + f"""
SELECT l.o AS "generoLabel", count(*) AS cantidad
FROM films x JOIN genre ge ON ge.s = x.f JOIN label l ON {links('ge', 'l')}
GROUP BY l.o, l.o_kind, l.o_type, l.o_lang"""

FILMS_LONG_GENRES_SQL = BASE + f""", grp AS (
  SELECT l.o AS lab, count(*) AS cantidad,
    CASE WHEN count(*) = count({as_int('d')}) THEN avg({as_int('d')}) END AS promedio
  FROM films x JOIN genre ge ON ge.s = x.f JOIN label l ON {links('ge', 'l')} JOIN dur d ON d.s = x.f
  GROUP BY l.o, l.o_kind, l.o_type, l.o_lang
)
SELECT lab AS "generoLabel", promedio::DOUBLE AS promedio, cantidad FROM grp WHERE promedio > 110"""

FILMS_GENRE_DURATION_RANGE_SQL = BASE + f"""
SELECT l.o AS "generoLabel", min({as_int('d')}) AS minimo, max({as_int('d')}) AS maximo,
  CASE WHEN count(*) = count({as_int('d')}) THEN sum({as_int('d')})::BIGINT END AS suma,
  count(*) AS soluciones
FROM films x JOIN genre ge ON ge.s = x.f JOIN label l ON {links('ge', 'l')} JOIN dur d ON d.s = x.f
GROUP BY l.o, l.o_kind, l.o_type, l.o_lang"""

FILMS_3D_OR_LONG_SQL = BASE + f""", base AS (
  SELECT x.f, t.o AS t_o, t.o_kind AS t_k, t.o_type AS t_t, t.o_lang AS t_l,
         d.o AS d_o, d.o_kind AS d_k, d.o_type AS d_t, d.o_lang AS d_l, {as_int('d')} AS dv
  FROM films x JOIN title t ON t.s = x.f JOIN dur d ON d.s = x.f
), u AS (
  SELECT DISTINCT t_o, t_k, t_t, t_l, d_o, d_k, d_t, d_l, dv, en3d FROM (
    SELECT base.*, true AS en3d FROM base JOIN in3d b ON b.s = base.f WHERE {as_bool('b')}
    UNION ALL SELECT base.*, false FROM base WHERE dv > 120)
)
SELECT t_o AS titulo, dv AS duracion, en3d AS "en3D" FROM u"""

FILMS_3D_SUBGRAPH_SQL = BASE + f""", sol AS (
  SELECT x.f, t.o AS t_o, t.o_kind AS t_k, t.o_type AS t_t, t.o_lang AS t_l,
         di.o AS d_o, di.o_kind AS d_k, di.o_type AS d_t, di.o_lang AS d_l
  FROM films x JOIN title t ON t.s = x.f JOIN in3d b ON b.s = x.f JOIN dist di ON di.s = x.f
  WHERE {as_bool('b')}
)
SELECT DISTINCT * FROM (
  SELECT f AS s, '{RDF_TYPE}' AS p, '{CINE}Pelicula' AS o, 'iri' AS o_kind, '' AS o_type, '' AS o_lang FROM sol
  UNION ALL SELECT f, '{DC}title', t_o, t_k, t_t, t_l FROM sol
  UNION ALL SELECT f, '{CINE}distribuidora', d_o, d_k, d_t, d_l FROM sol)"""

FILMS_LENGTH_BAND_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, {as_int('d')} AS duracion,
  CASE WHEN {as_int('d')} > 120 THEN 'larga' WHEN {as_int('d')} <= 120 THEN 'estandar' END AS banda
FROM films x JOIN title t ON t.s = x.f JOIN dur d ON d.s = x.f"""

FILMS_WITHOUT_DIRECTOR_SQL = BASE + """
SELECT x.f AS pelicula, t.o AS titulo FROM films x JOIN title t ON t.s = x.f
WHERE NOT EXISTS (SELECT 1 FROM director r WHERE r.s = x.f)"""

FILMS_TITLE_SEARCH_SQL = BASE + """
SELECT x.f AS pelicula, t.o AS titulo FROM films x JOIN title t ON t.s = x.f
WHERE regexp_matches(t.o, '^té', 'i')"""

FILMS_ACTOR_COUNTS_SQL = BASE + """
SELECT a.o AS actor, count(DISTINCT x.f) AS peliculas FROM films x JOIN actor a ON a.s = x.f
GROUP BY a.o"""

FILMS_DISTRIBUTOR_CALENDAR_SQL = BASE + f"""
SELECT di.o AS distribuidora, strftime({as_date('r')}, '%Y-%m') AS mes, count(DISTINCT x.f) AS peliculas
FROM films x JOIN dist di ON di.s = x.f JOIN rel r ON r.s = x.f
WHERE {as_date('r')} IS NOT NULL GROUP BY 1, 2"""

FILMS_DIRECTOR_OPTIONAL_GROUP_SQL = BASE + f""", grp AS (
  SELECT r.s AS f, n.o AS n_o, na.o AS x_o
  FROM director r JOIN name n ON {links('r', 'n')} JOIN nat na ON na.s = n.s
)
SELECT x.f AS pelicula, t.o AS titulo, grp.n_o AS "nombreDirector", grp.x_o AS nacionalidad
FROM films x JOIN title t ON t.s = x.f LEFT JOIN grp ON grp.f = x.f"""

FILMS_RELEASE_WINDOW_SQL = BASE + f"""
SELECT x.f AS pelicula, t.o AS titulo, {as_date('r')} AS "fechaEstreno", {as_int('d')} AS duracion
FROM films x JOIN title t ON t.s = x.f JOIN rel r ON r.s = x.f JOIN dur d ON d.s = x.f
JOIN in3d b ON b.s = x.f JOIN showing c ON c.s = x.f
WHERE coalesce({as_date('r')} >= DATE '2025-01-01' AND {as_date('r')} <= DATE '2025-06-30'
  AND ({as_bool('b')} OR {as_bool('c')}) AND NOT ({as_int('d')} < 90), false)"""

FILMS_PAGE_SQL = "SELECT * FROM (SELECT row_number() OVER (ORDER BY titulo NULLS FIRST, " \
    "pelicula NULLS FIRST, duracion NULLS FIRST, distribuidora NULLS FIRST, " \
    "\"fechaEstreno\" NULLS FIRST) AS posicion, * FROM (" + FILMS_LISTING_SQL + \
    ")) WHERE posicion BETWEEN 101 AND 150"

FILMS_DIRECTOR_GENRE_PROFILE_SQL = BASE + """, pairs AS (
  SELECT DISTINCT r.o AS director, x.f AS pelicula FROM films x JOIN director r ON r.s = x.f
  WHERE r.o_kind = 'iri'
), gen AS (
  SELECT DISTINCT ge.s AS pelicula, ge.o AS genero FROM genre ge WHERE ge.o_kind = 'iri'
), pg AS (
  SELECT director, genero, count(*) AS n FROM pairs JOIN gen USING (pelicula) GROUP BY 1, 2
), top AS (
  SELECT director, genero FROM (SELECT *, row_number() OVER (PARTITION BY director
    ORDER BY n DESC, genero) AS k FROM pg) WHERE k = 1
)
SELECT p.director, count(*) AS peliculas, any_value(top.genero) AS genero_principal
FROM pairs p LEFT JOIN top USING (director) GROUP BY p.director"""

FILMS_CATALOGUE_WIDE_SQL = BASE + f""", w AS (
  SELECT x.f,
    (SELECT list_sort(list_distinct(list(t.o))) FROM title t WHERE t.s = x.f) AS titulos,
    (SELECT list_sort(list_distinct(list({as_int('d')}) FILTER (WHERE {as_int('d')} IS NOT NULL))) FROM dur d WHERE d.s = x.f) AS duraciones,
    (SELECT list_sort(list_distinct(list(ge.o) FILTER (WHERE ge.o_kind = 'iri'))) FROM genre ge WHERE ge.s = x.f) AS generos,
    (SELECT list_sort(list_distinct(list(r.o) FILTER (WHERE r.o_kind = 'iri'))) FROM director r WHERE r.s = x.f) AS directores,
    (SELECT list_sort(list_distinct(list(a.o))) FROM actor a WHERE a.s = x.f) AS actores,
    (SELECT list_sort(list_distinct(list({as_bool('b')}) FILTER (WHERE {as_bool('b')} IS NOT NULL))) FROM in3d b WHERE b.s = x.f) AS en3d,
    (SELECT list_sort(list_distinct(list({as_date('r')}) FILTER (WHERE {as_date('r')} IS NOT NULL))) FROM rel r WHERE r.s = x.f) AS estrenos
  FROM films x
)
SELECT f AS pelicula, coalesce(titulos, []) AS titulos, coalesce(duraciones, []) AS duraciones,
  coalesce(generos, []) AS generos, coalesce(directores, []) AS directores,
  coalesce(actores, []) AS actores, coalesce(en3d, []) AS en3d, coalesce(estrenos, []) AS estrenos
FROM w"""

GRAPH_SIZE_SQL = "WITH " + GRAPH_CTE + """
SELECT count(*) AS triples, count(DISTINCT s) AS sujetos, count(DISTINCT p) AS predicados FROM g"""

GRAPH_TERM_PROFILE_SQL = "WITH " + GRAPH_CTE + """
SELECT p, count(*) AS triples, count(DISTINCT s) AS sujetos,
  count(*) FILTER (WHERE o_kind = 'iri') AS iris, count(*) FILTER (WHERE o_kind = 'bnode') AS bnodes,
  count(*) FILTER (WHERE o_kind = 'literal') AS literales,
  count(*) FILTER (WHERE o_kind = 'literal' AND o_lang <> '') AS con_idioma,
  coalesce(list_sort(list_distinct(list(o_type) FILTER (WHERE o_kind = 'literal'))), []) AS tipos
FROM g GROUP BY p"""

GRAPH_ILL_TYPED_LITERALS_SQL = "WITH " + GRAPH_CTE + f"""
SELECT DISTINCT s, p, o, o_type FROM g WHERE o_kind = 'literal' AND (
  (o_type = '{XSD}integer' AND NOT regexp_full_match(o, '[+-]?[0-9]+'))
  OR (o_type = '{XSD}boolean' AND o NOT IN ('true', 'false', '1', '0'))
  OR (o_type = '{XSD}date' AND (NOT regexp_full_match(o, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                OR TRY_CAST(o AS DATE) IS NULL))
  OR (o_type = '{XSD}gYear' AND NOT regexp_full_match(o, '[0-9]{{4}}')))"""

GRAPH_DESCRIBE_SQL = "WITH " + GRAPH_CTE + f"""
SELECT * FROM g WHERE s IN (SELECT s FROM g WHERE p = '{CINE}distribuidora'
  AND o_kind = 'literal' AND o = 'Cinetrópico Films')"""

GRAPH_CLASS_CLOSURE_SQL = "WITH RECURSIVE " + GRAPH_CTE + f""",
sub AS (SELECT DISTINCT s AS c, o AS d FROM g
        WHERE p = '{RDFS}subClassOf' AND o_kind IN ('iri', 'bnode')),
typed AS (SELECT DISTINCT s AS recurso, o AS clase FROM g
          WHERE p = '{RDF_TYPE}' AND o_kind IN ('iri', 'bnode')),
reach(recurso, clase) AS (
  SELECT recurso, clase FROM typed
  UNION SELECT r.recurso, sub.d FROM reach r JOIN sub ON sub.c = r.clase
)
SELECT DISTINCT recurso, clase FROM reach"""

GRAPH_SIZE_EMPTY_NOTE = "An empty graph gives one row of zeros in both."


def _quote_literal(col: str) -> str:
    esc = f"replace(replace(replace(replace({col}, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), chr(13), '\\r')"
    return (f"'\"' || {esc} || '\"' || CASE WHEN o_lang <> '' THEN '@' || o_lang "
            f"WHEN o_type = '{XSD}string' THEN '' ELSE '^^<' || o_type || '>' END")


GRAPH_EXPORT_TURTLE_SQL = "WITH " + GRAPH_CTE + f"""
SELECT DISTINCT (CASE WHEN s LIKE '\\_:%' ESCAPE '\\' THEN s ELSE '<' || s || '>' END) || ' <' || p || '> ' ||
  (CASE o_kind WHEN 'iri' THEN '<' || o || '>' WHEN 'bnode' THEN o ELSE {_quote_literal('o')} END)
  || ' .' AS linea FROM g"""

GRAPH_RESULTS_EXPORT_SQL = FILMS_LISTING_SQL
