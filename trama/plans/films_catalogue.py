"""Film catalogue queries over the stored graph (``triples.parquet``).

A film is a subject typed ``cine:Pelicula``. Each query is a basic graph
pattern evaluated as filtered scans and equi-joins on the film (or genre,
rating, director) term; Spark's adaptive execution broadcasts a side only
when its measured size is small and splits skewed join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.operators.graph_patterns import (IRI, Lit, Var, aggregate_or_default,
                                            as_set, bgp, construct, exists, join,
                                            match, optional, union)
from trama.operators.ordered_scan import with_place
from trama.sources.tables import read_table

PELICULA = IRI(T.CINE + "Pelicula")
TITLE = IRI(T.DC + "title")
DURATION = IRI(T.CINE + "duracionMinutos")
RELEASE = IRI(T.CINE + "fechaEstreno")
DISTRIBUTOR = IRI(T.CINE + "distribuidora")
GENRE = IRI(T.CINE + "genero")
RATING = IRI(T.CINE + "clasificacion")
MIN_AGE = IRI(T.CINE + "edadMinima")
DIRECTOR = IRI(T.CINE + "director")
IN_3D = IRI(T.CINE + "disponible3D")
SHOWING = IRI(T.CINE + "enCartelera")
LABEL = IRI(T.RDFS + "label")
NAME = IRI(T.SCHEMA + "name")
NATIONALITY = IRI(T.SCHEMA + "nationality")
ACTOR = IRI(T.SCHEMA + "actor")
AWARD = IRI(T.CINE + "premio")
YEAR = IRI(T.CINE + "anio")
SCORE = IRI(T.CINE + "calificacion")
TAKINGS = IRI(T.CINE + "recaudacion")
TYPE = IRI(T.RDF_TYPE)

f, t, d, r, g, l, e, b, c, n, x, a, y = (Var(v) for v in "ftdrglebcnxay")


def graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored graph as a set of triples."""
    return as_set(read_table(spark, data_dir, "triples"))


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored graph for patterns, which count repeated statements once."""
    return read_table(spark, data_dir, "triples").withColumn("o_lang", F.lower("o_lang"))


def films(g_: DataFrame) -> DataFrame:
    return match(g_, f, TYPE, PELICULA)


def _iri(v: Var) -> Column:
    return T.text(F.col(v.name))


def _txt(v: Var) -> Column:
    return T.text(F.col(v.name))


def listing_solutions(g_: DataFrame) -> DataFrame:
    return bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, DURATION, d), (f, DISTRIBUTOR, x), (f, RELEASE, r))


def listing(g_: DataFrame) -> DataFrame:
    return decoded_listing(listing_solutions(g_))


def decoded_listing(sol: DataFrame) -> DataFrame:
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      T.as_integer(F.col("d")).alias("duracion"),
                      _txt(x).alias("distribuidora"),
                      T.as_date(F.col("r")).alias("fechaEstreno"))


def films_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, running time, distributor and release date of every film."""
    return listing(statements(spark, data_dir)).orderBy("titulo")


def films_for_age(spark: SparkSession, data_dir: str, edad: int = 12) -> DataFrame:
    g_ = statements(spark, data_dir)
    ratings = match(g_, r, MIN_AGE, e).filter(T.as_integer(F.col("e")) <= edad)
    sol = join(bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, DURATION, d), (f, RATING, r), (f, GENRE, g)),
               ratings, match(g_, g, LABEL, l))
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      _txt(l).alias("generoLabel"),
                      T.as_integer(F.col("d")).alias("duracion")
                      ).orderBy(F.col("duracion").desc_nulls_last())


def _in_3d(g_: DataFrame, *patterns) -> DataFrame:
    """Titled films in 3D, with more of their properties."""
    sol = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, IN_3D, b), *patterns)
    return sol.filter(T.as_boolean(F.col("b")) == F.lit(True))


def films_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = _in_3d(statements(spark, data_dir), (f, DISTRIBUTOR, x))
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      _txt(x).alias("distribuidora"))


def _titled_durations(g_: DataFrame) -> DataFrame:
    return bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, DURATION, d))


def films_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = _titled_durations(statements(spark, data_dir))
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      T.as_integer(F.col("d")).alias("duracion")
                      ).orderBy(F.col("duracion").desc_nulls_last())


def films_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = bgp(statements(spark, data_dir), (f, TYPE, PELICULA), (f, DURATION, d))
    total, mean = aggregate_or_default(sol, T.as_integer(F.col("d")))
    return sol.agg(mean.cast("double").alias("promedio"), total.alias("total"))


def films_has_title(spark: SparkSession, data_dir: str,
                    titulo: str = "El Faro de Niebla") -> DataFrame:
    g_ = statements(spark, data_dir)
    return exists(join(match(g_, f, TITLE, Lit(titulo)), films(g_)))


def films_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    g_ = statements(spark, data_dir)
    required = join(bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, DIRECTOR, r)),
                    match(g_, r, NAME, n))
    sol = optional(required, match(g_, r, NATIONALITY, x))
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      _txt(n).alias("nombreDirector"),
                      T.unbound_label(_txt(x)).alias("nacionalidad")
                      ).orderBy("nombreDirector")


def _genre_labels(g_: DataFrame, *extra) -> DataFrame:
    sol = bgp(g_, (f, TYPE, PELICULA), (f, GENRE, g), *extra)
    return join(sol, match(g_, g, LABEL, l))


def films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = _genre_labels(statements(spark, data_dir))
    grouped = sol.groupBy("l").agg(F.count(F.lit(1)).alias("cantidad"))
    return grouped.select(_txt(l).alias("generoLabel"), "cantidad").orderBy(
        F.col("cantidad").desc())


def films_long_genres(spark: SparkSession, data_dir: str, minutos: int = 110) -> DataFrame:
    sol = _genre_labels(statements(spark, data_dir), (f, DURATION, d))
    dur = T.as_integer(F.col("d"))
    grouped = sol.groupBy("l").agg(
        F.count(F.lit(1)).alias("cantidad"), F.avg(dur).alias("_avg"),
        F.count(F.when(dur.isNull(), 1)).alias("_bad"))
    promedio = F.when(F.col("_bad") == 0, F.col("_avg"))
    return (grouped.withColumn("promedio", promedio).filter(F.col("promedio") > minutos)
            .select(_txt(l).alias("generoLabel"), "promedio", "cantidad")
            .orderBy(F.col("promedio").desc()))


def films_genre_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = _genre_labels(statements(spark, data_dir), (f, DURATION, d))
    dur = T.as_integer(F.col("d"))
    grouped = sol.groupBy("l").agg(
        F.min(dur).alias("minimo"), F.max(dur).alias("maximo"),
        F.sum(dur).alias("_sum"), F.count(F.when(dur.isNull(), 1)).alias("_bad"),
        F.count(F.lit(1)).alias("soluciones"))
    return grouped.select(_txt(l).alias("generoLabel"), "minimo", "maximo",
                          F.when(F.col("_bad") == 0, F.col("_sum")).alias("suma"),
                          "soluciones")


def films_3d_or_long(spark: SparkSession, data_dir: str, minutos: int = 120) -> DataFrame:
    g_ = statements(spark, data_dir)
    base = _titled_durations(g_)
    branch_3d = _in_3d(g_, (f, DURATION, d)).select("t", "d", F.lit(True).alias("en3D"))
    branch_long = base.filter(T.as_integer(F.col("d")) > minutos).select(
        "t", "d", F.lit(False).alias("en3D"))
    sol = union(branch_3d, branch_long).distinct()
    return sol.select(_txt(t).alias("titulo"), T.as_integer(F.col("d")).alias("duracion"),
                      "en3D").orderBy(F.col("duracion").desc_nulls_last())


def subgraph_3d(g_: DataFrame) -> DataFrame:
    sol = _in_3d(g_, (f, DISTRIBUTOR, x))
    return construct(sol, [(f, TYPE, PELICULA), (f, TITLE, t), (f, DISTRIBUTOR, x)])


def films_length_band(spark: SparkSession, data_dir: str, minutos: int = 120) -> DataFrame:
    sol = _titled_durations(statements(spark, data_dir))
    dur = T.as_integer(F.col("d"))
    band = F.when(dur > minutos, "larga").when(dur <= minutos, "estandar")
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      dur.alias("duracion"), band.alias("banda"))


def films_director_optional_group(spark: SparkSession, data_dir: str) -> DataFrame:
    g_ = statements(spark, data_dir)
    titled = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t))
    group = join(match(g_, f, DIRECTOR, r), match(g_, r, NAME, n),
                 match(g_, r, NATIONALITY, x))
    sol = optional(titled, group)
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                      _txt(n).alias("nombreDirector"), _txt(x).alias("nacionalidad"))


def films_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every titled film with what is known of its directors and awards; nothing that is missing loses a film."""
    g_ = statements(spark, data_dir)
    names = match(g_, r, NAME, n)
    labels = match(g_, r, LABEL, n).join(names.select("r"), "r", "left_anti")
    directors = optional(optional(match(g_, f, DIRECTOR, r), union(names, labels)), match(g_, r, NATIONALITY, x))
    awards = optional(optional(match(g_, f, AWARD, a), match(g_, a, LABEL, l)), match(g_, a, YEAR, y))
    sol = optional(optional(bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t)), directors), awards)
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"), _iri(r).alias("director"), _txt(n).alias("nombreDirector"),
                      _txt(x).alias("nacionalidad"), _txt(l).alias("premio"), T.as_year(F.col("y")).alias("anio"))


def box_office(g_: DataFrame, score: str = "7.0", takings: str = "50.0") -> DataFrame:
    """Titled films whose score and takings are higher than given, best-selling first, with their place.

    Numbers count by value, whichever datatype they were stored with.
    """
    sol = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, SCORE, c), (f, TAKINGS, x))
    sol = sol.filter((T.compared(F.col("c"), T.number(score)) > 0) & (T.compared(F.col("x"), T.number(takings)) > 0))
    rows = sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"), T.as_double(F.col("c")).alias("calificacion"), T.as_double(F.col("x")).alias("recaudacion"))
    return with_place(rows, "recaudacion", "puesto").select("puesto", *rows.columns).orderBy("puesto")


def films_release_window(spark: SparkSession, data_dir: str,
                         desde: str = "2025-01-01", hasta: str = "2025-06-30",
                         min_minutos: int = 90) -> DataFrame:
    g_ = statements(spark, data_dir)
    sol = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t), (f, RELEASE, r), (f, DURATION, d),
              (f, IN_3D, b), (f, SHOWING, c))
    day = T.as_date(F.col("r"))
    dur = T.as_integer(F.col("d"))
    # NULL stands for an evaluation error; Spark's three-valued AND, OR and
    # NOT then behave as the query language's error rules, and a filter
    # keeps only TRUE.
    keep = ((day >= F.lit(desde).cast("date")) & (day <= F.lit(hasta).cast("date"))
            & ((T.as_boolean(F.col("b")) == F.lit(True)) | (T.as_boolean(F.col("c")) == F.lit(True)))
            & ~(dur < min_minutos))
    return sol.filter(keep).select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"),
                                   day.alias("fechaEstreno"), dur.alias("duracion"))


def films_without_director(spark: SparkSession, data_dir: str) -> DataFrame:
    g_ = statements(spark, data_dir)
    titled = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t))
    directed = g_.filter(F.col("p") == DIRECTOR.value).select(
        T.subject_term(F.col("s")).alias("f"))
    return titled.join(directed, "f", "left_anti").select(
        _iri(f).alias("pelicula"), _txt(t).alias("titulo"))


def films_title_search(spark: SparkSession, data_dir: str, pattern: str = "^té",
                       ignore_case: bool = True) -> DataFrame:
    g_ = statements(spark, data_dir)
    # (?iu): case-insensitive matching that also folds non-ASCII letters.
    flags = "(?iu)" if ignore_case else ""
    sol = bgp(g_, (f, TYPE, PELICULA), (f, TITLE, t)).filter(_txt(t).rlike(flags + pattern))
    return sol.select(_iri(f).alias("pelicula"), _txt(t).alias("titulo"))


def films_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = bgp(statements(spark, data_dir), (f, TYPE, PELICULA), (f, ACTOR, a))
    return sol.groupBy(_txt(a).alias("actor")).agg(
        F.countDistinct(_iri(f)).alias("peliculas"))


def films_distributor_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    sol = bgp(statements(spark, data_dir), (f, TYPE, PELICULA), (f, DISTRIBUTOR, x), (f, RELEASE, r))
    day = T.as_date(F.col("r"))
    return (sol.filter(day.isNotNull())
            .groupBy(_txt(x).alias("distribuidora"), F.date_format(day, "yyyy-MM").alias("mes"))
            .agg(F.countDistinct(_iri(f)).alias("peliculas")))


WIDE_PROPERTIES = {
    "titulos": (TITLE, lambda o: T.text(o)),
    "duraciones": (DURATION, T.as_integer),
    "generos": (GENRE, lambda o: F.when(T.is_iri(o), T.text(o))),
    "directores": (DIRECTOR, lambda o: F.when(T.is_iri(o), T.text(o))),
    "actores": (ACTOR, lambda o: T.text(o)),
    "en3d": (IN_3D, T.as_boolean),
    "estrenos": (RELEASE, T.as_date),
}


def films_catalogue_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film with each property's distinct values as a sorted list.

    All properties are gathered in one grouping pass over the film's triples.
    """
    g_ = statements(spark, data_dir)
    fl = films(g_).select(_iri(f).alias("s"))
    preds = [p.value for p, _ in WIDE_PROPERTIES.values()]
    props = g_.filter(F.col("p").isin(preds)).join(fl, "s", "left_semi")
    o = T.object_term()
    aggs = [F.collect_set(F.when(F.col("p") == p.value, fn(o))).alias(name)
            for name, (p, fn) in WIDE_PROPERTIES.items()]
    wide = props.groupBy("s").agg(*aggs)
    out = fl.join(wide, "s", "left")
    return out.select(F.col("s").alias("pelicula"), *[
        F.array_sort(F.coalesce(F.col(name), F.array().cast(wide.schema[name].dataType))).alias(name)
        for name in WIDE_PROPERTIES])


def films_director_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    g_ = statements(spark, data_dir)
    directed = bgp(g_, (f, TYPE, PELICULA), (f, DIRECTOR, r)).filter(T.is_iri(F.col("r")))
    pairs = directed.select(_iri(r).alias("director"), _iri(f).alias("pelicula")).distinct()
    counts = pairs.groupBy("director").agg(F.count(F.lit(1)).alias("peliculas"))
    genres = match(g_, f, GENRE, g).filter(T.is_iri(F.col("g"))).select(
        _iri(f).alias("pelicula"), _iri(g).alias("genero")).distinct()
    per_genre = pairs.join(genres, "pelicula").groupBy("director", "genero").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("director").orderBy(F.col("n").desc(), F.col("genero").asc())
    top = (per_genre.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1)
           .select("director", F.col("genero").alias("genero_principal")))
    return counts.join(top, "director", "left")


def films_page(spark: SparkSession, data_dir: str, offset: int = 100,
               limit: int = 50) -> DataFrame:
    """Rows offset+1 .. offset+limit of the listing in a total order."""
    rows = listing(statements(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in
             ("titulo", "pelicula", "duracion", "distribuidora", "fechaEstreno")]
    head = rows.orderBy(*order).limit(offset + limit)  # top-k, no full sort
    numbered = head.withColumn("posicion", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col("posicion") > offset).select(
        "posicion", "pelicula", "titulo", "duracion", "distribuidora", "fechaEstreno")
