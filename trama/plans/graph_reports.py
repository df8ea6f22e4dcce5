"""Profiles, inference and exports over the stored graph (``triples``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.operators import graph_algorithms as algo
from trama.operators.graph_patterns import bgp, describe
from trama.plans.films_catalogue import (ACTOR, DIRECTOR, DISTRIBUTOR, DURATION, GENRE, IN_3D, PELICULA, RATING, RELEASE,
                                         SHOWING, TITLE, TYPE, Var, decoded_listing, graph, listing, listing_solutions, statements)
from trama.sources import rdf_text
from trama.sources.tables import read_table, saved
from trama.sources.results import EXACT_CSV, EXACT_CSV_READ, read_results_xml, write_results_xml
from trama.session import fresh_work_dir


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples, subjects and predicates (zeros when empty)."""
    g = graph(spark, data_dir)
    return g.agg(F.count(F.lit(1)).alias("triples"), F.countDistinct("s").alias("sujetos"),
                 F.countDistinct("p").alias("predicados"))


def graph_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    lit = F.col("o_kind") == "literal"
    return g.groupBy("p").agg(
        F.count(F.lit(1)).alias("triples"), F.countDistinct("s").alias("sujetos"),
        F.count(F.when(F.col("o_kind") == "iri", 1)).alias("iris"),
        F.count(F.when(F.col("o_kind") == "bnode", 1)).alias("bnodes"),
        F.count(F.when(lit, 1)).alias("literales"),
        F.count(F.when(lit & (F.col("o_lang") != ""), 1)).alias("con_idioma"),
        F.array_sort(F.collect_set(F.when(lit, F.col("o_type")))).alias("tipos"))


CHECKED_TYPES = [T.XSD_INTEGER, T.XSD_BOOLEAN, T.XSD_DATE, T.XSD_GYEAR]


def graph_ill_typed_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    bad = ((F.col("o_kind") == "literal") & F.col("o_type").isin(CHECKED_TYPES)
           & ~T.literal_is_valid(F.col("o"), F.col("o_type")))
    return g.filter(bad).select("s", "p", "o", "o_type").distinct()


def mended(value: Column, dtype: Column) -> Column:
    """The canonical text of an integer, boolean, date or year; NULL if the text is none. Others stay as they are."""
    text = F.regexp_replace(value, r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    digits = F.regexp_replace(text, r"^[+-]?0*(?=[0-9])", "")
    whole = F.when(T.valid_integer(text), F.concat(F.when(text.startswith("-") & (digits != "0"), "-").otherwise(""), digits))
    truth = F.when(F.lower(text).isin("true", "1"), "true").when(F.lower(text).isin("false", "0"), "false")
    return (F.when(dtype == T.XSD_INTEGER, whole).when(dtype == T.XSD_BOOLEAN, truth)
            .when(dtype == T.XSD_DATE, F.when(T.parse_date_text(text).isNotNull(), text))
            .when(dtype == T.XSD_GYEAR, F.when(text.rlike(T.GYEAR_SHAPE), text)).otherwise(value))


def graph_mend_literals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph with canonical numbers, booleans and dates; what can't be mended safely goes to ``apartados`` as stored."""
    dest = out_dir or fresh_work_dir(spark, "graph_mended")
    value = F.when(F.col("o_kind") == "literal", mended(F.col("o"), F.col("o_type"))).otherwise(F.col("o"))
    g = graph(spark, data_dir).withColumn("_o", value)
    g.filter("_o is null").drop("_o").write.mode("overwrite").parquet(f"{dest}/apartados")
    g.filter("_o is not null").withColumn("o", F.col("_o")).select(*T.TRIPLE_COLUMNS).distinct().write.mode("overwrite").parquet(f"{dest}/triples.parquet")
    return spark.read.parquet(f"{dest}/triples.parquet")


def graph_describe(spark: SparkSession, data_dir: str,
                   distribuidora: str = "Cinetrópico Films") -> DataFrame:
    g = graph(spark, data_dir)
    handled = g.filter((F.col("p") == DISTRIBUTOR.value) & (F.col("o_kind") == "literal")
                       & (F.col("o") == distribuidora)).select("s")
    return describe(g, handled)


def graph_distinct_subjects_approx(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct subjects and objects per predicate.

    Reads the table as it is (repeats allowed): a sketch is insensitive to
    repeats, so no deduplicating shuffle is needed.
    """
    t = read_table(spark, data_dir, "triples")
    obj = F.xxhash64("o", "o_kind", "o_type", F.lower("o_lang"))
    return t.groupBy("p").agg(F.approx_count_distinct("s", rsd).alias("sujetos"),
                              F.approx_count_distinct(obj, rsd).alias("objetos"))


SUBCLASS = T.RDFS + "subClassOf"


def class_closure(g: DataFrame) -> DataFrame:
    node = F.col("o_kind").isin("iri", "bnode")
    subclass = g.filter((F.col("p") == SUBCLASS) & node).select(
        F.col("s").alias("src"), F.col("o").alias("dst"))
    typed = g.filter((F.col("p") == T.RDF_TYPE) & node).select(
        F.col("s").alias("recurso"), F.col("o").alias("clase"))
    reach = algo.transitive_closure(subclass, starts=typed.select(F.col("clase").alias("src")))
    inferred = typed.join(reach.withColumnRenamed("src", "clase"), "clase").select(
        "recurso", F.col("dst").alias("clase"))
    return typed.unionByName(inferred).distinct()


def graph_class_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_closure(graph(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    g = graph(spark, data_dir)
    linked = g.filter(F.col("o_kind").isin("iri", "bnode"))
    edges = linked.select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct()
    nodes = (g.select(F.col("s").alias("node"))
             .union(linked.select(F.col("o").alias("node"))).distinct())
    ranked = algo.pagerank(edges, nodes)
    return ranked.select(F.col("node").alias("nodo"), F.col("rank").alias("rango"))


def _cast(g: DataFrame) -> DataFrame:
    """Every film's actors (film, actor)."""
    f, a = Var("f"), Var("a")
    return bgp(g, (f, TYPE, PELICULA), (f, ACTOR, a)).select(
        T.text(F.col("f")).alias("film"), T.text(F.col("a")).alias("actor"))


def films_costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = algo.bipartite_components(_cast(statements(spark, data_dir)), "film", "actor")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return comp.join(sizes, "component").select(
        "actor", F.col("component").alias("componente"), "tamano")


def films_costar_components_weighted(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Casting clusters: actors linked when they share at least k films, with each cluster's size.

    Only actors of k films or more are paired, within each film.
    """
    cast = saved(_cast(statements(spark, data_dir)).distinct(), "cast")
    busy = cast.join(cast.groupBy("actor").count().filter(F.col("count") >= k).select("actor"), "actor", "left_semi")
    pairs = busy.join(busy.select("film", F.col("actor").alias("otro")), "film").filter("actor < otro")
    links = pairs.groupBy("actor", "otro").count().filter(F.col("count") >= k)
    found = algo.connected_components(links, "actor", "otro").withColumnRenamed("node", "actor")
    comp = cast.select("actor").distinct().join(found, "actor", "left").select(
        "actor", F.coalesce("component", "actor").alias("componente"))
    return comp.join(comp.groupBy("componente").agg(F.count("*").alias("tamano")), "componente").select(
        "actor", "componente", "tamano")


def films_catalogue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """What editors should mend: per film and property, whether it is missing, repeated or invalid.

    All properties of a film are judged in one grouping of its statements.
    """
    g = graph(spark, data_dir)
    o = T.object_term()
    literals = {TITLE: T.is_literal(o), DISTRIBUTOR: T.is_literal(o), DURATION: T.as_integer(o).isNotNull(),
                RELEASE: T.as_date(o).isNotNull(), IN_3D: T.as_boolean(o).isNotNull(), SHOWING: T.as_boolean(o).isNotNull()}
    classes = {GENRE: T.CINE + "Genero", RATING: T.CINE + "Clasificacion", DIRECTOR: T.CINE + "Director"}
    p = F.col("p")
    needed = F.create_map(*[F.lit(v) for prop, c in classes.items() for v in (prop.value, c)])
    typed = g.filter((p == T.RDF_TYPE) & (F.col("o_kind") == "iri") & F.col("o").isin([*classes.values()])).select(
        F.col("s").alias("_o"), F.col("o").alias("_clase"))
    stated = g.filter(p.isin([T.RDF_TYPE, *(x.value for x in [*literals, *classes])])).join(
        typed, (F.col("o") == F.col("_o")) & (F.try_element_at(needed, p) == F.col("_clase")), "left")
    fits = F.col("_o").isNotNull() & (F.col("o_kind") == "iri")
    for prop, valid in literals.items():
        fits = F.when(p == prop.value, F.coalesce(valid, F.lit(False))).otherwise(fits)
    stated = stated.select("s", "p", fits.alias("fits"), (
        (p == T.RDF_TYPE) & (F.col("o") == PELICULA.value) & (F.col("o_kind") == "iri")).alias("film"))
    properties = [*literals, *classes]
    films = stated.groupBy("s").agg(
        F.max("film").alias("film"), *(F.count(F.when(p == x.value, 1)).alias(f"n{k}") for k, x in enumerate(properties)),
        *(F.count(F.when((p == x.value) & ~F.col("fits"), 1)).alias(f"bad{k}") for k, x in enumerate(properties))).filter("film")
    found = []
    for k, x in enumerate(properties):
        problems = {"invalida": F.col(f"bad{k}") > 0}
        if x != DIRECTOR:
            problems["falta"] = F.col(f"n{k}") == 0
        if x not in (GENRE, DIRECTOR):
            problems["repetida"] = F.col(f"n{k}") > 1
        found += [F.when(there, F.struct(F.lit(x.value).alias("propiedad"), F.lit(name).alias("problema")))
                  for name, there in problems.items()]
    return films.select(F.col("s").alias("pelicula"), F.explode(F.array_compact(F.array(*found))).alias("x")).select("pelicula", "x.*")


def graph_export_turtle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every distinct triple as one self-contained Turtle line."""
    lines = rdf_text.turtle_lines(graph(spark, data_dir))
    dest = out_dir or fresh_work_dir(spark, "graph_turtle")
    lines.write.mode("overwrite").text(dest)
    return spark.read.text(dest).withColumnRenamed("value", "linea")


def graph_results_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the film listing as JSON lines and headed CSV; read JSON back."""
    rows = listing(statements(spark, data_dir))
    dest = out_dir or fresh_work_dir(spark, "films_listing")
    rows.write.mode("overwrite").json(f"{dest}/json")
    rows.write.mode("overwrite").options(**EXACT_CSV).csv(f"{dest}/csv")
    return spark.read.schema(rows.schema).json(f"{dest}/json")


def read_results_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**EXACT_CSV_READ).csv(path)


#: What the variables of the listing's solutions are called in results for other tools.
LISTING_NAMES = {"f": "pelicula", "t": "titulo", "d": "duracion", "x": "distribuidora", "r": "fechaEstreno"}


def graph_results_xml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the film listing's solutions in the standard XML format for query results, and read them back."""
    dest = out_dir or fresh_work_dir(spark, "films_listing_xml")
    write_results_xml(listing_solutions(statements(spark, data_dir)).withColumnsRenamed(LISTING_NAMES), dest)
    found = read_results_xml(spark, dest, [*LISTING_NAMES.values()])
    return decoded_listing(found.withColumnsRenamed({new: old for old, new in LISTING_NAMES.items()}))
