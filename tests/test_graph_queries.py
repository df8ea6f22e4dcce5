"""Patterns, catalogue queries and exported results, with answers worked out by hand on a graph made up here."""

import datetime as dt
import re
import xml.etree.ElementTree as ET
from pathlib import Path

import pytest

from trama.functions import rdf_terms as T
from trama.operators.graph_patterns import IRI, Lit, Var, bgp, join, match, optional
from trama.plans import films_catalogue as C
from trama.plans import graph_reports, ingest_jobs
from trama.sources.results import EXACT_CSV_READ, read_results_xml, write_results_xml

SCHEMA = "s string, p string, o string, o_kind string, o_type string, o_lang string"
FILM = "http://example.org/cine/pelicula/"


def lit(text, dtype=T.XSD_STRING, lang=""):
    return text, "literal", T.RDF_LANGSTRING if lang else dtype, lang


def iri(value):
    return value, "bnode" if value.startswith("_:") else "iri", "", ""


def film(n, title, minutes, released="2025-01-0{}", distributor="Uno", **more):
    """Statements about film n; a None leaves one out."""
    given = {C.TYPE: iri(C.PELICULA.value), C.TITLE: title and lit(title), C.DURATION: minutes and lit(minutes, T.XSD_INTEGER),
             C.RELEASE: lit(released.format(n), T.XSD_DATE), C.DISTRIBUTOR: distributor and lit(distributor)}
    given |= {getattr(C, k): v for k, v in more.items()}
    return [(f"{FILM}{n}", p.value, *o) for p, os in given.items() if os for o in (os if isinstance(os, list) else [os])]


def about(s, p, *o):
    return (s, p.value, *o)


TRUE, FALSE = lit("1", T.XSD_BOOLEAN), lit("false", T.XSD_BOOLEAN)
GENRES, DIRECTORS = [iri(f"g:{k}") for k in range(3)], [iri(f"d:{k}") for k in range(3)]
GRAPH = [
    *film(1, "Brisa", "95", IN_3D=TRUE, GENRE=GENRES[:2], RATING=iri("r:all"), DIRECTOR=DIRECTORS[0]),
    *film(2, "Alba", "150", IN_3D=TRUE, GENRE=GENRES[0], RATING=iri("r:old"), DIRECTOR=DIRECTORS[1]),
    *film(3, " Alba", "125", IN_3D=FALSE, GENRE=GENRES[1], RATING=iri("r:all"), DIRECTOR=DIRECTORS[2]),
    *film(4, "Cielo", "120 min", distributor="Dos", RATING=iri("r:all"), GENRE=GENRES[2]),
    *film(5, "Duna", "130", distributor=None),
    *film(6, None, "140"),
    about(f"{FILM}7", C.TITLE, *lit("No es película")),
    about("g:0", C.LABEL, *lit("Drama", lang="ES")), about("g:0", C.LABEL, *lit("Drama", lang="es")), about("g:1", C.LABEL, *lit("Acción", lang="es")),
    about("r:all", C.MIN_AGE, *lit("0", T.XSD_INTEGER)), about("r:old", C.MIN_AGE, *lit("18", T.XSD_INTEGER)),
    about("d:0", C.NAME, *lit("Zoe")), about("d:1", C.NAME, *lit("Ana")), about("d:1", C.NATIONALITY, *lit("CO")), about("d:1", C.NATIONALITY, *lit("MX")),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("graph"))
    ingest_jobs.write_graph(spark.createDataFrame(GRAPH * 2, SCHEMA), f"{folder}/triples.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def ids(found):
    return [(int(r[0].removeprefix(FILM)), *r[1:]) for r in found]


def test_listing_in_order_of_title(spark, stored):
    found = ids(rows(C.films_listing(spark, stored)))
    assert [r[:4] for r in found] == [(3, " Alba", 125, "Uno"), (2, "Alba", 150, "Uno"), (1, "Brisa", 95, "Uno"), (4, "Cielo", None, "Dos")]
    assert str(found[0][4]) == "2025-01-03"


def test_films_for_age_longest_first(spark, stored):
    found = ids(rows(C.films_for_age(spark, stored)))
    assert found[0] == (3, " Alba", "Acción", 125) and sorted(found[1:]) == [(1, "Brisa", "Acción", 95), (1, "Brisa", "Drama", 95)]


def test_3d_and_durations(spark, stored):
    assert sorted(ids(rows(C.films_3d(spark, stored)))) == [(1, "Brisa", "Uno"), (2, "Alba", "Uno")]
    assert ids(rows(C.films_by_duration(spark, stored))) == [(2, "Alba", 150), (5, "Duna", 130), (3, " Alba", 125), (1, "Brisa", 95), (4, "Cielo", None)]
    assert rows(C.films_duration_stats(spark, stored)) == [(None, 6)]  # one value is no number
    found = rows(C.films_3d_or_long(spark, stored))
    assert [r[1] for r in found] == [150, 150, 130, 125, 95] and sorted(found[:2]) == [("Alba", 150, False), ("Alba", 150, True)]


def test_titles_directors_and_genres(spark, stored):
    assert rows(C.films_has_title(spark, stored, "Alba")) == [(True,)] and rows(C.films_has_title(spark, stored, "No es película")) == [(False,)]
    found = ids(rows(C.films_directors(spark, stored)))
    assert sorted(found[:2]) == [(2, "Alba", "Ana", "CO"), (2, "Alba", "Ana", "MX")] and found[2:] == [(1, "Brisa", "Zoe", "(no registrada)")]
    assert sorted(rows(C.films_per_genre(spark, stored))) == [("Acción", 2), ("Drama", 2)]
    assert rows(C.films_long_genres(spark, stored)) == [("Drama", 122.5, 2)]
    built = {(r.s.removeprefix(FILM), r.p, r.o) for r in C.subgraph_3d(C.statements(spark, stored)).collect()}
    assert built == {(n, p.value, o) for n, title in (("1", "Brisa"), ("2", "Alba"))
                     for p, o in ((C.TYPE, C.PELICULA.value), (C.TITLE, title), (C.DISTRIBUTOR, "Uno"))}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_scan_of_few_files_for_a_subject(spark, stored):
    text = plan(C.listing(C.statements(spark, stored)))
    assert text.count("FileScan parquet") == 1
    assert re.search(r"PartitionFilters: \[[^\]]*grupo", text) and "Join" not in text


def test_unbound_variables_agree_with_any_value(spark):
    """Each film may name a writer in one statement or another; parts may be nested."""
    g = spark.createDataFrame([(f, p, o, "iri", "", "") for f, p, o in [
        ("f1", "a", "x"), ("f1", "b", "x"), ("f2", "a", "x"), ("f2", "b", "y"), ("f3", "b", "y"), ("f4", "a", "x"),
        ("x", "n", "X"), *[(f"f{k}", "is", "film") for k in range(1, 6)]]], SCHEMA)
    f, w, n = Var("f"), Var("w"), Var("n")
    films = match(g, f, IRI("is"), IRI("film"))
    first, second, name = match(g, f, IRI("a"), w), match(g, f, IRI("b"), w), match(g, w, IRI("n"), n)

    def found(df):
        return sorted((r.f.value, r.w and r.w.value, (r.n and r.n.value) if "n" in df.columns else None) for r in df.collect())

    both = optional(optional(films, first), second)
    assert found(both) == [("f1", "x", None), ("f2", "x", None), ("f3", "y", None), ("f4", "x", None), ("f5", None, None)]
    assert found(join(optional(films, first), second)) == [("f1", "x", None), ("f3", "y", None)]
    assert found(optional(films, optional(second, name))) == [("f1", "x", "X"), ("f2", "y", None), ("f3", "y", None), ("f4", None, None), ("f5", None, None)]
    with pytest.raises(ValueError):
        join(both, name)


def test_a_repeated_variable_joins(spark):
    g = spark.createDataFrame([("f1", "a", "x", "iri", "", ""), ("f1", "b", "x", "iri", "", ""), ("f2", "a", "x", "iri", "", ""), ("f2", "b", "y", "iri", "", "")], SCHEMA)
    f, x = Var("f"), Var("x")
    assert [r.f.value for r in bgp(g, (f, IRI("a"), x), (f, IRI("b"), x)).collect()] == ["f1"]
    assert bgp(g, (f, IRI("a"), x), (f, IRI("b"), Lit("x"))).count() == 0


TEXTS = ["", " ", " edge ", "a\tb\nc\r\nd\r", "& < > \" ' &amp; &#10;", "ñ😀", "null", "]]>", "<result>"]


def test_xml_results_are_documents_and_keep_every_text(spark, tmp_path):
    triples = [(f"s:{k}?a&b", "p", t, *kind) for k, t in enumerate(TEXTS) for kind in (("literal", T.XSD_STRING, ""), ("literal", T.RDF_LANGSTRING, "es-co"), ("literal", "t:x&y", ""))]
    triples.append(("_:b1", "p", "_:b2", "bnode", "", ""))
    found = match(spark.createDataFrame(triples, SCHEMA), Var("a"), IRI("p"), Var("b")).withColumn("none", T.iri_term(C.F.lit(None).cast("string")))
    found = found.withColumn("none", C.F.when(C.F.lit(False), C.F.col("none")))
    for part in (found, found.limit(0), found):  # each replaces the one before
        write_results_xml(part, str(tmp_path / "xml"))
        files = [*(tmp_path / "xml").glob("part-*")]
        trees = [ET.fromstring(f.read_bytes()) for f in files]
        assert trees and all(t.tag == "{http://www.w3.org/2005/sparql-results#}sparql" and len(t[0]) == 3 for t in trees)
        assert sum(len(t[1]) for t in trees) == part.count()
        assert sorted(map(repr, read_results_xml(spark, str(tmp_path / "xml"), ["a", "b", "none"]).collect())) == sorted(map(repr, part.collect()))
    said = {e.text or "" for t in trees for e in t.iter("{http://www.w3.org/2005/sparql-results#}literal")}
    assert said == set(TEXTS)


def test_a_character_that_xml_cannot_hold_is_replaced(spark, tmp_path):
    g = spark.createDataFrame([("s", "p", "a\x00\x0bb￿", "literal", T.XSD_STRING, "")], SCHEMA)
    write_results_xml(match(g, Var("a"), IRI("p"), Var("b")), str(tmp_path))
    assert read_results_xml(spark, str(tmp_path), ["b"]).first().b.value == "a��b�"


def test_exports_equal_the_listing(spark, odd_dir, tmp_path):
    expected = sorted(map(repr, C.films_listing(spark, odd_dir).collect()))
    assert sorted(map(repr, graph_reports.graph_results_xml(spark, odd_dir, str(tmp_path / "x")).collect())) == expected
    shown = graph_reports.graph_results_export(spark, odd_dir, str(tmp_path / "r"))
    back = spark.read.schema(shown.schema).options(**EXACT_CSV_READ).csv(str(tmp_path / "r/csv"))
    assert sorted(map(repr, back.collect())) == expected


def test_credits_keep_every_titled_film(spark, tmp_path):
    more = [about("d:1", C.LABEL, *lit("not the name")), about("d:2", C.LABEL, *lit("Only a label")), about(f"{FILM}1", C.DIRECTOR, *lit("d:1")),
            about(f"{FILM}3", C.AWARD, *iri("_:a")), about(f"{FILM}3", C.AWARD, *iri("_:b")), about("_:a", C.LABEL, *lit("Oro")),
            about("_:a", C.YEAR, *lit("2024", T.XSD_GYEAR)), about("_:b", C.YEAR, *lit("24", T.XSD_GYEAR))]
    spark.createDataFrame(GRAPH + more, SCHEMA).write.parquet(str(tmp_path / "triples.parquet"))
    none = (None,) * 5
    assert sorted(ids(rows(C.films_credits(spark, str(tmp_path)))), key=repr) == sorted([
        (1, "Brisa", "d:0", "Zoe", None, None, None), (1, "Brisa", "d:1", *none[1:]), (2, "Alba", "d:1", "Ana", "CO", None, None), (2, "Alba", "d:1", "Ana", "MX", None, None),
        (3, " Alba", "d:2", "Only a label", None, "Oro", 2024), (3, " Alba", "d:2", "Only a label", None, None, None), (4, "Cielo", *none), (5, "Duna", *none)], key=repr)


def test_numbers_compare_by_value(spark):
    """Score and takings of each film, in different datatypes."""
    figures = {1: (lit("8", T.XSD_INTEGER), lit("50", T.XSD_INTEGER)), 2: (lit("7.5", T.XSD_DECIMAL), lit("50.01", T.XSD_DECIMAL)), 3: (lit("7.1E0", T.XSD_DOUBLE), lit("9e1", T.XSD_DOUBLE)),
               4: (lit("+07.10", T.XSD_DECIMAL), lit("090.0", T.XSD_DECIMAL)), 5: (lit("7", T.XSD_DECIMAL), lit("99", T.XSD_INTEGER)), 6: (lit("9"), lit("99", T.XSD_INTEGER)),
               7: (lit("10", T.XSD_INTEGER), lit("INF", T.XSD_DOUBLE)), 8: (lit("1e1", T.XSD_DECIMAL), lit("99", T.XSD_INTEGER)), 9: (lit("10", T.XSD_INTEGER), lit("NaN", T.XSD_DOUBLE))}
    g = spark.createDataFrame([x for n, (score, takings) in figures.items() for x in film(n, f"t{n}", None, SCORE=score, TAKINGS=takings)], SCHEMA)
    found = [(r.puesto, int(r.pelicula.removeprefix(FILM)), r.calificacion, r.recaudacion) for r in C.box_office(g).collect()]
    assert found[0] == (1, 7, 10.0, float("inf")) and sorted(found[1:3]) == [(2, 3, 7.1, 90.0), (2, 4, 7.1, 90.0)] and found[3:] == [(4, 2, 7.5, 50.01)]
    # A difference that doubles don't hold counts between exact numbers, in comparisons and in order.
    big, more = "9007199254740992", "9007199254740993"
    terms = spark.createDataFrame([(more, "integer"), (big + ".0", "decimal"), ("5E0", "double"), ("x", "integer")], "v string, k string").select(
        T.term(C.F.col("v"), C.F.lit("literal"), C.F.concat(C.F.lit(T.XSD), "k"), C.F.lit("")).alias("t"))
    compared = terms.select("t.value", T.compared(C.F.col("t"), T.number(big)).alias("c")).collect()
    assert {r.value: r.c for r in compared} == {more: 1, big + ".0": 0, "5E0": -1, "x": None}
    assert [r.t.value for r in terms.orderBy(*T.in_order(C.F.col("t"))).collect()] == ["5E0", big + ".0", more, "x"]


def test_mended_literals(spark, tmp_path):
    given = {"integer": {"+007": "7", " -0 ": "0", "-012\n": "-12", "9" * 40: "9" * 40, "120 min": None, "": None}, "boolean": {"TRUE": "true", "0": "false", "yes": None},
             "date": {"2024-02-29\t": "2024-02-29", "2023-02-29": None, "07/05/2026": None}, "gYear": {" 2024": "2024", "24": None}, "string": {" 7 ": " 7 "}}
    triples = [(f"s:{text}", "p", text, "literal", T.XSD + kind, "") for kind, texts in given.items() for text in texts] + [("s:i", "p", "x", "iri", "", "")]
    spark.createDataFrame(triples, SCHEMA).write.parquet(str(tmp_path / "triples.parquet"))
    found = graph_reports.graph_mend_literals(spark, str(tmp_path), str(tmp_path / "once"))
    assert {r.s[2:]: r.o for r in found.collect()} == {k: v for texts in given.values() for k, v in texts.items() if v is not None} | {"i": "x"}
    assert spark.read.parquet(str(tmp_path / "once/apartados")).count() == 6
    again = graph_reports.graph_mend_literals(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert sorted(again.collect()) == sorted(found.collect()) and spark.read.parquet(str(tmp_path / "twice/apartados")).count() == 0
    assert graph_reports.graph_ill_typed_literals(spark, str(tmp_path / "once")).count() == 0
