"""RDF/XML, N-Triples and Turtle on documents and lines written here (made up for the tests)."""

import csv
import io

import pytest

from trama.functions import rdf_terms as T
from trama.sources import posts_csv, rdf_text
from trama.sources.rdfxml import RejectedDocument, parse_document, parse_rdfxml
from trama.sources.posts_csv import parse_post_lines

DOC = """<?xml version="1.0"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"
         xmlns:c="http://example.org/cine#" xmlns:dc="http://purl.org/dc/elements/1.1/"
         xml:base="http://example.org/cine/">
  <c:Pelicula rdf:about="pelicula/1">
    <dc:title>Uno</dc:title>
    <dc:description xml:lang="ES">linea uno
      linea dos</dc:description>
    <c:duracionMinutos rdf:datatype="http://www.w3.org/2001/XMLSchema#integer">98</c:duracionMinutos>
    <c:genero rdf:resource="genero/drama"/>
    <c:premio rdf:nodeID="p1"/>
  </c:Pelicula>
  <rdf:Description rdf:nodeID="p1"><dc:title>Premio</dc:title></rdf:Description>
</rdf:RDF>"""
from pyspark.sql import functions as F
from trama.functions.timeparse import parse_post_time


def test_rdfxml_document():
    got = parse_document("a.rdf", DOC)
    by_p = {(t[1], t[2]): t for t in got}
    film = "http://example.org/cine/pelicula/1"
    assert (film, T.RDF_TYPE, "http://example.org/cine#Pelicula", "iri", "", "") in got
    assert by_p[(T.DC + "title", "Uno")][4] == T.XSD_STRING
    desc = [t for t in got if t[1] == T.DC + "description"][0]
    assert desc[2] == "linea uno\n      linea dos" and desc[5] == "es" and desc[4] == T.RDF_LANGSTRING
    assert by_p[(T.CINE + "genero", "http://example.org/cine/genero/drama")][3] == "iri"
    prize = [t for t in got if t[1] == T.CINE + "premio"][0]
    assert prize[3] == "bnode" and any(t[0] == prize[2] and t[2] == "Premio" for t in got)


def test_rdfxml_rejects_broken_and_dtd():
    with pytest.raises(RejectedDocument):
        parse_document("b.rdf", DOC[:-30])
    with pytest.raises(RejectedDocument):
        parse_document("c.rdf", '<?xml version="1.0"?><!DOCTYPE rdf:RDF []>' + DOC.split("?>", 1)[1])


def test_rdfxml_job_scopes_blank_nodes_and_dedups(spark):
    docs = spark.createDataFrame([("a.rdf", DOC), ("b.rdf", DOC), ("bad.rdf", DOC[:50])],
                                 "ruta string, contenido string")
    triples, rejected = parse_rdfxml(docs)
    assert [r.ruta for r in rejected.collect()] == ["bad.rdf"]
    rows = triples.collect()
    one = len(parse_document("a.rdf", DOC))
    bnode_rows = [r for r in rows if r.s.startswith("_:") or r.o_kind == "bnode"]
    assert len(rows) == one + len(bnode_rows) // 2


NT = [
    ("f1", 1, "# comment"), ("f1", 2, ""),
    ("f1", 3, '<http://e/a> <http://e/p> "x\\ty\\u00e9\\"q" .'),
    ("f1", 4, '  <http://e/a> <http://e/p> "hola"@ES-co .  '),
    ("f1", 5, '_:b1 <http://e/p> "5"^^<http://www.w3.org/2001/XMLSchema#integer> .'),
    ("f1", 6, '<http://e/a> <http://e/p> "sin cierre .'),
    ("f1", 7, '<http://e/a> <http://e/p> <http://e/b>'),
    ("f2", 1, '_:b1 <http://e/p> <http://e/b> .'),
    ("f2", 2, '<http://e/a> <http://e/p> "hola"@es-co .'),
]


def test_ntriples_parse(spark):
    lines = spark.createDataFrame(NT, "archivo string, linea long, contenido string")
    triples, quarantine = rdf_text.parse_ntriples(lines)
    assert sorted((r.archivo, r.linea) for r in quarantine.collect()) == [("f1", 6), ("f1", 7)]
    rows = triples.distinct().collect()
    lit = [r for r in rows if r.o.startswith("x")][0]
    assert lit.o == 'x\tyé"q' and lit.o_type == T.XSD_STRING
    assert len([r for r in rows if r.o == "hola"]) == 1
    assert [r for r in rows if r.o == "hola"][0].o_lang == "es-co"
    blanks = {r.s for r in rows if r.s.startswith("_:")}
    assert len(blanks) == 2


def test_turtle_lines_read_back_as_ntriples(spark):
    lines = spark.createDataFrame(NT, "archivo string, linea long, contenido string")
    triples = rdf_text.parse_ntriples(lines)[0].distinct()
    out = rdf_text.turtle_lines(triples).withColumnRenamed("value", "contenido")
    back, bad = rdf_text.parse_ntriples(
        out.selectExpr("'same' AS archivo", "CAST(1 AS BIGINT) AS linea", "contenido"))
    assert bad.count() == 0
    strip = lambda df: sorted((r.p, r.o if r.o_kind != "bnode" else "", r.o_kind, r.o_type, r.o_lang)
                              for r in df.collect())
    assert strip(back.distinct()) == strip(triples)


CSV = [
    ("f.csv", 1, "tweet_id,usuario_id,texto,fecha_publicacion,likes,retweets,respuestas,idioma,pais,dispositivo,sentimiento,es_retweet,num_hashtags,longitud_texto"),
    ("f.csv", 2, 't1,u1,"say ""hi"", ok",2024-01-01 00:00:00,12, 7,1e3,es,CO,Web,positivo,True,0,12'),
    ("f.csv", 3, 't2,u2,,2024-01-01 00:00:00,+3,99999999999,"",es,CO,Web,positivo,True,0,1'),
    ("f.csv", 4, "t3,u3,too,few"),
    ("f.csv", 5, "   "),
    ("f.csv", 6, 't4,u4,"unclosed,2024,1,1,1,es,CO,Web,positivo,True,0,1,1'),
]


def test_csv_lines(spark):
    lines = spark.createDataFrame(CSV, "archivo string, linea long, contenido string")
    records, quarantine = parse_post_lines(lines)
    got = {r.tweet_id: r for r in records.collect()}
    assert set(got) == {"t1", "t2"}
    assert got["t1"].texto == 'say "hi", ok' and got["t1"].likes == 12
    assert got["t1"].retweets is None and got["t1"].respuestas is None
    assert got["t2"].texto is None and got["t2"].likes == 3 and got["t2"].retweets is None
    assert got["t2"].respuestas is None
    assert sorted(r.linea for r in quarantine.collect()) == [4, 6]


def test_ntriples_statements_at_the_edge_of_the_grammar(spark):
    good = ["<http://e/a><http://e/p><http://e/b>.", r"<http://e/\u00e9> <http://e/p> \"x\" .", "_:ñu <http://e/p> _:b.c .",
            r'<http://e/a> <http://e/p> "\U0001F600" .']
    bad = [r'<http://e/a> <http://e/p> "\U00110000" .', r'<http://e/a> <http://e/p> "\uD800" .', "<http://e/a> <http://e/p> .",
           '<http://e/a> <http://e/p> "x" .\n' + "<y"]
    lines = spark.createDataFrame([("f", k, t.replace('\\"', '"')) for k, t in enumerate(good + bad)],
                                  "archivo string, linea long, contenido string")
    triples, quarantine = rdf_text.parse_ntriples(lines)
    assert sorted(r.linea for r in quarantine.collect()) == [4, 5, 6, 7]
    assert {"http://e/é", "http://e/a"} <= {r.s for r in triples.collect()}
    assert "\U0001F600" in {r.o for r in triples.collect()}


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("98\n", "2024-01-02 03:04:05\n")], "n string, t string").select(
        T.valid_integer(F.col("n")).alias("n"), parse_post_time(F.col("t")).alias("t")).first()
    assert (row.n, row.t) == (False, None)


def described(body: str) -> set[tuple]:
    """(s, p, o) of a document with this body, made up for the test; properties of RDF itself by their short names."""
    head = (f'<r:RDF xmlns:r="{T.RDF}" xmlns:e="http://e/" xml:base="http://b/x/y?q#f">')
    return {tuple(v.replace(T.RDF, "") for v in t[:3]) for t in parse_document("d", head + body + "</r:RDF>")}


def test_rdfxml_unnamed_and_named_blank_nodes_differ():
    got = described('<e:A/><r:Description r:nodeID="g1"><e:p>1</e:p></r:Description>')
    assert len({s for s, _, _ in got}) == 2


@pytest.mark.parametrize("ref,iri", [("http://n/a#", "http://n/a#"), ("z?", "http://b/x/z?"), ("", "http://b/x/y?q"),
                                     ("#i", "http://b/x/y?q#i"), ("../k/./m", "http://b/k/m"), ("//h/p", "http://h/p"), ("..", "http://b/")])
def test_rdfxml_relative_references(ref, iri):
    assert described(f'<r:Description r:about="{ref}" e:p="1"/>') == {(iri, "http://e/p", "1")}


def test_rdfxml_containers_and_parse_types():
    s = "http://s/"
    assert described(f'<r:Description r:about="{s}"><e:p>0</e:p><r:li>1</r:li><r:li>2</r:li></r:Description>') == {
        (s, "http://e/p", "0"), (s, "_1", "1"), (s, "_2", "2")}
    got = described(f'<r:Description r:about="{s}"><e:p r:parseType="Collection"><r:Description r:about="a:1"/>'
                    f'<r:Description r:about="a:2"/></e:p></r:Description>')
    (first,) = [o for a, p, o in got if a == s]
    (second,) = [o for a, p, o in got if a == first and p == "rest"]
    assert {(first, "first", "a:1"), (second, "first", "a:2"), (second, "rest", "nil")} <= got and len(got) == 5
    assert described(f'<r:Description r:about="{s}"><e:p r:parseType="Literal">a &lt; <b>c</b>d</e:p></r:Description>') == {
        (s, "http://e/p", "a &lt; <b>c</b>d")}


def test_rdfxml_statements_with_an_id_and_attributes_beside_a_resource():
    got = described('<r:Description r:about="a:1"><e:p r:ID="i" r:resource="a:2" e:q="3"/></r:Description>')
    i = "http://b/x/y?q#i"
    assert got == {("a:1", "http://e/p", "a:2"), ("a:2", "http://e/q", "3"), (i, "type", "Statement"), (i, "subject", "a:1"),
                   (i, "predicate", "http://e/p"), (i, "object", "a:2")}


def test_rdfxml_nested_deeper_than_calls_may_be():
    assert len(described("<e:A><e:p>" * 5000 + "<e:A/>" + "</e:p></e:A>" * 5000)) == 10001


def test_xml_literals_keep_prefixes_and_may_be_deep():
    given = '<r:Description r:about="a:1"><e:p r:parseType="Literal">x <e:b q="1" e:z="2">c<d/>&amp;</e:b> y</e:p></r:Description>'
    assert described(given) == {("a:1", "http://e/p", 'x <e:b xmlns:e="http://e/" q="1" e:z="2">c<d></d>&amp;</e:b> y')}
    deep = "<b>" * 5000 + "</b>" * 5000
    assert described(f'<r:Description r:about="a:1"><e:p r:parseType="Literal">{deep}</e:p></r:Description>') == {("a:1", "http://e/p", deep)}


def test_lines_may_end_in_two_characters(spark):
    """A file with CR LF line ends gives what its copy with LF gives. The rows are made up."""
    out = io.StringIO(newline="")
    write = csv.writer(out)  # ends lines in CR LF
    write.writerow(posts_csv.FIELDS)
    write.writerow(["t1", "u1", 'a "b", c', "2024-01-07 20:53:45", 1, 2, 3, "es", "CO", "Web", "neutro", "False", 0, 4])
    write.writerow(["t2", "u1", "5'6\" tall", "2024-01-07 20:53:45", 1, 2, 3, "es", "CO", "Web", "neutro", "False", 0, 40])
    bare = ["t3", "u1", "5'6\" tall", *["1"] * 11]  # a quote inside a bare field
    text = out.getvalue() + ",".join(bare) + "\r\n"
    found = []
    for content in (text, text.replace("\r\n", "\n")):
        lines = spark.createDataFrame([("f", k + 1, x) for k, x in enumerate(content.split("\n")[:-1])], "archivo string, linea long, contenido string")
        records, quarantine = posts_csv.parse_post_lines(lines)
        assert quarantine.count() == 0
        found.append(sorted(tuple(r)[2:] for r in records.collect()))
    assert found[0] == found[1] and [(r[0], r[2], r[-1]) for r in found[0]] == [("t1", 'a "b", c', 4), ("t2", "5'6\" tall", 40), ("t3", "5'6\" tall", 1)]
    nt = ['<s:1> <p:1> "a" .', "# note", "", "<s:1> <p:1> <o:1> . "]
    plain, ended = (spark.createDataFrame([("f", k, x + end) for k, x in enumerate(nt)], "archivo string, linea long, contenido string") for end in ("", "\r"))
    (a, bad_a), (b, bad_b) = rdf_text.parse_ntriples(plain), rdf_text.parse_ntriples(ended)
    assert sorted(a.collect()) == sorted(b.collect()) and a.count() == 2 and bad_a.count() == bad_b.count() == 0


def test_a_line_is_matched_once(spark):
    lines = spark.createDataFrame([("f", 1, r'<a> <b> "\t" .')], "archivo string, linea long, contenido string")
    triples, _ = rdf_text.parse_ntriples(lines)
    assert [r.o for r in triples.collect()] == ["\t"]
    plan = triples._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"[ \t]*\.[ \t]*(?:#.*)?\z") == 2  # for lines with an escape, and for others
