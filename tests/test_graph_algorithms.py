"""Iterative graph jobs against brute-force answers on small graphs built here."""

import itertools

import numpy as np

from trama.operators import graph_algorithms as algo
from trama.operators.graph_patterns import IRI, Lit, Var, as_set, bgp, exists, match, optional


def test_transitive_closure_with_cycle(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.src, r.dst) for r in algo.transitive_closure(df).collect()}
    reach = set(edges)
    while True:
        more = {(a, d) for a, b in reach for c, d in reach if b == c} | reach
        if more == reach:
            break
        reach = more
    assert got == reach
    starts = spark.createDataFrame([("c",), ("c",), ("d",), (None,)], "src string")
    assert {(r.src, r.dst) for r in algo.transitive_closure(df, starts=starts).collect()} == {p for p in reach if p[0] == "c"}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "d"), ("d", "a")]
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    out = {v: [d for s, d in edges if s == v] for v in nodes}
    r = np.full(n, 1 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        for v in nodes:
            for d in out[v]:
                new[idx[d]] += 0.85 * r[idx[v]] / len(out[v])
        new += 0.85 * dangling / n
        r = new
    got = algo.pagerank(spark.createDataFrame(edges, "src string, dst string"),
                        spark.createDataFrame([(v,) for v in nodes], "node string")).collect()
    assert abs(sum(x.rank for x in got) - 1) < 1e-9
    for row in got:
        assert abs(row.rank - r[idx[row.node]]) / r[idx[row.node]] < 1e-4


def test_bipartite_components_match_union_find(spark):
    cast = [("f1", "A"), ("f1", "B"), ("f2", "B"), ("f2", "C"), ("f3", "D"), ("f4", "E"),
            ("f4", "F"), ("f5", "F"), ("f5", "A"), ("f6", "G")]
    got = {r.actor: r.component for r in algo.bipartite_components(
        spark.createDataFrame(cast, "film string, actor string"), "film", "actor").collect()}
    parent = {a: a for _, a in cast}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for f in {f for f, _ in cast}:
        members = [a for g, a in cast if g == f]
        for a, b in itertools.combinations(members, 2):
            parent[find(a)] = find(b)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    expected = {a: min(members) for members in groups.values() for a in members}
    assert got == expected


def test_patterns_terms_and_optional(spark):
    # a tiny made-up graph: a tagged label must not match a plain one
    rows = [("f", "p", "Thriller", "literal", "http://www.w3.org/2001/XMLSchema#string", ""),
            ("f", "p", "Thriller", "literal", "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "ES"),
            ("f", "q", "g", "iri", "", ""), ("g", "r", "x", "literal", "http://www.w3.org/2001/XMLSchema#string", ""),
            ("h", "q", "g2", "iri", "", "")]
    g = as_set(spark.createDataFrame(rows * 2, "s string, p string, o string, o_kind string, o_type string, o_lang string"))
    assert g.count() == 5
    assert match(g, Var("s"), IRI("p"), Lit("Thriller")).count() == 1
    assert match(g, Var("s"), IRI("p"), Lit("Thriller", lang="es")).count() == 1
    sol = optional(match(g, Var("s"), IRI("q"), Var("o")), match(g, Var("o"), IRI("r"), Var("v")))
    assert sorted((r.s.value, r.v.value if r.v else None) for r in sol.collect()) == [("f", "x"), ("h", None)]
    assert exists(bgp(g, (Var("s"), IRI("q"), Var("o")), (Var("o"), IRI("r"), Var("v")))).first()[0]
    assert not exists(match(g, Var("s"), IRI("zzz"), Var("o"))).first()[0]
