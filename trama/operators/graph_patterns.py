"""Graph patterns over a triples table.

The table may hold statements more than once: solutions count each once.

A triple pattern has a subject, predicate and object, each a variable
(``Var('f')``) or a constant (``IRI(...)``, ``Lit(...)``). Matching one
pattern is a filtered scan of the triples table: constants become filters that
reach the Parquet scan, variables become struct columns. Patterns that describe
one subject need one scan together: its statements are grouped and then
expanded to solutions. Other patterns combine with equi-joins on their shared
variables, optional parts with left joins, and the result is a solutions table
with one column per variable.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T


@dataclass(frozen=True)
class Var:
    name: str


@dataclass(frozen=True)
class IRI:
    value: str


@dataclass(frozen=True)
class Lit:
    value: str
    dtype: str = T.XSD_STRING
    lang: str = ""


def as_set(triples: DataFrame) -> DataFrame:
    """The graph as a set: tags lower-cased, repeated rows collapsed."""
    return triples.select("s", "p", "o", "o_kind", "o_type",
                          F.lower("o_lang").alias("o_lang")).distinct()


def _object_filter(o) -> Column:
    if isinstance(o, IRI):
        return (F.col("o") == o.value) & (F.col("o_kind") == "iri")
    lang = o.lang.lower()
    dtype = T.RDF_LANGSTRING if lang else o.dtype
    return ((F.col("o") == o.value) & (F.col("o_kind") == "literal")
            & (F.col("o_type") == dtype) & (F.col("o_lang") == lang))


#: Stored graphs may be laid out by this column, the predicate's group; patterns then read the groups of their predicates only.
GROUP, GROUPS = "grupo", 64


def with_group(triples: DataFrame) -> DataFrame:
    """Add the column that a graph is laid out by."""
    return triples.withColumn(GROUP, (F.crc32(F.col("p").cast("binary")) % GROUPS).cast("int"))


def of_predicates(g: DataFrame, *predicates: IRI) -> DataFrame:
    """The statements with one of these predicates."""
    g = g.filter(F.col("p").isin([p.value for p in predicates]))
    return g.filter(F.col(GROUP).isin(sorted({zlib.crc32(p.value.encode()) % GROUPS for p in predicates}))) if GROUP in g.columns else g


def match(g: DataFrame, s, p, o) -> DataFrame:
    """Solutions of one triple pattern."""
    cond = F.lit(True)
    if isinstance(s, IRI):
        cond = cond & (F.col("s") == s.value)
    if isinstance(p, IRI):
        g = of_predicates(g, p)
    if not isinstance(o, Var):
        cond = cond & _object_filter(o)
    cols: dict[str, Column] = {}
    if isinstance(s, Var):
        cols[s.name] = T.subject_term(F.col("s"))
    if isinstance(p, Var):
        cols.setdefault(p.name, T.iri_term(F.col("p")))
    if isinstance(o, Var):
        if o.name in cols:
            cond = cond & (cols[o.name] == T.object_term())
        else:
            cols[o.name] = T.object_term()
    return g.filter(cond).select(*[c.alias(n) for n, c in cols.items()]).distinct()


def star(g: DataFrame, *patterns) -> DataFrame:
    """Solutions of patterns with the same subject variable, constant predicates and different object variables.

    The graph is scanned once. A subject's values for these predicates are
    gathered in one row before they are combined, so this is for properties
    of which one subject has thousands of values at most; join() the match()
    of others.
    """
    wanted = [(F.col("p") == p.value) & (F.lit(True) if isinstance(o, Var) else _object_filter(o)) for _, p, o in patterns]
    found = of_predicates(g, *(p for _, p, _ in patterns)).filter(reduce(operator.or_, wanted))
    subjects = found.groupBy("s").agg(*[F.collect_set(F.when(w, T.object_term())).alias(f"_{k}") for k, w in enumerate(wanted)])
    rows = subjects.filter(reduce(operator.and_, [F.size(f"_{k}") > 0 for k in range(len(patterns))]))
    for k, (_, _, o) in enumerate(patterns):
        if isinstance(o, Var):
            rows = rows.withColumn(f"_{k}", F.explode(f"_{k}"))
    return rows.select(T.subject_term(F.col("s")).alias(patterns[0][0].name),
                       *[F.col(f"_{k}").alias(o.name) for k, (_, _, o) in enumerate(patterns) if isinstance(o, Var)])


def join(*solutions: DataFrame, how: str = "inner") -> DataFrame:
    """Join solution tables on their shared variables, left to right.

    A variable that may be unbound, because it comes from an optional part,
    agrees with any value and takes it. Two tables need a shared variable that
    both always bind; else each row would meet all others.
    """
    out = solutions[0]
    for nxt in solutions[1:]:
        shared = [c for c in out.columns if c in nxt.columns]
        firm = [c for c in shared if not out.schema[c].nullable and not nxt.schema[c].nullable]
        if not firm:
            raise ValueError(f"{nxt.columns} share no variable with {out.columns} that is always bound")
        loose = [c for c in shared if c not in firm]
        if not loose:
            out = out.join(nxt, firm, how)
            continue
        right = nxt.select(*[F.col(c).alias(f"_{c}" if c in shared else c) for c in nxt.columns])
        agree = [F.col(c) == F.col(f"_{c}") for c in firm]
        agree += [F.col(c).isNull() | F.col(f"_{c}").isNull() | (F.col(c) == F.col(f"_{c}")) for c in loose]
        out = out.join(right, reduce(operator.and_, agree), how).select(
            *[F.coalesce(c, f"_{c}").alias(c) if c in loose else c for c in out.columns], *[c for c in nxt.columns if c not in shared])
    return out


def bgp(g: DataFrame, *patterns) -> DataFrame:
    """A basic graph pattern: all patterns joined on shared variables.

    Each pattern shares a variable with an earlier one. Patterns of one
    subject are read together.
    """
    groups: list[list[tuple]] = []
    for pattern in patterns:
        s, p, o = pattern
        for group in groups:
            names = [s.name if isinstance(s, Var) else None, *(x.name for _, _, x in group if isinstance(x, Var))]
            if isinstance(s, Var) and group[0][0] == s and isinstance(p, IRI) and isinstance(group[0][1], IRI) and not (isinstance(o, Var) and o.name in names):
                group.append(pattern)
                break
        else:
            groups.append([pattern])
    return join(*[star(g, *group) if len(group) > 1 else match(g, *group[0]) for group in groups])


def optional(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keep every left solution; extend it with each compatible right one.

    The right side may hold optional parts of its own.
    """
    return join(left, right, how="left")


def exists(solutions: DataFrame) -> DataFrame:
    """One row: whether any solution exists (stops at the first one)."""
    return solutions.limit(1).agg((F.count(F.lit(1)) > 0).alias("existe"))


def union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union aligned by variable name; missing variables are unbound."""
    return a.unionByName(b, allowMissingColumns=True)


def construct(solutions: DataFrame, template: list[tuple]) -> DataFrame:
    """Fill each template triple from each solution; return the set.

    Template items are Var, IRI or Lit. Triples with an unbound term, a
    literal subject or a non-IRI predicate are skipped.
    """
    def as_term(x) -> Column:
        if isinstance(x, Var):
            return F.col(x.name)
        if isinstance(x, IRI):
            return T.iri_term(F.lit(x.value))
        lang = x.lang.lower()
        return T.term(F.lit(x.value), F.lit("literal"),
                      F.lit(T.RDF_LANGSTRING if lang else x.dtype), F.lit(lang))

    rows = [F.struct(as_term(s).alias("s"), as_term(p).alias("p"), as_term(o).alias("o"))
            for s, p, o in template]
    built = solutions.select(F.inline(F.array(*rows)))
    ok = (F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()
          & (F.col("s.kind") != "literal") & (F.col("p.kind") == "iri"))
    return built.filter(ok).select(
        F.col("s.value").alias("s"), F.col("p.value").alias("p"),
        F.col("o.value").alias("o"), F.col("o.kind").alias("o_kind"),
        F.col("o.dtype").alias("o_type"), F.col("o.lang").alias("o_lang")).distinct()


def describe(g: DataFrame, resources: DataFrame, column: str = "s") -> DataFrame:
    """Every triple whose subject is one of the given resources."""
    return g.join(resources.select(F.col(column).alias("s")).distinct(), "s", "left_semi")


def aggregate_or_default(solutions: DataFrame, value: Column) -> tuple[Column, Column]:
    """(count, mean) that read 0 over no solutions and NULL on an ill value."""
    n = F.count(F.lit(1))
    bad = F.count(F.when(value.isNull(), 1))
    mean = F.when(n == 0, F.lit(0.0)).when(bad > 0, F.lit(None)).otherwise(F.avg(value))
    return n, mean
