"""Line-based RDF text: N-Triples in, Turtle / N-Triples lines out.

Parsing is a regular expression evaluated inside the JVM on every line, so
huge dumps split across tasks like any text table. Only literals that carry a
backslash escape go through a vectorized Python function to be decoded.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from trama.functions import rdf_terms as T

# A character by its number: neither a surrogate nor beyond the last code point.
_NUMBERED = (r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}"
             r"|\\U(?!0000[dD][89a-fA-F])00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4}")
_IRI = r'<((?:[^<>"{}|^`\\\x00-\x20]++|' + _NUMBERED + r')*+)>'
_BNODE = r"_:([\p{L}\p{N}_:](?:[\p{L}\p{N}\p{M}_:.·\-]*[\p{L}\p{N}\p{M}_:·\-])?)"
# A literal: escapes or runs of plain characters, taken possessively so the
# matcher does not recurse once per character on long texts.
_LITERAL = (r'"((?:[^"\\\n\r]++|\\[tbnrf"\'\\]|' + _NUMBERED + r')*+)"'
            r"(?:@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)|\^\^" + _IRI + r")?")
# One statement: subject, predicate, object, final dot, optional comment.
STATEMENT = (r"^(?:" + _IRI + "|" + _BNODE + r")[ \t]*" + _IRI + r"[ \t]*(?:"
             + _IRI + "|" + _BNODE + "|" + _LITERAL + r")[ \t]*\.[ \t]*(?:#.*)?\z")
# What the groups of STATEMENT hold, in order.
GROUPS = ["s_iri", "s_bnode", "p", "o_iri", "o_bnode", "lit", "lang", "dtype"]

_ESCAPE = re.compile(r'\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))')
_SIMPLE = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _unescape_one(text: str) -> str:
    def sub(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            return chr(int(m.group(1) or m.group(2), 16))
        return _SIMPLE.get(m.group(3), m.group(0))
    return _ESCAPE.sub(sub, text)


@pandas_udf(StringType())
def unescape_literal(texts: pd.Series) -> pd.Series:
    """Decode N-Triples string escapes (\\t, \\n, \\", \\uXXXX, ...)."""
    return texts.map(lambda v: None if v is None else _unescape_one(v))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs, and the carriage return that a line end of two characters leaves."""
    return F.btrim(F.regexp_replace(c, r"\r\z", ""), F.lit(" \t"))


def scoped_bnode(label: Column, scope: Column) -> Column:
    """A blank-node label unique to its scope (file or document)."""
    return F.concat(F.lit("_:"), F.substring(F.sha2(scope, 256), 1, 16), F.lit("x"), label)


def parse_ntriples(lines: DataFrame, scope_col: str = "archivo",
                   line_col: str = "linea", text_col: str = "contenido"):
    """Parse N-Triples lines; returns (triples, quarantine).

    Lines may have ended in LF or CR LF. Blank lines and comment lines are skipped. Every other line must be one
    statement, else it is quarantined with its scope and line number. Blank
    nodes are renamed per scope, so equal labels in two files differ.
    Triples come back as a bag; call distinct() for the set.
    """
    line = strip_blanks(F.col(text_col))
    content = lines.select(scope_col, line_col, line.alias("_l")).filter((F.col("_l") != "") & ~F.col("_l").startswith("#"))
    # One match gives all groups: no statement holds a line feed, so that can separate them.
    groups = F.split(F.regexp_replace("_l", STATEMENT, "\n".join(f"${k}" for k in range(1, len(GROUPS) + 1))), "\n", -1)
    # As the only element of an array that is unpacked they are found once; else each filter below would match again.
    matched = content.select("*", F.explode(F.array(F.when(~F.col("_l").contains("\n"), groups))).alias("_g"))
    ok = F.coalesce(F.size("_g") == len(GROUPS), F.lit(False))
    quarantine = matched.filter(~ok).select(scope_col, line_col, F.col("_l").alias(text_col))
    scope = F.col(scope_col)
    parsed = matched.filter(ok).select(scope_col, "_l", *(F.get("_g", F.lit(k)).alias(name) for k, name in enumerate(GROUPS)))
    typed = parsed.withColumn("_l_kind", F.when(F.col("o_iri") != "", "iri")
                              .when(F.col("o_bnode") != "", "bnode").otherwise("literal"))
    parts = ["s_iri", "p", "o_iri", "lit", "dtype"]
    has_escape = F.col("_l").contains("\\")
    plain = typed.filter(~has_escape)
    escaped = typed.filter(has_escape).withColumns({c: unescape_literal(F.col(c)) for c in parts})
    both = plain.unionByName(escaped)
    triples = both.select(
        F.when(F.col("s_bnode") != "", scoped_bnode(F.col("s_bnode"), scope))
        .otherwise(F.col("s_iri")).alias("s"),
        "p",
        F.when(F.col("_l_kind") == "iri", F.col("o_iri"))
        .when(F.col("_l_kind") == "bnode", scoped_bnode(F.col("o_bnode"), scope))
        .otherwise(F.col("lit")).alias("o"),
        F.col("_l_kind").alias("o_kind"),
        F.when(F.col("_l_kind") != "literal", F.lit(""))
        .when(F.col("lang") != "", F.lit(T.RDF_LANGSTRING))
        .when(F.col("dtype") != "", F.col("dtype"))
        .otherwise(F.lit(T.XSD_STRING)).alias("o_type"),
        F.when(F.col("_l_kind") == "literal", F.lower("lang")).otherwise(F.lit("")).alias("o_lang"))
    return triples, quarantine


def _escape_literal(c: Column) -> Column:
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def _escape_iri(c: Column) -> Column:
    """Characters that an IRI may only hold as escapes."""
    bad = r'[<>"{}|^`\\\x00-\x20]'
    each = F.transform(F.split(c, ""), lambda x: F.when(
        x.rlike(bad), F.concat(F.lit("\\u00"), F.lpad(F.hex(F.ascii(x)), 2, "0"))).otherwise(x))
    return F.when(c.rlike(bad), F.array_join(each, "")).otherwise(c)


def _bnode_text(c: Column) -> Column:
    """A stored blank node as it is, or spelled in hexadecimal digits if its label can't be written."""
    return F.when(c.rlike("^" + _BNODE + r"\z") & ~c.startswith("_:u-"), c).otherwise(
        F.concat(F.lit("_:u-"), F.hex(F.substring(c, 3, 1 << 30))))


def term_text(value: Column, kind: Column, dtype: Column, lang: Column) -> Column:
    """A term as written in Turtle / N-Triples with full IRIs."""
    literal = F.concat(F.lit('"'), _escape_literal(value), F.lit('"'),
                       F.when(lang != "", F.concat(F.lit("@"), lang))
                       .when(dtype == T.XSD_STRING, F.lit(""))
                       .otherwise(F.concat(F.lit("^^<"), _escape_iri(dtype), F.lit(">"))))
    return (F.when(kind == "iri", F.concat(F.lit("<"), _escape_iri(value), F.lit(">")))
            .when(kind == "bnode", _bnode_text(value)).otherwise(literal))


def turtle_lines(triples: DataFrame) -> DataFrame:
    """One line per distinct triple: 'subject predicate object .'.

    No prefixes are used, so every file of lines is valid on its own (and is
    also valid N-Triples).
    """
    s = F.col("s")
    subj = F.when(s.startswith("_:"), _bnode_text(s)).otherwise(F.concat(F.lit("<"), _escape_iri(s), F.lit(">")))
    obj = term_text(F.col("o"), F.col("o_kind"), F.col("o_type"), F.col("o_lang"))
    line = F.concat_ws(" ", subj, F.concat(F.lit("<"), _escape_iri(F.col("p")), F.lit(">")), obj, F.lit("."))
    return triples.select(line.alias("value")).distinct()
