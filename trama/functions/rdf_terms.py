"""RDF terms as Spark columns.

A stored triple is six strings: s, p, o, o_kind ('iri', 'bnode', 'literal'),
o_type (datatype IRI, '' for IRIs and blank nodes) and o_lang (language tag,
'' when none). In a solutions table each variable is one struct column
``struct<value, kind, dtype, lang>``; a NULL struct means unbound. Two terms
are equal only when all four fields agree, which plain struct equality gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces used by the catalogue and the post graph.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DC = "http://purl.org/dc/elements/1.1/"
SCHEMA = "https://schema.org/"
CINE = "http://example.org/cine#"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_FLOAT = XSD + "float"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_GYEAR = XSD + "gYear"
XSD_DATETIME = XSD + "dateTime"

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_type", "o_lang"]

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_SHAPE = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?INF|NaN)\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
GYEAR_SHAPE = r"^[0-9]{4}\z"


def term(value: Column, kind: Column, dtype: Column, lang: Column) -> Column:
    return F.struct(value.alias("value"), kind.alias("kind"),
                    dtype.alias("dtype"), lang.alias("lang"))


def node_kind(value: Column) -> Column:
    return F.when(value.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def subject_term(s: Column) -> Column:
    return term(s, node_kind(s), F.lit(""), F.lit(""))


def iri_term(value: Column) -> Column:
    return term(value, F.lit("iri"), F.lit(""), F.lit(""))


def object_term() -> Column:
    return term(F.col("o"), F.col("o_kind"), F.col("o_type"), F.col("o_lang"))


def text(t: Column) -> Column:
    """Lexical text of a term (a literal's tag is dropped)."""
    return t.getField("value")


def is_literal(t: Column) -> Column:
    return t.getField("kind") == "literal"


def is_iri(t: Column) -> Column:
    return t.getField("kind") == "iri"


def lang(t: Column) -> Column:
    return t.getField("lang")


def valid_integer(value: Column) -> Column:
    return value.rlike(INTEGER_SHAPE)


def as_integer(t: Column) -> Column:
    """xsd:integer value as long; NULL when ill-typed or beyond 64 bits."""
    v = t.getField("value")
    ok = (t.getField("dtype") == XSD_INTEGER) & is_literal(t) & valid_integer(v)
    return F.when(ok, v.try_cast("long"))


def as_decimal(t: Column) -> Column:
    """The exact value of an integer or decimal, to ten places; NULL for other terms."""
    v, dtype = t.getField("value"), t.getField("dtype")
    ok = ((dtype == XSD_INTEGER) & valid_integer(v)) | ((dtype == XSD_DECIMAL) & v.rlike(DECIMAL_SHAPE))
    return F.when(is_literal(t) & ok, v.try_cast("decimal(38,10)"))


def as_double(t: Column) -> Column:
    """The value of a number of any type as a double; NULL for other terms."""
    v, dtype = t.getField("value"), t.getField("dtype")
    ok = (((dtype == XSD_INTEGER) & valid_integer(v)) | ((dtype == XSD_DECIMAL) & v.rlike(DECIMAL_SHAPE))
          | (dtype.isin(XSD_DOUBLE, XSD_FLOAT) & v.rlike(DOUBLE_SHAPE)))
    return F.when(is_literal(t) & ok, v.try_cast("double"))


def number(text: str, dtype: str = XSD_DECIMAL) -> Column:
    """A constant to compare numbers with."""
    return term(F.lit(text), F.lit("literal"), F.lit(dtype), F.lit(""))


def compared(a: Column, b: Column) -> Column:
    """-1, 0 or 1 as number a is less than, equal to or greater than b, whatever their types; NULL if either is none.

    Integers and decimals are compared exactly, a double with others as doubles.
    """
    def sign(x: Column, y: Column) -> Column:
        return F.when(x < y, -1).when(x > y, 1).when(x == y, 0)

    return F.coalesce(sign(as_decimal(a), as_decimal(b)), F.when(~F.isnan(as_double(a)) & ~F.isnan(as_double(b)), sign(as_double(a), as_double(b))))


def in_order(t: Column, ascending: bool = True) -> list[Column]:
    """Sort keys that put numbers of all types in order of value, other terms last."""
    return [c.asc_nulls_last() if ascending else c.desc_nulls_last() for c in (as_double(t), as_decimal(t))]


def as_year(t: Column) -> Column:
    """An xsd:gYear of four digits as an integer."""
    v = t.getField("value")
    return F.when((t.getField("dtype") == XSD_GYEAR) & is_literal(t) & v.rlike(GYEAR_SHAPE), v.try_cast("int"))


def as_boolean(t: Column) -> Column:
    """xsd:boolean value; only 'true', '1', 'false' and '0' are valid."""
    v = t.getField("value")
    typed = (t.getField("dtype") == XSD_BOOLEAN) & is_literal(t)
    return (F.when(typed & v.isin("true", "1"), F.lit(True))
            .when(typed & v.isin("false", "0"), F.lit(False)))


def parse_date_text(v: Column) -> Column:
    return F.when(v.rlike(DATE_SHAPE), F.try_to_date(v, "yyyy-MM-dd"))


def as_date(t: Column) -> Column:
    """xsd:date 'YYYY-MM-DD' naming a real date; NULL otherwise."""
    typed = (t.getField("dtype") == XSD_DATE) & is_literal(t)
    return F.when(typed, parse_date_text(t.getField("value")))


def literal_is_valid(value: Column, dtype: Column) -> Column:
    """Whether a literal's text is a valid value of its datatype.

    Only integer, boolean, date and gYear are checked; others count as valid.
    """
    return (F.when(dtype == XSD_INTEGER, valid_integer(value))
            .when(dtype == XSD_BOOLEAN, value.isin("true", "false", "1", "0"))
            .when(dtype == XSD_DATE, parse_date_text(value).isNotNull())
            .when(dtype == XSD_GYEAR, value.rlike(GYEAR_SHAPE))
            .otherwise(F.lit(True)))


def unbound_label(c: Column, label: str = "(no registrada)") -> Column:
    """Text for display, with a label in place of an unbound value."""
    return F.coalesce(c, F.lit(label))
