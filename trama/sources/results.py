"""How results are written for other tools."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T

#: CSV that keeps every text as it is: edge spaces, quotes, backslashes and line
#: breaks. Empty text is written as "" and NULL as nothing.
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
             "quote": '"', "multiLine": "true", "dateFormat": "yyyy-MM-dd"}

#: To read such files: Spark would take empty text for NULL, if NULL weren't given a text that no file holds.
EXACT_CSV_READ = EXACT_CSV | {"nullValue": "\x00"}


def write_report(spark: SparkSession, dest: str, **figures: float) -> None:
    """Write figures about a job's output as a small table (medida, valor) beside it, at <dest>_informe."""
    rows = [(name, float(value)) for name, value in figures.items()]
    spark.createDataFrame(rows, "medida string, valor double").coalesce(1).write.mode("overwrite").json(f"{dest.rstrip('/')}_informe")


# Characters that XML 1.0 can't hold, not even as references.
_NO_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# "&" first: the others bring new ones. Line breaks and tabs would not all survive as they are.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}


def _escaped(text: Column) -> Column:
    text = F.regexp_replace(text, _NO_XML, "\ufffd")
    for plain, written in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _binding(name: str) -> Column:
    """The XML of one variable's term; nothing if it is unbound."""
    t = F.col(f"`{name}`")
    value, kind, dtype, lang = _escaped(T.text(t)), t["kind"], t["dtype"], T.lang(t)
    mark = (F.when(lang != "", F.concat(F.lit(' xml:lang="'), _escaped(lang), F.lit('"')))
            .when(dtype.isin("", T.XSD_STRING), "").otherwise(F.concat(F.lit(' datatype="'), _escaped(dtype), F.lit('"'))))
    term = (F.when(kind == "iri", F.concat(F.lit("<uri>"), value, F.lit("</uri>")))
            .when(kind == "bnode", F.concat(F.lit("<bnode>"), F.substring(value, 3, 1 << 30), F.lit("</bnode>")))
            .otherwise(F.concat(F.lit("<literal"), mark, F.lit(">"), value, F.lit("</literal>"))))
    return F.coalesce(F.concat(F.lit(f'<binding name="{name}">'), term, F.lit("</binding>")), F.lit(""))


def write_results_xml(solutions: DataFrame, path: str) -> None:
    """Overwrite solutions (a term for each variable) in the W3C SPARQL Query Results XML Format.

    Each file is a complete document with a part of the solutions, one on each
    line; there is a file even if there are no solutions.
    """
    start = ['<?xml version="1.0" encoding="UTF-8"?>', '<sparql xmlns="http://www.w3.org/2005/sparql-results#">',
             "<head>" + "".join(f'<variable name="{c}"/>' for c in solutions.columns) + "</head>", "<results>"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(texts: list[str]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(texts, pa.string())], ["value"])

        yield lines(start)
        for batch in batches:
            yield batch.filter(batch["value"].is_valid())
        yield lines(["</results>", "</sparql>"])

    results = solutions.select(F.concat(F.lit("<result>"), *map(_binding, solutions.columns), F.lit("</result>")).alias("value"))
    none = solutions.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast("string").alias("value"))
    # One task writes one file.
    results.union(none).mapInArrow(documents, "value string").write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_results_xml(spark: SparkSession, path: str, variables: list[str]) -> DataFrame:
    """The solutions that write_results_xml wrote."""
    line = F.col("value")

    def term(name: str) -> Column:
        whole = (f'<binding name="{name}">(?:<(uri|bnode)>([^<]*)</[a-z]+>|<literal(?: xml:lang="([^"]*)"| datatype="([^"]*)")?>([^<]*)</literal>)</binding>')
        tag, node, lang, dtype, text = (_unescaped(F.regexp_extract(line, whole, k)) for k in range(1, 6))
        kind = F.when(tag == "uri", "iri").when(tag == "bnode", "bnode").otherwise("literal")
        value = F.when(tag == "", text).when(tag == "bnode", F.concat(F.lit("_:"), node)).otherwise(node)
        dtype = F.when(tag != "", "").when(lang != "", T.RDF_LANGSTRING).when(dtype == "", T.XSD_STRING).otherwise(dtype)
        return F.when(line.contains(f'<binding name="{name}">'), T.term(value, kind, dtype, lang)).alias(name)

    return spark.read.text(path).filter(line.startswith("<result>")).select(*map(term, variables))
