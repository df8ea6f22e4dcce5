"""Parse landing CSV lines into typed post records.

Lines arrive as a table (file, line number, text). Splitting, unquoting and
typing are column expressions, so the work runs in the JVM and spreads over
tasks like any other scan. A record with the wrong number of fields, or with
broken quoting, is set aside with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ["tweet_id", "usuario_id", "texto", "fecha_publicacion", "likes", "retweets",
          "respuestas", "idioma", "pais", "dispositivo", "sentimiento", "es_retweet",
          "num_hashtags", "longitud_texto"]
INT_FIELDS = {"likes", "retweets", "respuestas", "num_hashtags", "longitud_texto"}

# One field: quoted (doubled quotes inside), or bare and then not beginning with
# a quote. Possessive quantifiers keep Java's matcher from recursing once per
# character on long texts.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?+)'
# A whole well-formed record: fields separated by commas.
RECORD = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"
# Each field followed by its comma (a comma is appended to the line).
FIELD_AND_COMMA = "(" + _FIELD + "),"
INT_TEXT = r"^[+-]?[0-9]+\z"


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner ones; empty gives NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def int32(text: Column) -> Column:
    """Integer field: NULL unless an optional sign and digits within 32 bits."""
    wide = F.when(text.rlike(INT_TEXT), text.try_cast("decimal(38,0)"))
    return F.when((wide >= -2147483648) & (wide <= 2147483647), wide.cast("int"))


def parse_post_lines(lines: DataFrame, file_col: str = "archivo", line_col: str = "linea",
                     text_col: str = "contenido"):
    """Returns (records, quarantine) from raw CSV lines.

    Line 1 of every file is its header and blank lines are skipped; lines without a number are no header.
    Lines may have ended in LF or CR LF: one carriage return at the end is no part of the record.
    """
    lines = lines.withColumn(text_col, F.regexp_replace(text_col, r"\r\z", ""))
    body = lines.filter(F.coalesce(F.col(line_col) != 1, F.lit(True)) & (F.trim(F.col(text_col)) != ""))
    parts = F.regexp_extract_all(F.concat(F.col(text_col), F.lit(",")), F.lit(FIELD_AND_COMMA), 1)
    staged = body.select(file_col, line_col, text_col, parts.alias("_f"))
    ok = F.col(text_col).rlike(RECORD) & (F.size("_f") == len(FIELDS))
    quarantine = staged.filter(~ok).select(file_col, line_col, text_col)
    cols = []
    for i, name in enumerate(FIELDS):
        value = unquote(F.get("_f", F.lit(i)))
        cols.append((int32(value) if name in INT_FIELDS else value).alias(name))
    records = staged.filter(ok).select(file_col, line_col, *cols)
    return records, quarantine


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all CSV files below a folder (archivo, linea, contenido), without each file's header.

    linea is NULL: large files are read by many tasks, which don't know how
    many lines lie before theirs. Records are taken apart later, so here a
    line is one field: the reader's separator is one that no text holds.
    """
    lines = spark.read.schema("contenido string").csv(
        folder, header=True, sep="\x01\x02\x03", quote="", escape="", lineSep="\n", recursiveFileLookup=True,
        pathGlobFilter="*.csv", maxCharsPerColumn=-1)
    return lines.select(F.col("_metadata.file_path").alias("archivo"), F.lit(None).cast("long").alias("linea"), "contenido")
