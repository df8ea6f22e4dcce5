"""Graphs and posts in files: loading folders of RDF/XML, N-Triples and CSV files, and graph backups.

Files are read where they lie, in parallel; a missing folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.operators.posts_cleaning import clean_posts
from trama.plans.films_catalogue import graph
from trama.session import fresh_work_dir
from trama.sources import posts_csv, rdf_text, rdfxml
from trama.sources.tables import use_utc

FILE = "_metadata.file_path"


def load_graph_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The set of triples of all .rdf and .nt files below a folder.

    Broken documents and malformed lines are written to ``quarantine`` below
    out_dir with their file, the triples to ``triples``. A blank node belongs
    to its file.
    """
    dest = out_dir or fresh_work_dir(spark, "graph_files")
    files = spark.read.option("recursiveFileLookup", "true")
    docs = files.text(folder, wholetext=True, pathGlobFilter="*.rdf").select(F.col(FILE).alias("ruta"), F.col("value").alias("contenido"))
    lines = files.text(folder, lineSep="\n", pathGlobFilter="*.nt").select(
        F.col(FILE).alias("archivo"), F.lit(None).cast("long").alias("linea"), F.col("value").alias("contenido"))
    stated, rejected = rdfxml.parse_rdfxml(docs)
    parsed, malformed = rdf_text.parse_ntriples(lines)
    (rejected.select(F.col("ruta").alias("archivo"), "motivo")
     .unionByName(malformed.select("archivo", F.col("contenido").alias("motivo")))
     .write.mode("overwrite").parquet(f"{dest}/quarantine"))
    stated.unionByName(parsed).distinct().write.mode("overwrite").parquet(f"{dest}/triples")
    return spark.read.parquet(f"{dest}/triples")


def load_post_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The clean posts of all CSV files below a folder; malformed records go to ``quarantine`` below out_dir."""
    use_utc(spark)
    dest = out_dir or fresh_work_dir(spark, "post_files")
    records, malformed = posts_csv.parse_post_lines(posts_csv.read_lines(spark, folder))
    malformed.select("archivo", "contenido").write.mode("overwrite").parquet(f"{dest}/quarantine")
    return clean_posts(records)


def restore_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph that a backup's files hold together: a blank node may have statements in several of them."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.lit("").alias("archivo"), F.lit(None).cast("long").alias("linea"), F.col("value").alias("contenido"))
    return rdf_text.parse_ntriples(lines)[0].select(*T.TRIPLE_COLUMNS).distinct()


def graph_backup_restore(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored graph as N-Triples files, replacing an earlier backup, and rebuild it from them."""
    dest = out_dir or fresh_work_dir(spark, "graph_backup")
    rdf_text.turtle_lines(graph(spark, data_dir)).write.mode("overwrite").text(dest)
    return restore_graph(spark, dest)
