"""Ingest and export jobs: landing CSV lines, RDF/XML, N-Triples, Turtle.

Each job reads its input table, writes what it must keep (the typed table
and the quarantine of rejected input) under an output folder, and returns the
written table read back. The output folder defaults to a fresh folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.operators.graph_patterns import GROUP, as_set, with_group
from trama.plans.films_catalogue import statements, subgraph_3d
from trama.session import fresh_work_dir
from trama.sources import posts_csv, rdf_text, rdfxml
from trama.sources.results import write_report
from trama.sources.tables import read_table
from trama.sources.versioned import VersionedTable


def posts_ingest_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed post records from landing CSV lines; malformed ones quarantined."""
    dest = out_dir or fresh_work_dir(spark, "posts_ingest_csv")
    records, quarantine = posts_csv.parse_post_lines(read_table(spark, data_dir, "post_csv_lines"))
    quarantine.write.mode("overwrite").parquet(f"{dest}/quarantine")
    records.write.mode("overwrite").parquet(f"{dest}/records")
    return spark.read.parquet(f"{dest}/records")


def ingest_rdfxml(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return rdfxml.parse_rdfxml(read_table(spark, data_dir, "rdf_docs"))


def ingest_ntriples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    triples, quarantine = rdf_text.parse_ntriples(read_table(spark, data_dir, "nt_lines"),
                                                  scope_col="archivo")
    return triples.distinct(), quarantine


def graph_ingest_rdfxml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    dest = out_dir or fresh_work_dir(spark, "graph_ingest_rdfxml")
    triples, rejected = ingest_rdfxml(spark, data_dir)
    rejected.write.mode("overwrite").parquet(f"{dest}/quarantine")
    triples.write.mode("overwrite").parquet(f"{dest}/triples")
    return spark.read.parquet(f"{dest}/triples")


def graph_ingest_ntriples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    dest = out_dir or fresh_work_dir(spark, "graph_ingest_ntriples")
    triples, quarantine = ingest_ntriples(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{dest}/quarantine")
    triples.write.mode("overwrite").parquet(f"{dest}/triples")
    return spark.read.parquet(f"{dest}/triples")


def write_graph(triples: DataFrame, path: str) -> None:
    """Overwrite a stored graph, laid out so that a pattern reads the files of its predicates only."""
    with_group(triples).hint("rebalance", GROUP).write.mode("overwrite").partitionBy(GROUP).parquet(path)


def merge_graphs(store: DataFrame, *new: DataFrame) -> DataFrame:
    """Set union with canonical (lower-case) tags.

    New blank nodes carry labels derived from their source document or file
    (a hash of its path), which stored labels do not use, so they never
    capture a stored node, and merging the same input again yields the same
    labels and changes nothing.
    """
    out = store.select(*T.TRIPLE_COLUMNS)
    for df in new:
        out = out.unionByName(df.select(*T.TRIPLE_COLUMNS))
    return as_set(out)


def graph_merge_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge newly ingested triples into the stored graph, replacing it atomically."""
    root = store_dir or fresh_work_dir(spark, "graph_store")
    table = VersionedTable(spark, root)
    current = table.read("triples")
    if current is None:
        current = read_table(spark, data_dir, "triples")
    merged = merge_graphs(current, ingest_rdfxml(spark, data_dir)[0],
                          ingest_ntriples(spark, data_dir)[0])
    table.commit({"triples": merged}, write_graph)
    return table.read("triples").select(*T.TRIPLE_COLUMNS)


def films_3d_subgraph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, title and distributor triples of 3D films, also written as Turtle."""
    dest = out_dir or fresh_work_dir(spark, "films_3d_subgraph")
    built = subgraph_3d(statements(spark, data_dir))
    built.write.mode("overwrite").parquet(f"{dest}/triples")
    saved = spark.read.parquet(f"{dest}/triples")
    rdf_text.turtle_lines(saved).write.mode("overwrite").text(f"{dest}/turtle")
    write_report(spark, dest, triples=saved.count())
    return saved
