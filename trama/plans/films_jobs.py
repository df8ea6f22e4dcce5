"""The whole catalogue job: load, size, ten queries, built subgraph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trama.plans import films_catalogue as Q
from trama.plans import graph_reports
from trama.plans.ingest_jobs import films_3d_subgraph, ingest_rdfxml, merge_graphs, write_graph
from trama.session import fresh_work_dir
from trama.sources.tables import read_table

CATALOGUE = {
    "films_listing": Q.films_listing,
    "films_for_age": Q.films_for_age,
    "films_3d": Q.films_3d,
    "films_by_duration": Q.films_by_duration,
    "films_duration_stats": Q.films_duration_stats,
    "films_has_title": Q.films_has_title,
    "films_directors": Q.films_directors,
    "films_per_genre": Q.films_per_genre,
    "films_long_genres": Q.films_long_genres,
    "films_3d_or_long": Q.films_3d_or_long,
}


def films_full_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the graph (stored triples plus uploaded RDF/XML) once, report its
    size, run the ten catalogue queries over it and write the 3D subgraph.

    Returns one row per step with the rows it produced.
    """
    dest = out_dir or fresh_work_dir(spark, "films_full_run")
    loaded = merge_graphs(read_table(spark, data_dir, "triples"), ingest_rdfxml(spark, data_dir)[0])
    write_graph(loaded, f"{dest}/graph/triples.parquet")
    graph_dir = f"{dest}/graph"
    size = graph_reports.graph_size(spark, graph_dir).first()
    steps = [("triples", size["triples"])]
    for name, query in CATALOGUE.items():
        steps.append((name, query(spark, graph_dir).count()))
    steps.append(("films_3d_subgraph", films_3d_subgraph(spark, graph_dir, f"{dest}/subgraph").count()))
    return spark.createDataFrame(steps, "paso string, filas long")
