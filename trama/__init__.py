"""trama: post analytics and film-graph queries as composable Spark jobs.

Two libraries share one package:

* posts: load landing posts (CSV lines or typed tables), clean, enrich, report
  on engagement, sentiment labels, hashtags and monthly trends, and export
  Parquet and CSV.
* graph: an RDF graph stored as a triples table, with pattern matching,
  optional joins, filters, aggregates, unions, construction of subgraphs and
  ingest from RDF/XML and N-Triples.

Every operator is a function from DataFrames (or Columns) to DataFrames (or
Columns); Spark plans and runs the work.
"""

__all__ = ["session"]
