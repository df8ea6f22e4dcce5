"""Continuous N-Triples ingest into a triples store that stays a set.

Dump files land as tables of (archivo, linea, contenido). Each micro-batch adds
its triples and its malformed lines once (see trama.streaming.posts_stream);
blank nodes belong to their archivo, whichever batch brings its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trama.sources.loads import LoadedTable
from trama.sources.rdf_text import parse_ntriples
from trama.streaming.posts_stream import start

NT_SCHEMA = StructType([StructField("archivo", StringType()), StructField("linea", LongType()),
                        StructField("contenido", StringType())])


def stored(spark: SparkSession, store_root: str, part: str) -> LoadedTable:
    """part: triples or quarantine."""
    return LoadedTable(spark, f"{store_root}/{part}", DataFrame.distinct)


def start_ntriples_stream(spark: SparkSession, landing_dir: str, store_root: str,
                          checkpoint_dir: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    def add(lines: DataFrame, name: str) -> None:
        triples, quarantine = parse_ntriples(lines)
        stored(spark, store_root, "quarantine").add_once(quarantine, name)
        stored(spark, store_root, "triples").add_once(triples, name)

    reader = spark.readStream.schema(NT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return start(reader.parquet(landing_dir), add, checkpoint_dir, available_now)


def store_table(spark: SparkSession, store_root: str) -> DataFrame:
    return stored(spark, store_root, "triples").read()
