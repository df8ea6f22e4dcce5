"""Streaming jobs over landing post files.

New landing files are read with the declared raw schema as a file stream. Each
micro-batch is one load of a table (see trama.sources.loads), named by the
stream's saved progress and the batch's number: a batch that Spark replays is
skipped, and what a batch holds never replaces rows of another. A landing file
may come as several stored files, in different batches. Tables and totals are
derived from rows of which repeats don't count, so files may arrive in any
order, posts may be dated ever so late or early, and a job that starts with new
progress may read files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trama.functions.timeparse import landing_day, parse_post_time
from trama.operators.posts_cleaning import passes_row_checks, strip_spaces
from trama.plans import posts_jobs
from trama.plans.posts_jobs import posts_table, raw_schema
from trama.sources.loads import LoadedTable


def read_landing(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Landing post files as a stream, with the declared schema."""
    reader = spark.readStream.schema(raw_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def start(stream: DataFrame, add: Callable[[DataFrame, str], None], checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Run `add` on every micro-batch, with a name that no other batch has; progress lives in checkpoint_dir."""
    def add_batch(rows: DataFrame, number: int) -> None:
        progress = rows.sparkSession.read.json(f"{checkpoint_dir}/metadata").first()["id"]
        add(rows, f"{progress}/{number}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_clean_stream(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the posts table current."""
    def add(rows: DataFrame, name: str) -> None:
        posts_table(spark, table_root).add_once(rows.filter(passes_row_checks()), name)

    return start(read_landing(spark, landing_dir, max_files), add, checkpoint_dir, available_now)


def clean_table(spark: SparkSession, table_root: str) -> DataFrame:
    return posts_jobs.clean_table(spark, table_root)


def monthly_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Posts and likes per month of the posts table, late and re-delivered posts in their own month."""
    ts = F.col("fecha_ts")
    return clean_table(spark, table_root).groupBy(F.year(ts).alias("anio"), F.month(ts).alias("mes")).agg(
        F.count(F.lit(1)).alias("total_tweets"), F.sum(F.col("likes").cast("long")).alias("total_likes"))


def on_time(rows: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """The posts of each UTC hour and country, from rows that arrived on time.

    A row counts when it passes the row checks, has a posting time, and that
    time is at most ``max_delay_hours`` before midnight of its landing day.
    """
    ts = parse_post_time(F.col("fecha_publicacion"))
    arrival = F.to_timestamp(landing_day(F.col("archivo")))
    return (rows.filter(passes_row_checks())
            .filter(ts >= arrival - F.expr(f"INTERVAL {max_delay_hours} HOURS"))
            .select("tweet_id", strip_spaces(F.upper("pais")).alias("pais"), F.date_trunc("hour", ts).alias("ventana_inicio")))


def hourly_posts(spark: SparkSession, table_root: str) -> LoadedTable:
    return LoadedTable(spark, table_root, DataFrame.distinct)


def start_hourly_stream(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the on-time posts of each hour and country current.

    Posts are cut to what counts in the stream itself, so their texts are never
    read: a micro-batch that is handed on whole is read with all of its columns.
    """
    return start(on_time(read_landing(spark, landing_dir, max_files)), hourly_posts(spark, table_root).add_once,
                 checkpoint_dir, available_now)


def hourly_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Posts per hour and country; one that several files hold counts once."""
    return (hourly_posts(spark, table_root).read()
            .groupBy("ventana_inicio", "pais").agg(F.count(F.lit(1)).alias("publicaciones")))
