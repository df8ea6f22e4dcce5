"""Reading the stored Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trama.session import fresh_work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes its columns and pushes filters down."""
    return spark.read.parquet(table_path(data_dir, name))


def use_utc(spark: SparkSession) -> None:
    """Calendar parts and day boundaries of the jobs are UTC wall time."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def saved(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write rows that several later steps need into the shared work folder, in a folder for each value of `by`, and read them back."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
