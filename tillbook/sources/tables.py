"""Reading the till's tables with their declared schemas, and writing snapshots.

Tables are Parquet, one folder or file per table under a data folder. Each
reader selects and casts the declared columns, so Parquet column pruning and
filter pushdown still apply to everything a job puts on top.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import join_path
from tillbook.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` to ``schema``'s columns, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the till's tables from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_path(spark: SparkSession, path: str, schema) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    ``path`` must be a new folder: a snapshot never overwrites its own input.
    Spark's file commit publishes the folder only when every task succeeded,
    so a failed run leaves no half snapshot behind to be read.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer directory projected to id, name and phone, as stored."""
    return read_table(spark, data_dir, "shoppers").select("shopper_id", "customer_name", "phone")


def scan_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price version, old, undated and future ones included."""
    return read_table(spark, data_dir, "price_versions")


def finish_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new table at ``path``, unless an earlier run has finished it, and
    return the folder that holds it.

    A write that is interrupted while it publishes its files leaves a table that can be read
    but lacks rows. So a finished table is noted in a one-row table beside it, and where
    there is something at ``path`` but no note, the rows go to a fresh folder.
    """
    spark, note = df.sparkSession, f"{path}-finished"
    try:
        done = spark.read.parquet(note).first()
    except AnalysisException:  # no note, or one that was never completed
        done = None
    if done:
        return done["folder"]
    folder = path
    try:
        df.write.mode("errorifexists").parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        folder = f"{path}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(note)
    return folder
