"""Keeping each customer's debt current as ledger rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.text import customer_key
from tillbook.session import join_path
from tillbook.sources.schemas import LEDGER_LINES, MONEY
from tillbook.streaming.common import BATCH_COLUMN, read_batches, start, table_stream, write_batch


def debt_updates(ledger: DataFrame) -> DataFrame:
    """Running unpaid line count and amount per customer key. Spark keeps the
    running figures in its state store and each micro-batch emits only the
    keys it changed."""
    return (ledger.where(F.col("paid") == F.lit(False))
            .groupBy(customer_key("customer_name").alias("customer_key"))
            .agg(F.count(F.lit(1)).alias("open_lines"), F.sum("amount").alias("debt")))


def run_customer_debt(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream ledger rows from ``source`` and write each micro-batch's updated
    keys to its own folder under ``out_dir``."""
    updates_dir = join_path(out_dir, "updates")
    stream = debt_updates(table_stream(spark, source, LEDGER_LINES, file_glob, max_files_per_trigger))
    writer = (stream.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, updates_dir, batch_id)))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def current_debt(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each key's figures from the latest micro-batch that updated it."""
    updates = read_batches(spark, join_path(out_dir, "updates"))
    latest = F.max(F.struct(F.col(BATCH_COLUMN), "open_lines", "debt"))
    return (updates.groupBy("customer_key").agg(latest.alias("_l"))
            .select("customer_key", F.col("_l.open_lines").alias("open_lines"),
                    F.col("_l.debt").cast(MONEY).alias("debt")))
