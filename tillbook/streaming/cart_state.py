"""Live carts: what is in every cart now, from the stream of cart actions.

The state keeps each cart's events and is never dropped, so a cart may rest for
weeks and events may land in any order. A micro-batch replays only the carts that it
touched, with the same job as the batch replay, and writes them as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.carts import ACTION_COLUMNS, replay_cart_events
from tillbook.session import join_path
from tillbook.sources.schemas import CART_ACTIONS
from tillbook.streaming.common import BATCH_COLUMN, read_batches, start, table_stream, write_batch


def cart_events(actions: DataFrame) -> DataFrame:
    """All distinct events of each cart so far, for carts that a micro-batch touches."""
    events = F.collect_set(F.struct(*ACTION_COLUMNS)).alias("events")
    return actions.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(events)


def replay_batch(prices: DataFrame, versions_dir: str):
    """Micro-batch writer of the touched carts: their lines, or an empty array."""
    def replay(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            line = F.struct("product", "line_seq", "customer_name", "qty", "unit_price", "amount")
            lines = replay_cart_events(batch.select(F.explode("events").alias("e")).select("e.*"), prices)
            full = lines.groupBy("cart_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
            empty = F.array().cast(full.schema["lines"].dataType)
            carts = batch.select("cart_id").join(full, "cart_id", "left")
            write_batch(carts.select("cart_id", F.coalesce("lines", empty).alias("lines")), versions_dir, batch_id)
        finally:
            batch.unpersist()
    return replay


def run_cart_state(spark: SparkSession, source: str, prices: DataFrame, out_dir: str,
                   file_glob: str | None = None, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the cart state stream from the action files in ``source``, writing the
    carts that each micro-batch changes under ``out_dir``."""
    stream = cart_events(table_stream(spark, source, CART_ACTIONS, file_glob, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(replay_batch(prices, join_path(out_dir, "versions")))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def latest_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current contents of every cart: the lines of its latest version sorted by
    product, an empty array for an emptied cart."""
    versions = read_batches(spark, join_path(out_dir, "versions"))
    return versions.groupBy("cart_id").agg(F.max_by("lines", BATCH_COLUMN).alias("lines"))
