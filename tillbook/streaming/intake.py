"""Live intake: the cart action stream, priced adds and typed phones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.carts import ACTION_COLUMNS, ingest_reason, price_cart_adds
from tillbook.operators.customers import apply_phone_winners, phone_winners
from tillbook.session import join_path
from tillbook.sources.schemas import CART_ACTIONS, PHONE_ENTRIES, PRICE_VERSIONS, SHOPPERS
from tillbook.sources.tables import read_path
from tillbook.streaming.common import BATCH_COLUMN, read_batches, start, table_stream, write_batch


def distinct_deliveries(actions: DataFrame) -> DataFrame:
    """Drop repeated deliveries of an event, however late a file lands. The ids seen
    are never forgotten; they stay in the state store, on disk where it is RocksDB."""
    return actions.dropDuplicates(["event_id"])


def ingest_batch(events_dir: str, quarantine_dir: str):
    """Micro-batch writer splitting usable events from the quarantine. The
    batch is kept while both outputs are written, so the micro-batch (and its
    deduplication) runs once; clean events are range-partitioned by day before
    the by-day write, so each task writes few files."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", ingest_reason()).persist()
        try:
            write_batch(checked.where(F.col("reason").isNotNull()).select(*ACTION_COLUMNS, "reason"),
                        quarantine_dir, batch_id)
            clean = (checked.where(F.col("reason").isNull()).select(*ACTION_COLUMNS)
                     .withColumn("event_day", F.to_date("ts"))
                     .repartitionByRange("event_day", "event_id"))
            write_batch(clean, events_dir, batch_id, ["event_day"])
        finally:
            checked.unpersist()
    return ingest


def run_ingest_cart_actions(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest action files from ``source``: clean events by event day under
    ``events``, unusable ones with their reason under ``quarantine``."""
    stream = distinct_deliveries(table_stream(spark, source, CART_ACTIONS, file_glob, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(
        ingest_batch(join_path(out_dir, "events"), join_path(out_dir, "quarantine")))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "events")).select(*ACTION_COLUMNS)


def price_batch(prices_path: str, out_dir: str):
    """Micro-batch writer pricing accepted adds at the catalog as re-read for
    this batch."""
    def price(batch: DataFrame, batch_id: int) -> None:
        prices = read_path(batch.sparkSession, prices_path, PRICE_VERSIONS)
        write_batch(price_cart_adds(batch, prices), out_dir, batch_id)
    return price


def run_price_adds(spark: SparkSession, source: str, prices_path: str, out_dir: str,
                   file_glob: str | None = None, available_now: bool = True,
                   max_files_per_trigger: int | None = None,
                   refresh: str = "10 seconds") -> StreamingQuery:
    """Price live adds; each micro-batch (at most ``refresh`` apart while
    running) re-reads the price table at ``prices_path``."""
    adds = table_stream(spark, source, CART_ACTIONS, file_glob, max_files_per_trigger)
    adds = adds.where(F.col("op") == "add")
    writer = distinct_deliveries(adds).writeStream.foreachBatch(
        price_batch(prices_path, join_path(out_dir, "priced")))
    return start(writer, join_path(out_dir, "checkpoint"), available_now, processing_time=refresh)


def priced_adds(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "priced")).drop(BATCH_COLUMN)


def phone_batch(shoppers: DataFrame, winners_dir: str, directory_dir: str):
    """Micro-batch writer applying typed phones to the directory.

    Each batch records its own per-name winners, then takes, per name, the
    entry with the highest ``update_id`` over all batches so far, so entries
    landing in different batches (or a replayed batch) never let an older
    number overwrite a newer one. A new directory snapshot is written per
    batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(phone_winners(batch), winners_dir, batch_id)
        # Later steps read the winners back from their folder, not the batch.
        so_far = read_batches(spark, winners_dir).where(F.col(BATCH_COLUMN) <= batch_id)
        best = (so_far.groupBy("_key").agg(F.max(F.struct("_update_id", "_phone")).alias("_w"))
                .select("_key", F.col("_w._update_id").alias("_update_id"), F.col("_w._phone").alias("_phone")))
        write_batch(apply_phone_winners(shoppers, best), directory_dir, batch_id)
    return apply


def run_phone_updates(spark: SparkSession, source: str, shoppers_path: str, out_dir: str,
                      file_glob: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    shoppers = read_path(spark, shoppers_path, SHOPPERS)
    winners_dir = join_path(out_dir, "winners")
    empty = spark.createDataFrame([], "_key string, _update_id long, _phone string")
    directory_dir = join_path(out_dir, "directory")
    write_batch(empty, winners_dir, -1)
    write_batch(shoppers, directory_dir, -1)
    stream = table_stream(spark, source, PHONE_ENTRIES, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(phone_batch(shoppers, winners_dir, directory_dir))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def latest_directory(spark: SparkSession, out_dir: str) -> DataFrame:
    """The directory snapshot written by the latest micro-batch."""
    snapshots = read_batches(spark, join_path(out_dir, "directory"))
    last = snapshots.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return snapshots.join(last, BATCH_COLUMN).select("shopper_id", "customer_name", "phone")
