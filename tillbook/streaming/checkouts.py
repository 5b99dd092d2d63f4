"""Live checkout streams: suppressing repeated clicks and posting sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.joins import attach_small
from tillbook.operators.carts import ACTION_COLUMNS, priced_log
from tillbook.operators.checkout import (ID_OFFSET, REQUEST_COLUMNS, cart_lines_at_checkout, dedup_checkouts, refused_checkouts,
                                         rejected_adds, sales_by_cart, sales_from_checkouts)
from tillbook.session import join_path, stored
from tillbook.sources.schemas import CART_ACTIONS, CHECKOUT_REQUESTS, HELD_CARTS, LEDGER_COLUMNS
from tillbook.sources.sinks import append_sales, unposted_sales
from tillbook.sources.tables import read_path
from tillbook.streaming.common import BATCH_COLUMN, read_batches, start, table_stream, write_batch


def dedup_request_stream(requests: DataFrame) -> DataFrame:
    """Keep the request of each cart that is processed first, however late others
    land. The carts seen are never forgotten."""
    return requests.dropDuplicates(["cart_id"]).select(*REQUEST_COLUMNS)


def run_dedup_checkouts(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    source_rows = table_stream(spark, source, CHECKOUT_REQUESTS, file_glob, max_files_per_trigger)
    stream = dedup_request_stream(source_rows)
    writer = stream.writeStream.format("parquet").option("path", join_path(out_dir, "requests"))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def deduplicated_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_path(spark, join_path(out_dir, "requests"), CHECKOUT_REQUESTS)


def post_batch(held: DataFrame, ledger_path: str, carts_dir: str, id_offset: int = ID_OFFSET):
    """Micro-batch writer posting each cart's first checkout to the ledger.

    Carts already checked out in earlier batches are skipped; this batch's
    carts are recorded in their own folder before the sales are appended, and
    the append skips sale ids already in the ledger, so replaying a batch
    after a failure posts nothing twice.
    """
    def post(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = dedup_checkouts(batch)
        done = read_batches(spark, carts_dir).where(F.col(BATCH_COLUMN) < batch_id).select("cart_id")
        # Only this batch's carts are shipped to the scan of the cart log.
        seen = attach_small(done, first.select("cart_id"), "cart_id", "left_semi")
        first = first.join(seen, "cart_id", "left_anti")
        write_batch(first, carts_dir, batch_id)
        checked_out = spark.read.parquet(join_path(carts_dir, f"{BATCH_COLUMN}={batch_id}"))
        append_sales(sales_from_checkouts(checked_out, held, id_offset), ledger_path)
    return post


def run_append_sales(spark: SparkSession, source: str, held_path: str, ledger_path: str, out_dir: str,
                     file_glob: str | None = None, id_offset: int = ID_OFFSET,
                     available_now: bool = True, max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Post checkouts arriving in ``source`` to the ledger table at
    ``ledger_path`` in the background, with held cart lines from
    ``held_path``."""
    held = read_path(spark, held_path, HELD_CARTS)
    carts_dir = join_path(out_dir, "carts")
    # An empty batch -1 lets the first batch read the folder of earlier ones.
    write_batch(spark.createDataFrame([], CHECKOUT_REQUESTS), carts_dir, -1)
    stream = table_stream(spark, source, CHECKOUT_REQUESTS, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(post_batch(held, ledger_path, carts_dir, id_offset))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def cart_activity(actions: DataFrame, requests: DataFrame) -> DataFrame:
    """All distinct events so far and the first checkout request of each cart that a
    micro-batch touches. An event that names no cart stands alone."""
    alone = F.when(F.col("cart_id").isNull(), F.col("event_id"))
    events = actions.select("cart_id", alone.alias("alone"), F.struct(*ACTION_COLUMNS).alias("event"))
    asked = requests.select("cart_id", F.struct("ts", "request_id", "channel", "answer").alias("request"))
    return (events.unionByName(asked, allowMissingColumns=True).groupBy("cart_id", "alone")
            .agg(F.collect_set("event").alias("events"), F.min("request").alias("first")))


def post_carts_batch(held: DataFrame, prices: DataFrame, out_dir: str, id_offset: int = ID_OFFSET):
    """Micro-batch writer that rebuilds the checkouts of the touched carts from all that
    is known of them, as the batch job does. What it writes for a cart replaces what
    earlier micro-batches wrote, so late events and requests count at their place."""
    def post(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)
        write = lambda df, name: write_batch(df, join_path(out_dir, name), batch_id)
        events = batch.select(F.explode("events").alias("e")).select("e.*")
        first = batch.where("first IS NOT NULL").select("cart_id", "first.*").select(*REQUEST_COLUMNS)
        own = held.join(first.select("cart_id"), "cart_id", "left_semi")
        priced = priced_log(events, prices)
        lines = stored(cart_lines_at_checkout(first, own, priced))
        write(rejected_adds(priced), "rejected_adds")
        write(refused_checkouts(first, lines, own, events), "refused_checkouts")
        write(sales_by_cart(first, lines, id_offset), "sales")
        write(first.select("cart_id"), "carts")
    return post


def run_checkout_carts(spark: SparkSession, actions_source: str, requests_source: str, held: DataFrame, prices: DataFrame,
                       out_dir: str, id_offset: int = ID_OFFSET, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Post whole carts as their actions and checkouts arrive, in any order. One query
    reads both sources, so one checkpoint holds the progress of both."""
    actions = table_stream(spark, actions_source, CART_ACTIONS, max_files_per_trigger=max_files_per_trigger)
    requests = table_stream(spark, requests_source, CHECKOUT_REQUESTS, max_files_per_trigger=max_files_per_trigger)
    writer = (cart_activity(actions, requests).writeStream.outputMode("update")
              .foreachBatch(post_carts_batch(held, prices, out_dir, id_offset)))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def live_sales(spark: SparkSession, out_dir: str, name: str = "sales") -> DataFrame:
    """The newest ``sales`` (or ``refused_checkouts``) of every cart checked out so far."""
    newest = read_batches(spark, join_path(out_dir, "carts")).groupBy("cart_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return read_batches(spark, join_path(out_dir, name)).join(newest, ["cart_id", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def live_ledger(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """``ledger`` with the live ``sales`` that it doesn't hold yet."""
    return ledger.unionByName(unposted_sales(sales.select(*LEDGER_COLUMNS), ledger))
