"""Live reminders of debts that have been open for 30 days.

Sales and settle requests arrive in any order, and a late request may turn out to have paid in
time. So a micro-batch settles again the customers that it touches, from all that is known of
them, and compares their overdue debts with those reported. For all others only time has passed:
their debts that fell due since the last micro-batch are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.text import customer_key
from tillbook.operators.settlement import settle_in_order
from tillbook.session import join_path, stored
from tillbook.sources.schemas import LEDGER_COLUMNS, LEDGER_LINES, SETTLE_REQUESTS
from tillbook.streaming.common import BATCH_COLUMN, buckets_of, customer_bucket, read_batches, start, table_stream, write_batch

OPEN_FOR = "INTERVAL '720' HOUR"
DEBT = "sale_id bigint, customer_key string, amount decimal(18,2), due_at timestamp_ntz"
LOGS = {
    "known": f"customer_key string, line {LEDGER_LINES.simpleString()}, request {SETTLE_REQUESTS.simpleString()}, bucket int",
    "touched": "customer_key string", "overdue": DEBT, "clock": "now timestamp_ntz", "reports": f"{DEBT}, report boolean",
}


def _log(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, name), LOGS[name])


def debt_activity(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Ledger lines and settle requests as one stream, each with its customer's key."""
    of = lambda rows, name: rows.select(customer_key("customer_name").alias("customer_key"), F.struct(*rows.columns).alias(name))
    both = of(lines, "line").unionByName(of(requests, "request"), allowMissingColumns=True)
    return both.withColumn("bucket", customer_bucket("customer_key"))


def overdue_lines(lines: DataFrame, requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Lines that weren't paid 30 days after the sale, whenever that is or was."""
    # An unpaid line's own payment date means nothing; the request that pays it gives it one.
    lines = lines.where("paid IS NOT NULL").withColumn("paid_at", F.when(F.col("paid"), F.coalesce("paid_at", "sold_at")))
    settled, _ = settle_in_order(lines.select(*LEDGER_COLUMNS), requests, picks)
    due = F.col("sold_at") + F.expr(OPEN_FOR)
    return (settled.where(~F.coalesce(F.col("paid_at") <= due, F.lit(False)))
            .select("sale_id", customer_key("customer_name").alias("customer_key"), "amount", due.alias("due_at")))


def remind_batch(picks: DataFrame, out_dir: str):
    """Micro-batch writer of reports and withdrawals; a replayed batch writes the same again."""
    def remind(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = lambda name: _log(spark, out_dir, name).where(F.col(BATCH_COLUMN) <= batch_id)
        write = lambda df, name, by=None: write_batch(df, join_path(out_dir, name), batch_id, by)
        write(batch, "known", ["bucket"])
        write(batch.select("customer_key").distinct(), "touched")
        write(batch.agg(F.max(F.coalesce("line.recorded_at", "request.ts")).alias("now")), "clock")

        touched = stored(log("touched").where(F.col(BATCH_COLUMN) == batch_id).select("customer_key"))
        known = log("known").where(F.col("bucket").isin(buckets_of(touched))).join(touched, "customer_key", "left_semi")
        lines = known.where("line IS NOT NULL").select("line.*")
        requests = known.where("request IS NOT NULL").select("request.*")
        write(overdue_lines(lines, requests, picks), "overdue")

        clock = log("clock").agg(F.max("now"), F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("now")))).first()
        now, before = (F.lit(t).cast("timestamp_ntz") for t in clock)
        own = log("overdue").where((F.col(BATCH_COLUMN) == batch_id) & (F.col("due_at") <= now)).drop(BATCH_COLUMN)
        fallen_due = log("overdue").where((F.col("due_at") > before) & (F.col("due_at") <= now))
        newest = log("touched").groupBy("customer_key").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        others = (fallen_due.join(touched, "customer_key", "left_anti")
                  .join(newest, ["customer_key", BATCH_COLUMN], "left_semi").select(*own.columns))
        reported = stored(standing(log("reports").where(F.col(BATCH_COLUMN) < batch_id).join(touched, "customer_key", "left_semi")))
        fresh = own.join(reported, "sale_id", "left_anti").unionByName(others).withColumn("report", F.lit(True))
        write(fresh.unionByName(reported.join(own, "sale_id", "left_anti").withColumn("report", F.lit(False))), "reports")
    return remind


def standing(reports: DataFrame) -> DataFrame:
    """The reports that weren't withdrawn later."""
    last = F.max_by(F.struct("customer_key", "amount", "due_at", "report"), BATCH_COLUMN).alias("last")
    return reports.groupBy("sale_id").agg(last).where("last.report").select("sale_id", "last.customer_key", "last.amount", "last.due_at")


def run_overdue_debts(spark: SparkSession, ledger_source: str, requests_source: str, picks: DataFrame, out_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report overdue debts as lines and settle requests arrive. One query reads both sources, so
    one checkpoint holds the progress of both."""
    write_batch(spark.createDataFrame([], LOGS["reports"]), join_path(out_dir, "reports"), -1)
    lines = table_stream(spark, ledger_source, LEDGER_LINES, max_files_per_trigger=max_files_per_trigger)
    requests = table_stream(spark, requests_source, SETTLE_REQUESTS, max_files_per_trigger=max_files_per_trigger)
    writer = debt_activity(lines, requests).writeStream.foreachBatch(remind_batch(picks, out_dir))
    return start(writer, join_path(out_dir, "checkpoint"), available_now)


def reported_debts(spark: SparkSession, out_dir: str) -> DataFrame:
    return standing(_log(spark, out_dir, "reports"))
