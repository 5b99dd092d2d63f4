"""Cart jobs over the action log and the lines the till holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import carts as ops
from tillbook.session import join_path, new_output_dir
from tillbook.sources.tables import read_table, write_snapshot


def _actions(spark, data_dir):
    return read_table(spark, data_dir, "cart_actions")


def _prices(spark, data_dir):
    return read_table(spark, data_dir, "price_versions")


def _held(spark, data_dir):
    return read_table(spark, data_dir, "held_carts")


def validate_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_cart_adds(_actions(spark, data_dir), _prices(spark, data_dir))


def price_cart_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.price_cart_adds(_actions(spark, data_dir), _prices(spark, data_dir))


def price_cart_adds_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.price_cart_adds_asof(_actions(spark, data_dir), _prices(spark, data_dir))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_totals(_actions(spark, data_dir), _prices(spark, data_dir))


def replay_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replay_cart_events(_actions(spark, data_dir), _prices(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.abandoned_carts(_actions(spark, data_dir), _held(spark, data_dir),
                               read_table(spark, data_dir, "checkout_requests"))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cart_totals(_held(spark, data_dir))


def cart_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cart_owner(_held(spark, data_dir))


def cart_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cart_listing(_held(spark, data_dir))


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.receipt_lines(_held(spark, data_dir))


def ingest_cart_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw action log with its declared schema, write quarantined
    events with their reason, and write clean events partitioned by event
    day. Returns the clean events."""
    out_dir = out_dir or new_output_dir(spark, "ingest_cart_actions")
    clean, quarantine = ops.ingest_cart_actions(_actions(spark, data_dir))
    write_snapshot(quarantine.drop("event_day"), join_path(out_dir, "quarantine"))
    written = write_snapshot(clean, join_path(out_dir, "events"), partition_by=["event_day"])
    return written.select(*ops.ACTION_COLUMNS)


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

CHECKED_ADDS_CTE = """
adds AS (SELECT DISTINCT * FROM cart_actions WHERE op = 'add'),
known AS (SELECT DISTINCT product FROM price_versions),
checked AS (
  SELECT a.*,
         CASE WHEN a.cart_id IS NULL THEN 'no_cart'
              WHEN a.customer_name IS NULL THEN 'no_customer'
              WHEN a.product IS NULL OR k.product IS NULL THEN 'no_product'
              WHEN a.qty IS NULL OR a.qty NOT BETWEEN 1 AND 10 THEN 'bad_quantity' END AS reason
  FROM adds a LEFT JOIN known k ON a.product = k.product)"""

ASOF_PRICE_SQL = """(SELECT v.unit_price FROM price_versions v
  WHERE v.product = {t}.product AND (v.effective_at IS NULL OR v.effective_at <= {t}.{ts})
  ORDER BY v.effective_at DESC NULLS LAST, v.price_id DESC LIMIT 1)"""

VALIDATE_CART_ADDS_SQL = f"""
WITH {CHECKED_ADDS_CTE}
SELECT event_id, cart_id, customer_name, product, qty, reason FROM checked"""

PRICE_CART_ADDS_SQL = f"""
WITH {CHECKED_ADDS_CTE},
current_versions AS (
  SELECT product, unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product
                                     ORDER BY effective_at DESC NULLS LAST, price_id DESC) AS rn
        FROM price_versions) WHERE rn = 1)
SELECT c.event_id, c.cart_id, c.customer_name, c.product, c.qty, v.unit_price
FROM checked c LEFT JOIN current_versions v ON c.product = v.product
WHERE c.reason IS NULL"""

PRICE_CART_ADDS_ASOF_SQL = f"""
WITH {CHECKED_ADDS_CTE}
SELECT c.event_id, c.cart_id, c.customer_name, c.product, c.qty, c.ts,
       {ASOF_PRICE_SQL.format(t='c', ts='ts')} AS unit_price
FROM checked c WHERE c.reason IS NULL"""

LINE_TOTALS_SQL = f"""
SELECT *, CAST(qty * unit_price AS DECIMAL(18,2)) AS amount
FROM ({PRICE_CART_ADDS_SQL}) WHERE unit_price IS NOT NULL"""

CART_TOTALS_SQL = """
SELECT cart_id, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM held_carts GROUP BY cart_id"""

CART_OWNER_SQL = """
SELECT cart_id, arg_min(customer_name, line_seq) AS customer_name FROM held_carts GROUP BY cart_id"""

CART_LISTING_SQL = """
SELECT cart_id, CAST(row_number() OVER (PARTITION BY cart_id ORDER BY product) AS INTEGER) AS position,
       product, qty, unit_price, amount, line_seq
FROM held_carts"""

RECEIPT_LINES_SQL = """
SELECT cart_id, line_seq,
       CAST(qty AS VARCHAR) || 'x ' || product || ' - R$ ' || CAST(unit_price AS VARCHAR)
       || ': Total: R$ ' || CAST(amount AS VARCHAR) AS receipt
FROM held_carts"""

ABANDONED_CARTS_SQL = """
WITH carts AS (
  SELECT cart_id, 'actions' AS source, max(ts) AS last_ts
  FROM cart_actions WHERE cart_id IS NOT NULL GROUP BY cart_id
  UNION ALL
  SELECT DISTINCT cart_id, 'held' AS source, CAST(NULL AS TIMESTAMP) AS last_ts FROM held_carts)
SELECT cart_id, source, last_ts FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM checkout_requests r WHERE r.cart_id = c.cart_id)"""

INGEST_CART_ACTIONS_SQL = """
SELECT DISTINCT event_id, cart_id, customer_name, ts, op, product, qty, received_at
FROM cart_actions
WHERE cart_id IS NOT NULL AND op IN ('add', 'adjust', 'remove', 'cancel')"""
