"""Ledger report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.joins import attach_small
from tillbook.operators import reports as ops
from tillbook.session import join_path, new_output_dir
from tillbook.sources.tables import read_table, write_snapshot


def _ledger(spark, data_dir):
    return read_table(spark, data_dir, "ledger_lines")


def _prices(spark, data_dir):
    return read_table(spark, data_dir, "price_versions")


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_sales_summary(_ledger(spark, data_dir))


def daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_collections(_ledger(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_month(_ledger(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_category(_ledger(spark, data_dir), _prices(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_summary(_ledger(spark, data_dir))


def approx_distinct_buyers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_buyers_by_day(_ledger(spark, data_dir))


def approx_debt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_debt_quantiles(_ledger(spark, data_dir))


def ledger_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ledger_anomalies(_ledger(spark, data_dir), _prices(spark, data_dir))


def double_posted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.double_posted_sales(_ledger(spark, data_dir))


def void_double_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find sales posted twice, write the ledger without the extra lines as a new
    snapshot, and return the lines removed with what to do about each."""
    out_dir = out_dir or new_output_dir(spark, "void_double_posts")
    void = write_snapshot(ops.void_double_posts(_ledger(spark, data_dir)), join_path(out_dir, "void"))
    write_snapshot(attach_small(_ledger(spark, data_dir), void.select("sale_id"), "sale_id", "left_anti"),
                   join_path(out_dir, "ledger"))
    return void


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.products_bought_together(_ledger(spark, data_dir))


def sale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sale_price_audit(_ledger(spark, data_dir), _prices(spark, data_dir))


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.payment_delays(_ledger(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_name_variants(_ledger(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

DAILY_SALES_SUMMARY_SQL = """
SELECT CAST(sold_at AS DATE) AS sale_date, count(*) AS lines, sum(amount) AS total,
       coalesce(sum(amount) FILTER (WHERE paid AND paid_at = sold_at), 0) AS paid_at_sale,
       count(DISTINCT lower(customer_name)) AS buyers
FROM ledger_lines GROUP BY 1"""

DAILY_COLLECTIONS_SQL = """
SELECT CAST(paid_at AS DATE) AS paid_date, count(*) AS lines, sum(amount) AS collected
FROM ledger_lines WHERE paid AND paid_at IS NOT NULL GROUP BY 1"""

TOP_PRODUCTS_BY_MONTH_SQL = """
SELECT month, rank, product, qty, amount FROM (
  SELECT month, product, qty, amount,
         CAST(row_number() OVER (PARTITION BY month ORDER BY qty DESC, amount DESC, product) AS INTEGER)
           AS rank
  FROM (SELECT strftime(sold_at, '%Y-%m') AS month, product, sum(qty) AS qty, sum(amount) AS amount
        FROM ledger_lines GROUP BY 1, 2))
WHERE rank <= 5"""

REVENUE_BY_CATEGORY_SQL = """
WITH current_versions AS (
  SELECT product, category
  FROM (SELECT *, row_number() OVER (PARTITION BY product
                                     ORDER BY effective_at DESC NULLS LAST, price_id DESC) AS rn
        FROM price_versions) WHERE rn = 1)
SELECT c.category, count(*) AS lines, sum(l.amount) AS amount
FROM ledger_lines l LEFT JOIN current_versions c USING (product)
GROUP BY c.category"""

CUSTOMER_SUMMARY_SQL = """
SELECT lower(customer_name) AS customer_key, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       count(*) AS lines, sum(amount) AS total,
       coalesce(sum(amount) FILTER (WHERE paid = false), 0) AS unpaid
FROM ledger_lines GROUP BY 1"""

LEDGER_ANOMALIES_SQL = """
WITH known AS (SELECT DISTINCT product FROM price_versions)
SELECT sale_id, 'paid_null' AS issue FROM ledger_lines WHERE paid IS NULL
UNION ALL SELECT sale_id, 'paid_no_date' FROM ledger_lines WHERE paid AND paid_at IS NULL
UNION ALL SELECT sale_id, 'unpaid_dated' FROM ledger_lines WHERE paid = false AND paid_at IS NOT NULL
UNION ALL SELECT sale_id, 'paid_before_sale' FROM ledger_lines WHERE paid_at < sold_at
UNION ALL SELECT sale_id, 'zero_amount' FROM ledger_lines WHERE amount = 0
UNION ALL SELECT sale_id, 'unknown_product' FROM ledger_lines l
          WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.product = l.product)
UNION ALL SELECT sale_id, 'recorded_later' FROM ledger_lines WHERE recorded_at > sold_at"""

DOUBLE_POSTED_SALES_SQL = """
SELECT r.sale_id, min(s.sale_id) AS original_sale_id, r.customer_name, r.amount
FROM ledger_lines r JOIN ledger_lines s
  ON s.customer_name = r.customer_name AND s.product = r.product AND s.qty = r.qty
 AND s.amount = r.amount AND s.sale_id < r.sale_id
 AND r.sold_at >= s.sold_at AND r.sold_at <= s.sold_at + INTERVAL 1 SECOND
GROUP BY r.sale_id, r.customer_name, r.amount"""

VOID_DOUBLE_POSTS_SQL = """
WITH gaps AS (
  SELECT *, sold_at > lag(sold_at) OVER w + INTERVAL 1 SECOND AS apart FROM ledger_lines
  WINDOW w AS (PARTITION BY customer_name, product, qty, amount ORDER BY sold_at, sale_id)),
grouped AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY customer_name, product, qty, amount ORDER BY sold_at, sale_id) AS g
  FROM gaps),
ranked AS (
  SELECT *, first_value(sale_id) OVER (PARTITION BY customer_name, product, qty, amount, g
                                       ORDER BY paid DESC NULLS LAST, sale_id) AS kept_sale_id
  FROM grouped)
SELECT sale_id, kept_sale_id, customer_name, amount, CASE WHEN paid THEN 'refund' ELSE 'cancel' END AS action
FROM ranked WHERE sale_id <> kept_sale_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT lower(customer_name) AS k, sold_at, recorded_at, product FROM ledger_lines),
purchases AS (SELECT count(*) AS n FROM (SELECT DISTINCT k, sold_at, recorded_at FROM bought)),
single AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS together
          FROM bought a JOIN bought b ON a.k = b.k AND a.sold_at = b.sold_at AND a.recorded_at = b.recorded_at
           AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, together, a.n AS purchases_a, b.n AS purchases_b,
       together * CAST(purchases.n AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b, purchases"""

SALE_PRICE_AUDIT_SQL = """
SELECT * FROM (
  SELECT sale_id, product, qty, amount, unit_price,
         CAST(qty * unit_price AS DECIMAL(38,2)) AS expected,
         CAST(amount - CAST(qty * unit_price AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS difference
  FROM (SELECT l.*, (SELECT v.unit_price FROM price_versions v
                     WHERE v.product = l.product AND (v.effective_at IS NULL OR v.effective_at <= l.sold_at)
                     ORDER BY v.effective_at DESC NULLS LAST, v.price_id DESC LIMIT 1) AS unit_price
        FROM ledger_lines l))
WHERE expected IS NULL OR expected <> amount"""

PAYMENT_DELAYS_SQL = """
WITH paid AS (
  SELECT lower(customer_name) AS customer_key,
         date_diff('microsecond', sold_at, paid_at) AS us,
         date_diff('microsecond', sold_at, paid_at) // 86400000000 AS days
  FROM ledger_lines WHERE paid AND paid_at IS NOT NULL AND paid_at >= sold_at)
SELECT customer_key, count(*) AS paid_lines, count(*) FILTER (WHERE us = 0) AS paid_at_sale,
       count(*) FILTER (WHERE us > 0) AS paid_later, avg(days) FILTER (WHERE us > 0) AS avg_days_later,
       max(days) FILTER (WHERE us > 0) AS max_days_later
FROM paid GROUP BY customer_key"""

CUSTOMER_NAME_VARIANTS_SQL = """
WITH spellings AS (SELECT lower(customer_name) AS customer_key, customer_name, count(*) AS lines
                   FROM ledger_lines GROUP BY 1, 2)
SELECT customer_key, count(*) AS spellings, sum(lines) AS lines,
       list({'customer_name': customer_name, 'lines': lines} ORDER BY lines DESC, customer_name) AS variants
FROM spellings GROUP BY customer_key HAVING count(*) > 1"""
