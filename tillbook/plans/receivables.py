"""Debt, statement and settlement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import receivables as ops
from tillbook.operators import settlement
from tillbook.session import join_path, new_output_dir
from tillbook.sources.tables import read_table, write_snapshot


def _ledger(spark, data_dir):
    return read_table(spark, data_dir, "ledger_lines")


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "settle_requests")


def _picks(spark, data_dir):
    return read_table(spark, data_dir, "settle_picks")


def unpaid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unpaid_sales(_ledger(spark, data_dir))


def customer_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_debt(_ledger(spark, data_dir))


def customers_without_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customers_without_debt(read_table(spark, data_dir, "shoppers"), _ledger(spark, data_dir))


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_debtors(_ledger(spark, data_dir))


def debtor_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.debtor_contact_list(_ledger(spark, data_dir), read_table(spark, data_dir, "shoppers"))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.account_history(_ledger(spark, data_dir))


def debt_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.debt_statement(_ledger(spark, data_dir))


def debt_aging(spark: SparkSession, data_dir: str, at) -> DataFrame:
    return ops.debt_aging(_ledger(spark, data_dir), at)


def stamp_payment_date(spark: SparkSession, data_dir: str, at) -> DataFrame:
    return ops.stamp_payment_date(_ledger(spark, data_dir), at)


def scan_customer_sales(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    return ops.scan_customer_sales(_ledger(spark, data_dir), pattern)


def apply_debt_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.apply_debt_selection(_ledger(spark, data_dir), _requests(spark, data_dir),
                                    _picks(spark, data_dir))


def settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.settlement_totals(_ledger(spark, data_dir), _requests(spark, data_dir),
                                 _picks(spark, data_dir))


def update_sales_by_id(spark: SparkSession, data_dir: str, changes: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Replace ledger rows by id from ``changes`` and write the ledger as a new
    snapshot, never over its input."""
    out_dir = out_dir or new_output_dir(spark, "update_sales_by_id")
    updated = ops.update_sales_by_id(_ledger(spark, data_dir), changes)
    return write_snapshot(updated, join_path(out_dir, "ledger"))


def settle_all_debts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every pay-everything request and write the ledger as a new snapshot."""
    out_dir = out_dir or new_output_dir(spark, "settle_all_debts")
    settled = settlement.settle_all_debts(_ledger(spark, data_dir), _requests(spark, data_dir))
    return write_snapshot(settled, join_path(out_dir, "ledger"))


def settle_selected_debts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every pay-these-lines request in order and write the ledger as a
    new snapshot."""
    out_dir = out_dir or new_output_dir(spark, "settle_selected_debts")
    settled = settlement.settle_selected_debts(_ledger(spark, data_dir), _requests(spark, data_dir),
                                               _picks(spark, data_dir))
    return write_snapshot(settled, join_path(out_dir, "ledger"))


def settle_debt_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole settlement job: apply all requests in order per customer, write
    the settled ledger as a new snapshot and the outcomes beside it, and
    return each request's outcome."""
    out_dir = out_dir or new_output_dir(spark, "settle_debt_requests")
    settled, outcomes = settlement.settle_in_order(_ledger(spark, data_dir), _requests(spark, data_dir),
                                                   _picks(spark, data_dir))
    write_snapshot(settled, join_path(out_dir, "ledger"))
    return write_snapshot(outcomes, join_path(out_dir, "outcomes"))


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

UNPAID_SALES_SQL = """
SELECT * FROM ledger_lines WHERE paid = false"""

CUSTOMER_DEBT_SQL = """
SELECT lower(customer_name) AS customer_key, count(*) AS open_lines,
       CAST(sum(amount) AS DECIMAL(18,2)) AS debt
FROM ledger_lines WHERE paid = false GROUP BY 1"""

CUSTOMERS_WITHOUT_DEBT_SQL = """
SELECT shopper_id, customer_name, phone FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM ledger_lines l
                  WHERE l.paid = false AND lower(l.customer_name) = lower(s.customer_name))"""

TOP_DEBTORS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY debt DESC, customer_key) AS INTEGER) AS rank,
         customer_key, debt, open_lines
  FROM ({CUSTOMER_DEBT_SQL})) WHERE rank <= 10"""

DEBTOR_CONTACT_LIST_SQL = f"""
WITH debts AS ({CUSTOMER_DEBT_SQL}),
phones AS (SELECT lower(customer_name) AS customer_key, list_sort(list_distinct(list(phone))) AS phones
           FROM shoppers WHERE phone IS NOT NULL AND phone <> '' GROUP BY 1)
SELECT d.customer_key, d.debt, coalesce(p.phones, CAST([] AS VARCHAR[])) AS phones
FROM debts d LEFT JOIN phones p USING (customer_key)
WHERE d.debt > 0"""

DEBT_STATEMENT_SQL = """
SELECT sale_id, customer_name, product, qty, amount, paid,
       'R$: ' || CAST(amount AS VARCHAR) AS amount_text, strftime(sold_at, '%d/%m/%Y') AS sold_on
FROM ledger_lines WHERE paid = false"""

ACCOUNT_HISTORY_SQL = """
WITH entries AS (
  SELECT sale_id, 'sale' AS kind, lower(customer_name) AS customer_key, sold_at AS "at", amount
  FROM ledger_lines WHERE paid IS NOT NULL
  UNION ALL
  SELECT sale_id, 'payment', lower(customer_name), coalesce(paid_at, sold_at), CAST(-amount AS DECIMAL(18,2))
  FROM ledger_lines WHERE paid)
SELECT *, CAST(sum(amount) OVER (PARTITION BY customer_key ORDER BY "at", kind DESC, sale_id) AS DECIMAL(28,2)) AS balance
FROM entries"""

APPLY_DEBT_SELECTION_SQL = """
WITH ticks AS (SELECT DISTINCT p.sale_id, lower(r.customer_name) AS k
               FROM settle_picks p JOIN settle_requests r USING (request_id))
SELECT l.sale_id, l.customer_name, l.amount, t.sale_id IS NOT NULL AS paid
FROM ledger_lines l LEFT JOIN ticks t ON t.sale_id = l.sale_id AND t.k = lower(l.customer_name)
WHERE l.paid = false"""

SETTLEMENT_TOTALS_SQL = """
WITH unpaid AS (SELECT sale_id, lower(customer_name) AS k, amount FROM ledger_lines WHERE paid = false),
req AS (SELECT request_id, lower(customer_name) AS k, pay_mode FROM settle_requests),
everything AS (SELECT k, sum(amount) AS s FROM unpaid GROUP BY k),
picked AS (SELECT p.request_id, sum(u.amount) AS s
           FROM (SELECT DISTINCT request_id, sale_id FROM settle_picks) p
           JOIN req r USING (request_id) JOIN unpaid u ON u.sale_id = p.sale_id AND u.k = r.k
           GROUP BY p.request_id),
totals AS (
  SELECT r.request_id, r.k AS customer_key, r.pay_mode,
         CAST(coalesce(CASE WHEN r.pay_mode = 'all' THEN e.s
                            WHEN r.pay_mode = 'selected' THEN p.s END, 0) AS DECIMAL(18,2)) AS total
  FROM req r LEFT JOIN everything e ON e.k = r.k LEFT JOIN picked p USING (request_id))
SELECT *, coalesce(pay_mode IN ('all', 'selected'), false) AND total > 0 AS accepted FROM totals"""

SETTLE_ALL_DEBTS_SQL = """
WITH firsts AS (
  SELECT k, ts FROM (
    SELECT lower(customer_name) AS k, ts,
           row_number() OVER (PARTITION BY lower(customer_name) ORDER BY ts, request_id) AS rn
    FROM settle_requests WHERE pay_mode = 'all') WHERE rn = 1),
debts AS (SELECT lower(customer_name) AS k, sum(amount) AS s FROM ledger_lines WHERE paid = false GROUP BY 1),
accepted AS (SELECT f.k, f.ts FROM firsts f JOIN debts d USING (k) WHERE d.s > 0)
SELECT l.sale_id, l.sold_at, l.customer_name, l.product, l.qty, l.amount,
       CASE WHEN l.paid = false AND a.k IS NOT NULL THEN true ELSE l.paid END AS paid,
       CASE WHEN l.paid = false AND a.k IS NOT NULL THEN coalesce(l.paid_at, a.ts) ELSE l.paid_at END
         AS paid_at,
       l.recorded_at
FROM ledger_lines l LEFT JOIN accepted a ON a.k = lower(l.customer_name)"""
