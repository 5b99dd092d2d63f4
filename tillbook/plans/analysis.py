"""Jobs that look into customers, demand and debts over time."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import books, demand, names, visits
from tillbook.session import join_path, new_output_dir, stored
from tillbook.sources.tables import read_table, write_snapshot


def match_misspelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.match_misspelled_customers(*(read_table(spark, data_dir, t) for t in ("ledger_lines", "phone_entries", "shoppers")))


def unify_customer_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find out whose each ledger line is. Writes under ``out_dir`` the ``ledger`` with customer ids,
    the ``debts`` per customer id and the ``unknown_names`` that found nobody."""
    out_dir = out_dir or new_output_dir(spark, "unify_customer_accounts")
    ledger, shoppers = (read_table(spark, data_dir, t) for t in ("ledger_lines", "shoppers"))
    accounts = write_snapshot(names.unify_customer_accounts(ledger, shoppers), join_path(out_dir, "ledger"))
    write_snapshot(names.debt_by_customer_id(accounts), join_path(out_dir, "debts"))
    unknown = accounts.where("customer_id IS NULL").groupBy("customer_name").agg(F.count(F.lit(1)).alias("lines"))
    write_snapshot(unknown, join_path(out_dir, "unknown_names"))
    return accounts.select("sale_id", "customer_id", "matched_by")


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.shopping_visits(*(read_table(spark, data_dir, t) for t in ("cart_actions", "checkout_requests")))


def returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.returning_buyers(read_table(spark, data_dir, "ledger_lines"))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.next_purchases(read_table(spark, data_dir, "ledger_lines"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.sales_cube(*(read_table(spark, data_dir, t) for t in ("ledger_lines", "price_versions")))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.price_response(*(read_table(spark, data_dir, t) for t in ("ledger_lines", "price_versions")))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_shifts(read_table(spark, data_dir, "ledger_lines"))


def forecast_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole stocking job: writes the ``forecasts`` and the ``total_error`` of the backtest under
    ``out_dir`` and returns the forecasts."""
    out_dir = out_dir or new_output_dir(spark, "forecast_demand")
    forecasts = write_snapshot(demand.forecast_demand(read_table(spark, data_dir, "ledger_lines")), join_path(out_dir, "forecasts"))
    write_snapshot(demand.forecast_error(forecasts), join_path(out_dir, "total_error"))
    return forecasts


def debt_survival(spark: SparkSession, data_dir: str, at) -> DataFrame:
    return books.debt_survival(read_table(spark, data_dir, "ledger_lines"), at)


def close_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bookkeeping job: the accounts of all months.

    Months before the one in which the newest line was recorded are closed: they are written under
    ``out_dir``, a folder for each month, and noted in its ``closed`` table. A later run with the
    same ``out_dir`` takes them as they are and adds only months that have ended since.
    """
    out_dir = out_dir or new_output_dir(spark, "close_months")
    ledger = read_table(spark, data_dir, "ledger_lines")
    accounts = stored(books.monthly_accounts(ledger))
    current = ledger.agg(F.date_format(F.max("recorded_at"), "yyyy-MM")).first()[0] or ""
    try:
        closed = {r["month"]: r["folder"] for r in spark.read.parquet(join_path(out_dir, "closed")).collect()}
    except AnalysisException:  # the first run
        closed = {}
    ended = accounts.where((F.col("month") < current) & ~F.col("month").isin(list(closed)))
    months = [r["month"] for r in ended.select("month").distinct().collect()]
    if months:
        folder = join_path(out_dir, f"books-{uuid.uuid4().hex}")
        ended.repartition("month").write.partitionBy("month").parquet(folder)
        notes = [(m, folder) for m in months]
        spark.createDataFrame(notes, "month string, folder string").coalesce(1).write.mode("append").parquet(join_path(out_dir, "closed"))
        closed |= dict(notes)
    result = accounts.where(F.col("month") >= current)
    for folder in sorted(set(closed.values())):
        own = spark.read.schema(accounts.schema).parquet(folder).where(F.col("month").isin([m for m, f in closed.items() if f == folder]))
        result = result.unionByName(own)
    return result


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

SHOPPING_VISITS_SQL = """
WITH events AS (SELECT DISTINCT event_id, lower(customer_name) AS customer_key, cart_id, ts FROM cart_actions
                WHERE customer_name IS NOT NULL AND lower(customer_name) <> 'none'),
marked AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM events
           WINDOW w AS (PARTITION BY customer_key ORDER BY ts, event_id)),
visits AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customer_key ORDER BY ts, event_id) AS visit FROM marked)
SELECT customer_key, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS actions, count(DISTINCT cart_id) AS carts,
       count(DISTINCT cart_id) FILTER (WHERE cart_id IN (SELECT cart_id FROM checkout_requests WHERE cart_id IS NOT NULL)) AS submitted
FROM visits GROUP BY customer_key, visit"""

NEXT_PURCHASES_SQL = """
WITH spans AS (SELECT lower(customer_name) AS k, product, min(CAST(sold_at AS DATE)) AS first, max(CAST(sold_at AS DATE)) AS last
               FROM ledger_lines GROUP BY 1, 2),
buyers AS (SELECT product, count(*) AS buyers FROM spans GROUP BY 1)
SELECT a.product, b.product AS next_product, count(*) AS customers, any_value(buyers) AS buyers,
       count(*) / CAST(any_value(buyers) AS DOUBLE) AS share
FROM spans a JOIN spans b ON a.k = b.k AND b.last > a.first JOIN buyers ON buyers.product = a.product GROUP BY 1, 2"""

SALES_CUBE_SQL = """
WITH current_versions AS (
  SELECT product, category
  FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY effective_at DESC NULLS LAST, price_id DESC) AS rn
        FROM price_versions) WHERE rn = 1),
lines AS (SELECT strftime(sold_at, '%Y-%m') AS month, category, lower(customer_name) AS customer_key, amount
          FROM ledger_lines LEFT JOIN current_versions USING (product))
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(customer_key) = 0 AS by_customer,
       month, category, customer_key, count(*) AS lines, sum(amount) AS amount
FROM lines GROUP BY CUBE (month, category, customer_key)"""

PRICE_RESPONSE_SQL = """
WITH ends AS (SELECT min(CAST(sold_at AS DATE)) AS a, max(CAST(sold_at AS DATE)) AS b FROM ledger_lines),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM ends),
sold AS (SELECT product, CAST(sold_at AS DATE) AS day, sum(qty) AS qty FROM ledger_lines GROUP BY 1, 2),
observed AS (
  SELECT p.product, CAST(coalesce(qty, 0) AS DOUBLE) AS q,
         CAST((SELECT v.unit_price FROM price_versions v WHERE v.product = p.product AND (v.effective_at IS NULL OR v.effective_at <= days.day)
               ORDER BY v.effective_at DESC NULLS LAST, v.price_id DESC LIMIT 1) AS DOUBLE) AS x
  FROM (SELECT DISTINCT product FROM ledger_lines) p CROSS JOIN days LEFT JOIN sold s ON s.product = p.product AND s.day = days.day),
fits AS (SELECT product, count(*) AS days, regr_slope(q, x) AS slope, regr_sxx(q, x) AS sxx, regr_syy(q, x) AS syy, regr_sxy(q, x) AS sxy,
                avg(x) AS x, avg(q) AS q
         FROM observed WHERE x IS NOT NULL GROUP BY 1 HAVING min(x) < max(x))
SELECT product, days, slope, CASE WHEN days > 2 THEN sqrt(greatest(syy - slope * sxy, 0) / (days - 2) / sxx) END AS slope_error,
       CASE WHEN q <> 0 THEN slope * x / q END AS elasticity FROM fits"""

CLOSE_MONTHS_SQL = """
WITH entries AS (
  SELECT strftime(recorded_at, '%Y-%m') AS month, lower(customer_name) AS customer_key, amount AS purchases, 0 AS payments
  FROM ledger_lines WHERE paid IS NOT NULL
  UNION ALL
  SELECT strftime(greatest(coalesce(paid_at, recorded_at), recorded_at), '%Y-%m'), lower(customer_name), 0, amount
  FROM ledger_lines WHERE paid),
sums AS (SELECT month, customer_key, sum(purchases) AS purchases, sum(payments) AS payments FROM entries GROUP BY 1, 2),
closed AS (SELECT *, sum(purchases - payments) OVER (PARTITION BY customer_key ORDER BY month) AS closing FROM sums)
SELECT month, customer_key, closing - purchases + payments AS opening, purchases, payments, closing FROM closed"""
