"""Price catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import catalog as ops
from tillbook.sources.tables import scan_price_history as _scan_price_history


def scan_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_price_history(spark, data_dir)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_prices(_scan_price_history(spark, data_dir))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_labels(_scan_price_history(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_catalog(_scan_price_history(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_categories(_scan_price_history(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.price_changes(_scan_price_history(spark, data_dir))


def catalog_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_anomalies(_scan_price_history(spark, data_dir))


def catalog_by_category(spark: SparkSession, data_dir: str, category: str | None,
                        enabled: bool = True) -> DataFrame:
    return ops.catalog_by_category(_scan_price_history(spark, data_dir), category, enabled)


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

CURRENT_VERSIONS_CTE = """
current_versions AS (
  SELECT product, price_id, category, unit_price, effective_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product
                                     ORDER BY effective_at DESC NULLS LAST, price_id DESC) AS rn
        FROM price_versions)
  WHERE rn = 1)"""

PRICE_TEXT_SQL = r"regexp_replace(CAST({p} AS VARCHAR), '(\.[0-9])0$', '\1')"

SCAN_PRICE_HISTORY_SQL = """
SELECT price_id, product, category, unit_price, effective_at FROM price_versions"""

CURRENT_PRICES_SQL = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT product, price_id, category, unit_price, effective_at FROM current_versions"""

PRODUCT_LABELS_SQL = f"""
SELECT price_id, product, product || ' - R$: ' || {PRICE_TEXT_SQL.format(p='unit_price')} AS label
FROM price_versions"""

PRODUCT_CATALOG_SQL = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY product ASC NULLS LAST) AS INTEGER) AS position,
       product, price_id, category, unit_price, effective_at,
       product || ' - R$: ' || {PRICE_TEXT_SQL.format(p='unit_price')} AS label
FROM current_versions"""

DISTINCT_CATEGORIES_SQL = f"""
WITH {CURRENT_VERSIONS_CTE},
firsts AS (SELECT category, min(product) AS first_product FROM current_versions GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY first_product) AS INTEGER) AS position, category, first_product
FROM firsts"""

PRICE_CHANGES_SQL = """
SELECT product, price_id, effective_at, unit_price,
       lag(unit_price) OVER w AS previous_price,
       CAST(unit_price - lag(unit_price) OVER w AS DECIMAL(19,2)) AS change
FROM price_versions
WHERE effective_at IS NOT NULL
WINDOW w AS (PARTITION BY product ORDER BY effective_at, price_id)"""

CATALOG_ANOMALIES_SQL = r"""
WITH normed AS (SELECT *, trim(regexp_replace(lower(product), '\s+', ' ', 'g')) AS norm FROM price_versions),
variants AS (SELECT norm FROM (SELECT DISTINCT product, norm FROM normed) GROUP BY norm HAVING count(*) > 1),
ties AS (SELECT product, effective_at FROM price_versions WHERE effective_at IS NOT NULL
         GROUP BY product, effective_at HAVING count(*) > 1)
SELECT price_id, product, 'undated' AS issue FROM price_versions WHERE effective_at IS NULL
UNION ALL SELECT p.price_id, p.product, 'tied_date' FROM price_versions p JOIN ties t USING (product, effective_at)
UNION ALL SELECT price_id, product, 'null_price' FROM price_versions WHERE unit_price IS NULL
UNION ALL SELECT price_id, product, 'null_category' FROM price_versions WHERE category IS NULL
UNION ALL SELECT price_id, product, 'name_variant' FROM normed WHERE norm IN (SELECT norm FROM variants)"""
