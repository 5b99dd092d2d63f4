"""Customer directory and phone jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import customers as ops
from tillbook.session import join_path, new_output_dir
from tillbook.sources.tables import read_table, scan_customers as _scan_customers, write_snapshot


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_customers(spark, data_dir)


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.title_case_names(_scan_customers(spark, data_dir))


def first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_names(_scan_customers(spark, data_dir))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_directory(_scan_customers(spark, data_dir))


def customers_missing_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customers_missing_phone(_scan_customers(spark, data_dir))


def validate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_phones(read_table(spark, data_dir, "phone_entries"))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.namesake_groups(_scan_customers(spark, data_dir))


def update_customer_phones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply valid phone entries to the directory and write it as a new snapshot."""
    out_dir = out_dir or new_output_dir(spark, "update_customer_phones")
    updated = ops.update_customer_phones(_scan_customers(spark, data_dir),
                                         read_table(spark, data_dir, "phone_entries"))
    return write_snapshot(updated, join_path(out_dir, "shoppers"))


def capture_phones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole phone job: quarantine invalid entries, apply the valid ones to the
    directory, write the new directory snapshot, and flag display names that
    still need a phone."""
    out_dir = out_dir or new_output_dir(spark, "capture_phones")
    entries = ops.validate_phones(read_table(spark, data_dir, "phone_entries"))
    write_snapshot(entries.where(~F.col("valid")).drop("valid"), join_path(out_dir, "quarantine"))
    updated = ops.update_customer_phones(_scan_customers(spark, data_dir), entries.where("valid"))
    directory = write_snapshot(updated, join_path(out_dir, "shoppers"))
    return ops.with_needs_phone(directory)


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

TITLE_CASE_SQL = (r"array_to_string(list_transform(regexp_extract_all({n}, '(\p{{L}}+|\P{{L}}+)'), "
                  r"lambda w: upper(w[1]) || lower(w[2:])), '')")

VALID_PHONE_SQL = r"coalesce(regexp_full_match(CAST({p} AS VARCHAR), '[0-9]{{8,11}}'), false)"

SCAN_CUSTOMERS_SQL = """
SELECT shopper_id, customer_name, phone FROM shoppers"""

TITLE_CASE_NAMES_SQL = f"""
SELECT shopper_id, customer_name, {TITLE_CASE_SQL.format(n='customer_name')} AS display_name
FROM shoppers"""

FIRST_NAMES_SQL = rf"""
SELECT shopper_id,
       coalesce(regexp_extract({TITLE_CASE_SQL.format(n='customer_name')},
                               '([^\s\x{{0B}}\x{{85}}\p{{Z}}]+)', 1), '') AS first_name
FROM shoppers"""

CUSTOMER_DIRECTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY display_name ASC NULLS LAST, shopper_id) AS position,
       shopper_id, display_name, phone
FROM (SELECT shopper_id, {TITLE_CASE_SQL.format(n='customer_name')} AS display_name, phone
      FROM shoppers)"""

CUSTOMERS_MISSING_PHONE_SQL = f"""
SELECT display_name
FROM (SELECT {TITLE_CASE_SQL.format(n='customer_name')} AS display_name, phone FROM shoppers)
WHERE display_name IS NOT NULL
GROUP BY display_name
HAVING bool_or(phone IS NULL)"""

VALIDATE_PHONES_SQL = f"""
SELECT update_id, customer_name, phone, {VALID_PHONE_SQL.format(p='phone')} AS valid
FROM phone_entries"""

UPDATE_CUSTOMER_PHONES_SQL = f"""
WITH winners AS (
  SELECT lower(customer_name) AS k, arg_max(CAST(phone AS VARCHAR), update_id) AS p
  FROM phone_entries
  WHERE phone IS NOT NULL AND {VALID_PHONE_SQL.format(p='phone')}
  GROUP BY 1)
SELECT s.shopper_id, s.customer_name, CASE WHEN w.k IS NOT NULL THEN w.p ELSE s.phone END AS phone
FROM shoppers s LEFT JOIN winners w ON lower(s.customer_name) = w.k"""

CAPTURE_PHONES_SQL = f"""
WITH updated AS ({UPDATE_CUSTOMER_PHONES_SQL}),
named AS (SELECT *, {TITLE_CASE_SQL.format(n='customer_name')} AS dn FROM updated),
gate AS (SELECT dn, bool_or(phone IS NULL) AS g FROM named WHERE dn IS NOT NULL GROUP BY dn)
SELECT shopper_id, customer_name, phone, coalesce(gate.g, false) AS needs_phone
FROM named LEFT JOIN gate USING (dn)"""
