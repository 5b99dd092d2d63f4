"""Each job against its reference SQL run by DuckDB on the same tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from tillbook.plans import analysis, carts, catalog, checkout, customers, receivables, reports

CASES = [
    (catalog.scan_price_history, catalog.SCAN_PRICE_HISTORY_SQL),
    (catalog.current_prices, catalog.CURRENT_PRICES_SQL),
    (catalog.product_labels, catalog.PRODUCT_LABELS_SQL),
    (catalog.product_catalog, catalog.PRODUCT_CATALOG_SQL),
    (catalog.distinct_categories, catalog.DISTINCT_CATEGORIES_SQL),
    (catalog.price_changes, catalog.PRICE_CHANGES_SQL),
    (catalog.catalog_anomalies, catalog.CATALOG_ANOMALIES_SQL),
    (customers.scan_customers, customers.SCAN_CUSTOMERS_SQL),
    (customers.title_case_names, customers.TITLE_CASE_NAMES_SQL),
    (customers.first_names, customers.FIRST_NAMES_SQL),
    (customers.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
    (customers.customers_missing_phone, customers.CUSTOMERS_MISSING_PHONE_SQL),
    (customers.validate_phones, customers.VALIDATE_PHONES_SQL),
    (customers.update_customer_phones, customers.UPDATE_CUSTOMER_PHONES_SQL),
    (customers.capture_phones, customers.CAPTURE_PHONES_SQL),
    (carts.validate_cart_adds, carts.VALIDATE_CART_ADDS_SQL),
    (carts.price_cart_adds, carts.PRICE_CART_ADDS_SQL),
    (carts.price_cart_adds_asof, carts.PRICE_CART_ADDS_ASOF_SQL),
    (carts.line_totals, carts.LINE_TOTALS_SQL),
    (carts.cart_totals, carts.CART_TOTALS_SQL),
    (carts.cart_owner, carts.CART_OWNER_SQL),
    (carts.cart_listing, carts.CART_LISTING_SQL),
    (carts.receipt_lines, carts.RECEIPT_LINES_SQL),
    (carts.abandoned_carts, carts.ABANDONED_CARTS_SQL),
    (carts.ingest_cart_actions, carts.INGEST_CART_ACTIONS_SQL),
    (checkout.flag_payment, checkout.FLAG_PAYMENT_SQL),
    (checkout.dedup_checkouts, checkout.DEDUP_CHECKOUTS_SQL),
    (checkout.checkouts_with_items, checkout.CHECKOUTS_WITH_ITEMS_SQL),
    (checkout.checkout_on_credit, checkout.CHECKOUT_ON_CREDIT_SQL),
    (checkout.checkout_declared, checkout.CHECKOUT_DECLARED_SQL),
    (receivables.unpaid_sales, receivables.UNPAID_SALES_SQL),
    (receivables.customer_debt, receivables.CUSTOMER_DEBT_SQL),
    (receivables.customers_without_debt, receivables.CUSTOMERS_WITHOUT_DEBT_SQL),
    (receivables.top_debtors, receivables.TOP_DEBTORS_SQL),
    (receivables.debtor_contact_list, receivables.DEBTOR_CONTACT_LIST_SQL),
    (receivables.account_history, receivables.ACCOUNT_HISTORY_SQL),
    (receivables.debt_statement, receivables.DEBT_STATEMENT_SQL),
    (receivables.apply_debt_selection, receivables.APPLY_DEBT_SELECTION_SQL),
    (receivables.settlement_totals, receivables.SETTLEMENT_TOTALS_SQL),
    (receivables.settle_all_debts, receivables.SETTLE_ALL_DEBTS_SQL),
    (reports.daily_sales_summary, reports.DAILY_SALES_SUMMARY_SQL),
    (reports.daily_collections, reports.DAILY_COLLECTIONS_SQL),
    (reports.top_products_by_month, reports.TOP_PRODUCTS_BY_MONTH_SQL),
    (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (reports.ledger_anomalies, reports.LEDGER_ANOMALIES_SQL),
    (reports.double_posted_sales, reports.DOUBLE_POSTED_SALES_SQL),
    (reports.void_double_posts, reports.VOID_DOUBLE_POSTS_SQL),
    (reports.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (reports.sale_price_audit, reports.SALE_PRICE_AUDIT_SQL),
    (reports.payment_delays, reports.PAYMENT_DELAYS_SQL),
    (reports.customer_name_variants, reports.CUSTOMER_NAME_VARIANTS_SQL),
    (analysis.close_months, analysis.CLOSE_MONTHS_SQL),
    (analysis.shopping_visits, analysis.SHOPPING_VISITS_SQL),
    (analysis.next_purchases, analysis.NEXT_PURCHASES_SQL),
    (analysis.price_response, analysis.PRICE_RESPONSE_SQL),
    (analysis.sales_cube, analysis.SALES_CUBE_SQL),
]

FOLDERS = ["sf0.01", "odd"]

_duck = {}


def duck(folder):
    if folder not in _duck:
        _duck[folder] = duck_for(data_dir(folder))
    return _duck[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, path), duck(folder), sql)
