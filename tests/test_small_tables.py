"""Reports and lookups on a few rows made up here, each placed to break one rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillbook.operators import carts, catalog, customers, receivables, reports
from tillbook.sources import schemas

T = dt.datetime(2024, 3, 1, 12, 0, 0)
DAY, SECOND = dt.timedelta(days=1), dt.timedelta(seconds=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def prices(spark):
    return spark.createDataFrame([
        (1, "Bolo", "Doces", D("4.00"), T - 60 * DAY), (2, "Bolo", "Padaria", D("5.00"), T), (3, "Bolo", "Doces", D("9.00"), None),
        (4, "Café", None, D("2.50"), T), (5, "Café", "Bebidas", None, T), (6, "bolo ", "Doces", D("1.00"), T)], schemas.PRICE_VERSIONS)


@pytest.fixture()
def ledger(spark):
    """Lines as (customer, product, qty, amount, sold_at, paid, paid_at, recorded_at)."""
    lines = [
        ("Ana", "Bolo", 2, "8.00", T - DAY, True, T - DAY, T - DAY),  # at the old price, paid at the sale
        ("ANA", "Bolo", 1, "4.00", T, False, None, T),  # the price had risen that moment
        ("Ana ", "Café", 3, "0.00", T, True, T + 2 * DAY + SECOND, T + DAY),
        ("Bia", "Café", 1, "2.50", T - 31 * DAY, False, T, T - 31 * DAY),
        ("Bia", "Pão", 1, "1.00", T - 91 * DAY, None, None, T - 91 * DAY),
        ("Ana", "Bolo", 3, "15.00", T + DAY, True, None, T + DAY),
        ("ana", "bolo ", 1, "1.00", T + DAY, True, T, T + DAY),  # paid before the sale
        ("Ana", "Bolo", 1, "5.00", T + 2 * DAY, True, T + 5 * DAY - SECOND, T + 2 * DAY),
    ]
    return spark.createDataFrame([(i, sold, who, what, qty, D(amount), paid, paid_at, recorded)
                                  for i, (who, what, qty, amount, sold, paid, paid_at, recorded) in enumerate(lines, 1)], schemas.LEDGER_LINES)


def test_only_labels_of_current_prices_are_resolved(spark, prices):
    picks = spark.createDataFrame([(1, "Bolo - R$: 4.0"), (2, "Bolo - R$: 5.0"), (3, "bolo - R$: 5.0"), (4, None)], "price_id long, label string")
    got = catalog.resolve_product_labels(picks, catalog.product_catalog(prices))
    assert rows(got) == [(1, "Bolo - R$: 4.0", None), (2, "Bolo - R$: 5.0", "Bolo"), (3, "bolo - R$: 5.0", None), (4, None, None)]


def test_price_changes_compare_with_the_version_before(prices):
    got = {r.price_id: (r.previous_price, r.change) for r in catalog.price_changes(prices).collect()}
    assert got == {1: (None, None), 2: (D("4.00"), D("1.00")), 4: (None, None), 5: (D("2.50"), None), 6: (None, None)}


def test_catalog_anomalies_by_rule(prices):
    got = {(r.price_id, r.issue) for r in catalog.catalog_anomalies(prices).collect()}
    assert got == {(3, "undated"), (4, "tied_date"), (5, "tied_date"), (5, "null_price"), (4, "null_category"),
                   *((i, "name_variant") for i in (1, 2, 3, 6))}


def test_line_totals_use_current_prices(spark, prices):
    adds = [(1, 1, "Ana", T - 90 * DAY, "add", "Bolo", 3, T), (2, 1, "Ana", T, "add", "Café", 1, T), (3, 1, "Ana", T, "add", "Bolo", 11, T),
            (4, 1, "Ana", T, "remove", "Bolo", None, T)]
    got = carts.line_totals(spark.createDataFrame(adds + adds[:1], schemas.CART_ACTIONS), prices).collect()
    assert [(r.event_id, r.unit_price, r.amount) for r in got] == [(1, D("5.00"), D("15.00"))]


def test_abandoned_carts_were_never_submitted(spark):
    actions = spark.createDataFrame([(1, 1, None, T, None, None, None, T), (2, 1, None, T + DAY, None, None, None, T), (3, 2, None, T, None, None, None, T),
                                     (4, None, None, T, None, None, None, T)], schemas.CART_ACTIONS)
    held = spark.createDataFrame([(7, 1, "Ana", "Bolo", 1, None, None), (8, 2, "Ana", "Bolo", 1, None, None)], schemas.HELD_CARTS)
    requests = spark.createDataFrame([(1, 2, T, "junk", None), (2, 8, T, "credit", None), (3, None, T, None, None)], schemas.CHECKOUT_REQUESTS)
    assert rows(carts.abandoned_carts(actions, held, requests)) == [(1, "actions", T + DAY), (7, "held", None)]


def test_a_name_needs_a_phone_while_any_of_its_rows_lacks_one(spark):
    shoppers = spark.createDataFrame([(1, "ana", None), (2, "Ana", "1"), (3, "ana ", None), (4, None, None), (5, "bia", "")], schemas.SHOPPERS)
    entries = spark.createDataFrame([(1, "ANA", 12345678, T), (2, "ana ", 123, T)], schemas.PHONE_ENTRIES)
    before = {r.shopper_id: r.needs_phone for r in customers.with_needs_phone(shoppers).collect()}
    after = {r.shopper_id: r.needs_phone for r in customers.with_needs_phone(customers.update_customer_phones(shoppers, entries)).collect()}
    assert before == {1: True, 2: True, 3: True, 4: False, 5: False} and after == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_debt_statement_and_aging(ledger):
    got = [(r.sale_id, r.amount_text, r.sold_on) for r in receivables.debt_statement(ledger).orderBy("sale_id").collect()]
    assert got == [(2, "R$: 4.00", "01/03/2024"), (4, "R$: 2.50", "30/01/2024")]
    aging = lambda at: rows(receivables.debt_aging(ledger, at))
    zero = D("0.00")
    assert aging(T) == [("ana", D("4.00"), zero, zero, zero, D("4.00")), ("bia", zero, D("2.50"), zero, zero, D("2.50"))]
    assert aging(T - SECOND)[1] == ("bia", D("2.50"), zero, zero, zero, D("2.50"))  # not yet 31 whole days
    assert aging(T + 60 * DAY)[0][3] == zero and aging(T + 60 * DAY)[1][4] == D("2.50")


def test_ticks_count_on_own_unpaid_lines_only(spark, ledger):
    requests = spark.createDataFrame([(1, "ana", T, None), (2, "Ana ", T, "selected")], schemas.SETTLE_REQUESTS)
    picks = spark.createDataFrame([(1, 2), (1, 2), (1, 4), (2, 3), (1, 99)], schemas.SETTLE_PICKS)
    assert rows(receivables.apply_debt_selection(ledger, requests, picks)) == [(2, "ANA", D("4.00"), True), (4, "Bia", D("2.50"), False)]


def test_whole_rows_are_replaced_by_id(spark, ledger):
    changes = spark.createDataFrame([(2, None, "Eva", None, 7, None, None, None, None), (99, T, "Eva", "Bolo", 1, None, None, None, None)], schemas.LEDGER_LINES)
    after = receivables.update_sales_by_id(ledger, changes)
    assert tuple(after.where("sale_id = 2").first()) == (2, None, "Eva", None, 7, None, None, None, None)
    assert rows(after.where("sale_id <> 2")) == rows(ledger.where("sale_id <> 2"))


def test_daily_collections_and_summary(ledger):
    day = lambda n: (T + n * DAY).date()
    assert rows(reports.daily_collections(ledger)) == [(day(-1), 1, D("8.00")), (day(0), 1, D("1.00")), (day(2), 1, D("0.00")), (day(5), 1, D("5.00"))]
    got = {r.customer_key: (r.first_sold_at, r.last_sold_at, r.lines, r.total, r.unpaid) for r in reports.customer_summary(ledger).collect()}
    assert got == {"ana": (T - DAY, T + 2 * DAY, 5, D("33.00"), D("4.00")), "ana ": (T, T, 1, D("0.00"), D("0.00")),
                   "bia": (T - 91 * DAY, T - 31 * DAY, 2, D("3.50"), D("2.50"))}


def test_top_products_break_ties_by_amount_then_name(ledger):
    got = [(r.month, r["rank"], r["product"], r.qty) for r in reports.top_products_by_month(ledger, n=2).orderBy("month", "rank").collect()]
    assert got == [("2023-12", 1, "Pão", 1)] + [("2024-01", 1, "Café", 1), ("2024-02", 1, "Bolo", 2), ("2024-03", 1, "Bolo", 5), ("2024-03", 2, "Café", 3)]


def test_revenue_goes_to_the_current_category(ledger, prices):
    assert rows(reports.revenue_by_category(ledger, prices)) == [("Bebidas", 2, D("2.50")), ("Doces", 1, D("1.00")), ("Padaria", 4, D("32.00")), (None, 1, D("1.00"))]


def test_ledger_anomalies_by_rule(ledger, prices):
    got = {(r.sale_id, r.issue) for r in reports.ledger_anomalies(ledger, prices).collect()}
    assert got == {(5, "paid_null"), (6, "paid_no_date"), (4, "unpaid_dated"), (7, "paid_before_sale"), (3, "zero_amount"), (5, "unknown_product"), (3, "recorded_later")}


def test_price_audit_uses_the_price_of_the_moment(ledger, prices):
    got = {r.sale_id: (r.unit_price, r.difference) for r in reports.sale_price_audit(ledger, prices).collect()}
    # Café's newest version on that day has no price; before it there was none.
    assert got == {2: (D("5.00"), D("-1.00")), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_payment_delays_count_whole_days(ledger):
    got = {r.customer_key: (r.paid_lines, r.paid_at_sale, r.paid_later, r.avg_days_later, r.max_days_later) for r in reports.payment_delays(ledger).collect()}
    assert got == {"ana": (2, 1, 1, 2.0, 2), "ana ": (1, 0, 1, 2.0, 2)}


def test_name_variants_most_used_first(ledger):
    got = [(r.customer_key, r.spellings, r.lines, [(v.customer_name, v.lines) for v in r.variants]) for r in reports.customer_name_variants(ledger).collect()]
    assert got == [("ana", 3, 5, [("Ana", 3), ("ANA", 1), ("ana", 1)])]
