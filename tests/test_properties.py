"""Jobs without reference SQL against brute-force versions, plus invariants.

The brute-force versions walk the collected rows in plain Python, one event
or request at a time, exactly as the till would.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize_rows, spark_rows
from tillbook.operators import carts, checkout, customers, receivables, reports
from tillbook.plans import checkout as checkout_jobs
from tillbook.plans import receivables as receivable_jobs
from tillbook.sources.schemas import LEDGER_LINES, SETTLE_PICKS, SETTLE_REQUESTS
from tillbook.sources.tables import read_table

FOLDERS = ["odd", "sf0.01"]
ZERO = Decimal("0.00")


def tables(spark, folder, *names):
    return [read_table(spark, data_dir(folder), n) for n in names]


# ------------------------------------------------------------ settlement

def brute_settle(ledger_rows, request_rows, pick_rows, as_recorded=False):
    lines = {r.sale_id: r.asDict() for r in ledger_rows}
    picks = defaultdict(set)
    for p in pick_rows:
        picks[p.request_id].add(p.sale_id)
    outcomes = {}
    for r in sorted(request_rows, key=lambda r: (r.ts, r.request_id)):
        key = r.customer_name.lower()
        own = [s for s, l in lines.items() if l["customer_name"] is not None
               and l["customer_name"].lower() == key and l["paid"] is False
               and (not as_recorded or l["recorded_at"] <= r.ts)]
        if r.pay_mode == "all":
            chosen = own
        elif r.pay_mode == "selected":
            chosen = [s for s in own if s in picks[r.request_id]]
        else:
            outcomes[r.request_id] = (key, ZERO, False, "no_mode")
            continue
        total = sum((lines[s]["amount"] for s in chosen), ZERO)
        if total > 0:
            for s in chosen:
                lines[s]["paid"] = True
                lines[s]["paid_at"] = lines[s]["paid_at"] or r.ts
            outcomes[r.request_id] = (key, total, True, None)
        else:
            outcomes[r.request_id] = (key, ZERO, False, "zero_total")
    return lines, outcomes


# ------------------------------------------------------------ cart replay

def brute_replay(action_rows, price_rows, until=None):
    """Replay every cart one event at a time; ``until`` maps cart -> last ts."""
    versions = defaultdict(list)
    for p in price_rows:
        versions[p.product].append(p)
    known = set(versions)

    def asof(product, ts):
        ok = [v for v in versions.get(product, []) if v.effective_at is None or v.effective_at <= ts]
        if not ok:
            return None
        return max(ok, key=lambda v: (v.effective_at is not None, v.effective_at or 0, v.price_id)).unit_price

    events = {r.event_id: r for r in action_rows if r.cart_id is not None}
    per_cart = defaultdict(list)
    for e in events.values():
        if until is not None and (e.cart_id not in until or e.ts > until[e.cart_id]):
            continue
        per_cart[e.cart_id].append(e)
    out = {}
    for cart, evs in per_cart.items():
        lines = {}
        for e in sorted(evs, key=lambda e: e.event_id):
            if e.op == "cancel":
                lines = {}
            elif e.op == "add":
                if (e.customer_name is None or e.product is None or e.product not in known
                        or e.qty is None or not 1 <= e.qty <= 10):
                    continue
                price = asof(e.product, e.ts)
                if price is None:
                    continue
                if e.product in lines:
                    lines[e.product][2] += e.qty
                else:
                    lines[e.product] = [e.event_id, e.customer_name, e.qty, price]
            elif e.op == "adjust" and e.product in lines:
                lines[e.product][2] += e.qty or 0
                if lines[e.product][2] <= 0:
                    del lines[e.product]
            elif e.op == "remove":
                lines.pop(e.product, None)
        for product, (seq, name, qty, price) in lines.items():
            out[(cart, product)] = (seq, name, qty, price, (price * qty).quantize(Decimal("0.01")))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_equals_brute_force(spark, folder):
    actions, prices = tables(spark, folder, "cart_actions", "price_versions")
    got = {(r.cart_id, r.product): (r.line_seq, r.customer_name, r.qty, r.unit_price, r.amount)
           for r in carts.replay_cart_events(actions, prices).collect()}
    assert got == brute_replay(actions.collect(), prices.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_checkout_job_equals_brute_force(spark, folder, tmp_path):
    actions, held, requests, prices, ledger = tables(
        spark, folder, "cart_actions", "held_carts", "checkout_requests", "price_versions", "ledger_lines")
    first = {}
    for r in sorted(requests.collect(), key=lambda r: (r.ts, r.request_id)):
        first.setdefault(r.cart_id, r)
    held_lines = defaultdict(list)
    for h in held.collect():
        held_lines[h.cart_id].append((h.line_seq, h.customer_name, h.product, h.qty, h.amount))
    logged = brute_replay(actions.collect(), prices.collect(), {c: r.ts for c, r in first.items()})
    for (cart, product), (seq, name, qty, _, amount) in logged.items():
        held_lines[cart].append((seq, name, product, qty, amount))
    existing = {r.sale_id for r in ledger.collect()}
    expected = [tuple(r) for r in ledger.collect()]
    for cart, req in first.items():
        if req.channel not in ("credit", "declared"):
            continue
        paid = req.channel == "declared" and req.answer == "Sim"
        for seq, name, product, qty, amount in held_lines.get(cart, []):
            sale_id = checkout.ID_OFFSET + seq
            if sale_id not in existing:
                existing.add(sale_id)
                expected.append((sale_id, req.ts, name, product, qty, amount, paid, req.ts if paid else None,
                                 req.ts))
    out_dir = str(tmp_path / "run")
    got = checkout_jobs.checkout_carts_to_ledger(spark, data_dir(folder), out_dir)
    assert spark_rows(got) == normalize_rows(expected)
    # A rerun on the written ledger adds nothing.
    ledger_path = f"{out_dir}/ledger"
    added = checkout_jobs.post_checkouts(spark, data_dir(folder), ledger_path, str(tmp_path / "reports2"))
    assert added.count() == 0


# ------------------------------------------------------------ namesakes

def brute_groups(rows):
    import re
    import unicodedata
    parent = {r.shopper_id: r.shopper_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for r in rows:
        keys = []
        if r.customer_name is not None:
            n = " ".join(unicodedata.normalize("NFC", r.customer_name).replace("_", " ").lower().split())
            if n:
                keys.append(("n", n))
        if r.phone is not None:
            digits = re.sub("[^0-9]", "", r.phone)
            if 8 <= len(digits) <= 11:
                keys.append(("p", digits))
        for k in keys:
            if k in owners:
                union(owners[k], r.shopper_id)
            else:
                owners[k] = r.shopper_id
    groups = {s: find(s) for s in parent}
    sizes = defaultdict(int)
    for g in groups.values():
        sizes[g] += 1
    return {s: (g, sizes[g]) for s, g in groups.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_namesake_groups_equal_union_find(spark, folder):
    (shoppers,) = tables(spark, folder, "shoppers")
    got = {r.shopper_id: (r.group_id, r.group_size) for r in customers.namesake_groups(shoppers).collect()}
    assert got == brute_groups(shoppers.collect())


def test_namesake_chain_links_through_several_steps(spark):
    # Made-up directory rows: a chain linked alternately by name and by phone.
    rows = [(1, "Ana Sá", "11 91111-1111"), (2, "ana  sá", "22222222"), (3, "Bia", "(22) 222-22"),
            (4, "bia", "33333333"), (5, "Caio", "33333333"), (6, None, None), (7, "", "123")]
    shoppers = spark.createDataFrame(rows, "shopper_id long, customer_name string, phone string")
    got = {r.shopper_id: (r.group_id, r.group_size) for r in customers.namesake_groups(shoppers).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 3), 4: (3, 3), 5: (3, 3), 6: (6, 1), 7: (7, 1)}


# ------------------------------------------------------------ approximations

@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_estimate_within_ten_percent(spark, folder):
    (ledger,) = tables(spark, folder, "ledger_lines")
    exact = {r.sale_date: r.buyers for r in reports.daily_sales_summary(ledger).collect()}
    approx = {r.sale_date: r.buyers for r in reports.approx_distinct_buyers_by_day(ledger).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_debt_quantiles_rank_within_one_percent(spark, folder):
    (ledger,) = tables(spark, folder, "ledger_lines")
    debts = sorted(r.debt for r in receivables.customer_debt(ledger).collect())
    n = len(debts)
    got = reports.approx_debt_quantiles(ledger).first()
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(debts) if d == got[name]]
        assert ranks, name
        tolerance = 0 if n < 100 else 0.01 * n
        assert min(abs(r - exact_rank) for r in ranks) <= tolerance, name


# ------------------------------------------------------------ invariants

@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_add_up_to_cart_totals(spark, folder):
    held, requests = tables(spark, folder, "held_carts", "checkout_requests")
    sales = checkout.checkout_on_credit(held, requests).unionByName(checkout.checkout_declared(held, requests))
    posted = sales.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0]
    firsts = checkout.dedup_checkouts(requests).where(F.col("channel").isin("credit", "declared"))
    totals = carts.cart_totals(held).join(firsts, "cart_id", "left_semi")
    assert posted == totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]


def test_repartitioning_changes_nothing(spark):
    (ledger,) = tables(spark, "odd", "ledger_lines")
    one = spark_rows(receivables.customer_debt(ledger.coalesce(1)))
    many = spark_rows(receivables.customer_debt(ledger.repartition(13, "product")))
    assert one == many
    assert spark_rows(reports.double_posted_sales(ledger.coalesce(1))) == \
        spark_rows(reports.double_posted_sales(ledger.repartition(7)))


def test_settle_jobs_write_new_snapshots(spark, tmp_path):
    folder = data_dir("sf0.001")
    settled = receivable_jobs.settle_all_debts(spark, folder, str(tmp_path / "a"))
    assert settled.count() == read_table(spark, folder, "ledger_lines").count()
    outcomes = receivable_jobs.settle_debt_requests(spark, folder, str(tmp_path / "b"))
    assert outcomes.count() == read_table(spark, folder, "settle_requests").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_checkout_outcomes_account_for_every_cart(spark, folder):
    requests, held, actions, prices = tables(spark, folder, "checkout_requests", "held_carts", "cart_actions",
                                             "price_versions")
    out = checkout.checkout_outcomes(requests, held, actions, prices).collect()
    assert all(r.carts == r.on_credit + r.paid + r.declared_unpaid + r.refused for r in out)
    assert sum(r.carts for r in out) == requests.select("cart_id").distinct().count()
    repeats = requests.groupBy("cart_id").count().where("count > 1").count()
    assert sum(r.resubmitted for r in out) == repeats
    firsts = checkout.dedup_checkouts(requests).where(F.col("channel") == "credit")
    held_on_credit = checkout.checkouts_with_items(firsts, held).count()
    assert sum(r.on_credit for r in out) >= held_on_credit
