"""Analysis jobs on small rows made up here, and against plain versions on whole tables."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_for, spark_rows
from tillbook.operators import books, demand, names, visits
from tillbook.operators.customers import namesake_groups
from tillbook.plans import analysis
from tillbook.sources import schemas
from tillbook.sources.tables import read_table

T = dt.datetime(2024, 3, 4, 12, 0, 0)  # a Monday
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(name: str, known: set[str]) -> tuple:
    near = [(edits(name, k), k) for k in known if abs(len(k) - len(name)) <= 2]
    least = min((d for d, _ in near), default=9)
    return (least, sorted(k for d, k in near if d == least)) if 1 <= least <= 2 else (None, [])


def test_closest_names_equal_all_pairs(spark):
    pick = random.Random(1)
    known = {"".join(pick.choices("abé ", k=pick.randrange(1, 9))) for _ in range(60)}
    long = ["".join(pick.choices("abcdefgh ", k=n)) for n in (*range(20, 30), 60, 400)]
    known |= set(long)
    wanted = {"".join(pick.choices("abé ", k=pick.randrange(0, 9))) for _ in range(60)}
    for name in long:
        for _ in range(12):
            letters = list(name)
            for _ in range(pick.randrange(1, 4)):
                at = pick.randrange(len(letters))
                letters[at:at + pick.randrange(2)] = pick.choices("xyz", k=pick.randrange(2))
            wanted.add("".join(letters))
    wanted -= known
    frame = lambda own: spark.createDataFrame([(n,) for n in own], "name string")
    got = {r.name: (r.distance, r.candidates) for r in names.closest_names(frame(wanted), frame(known)).collect()}
    assert got == {n: found for n in wanted if (found := closest(n, known))[0]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspelled_customers_equal_all_pairs(spark, folder):
    con = duck_for(data_dir(folder))
    keys = lambda table: [r[0] for r in con.sql(f"SELECT lower(customer_name) FROM {table}").fetchall()]
    ledger, directory = keys("ledger_lines"), {k for k in keys("shoppers") if k is not None}
    unknown = {k for k in [*ledger, *keys("phone_entries")] if k != "none"} - directory
    want = [(k, ledger.count(k), *closest(k, directory - {""})) for k in unknown]
    got = analysis.match_misspelled_customers(spark, data_dir(folder)).collect()
    assert sorted(want) == sorted((r.customer_key, r.lines, r.distance, r.candidates) for r in got)


def test_accounts_are_found_by_name_or_spelling(spark, tmp_path):
    people = [(7, "Ana Souza", "11 91234-5678"), (3, "ana  souza ", None), (9, "Bia Lima", None), (5, "Bea Lima", None),
              (4, "Rui Sá", "11912345678"), (8, None, None), (6, "", None)]
    shoppers = spark.createDataFrame(people, schemas.SHOPPERS)
    written = {"ANA_SOUZA": (3, "name"), "Ana Sousa": (3, "spelling"), "Bia Lima": (9, "name"), "Ba Lima": (None, None),  # as near to Bia as to Bea
               unicodedata.normalize("NFD", "rui sá"): (3, "name"), "Rui Sa": (3, "spelling"), "None": (None, None), " ": (None, None),
               "Somebody Else": (None, None)}
    ledger = spark.createDataFrame([(i, T, n, "Bolo", 1, D("2.00"), False, None, T) for i, n in enumerate(written)], schemas.LEDGER_LINES)
    accounts = names.unify_customer_accounts(ledger, shoppers)
    assert {r.customer_name: (r.customer_id, r.matched_by) for r in accounts.collect()} == written
    debts = {r.customer_id: r.debt for r in names.debt_by_customer_id(accounts).collect()}
    assert debts == {3: D("8.00"), 9: D("2.00"), None: D("8.00")}


def test_written_accounts_keep_every_line(spark, tmp_path):
    got = analysis.unify_customer_accounts(spark, data_dir("odd"), str(tmp_path))
    ledger = read_table(spark, data_dir("odd"), "ledger_lines")
    kept = spark.read.parquet(str(tmp_path / "ledger"))
    assert spark_rows(kept.select(*ledger.columns)) == spark_rows(ledger)
    assert {r[0] for r in got.select("customer_id").distinct().collect()} - {None} <= {
        r[0] for r in namesake_groups(read_table(spark, data_dir("odd"), "shoppers")).select("group_id").collect()}
    owed = lambda df: df.where("NOT paid").agg(F.sum("amount")).first()[0]
    assert spark.read.parquet(str(tmp_path / "debts")).agg(F.sum("debt")).first()[0] == owed(ledger)


def _ledger(spark, rows):
    """Lines as (customer, product, qty, sold_at, paid, paid_at, recorded_at)."""
    return spark.createDataFrame([(i, sold, who, what, qty, D(qty), paid, paid_at, recorded or sold)
                                  for i, (who, what, qty, sold, paid, paid_at, recorded) in enumerate(rows)], schemas.LEDGER_LINES)


def test_visit_ends_after_more_than_thirty_minutes(spark):
    at = [0, 30, 60, 90.001, 200, 230, 260.5]
    events = [(i, 1 + (i > 1), "Ana" if i % 2 else "ANA", T - 5 * MINUTE + m * MINUTE, "add", None, None, T) for i, m in enumerate(at)]
    events += [events[1], (90, 1, None, T, "add", None, None, T), (91, 1, "none", T, "add", None, None, T), (92, None, "Bia", T, None, None, None, T)]
    requests = spark.createDataFrame([(1, 2, T, None, None), (2, 2, T, None, None), (3, None, T, None, None)], schemas.CHECKOUT_REQUESTS)
    got = visits.shopping_visits(spark.createDataFrame(events, schemas.CART_ACTIONS), requests)
    start = T - 5 * MINUTE
    assert sorted((r.customer_key, (r.started_at - start) / MINUTE, (r.ended_at - start) / MINUTE, r.actions, r.carts, r.submitted) for r in got.collect()) == [
        ("ana", 0, 60, 3, 2, 1), ("ana", pytest.approx(90.001), pytest.approx(90.001), 1, 1, 1), ("ana", 200, 230, 2, 1, 1),
        ("ana", 260.5, 260.5, 1, 1, 1), ("bia", 5, 5, 1, 0, 0)]


def test_next_purchases_follow_on_a_later_day(spark):
    rows = [("Ana", "Bolo", 1, T), ("ana", "Café", 1, T), ("Ana", "Bolo", 1, T + DAY), ("Bia", "Café", 1, T), ("Bia", "Bolo", 1, T + 3 * DAY),
            ("Rui", "Bolo", 1, T), ("Rui", "Bolo", 1, T + MINUTE)]
    got = visits.next_purchases(_ledger(spark, [(*r, True, None, None) for r in rows]))
    assert sorted(tuple(r) for r in got.collect()) == [("Bolo", "Bolo", 1, 3, pytest.approx(1 / 3)), ("Café", "Bolo", 2, 2, 1.0)]


def test_next_purchases_equal_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(visits, "TILE", 2)
    pick = random.Random(3)
    rows = [(f"C{pick.randrange(30)}", f"P{pick.randrange(23)}", 1, T + pick.randrange(6) * DAY) for _ in range(600)]
    days = defaultdict(set)
    for who, what, _, at in rows:
        days[what, who].add(at)
    buyers = {p: {w for q, w in days if q == p} for p, _ in days}
    want = {(a, b): (n, len(buyers[a]), n / len(buyers[a])) for a in buyers for b in buyers
            if (n := sum(max(days[b, w]) > min(days[a, w]) for w in buyers[a] & buyers[b]))}
    got = visits.next_purchases(_ledger(spark, [(*r, True, None, None) for r in rows])).collect()
    assert {(r.product, r.next_product): (r.customers, r.buyers, pytest.approx(r.share)) for r in got} == want and len(got) == len(want)


def test_returning_buyers_within_five_percent(spark):
    keys = spark.range(60_000).select(F.concat(F.lit("C"), "id").alias("customer_name"), F.explode(F.array(F.lit(0), F.lit(1), F.lit(3))).alias("m"), "id")
    bought = keys.where("m = 0 AND id < 50000 OR m = 1 AND id >= 20000 OR m = 3 AND id < 60")
    ledger = bought.select(F.upper("customer_name").alias("customer_name"), F.add_months(F.lit(T.date()), F.col("m")).cast("timestamp_ntz").alias("sold_at"))
    got = {(r.month, r.later_month): (r.buyers, r.returned) for r in visits.returning_buyers(ledger.union(ledger)).collect()}
    assert set(got) == {("2024-03", "2024-04"), ("2024-03", "2024-06"), ("2024-04", "2024-06")}
    assert got["2024-03", "2024-04"] == (pytest.approx(50_000, rel=0.05), pytest.approx(30_000, abs=3_000))
    small = visits.returning_buyers(ledger.where("customer_name < 'C1005'"))
    exact = {r.month: r.n for r in ledger.where("customer_name < 'C1005'").groupBy(F.date_format("sold_at", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_name").alias("n")).collect()}
    assert all(r.buyers == exact[r.month] for r in small.collect())


def test_survival_counts_open_debts_up_to_their_age(spark):
    rows = [(0, True, 2), (0, True, 5), (7, False, None), (0, True, 0), (0, None, None), (0, True, None), (0, True, 40), (9, True, 10)]
    ledger = _ledger(spark, [("Ana", "Bolo", 1, T + sold * DAY, paid, None if after is None else T + after * DAY, None) for sold, paid, after in rows])
    got = [tuple(r) for r in books.debt_survival(ledger, T + 10 * DAY).orderBy("day").collect()]
    # Lengths: 2, 5 and 1 days paid; open after 3 and 10 days.
    assert got == [(1, 5, 1, pytest.approx(0.8)), (2, 4, 1, pytest.approx(0.6)), (5, 2, 1, pytest.approx(0.3))]


def test_months_are_closed_once(spark, tmp_path):
    jan, feb, mar = (dt.datetime(2024, m, 10) for m in (1, 2, 3))
    old = [("Ana", "Bolo", 5, jan, True, feb, None), ("ANA", "Bolo", 3, jan, False, mar, None), ("Ana", "Bolo", 2, jan, True, jan, feb),
           ("Bia", "Bolo", 9, jan, None, None, None), ("Rui", "Bolo", 4, feb, True, None, mar)]
    new = [("Ana", "Bolo", 8, jan, False, None, mar + 30 * DAY), ("Rui", "Bolo", 1, mar, True, mar + 32 * DAY, None)]
    months = lambda df: sorted((r.month, r.customer_key, *map(int, (r.opening, r.purchases, r.payments, r.closing))) for r in df.collect())
    first = [("2024-01", "ana", 0, 8, 0, 8), ("2024-02", "ana", 8, 2, 7, 3)]
    for name, rows in (("a", old), ("b", old + new)):
        _ledger(spark, rows).write.parquet(str(tmp_path / name / "ledger_lines.parquet"))
    run = lambda name: months(analysis.close_months(spark, str(tmp_path / name), str(tmp_path / "books")))
    assert run("a") == [*first, ("2024-03", "rui", 0, 4, 4, 0)]
    closed = spark.read.parquet(str(tmp_path / "books" / "closed")).collect()
    assert run("b") == [*first, ("2024-03", "rui", 0, 5, 4, 1), ("2024-04", "ana", 3, 8, 0, 11), ("2024-04", "rui", 1, 0, 1, 0)]
    later = spark.read.parquet(str(tmp_path / "books" / "closed")).collect()
    assert set(closed) < set(later) and {r.month for r in later} == {"2024-01", "2024-02", "2024-03"}
    one = spark.read.parquet(f"{closed[0].folder}/month={closed[0].month}")
    assert one.count() == 1


def test_difference_names_the_columns(spark):
    old = read_table(spark, data_dir("sf0.001"), "ledger_lines")
    assert books.ledger_difference(old, old).count() == 0
    new = (old.where("sale_id <> 5").withColumn("qty", F.when(F.col("sale_id") == 7, 99).otherwise(F.col("qty")))
           .withColumn("paid_at", F.when(F.col("sale_id").isin(7, 8), None).otherwise(F.col("paid_at"))))
    new = new.unionByName(old.where("sale_id = 9").withColumn("sale_id", F.lit(10**9)))
    dated = {r.sale_id for r in old.where("paid_at IS NOT NULL").collect()}
    want = {5: ("removed", []), 10**9: ("added", []), 7: ("changed", ["paid_at"] * (7 in dated) + ["qty"])} | ({8: ("changed", ["paid_at"])} if 8 in dated else {})
    rows = lambda a, b: {r.sale_id: (r.change, r.changed_columns) for r in books.ledger_difference(a, b, width=3).collect()}
    assert rows(old, new) == want
    swap = {"removed": "added", "added": "removed", "changed": "changed"}
    assert rows(new, old) == {k: (swap[c], columns) for k, (c, columns) in want.items()}


def test_one_change_is_found_among_many_ranges(spark):
    old = spark.range(10_000).select(F.col("id").alias("sale_id"), (F.col("id") % 7).alias("qty"))
    new = old.withColumn("qty", F.when(F.col("sale_id") == 4321, -1).otherwise(F.col("qty")))
    assert [tuple(r) for r in books.ledger_difference(old, new, width=100).collect()] == [(4321, "changed", ["qty"])]


def least_cost(weeks: list[float], price: float) -> float:
    spread = lambda own: sum((w - sum(own) / len(own)) ** 2 for w in own)
    best = {0: -price}
    for end in range(1, len(weeks) + 1):
        options = [best[b] + spread(weeks[b:end]) + price for b in best if end - b >= min(8, len(weeks))]
        if options:
            best[end] = min(options)
    return best[len(weeks)]


@pytest.mark.parametrize("n", [1, 7, 15, 16, 17, 40])
def test_level_cuts_have_the_least_cost(n):
    pick = np.random.default_rng(n)
    for jump in (0, 3, 30):
        weeks = pick.poisson(10, n).astype(float) + jump * (np.arange(n) > n // 2)
        price = 3 * np.mean(np.diff(weeks) ** 2) / 2 * np.log(n) if n > 1 else 0
        runs = demand.sales_levels(weeks)
        assert [s for s, _, _ in runs] == np.cumsum([0, *(w for _, w, _ in runs)])[:-1].tolist() and sum(w for _, w, _ in runs) == n
        assert all(w >= min(8, n) for _, w, _ in runs) and (len(runs) == 1 or n >= 16)
        cost = sum(((weeks[s:s + w] - level) ** 2).sum() for s, w, level in runs) + price * (len(runs) - 1)
        assert cost == pytest.approx(least_cost(weeks.tolist(), price))
        assert jump < 30 or n < 17 or len(runs) == 2


def test_shift_starts_on_its_monday(spark):
    rows = [("Ana", "Bolo", 2 if week < 10 else 20, T + 7 * week * DAY + DAY, True, None, None) for week in range(24)]
    rows += [("Ana", "Sal", 1, T - DAY, True, None, None), ("Ana", "Bolo", 1, T + (7 * 24 - 1) * DAY, True, None, None)]
    got = sorted(tuple(r) for r in demand.demand_shifts(_ledger(spark, rows)).collect())
    assert got == [("Bolo", T.date(), 10, 2.0), ("Bolo", (T + 70 * DAY).date(), 14, pytest.approx(20 + 1 / 14)), ("Sal", T.date(), 24, 0.0)]


def test_forecast_is_better_than_the_last_period(spark):
    folder = data_dir("sf0.01")
    got = {r["product"]: r for r in analysis.forecast_demand(spark, folder).collect()}
    con = duck_for(folder)
    end = con.sql("SELECT max(sold_at)::DATE FROM ledger_lines").fetchall()[0][0]
    sold = defaultdict(lambda: [0, 0])
    for product, age, qty in con.sql(f"SELECT product, date_diff('day', sold_at::DATE, DATE '{end}') // 28, sum(qty) FROM ledger_lines GROUP BY 1, 2").fetchall():
        sold[product][min(age, 1)] += qty if age < 2 else 0
    assert {p: r.actual for p, r in got.items()} == {p: now for p, (now, _) in sold.items()}
    assert sum(abs(r.backtest - r.actual) for r in got.values()) <= sum(abs(before - now) for now, before in sold.values())
    assert all(r.forecast >= 0 and r.backtest >= 0 for r in got.values())


def test_late_records_do_not_change_the_backtest(spark):
    rows = [("Ana", "Bolo", 1 + d % 3, T + d * DAY, True, None, None) for d in range(200)]
    late = [("Ana", "Bolo", 500, T + 150 * DAY, True, None, T + 190 * DAY), ("Ana", "Sal", 3, T + 199 * DAY, True, None, None)]
    a, b = ({r["product"]: r for r in demand.forecast_demand(_ledger(spark, own)).collect()} for own in (rows, rows + late))
    assert a["Bolo"].backtest == b["Bolo"].backtest and b["Bolo"].forecast > a["Bolo"].forecast and b["Sal"].backtest == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], schemas.LEDGER_LINES)
    prices, actions = spark.createDataFrame([], schemas.PRICE_VERSIONS), spark.createDataFrame([], schemas.CART_ACTIONS)
    for df in (visits.next_purchases(empty), visits.returning_buyers(empty), books.debt_survival(empty, T), books.monthly_accounts(empty),
               books.ledger_difference(empty, empty), demand.demand_shifts(empty), demand.forecast_demand(empty), demand.price_response(empty, prices),
               visits.shopping_visits(actions, spark.createDataFrame([], schemas.CHECKOUT_REQUESTS))):
        assert df.count() == 0
