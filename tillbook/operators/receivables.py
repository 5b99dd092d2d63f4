"""Receivables: what customers owe, statements, and ledger row updates.

The sales ledger doubles as the debt ledger: a line is owed while ``paid`` is
false. NULL ``paid`` is neither paid nor owed. Customers are identified by
``customer_key`` (lower-cased name). The ledger is the largest table and one
customer (the shared house account) may hold a large share of its rows, so
every per-customer figure is a grouped aggregation, which Spark computes
partly before the shuffle; no job here collects a customer's lines in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.text import customer_key, matches_pattern, money_text
from tillbook.functions.timeline import SUM, micros, running
from tillbook.sources.schemas import LEDGER_COLUMNS, MONEY



def unpaid_sales(ledger: DataFrame) -> DataFrame:
    """Ledger lines that are explicitly unpaid (``paid`` false)."""
    return ledger.where(F.col("paid") == F.lit(False))


def stamp_payment_date(ledger: DataFrame, at) -> DataFrame:
    """Date paid lines that have no payment date with ``at``; an existing date
    is never replaced and unpaid or NULL-paid lines keep theirs."""
    at_col = F.lit(at).cast("timestamp_ntz") if not isinstance(at, F.Column) else at
    stamped = F.when(F.col("paid") & F.col("paid_at").isNull(), at_col).otherwise(F.col("paid_at"))
    return ledger.withColumn("paid_at", stamped).select(*LEDGER_COLUMNS)


def customer_debt(ledger: DataFrame) -> DataFrame:
    """Unpaid amount and unpaid line count per customer key; customers with
    no unpaid line do not appear, all-zero debts appear as 0.00."""
    return (unpaid_sales(ledger)
            .groupBy(customer_key("customer_name").alias("customer_key"))
            .agg(F.count(F.lit(1)).alias("open_lines"),
                 F.sum("amount").cast(MONEY).alias("debt")))


def customers_without_debt(shoppers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Directory rows whose lowered name has no unpaid ledger line. NULL names
    never match, so they are listed."""
    owing = unpaid_sales(ledger).select(customer_key("customer_name").alias("_key")).distinct()
    keyed = shoppers.withColumn("_key", customer_key("customer_name"))
    return keyed.join(owing, "_key", "left_anti").select("shopper_id", "customer_name", "phone")


def top_debtors(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who owe the most; ties go to the smaller key."""
    top = customer_debt(ledger).orderBy(F.col("debt").desc(), F.col("customer_key").asc()).limit(n)
    w = Window.orderBy(F.col("debt").desc(), F.col("customer_key").asc())
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "customer_key", "debt", "open_lines").orderBy("rank"))


def debt_aging(ledger: DataFrame, at) -> DataFrame:
    """Unpaid amount per customer split by age in whole days at ``at``:
    0-30, 31-60, 61-90 and above 90 (negative ages count as 0)."""
    at_col = F.lit(at).cast("timestamp_ntz") if not isinstance(at, F.Column) else at
    age = F.greatest(F.floor((micros(at_col) - micros("sold_at")) / F.lit(86_400_000_000)), F.lit(0))

    def band(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(MONEY)

    aged = unpaid_sales(ledger).withColumn("_age", age)
    out = (aged.groupBy(customer_key("customer_name").alias("customer_key"))
           .agg(band(F.col("_age") <= 30).alias("d0_30"),
                band(F.col("_age").between(31, 60)).alias("d31_60"),
                band(F.col("_age").between(61, 90)).alias("d61_90"),
                band(F.col("_age") > 90).alias("d91_plus")))
    total = (F.col("d0_30") + F.col("d31_60") + F.col("d61_90") + F.col("d91_plus")).cast(MONEY)
    return out.withColumn("total", total)


def debtor_contact_list(ledger: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers whose debt is above zero, with the distinct non-empty phones
    the directory holds under the same key (sorted; empty when none)."""
    owing = customer_debt(ledger).where(F.col("debt") > 0).select("customer_key", "debt")
    phones = (shoppers.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
              .groupBy(customer_key("customer_name").alias("customer_key"))
              .agg(F.array_sort(F.collect_set("phone")).alias("phones")))
    empty = F.array().cast("array<string>")
    return (owing.join(phones, "customer_key", "left")
            .select("customer_key", "debt", F.coalesce("phones", empty).alias("phones")))


def debt_statement(ledger: DataFrame) -> DataFrame:
    """Every unpaid line with its amount as 'R$: 0.00' text and its sale day
    as dd/MM/yyyy."""
    return unpaid_sales(ledger).select(
        "sale_id", "customer_name", "product", "qty", "amount", "paid",
        F.concat(F.lit("R$: "), money_text("amount")).alias("amount_text"),
        F.date_format("sold_at", "dd/MM/yyyy").alias("sold_on"))


def account_history(ledger: DataFrame) -> DataFrame:
    """Every sale and payment of each customer with the balance owed after it.

    A line is a 'sale' when it was sold and, once paid, also a 'payment' of the negated
    amount at its payment date or, without one, at the sale. Lines whose payment is
    unknown (NULL) are left out. At the same time sales come before payments, then the
    smaller sale id, so a customer's last balance is its debt.
    """
    entry = lambda kind, at, amount: F.struct(F.lit(kind).alias("kind"), at.alias("at"), amount.cast(MONEY).alias("amount"))
    payment = entry("payment", F.coalesce("paid_at", "sold_at"), -F.col("amount"))
    entries = F.array_compact(F.array(entry("sale", F.col("sold_at"), F.col("amount")), F.when(F.col("paid"), payment)))
    rows = (ledger.where(F.col("paid").isNotNull())
            .select("sale_id", customer_key("customer_name").alias("customer_key"), F.explode(entries).alias("e"))
            .select("sale_id", "e.kind", "customer_key", "e.at", "e.amount").withColumn("_t", micros("at")))
    balanced = running(rows, SUM, "amount", "customer_key", "_t", "balance", ties=(F.desc("kind"), "sale_id"))
    return balanced.withColumn("balance", F.col("balance").cast("decimal(28,2)")).drop("_t")


def scan_customer_sales(ledger: DataFrame, pattern: str) -> DataFrame:
    """Ledger lines whose customer name matches a case-insensitive LIKE
    pattern over the whole text ('%' any run, '_' one character, no escape).
    The pattern is a value, never spliced into SQL, so quotes are harmless."""
    return ledger.where(matches_pattern("customer_name", pattern))


def update_sales_by_id(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace whole ledger rows by ``sale_id`` from ``changes``: all eight
    other columns come from the change, NULLs included. Unknown ids are
    ignored; nothing is inserted. A change set small enough is broadcast, so
    the ledger is not shuffled."""
    incoming = changes.select(*[F.col(c).alias(f"_new_{c}") for c in LEDGER_COLUMNS])
    joined = attach_small(ledger, incoming, F.col("sale_id") == F.col("_new_sale_id"), "left")
    matched = F.col("_new_sale_id").isNotNull()
    return joined.select("sale_id", *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                                      for c in LEDGER_COLUMNS[1:]])


def picked_lines(requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Distinct (``request_id``, ``sale_id``, ``_key``) of every pick, with the
    lowered name of the request that made it."""
    req = requests.select("request_id", customer_key("customer_name").alias("_key"))
    return picks.select("request_id", "sale_id").distinct().join(req, "request_id")


def apply_debt_selection(ledger: DataFrame, requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Overlay ticks onto the unpaid lines: a line is ticked when some pick
    names it and the picking request's lowered name equals the line's.
    Picks of paid lines, other customers' lines or unknown ids do nothing."""
    ticks = picked_lines(requests, picks).select("sale_id", "_key").distinct() \
        .withColumn("_ticked", F.lit(True))
    lines = unpaid_sales(ledger).withColumn("_key", customer_key("customer_name"))
    return (attach_small(lines, ticks, ["sale_id", "_key"], "left")
            .select("sale_id", "customer_name", "amount",
                    F.coalesce("_ticked", F.lit(False)).alias("paid")))


def settlement_totals(ledger: DataFrame, requests: DataFrame, picks: DataFrame) -> DataFrame:
    """What each settle request would pay against the ledger as given, judged
    alone: 'all' chooses every unpaid line of its customer, 'selected' the
    unpaid lines of its customer it picked; other modes choose nothing. A
    request is accepted when its mode is known and its total is above zero."""
    req = requests.select("request_id", customer_key("customer_name").alias("customer_key"),
                          "pay_mode")
    debts = customer_debt(ledger).select("customer_key", F.col("debt").alias("_all_total"))
    lines = unpaid_sales(ledger).select("sale_id", customer_key("customer_name").alias("_key"), "amount")
    chosen = (attach_small(lines, picked_lines(requests, picks), ["sale_id", "_key"], "inner")
              .groupBy("request_id").agg(F.sum("amount").alias("_sel_total")))
    mode = F.col("pay_mode")
    total = (F.when(mode == "all", F.col("_all_total"))
             .when(mode == "selected", F.col("_sel_total")))
    out = (req.join(debts, "customer_key", "left").join(chosen, "request_id", "left")
           .select("request_id", "customer_key", "pay_mode",
                   F.coalesce(total, F.lit(0)).cast(MONEY).alias("total")))
    accepted = F.coalesce(mode.isin("all", "selected"), F.lit(False)) & (F.col("total") > 0)
    return out.withColumn("accepted", accepted)
