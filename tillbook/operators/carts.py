"""Carts: validating and pricing adds, cart line edits, and replaying action logs.

A cart is one till session, identified by ``cart_id``. Its lines are keyed by
(``cart_id``, ``product``); ``line_seq`` is the id of the event that opened the
line. Carts come either from an action log (``cart_actions``: add, adjust,
remove, cancel; deliveries may repeat and arrive late) or as lines the till
already holds (``held_carts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import money_text
from tillbook.operators.catalog import price_asof, with_price_history
from tillbook.session import stored
from tillbook.sources.schemas import MONEY

CART_OPS = ["add", "adjust", "remove", "cancel"]
LINE_COLUMNS = ["cart_id", "product", "line_seq", "customer_name", "qty", "unit_price", "amount"]
HELD_COLUMNS = ["cart_id", "line_seq", "customer_name", "product", "qty", "unit_price", "amount"]
ACTION_COLUMNS = ["event_id", "cart_id", "customer_name", "ts", "op", "product", "qty", "received_at"]


def line_amount(qty="qty", price="unit_price") -> F.Column:
    """Line total qty x unit price as money; NULL when the price is NULL."""
    return (F.col(qty) * F.col(price)).cast(MONEY)


# ---------------------------------------------------------------- action log

def distinct_events(actions: DataFrame) -> DataFrame:
    """One row per ``event_id``: repeated deliveries are identical copies."""
    rest = [c for c in actions.columns if c != "event_id"]
    return (actions.groupBy("event_id").agg(F.min(F.struct(*rest)).alias("_event"))
            .select(*(F.col(f"_event.{c}").alias(c) if c != "event_id" else F.col(c) for c in actions.columns)))


def ingest_reason() -> F.Column:
    """Why an event is unusable: 'no_cart', 'bad_op', or NULL when usable.
    Ops are exact text, so 'ADD' or ' add' are bad."""
    return (F.when(F.col("cart_id").isNull(), F.lit("no_cart"))
            .when(~F.coalesce(F.col("op").isin(*CART_OPS), F.lit(False)), F.lit("bad_op")))


def ingest_cart_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse repeated deliveries and split usable events from the
    quarantine. Returns (clean events, quarantined events with ``reason``),
    both with an ``event_day`` column. Missing products, names or odd
    quantities are kept; later jobs judge them.

    Copies of an event are identical, so they share a day. Range-partitioning
    by (event_day, event_id) serves the deduplication without another shuffle,
    gives each task a few consecutive days (few files per day when written by
    day), and still splits a busy day over several tasks. The result is stored, so
    that writing both parts does not shuffle the log twice.
    """
    by_day = (actions.withColumn("event_day", F.to_date("ts"))
              .repartitionByRange("event_day", "event_id")
              .dropDuplicates(["event_day", "event_id"]))
    checked = stored(by_day.withColumn("reason", ingest_reason()))
    clean = checked.where(F.col("reason").isNull()).select(*ACTION_COLUMNS, "event_day")
    quarantine = checked.where(F.col("reason").isNotNull()).select(*ACTION_COLUMNS, "event_day", "reason")
    return clean, quarantine


def add_reason(known_col: str = "_known") -> F.Column:
    """First reason an add cannot go into a cart, NULL when it can."""
    return (F.when(F.col("cart_id").isNull(), F.lit("no_cart"))
            .when(F.col("customer_name").isNull(), F.lit("no_customer"))
            .when(F.col("product").isNull() | F.col(known_col).isNull(), F.lit("no_product"))
            .when(F.col("qty").isNull() | ~F.col("qty").between(1, 10), F.lit("bad_quantity")))


def checked_adds(actions: DataFrame, prices: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Distinct add events with their reject ``reason`` (NULL = accepted).

    The catalog is joined once, as per-product version arrays: a product is
    known when it has versions, and with ``keep_versions`` the arrays stay on
    the rows (``_versions``) to price them without another join."""
    adds = distinct_events(actions.where(F.col("op") == "add"))
    checked = (with_price_history(adds, prices)
               .withColumn("_known", F.when(F.col("_versions").isNotNull(), F.lit(True)))
               .withColumn("reason", add_reason()).drop("_known"))
    return checked if keep_versions else checked.drop("_versions")


def validate_cart_adds(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each add with the first reject reason that applies: 'no_cart',
    'no_customer', 'no_product' (NULL or not in the catalog, exact text),
    'bad_quantity' (NULL or outside 1..10); NULL when accepted."""
    return checked_adds(actions, prices).select("event_id", "cart_id", "customer_name", "product",
                                                "qty", "reason")


def accepted_adds(actions: DataFrame, prices: DataFrame, keep_versions: bool = False) -> DataFrame:
    return checked_adds(actions, prices, keep_versions).where(F.col("reason").isNull()).drop("reason")


def price_cart_adds(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Accepted adds with the current version's unit price, whatever their time
    (the newest of the product's sorted versions)."""
    current = F.try_element_at(F.col("_versions"), F.lit(-1))["unit_price"]
    return (accepted_adds(actions, prices, keep_versions=True).withColumn("unit_price", current)
            .select("event_id", "cart_id", "customer_name", "product", "qty", "unit_price"))


def price_cart_adds_asof(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Accepted adds priced at the version in force at their ``ts``."""
    return (accepted_adds(actions, prices, keep_versions=True)
            .withColumn("unit_price", price_asof("_versions", "ts"))
            .select("event_id", "cart_id", "customer_name", "product", "qty", "ts", "unit_price"))


def line_totals(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Typed lines from adds priced at the current version, amount = qty x
    price; adds whose price is NULL are left out."""
    return (price_cart_adds(actions, prices).where(F.col("unit_price").isNotNull())
            .withColumn("amount", line_amount()))


# ------------------------------------------------------------ replaying a log

def priced_cart_events(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct events of known carts, each marked ``_apply`` when it takes
    part in the replay: adds only when accepted and priced as of their time;
    adjust and remove always; cancel is handled separately."""
    events = actions.where(F.col("cart_id").isNotNull())
    # One shuffle by cart: deduplication, the per-cart cancel window and the
    # per-line fold below all reuse this partitioning.
    events = events.repartition("cart_id").dropDuplicates(["cart_id", "event_id"])
    return mark_applicable(events, prices)


def priced_log(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """All distinct events, checked and priced as in ``priced_cart_events``, also those that name
    no cart. Stored, because carts and rejected adds are both derived from it."""
    alone = distinct_events(actions.where(F.col("cart_id").isNull()))
    return stored(priced_cart_events(actions, prices).unionByName(mark_applicable(alone, prices)))


def mark_applicable(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``unit_price`` (as of each event's time) and ``_apply`` to events
    of known carts; works on a stream as well, the catalog being static."""
    # One catalog join serves both the known-product check and the price.
    known = (with_price_history(events, prices)
             .withColumn("_known", F.when(F.col("_versions").isNotNull(), F.lit(True))))
    priced = (known.withColumn("reason", add_reason())
              .withColumn("unit_price", price_asof("_versions", "ts")))
    apply = (F.when(F.col("op") == "add", F.col("reason").isNull() & F.col("unit_price").isNotNull())
             .otherwise(F.coalesce(F.col("op").isin("adjust", "remove", "cancel"), F.lit(False))))
    return priced.withColumn("_apply", apply).drop("_known", "_versions")


def fold_cart_lines(events: DataFrame) -> DataFrame:
    """Final lines of each cart from its applicable events, in ``event_id`` order.

    A cancel empties the cart, so only events after a cart's last cancel
    count. Per line, events fold left to right: an add opens the line with its
    quantity, price, name and ``line_seq`` = its id, or adds its quantity to an
    open line (first price and name stay); adjust adds its signed quantity to
    an open line and closes it at 0 or below; remove closes it; edits of a
    closed line do nothing, and a later add reopens it afresh. The fold runs
    in the executors' JVM over each line's own events.
    """
    live = events.where(F.col("_apply"))
    last_cancel = F.max(F.when(F.col("op") == "cancel", F.col("event_id"))).over(
        Window.partitionBy("cart_id"))
    live = (live.withColumn("_cancel", last_cancel)
            .where((F.col("op") != "cancel")
                   & (F.col("_cancel").isNull() | (F.col("event_id") > F.col("_cancel")))))
    step = F.struct("event_id", "op", F.col("qty").cast("bigint").alias("qty"),
                    F.col("unit_price").cast(MONEY).alias("unit_price"), "customer_name")
    grouped = live.groupBy("cart_id", "product").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    zero = F.struct(F.lit(False).alias("open"), F.lit(0).cast("bigint").alias("qty"),
                    F.lit(None).cast(MONEY).alias("unit_price"),
                    F.lit(None).cast("string").alias("customer_name"),
                    F.lit(None).cast("bigint").alias("line_seq"))

    def merge(acc, e):
        is_add, is_adj, is_rem = e["op"] == "add", e["op"] == "adjust", e["op"] == "remove"
        opened = acc["open"]
        adjusted = acc["qty"] + F.coalesce(e["qty"], F.lit(0).cast("bigint"))
        fresh = is_add & ~opened
        return F.struct(
            F.when(is_add, F.lit(True)).when(is_rem, F.lit(False))
             .when(is_adj & opened, adjusted > 0).otherwise(opened).alias("open"),
            F.when(fresh, e["qty"]).when(is_add, acc["qty"] + e["qty"])
             .when(is_adj & opened, adjusted).otherwise(acc["qty"]).alias("qty"),
            F.when(fresh, e["unit_price"]).otherwise(acc["unit_price"]).alias("unit_price"),
            F.when(fresh, e["customer_name"]).otherwise(acc["customer_name"]).alias("customer_name"),
            F.when(fresh, e["event_id"]).otherwise(acc["line_seq"]).alias("line_seq"))

    final = grouped.select("cart_id", "product", F.aggregate("_steps", zero, merge).alias("_s"))
    return (final.where(F.col("_s.open"))
            .select("cart_id", "product", F.col("_s.line_seq").alias("line_seq"),
                    F.col("_s.customer_name").alias("customer_name"), F.col("_s.qty").alias("qty"),
                    F.col("_s.unit_price").alias("unit_price"))
            .withColumn("amount", line_amount()))


def replay_cart_events(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Final contents of every logged cart, replayed from its action log."""
    return fold_cart_lines(priced_cart_events(actions, prices))


def abandoned_carts(actions: DataFrame, held: DataFrame, requests: DataFrame) -> DataFrame:
    """Carts (logged or held) that no checkout request names, with the time of
    a logged cart's last action."""
    logged = (actions.where(F.col("cart_id").isNotNull()).groupBy("cart_id")
              .agg(F.max("ts").alias("last_ts")).withColumn("source", F.lit("actions")))
    holding = (held.select("cart_id").where(F.col("cart_id").isNotNull()).distinct()
               .withColumn("source", F.lit("held"))
               .withColumn("last_ts", F.lit(None).cast("timestamp_ntz")))
    carts = logged.unionByName(holding)
    submitted = requests.select("cart_id").where(F.col("cart_id").isNotNull())
    return carts.join(submitted, "cart_id", "left_anti").select("cart_id", "source", "last_ts")


# ------------------------------------------------------------- line edits

def backfill_unit_price(lines: DataFrame) -> DataFrame:
    """Derive the unit price of lines that arrive without that column:
    amount / qty rounded half up to cents, NULL for a zero or NULL quantity.
    Lines that carry the column pass through unchanged, NULLs included."""
    if "unit_price" in lines.columns:
        return lines.select(*HELD_COLUMNS)
    exact = F.col("amount").cast("decimal(38,18)") / F.col("qty")
    derived = F.when(F.col("qty") != 0, F.round(exact, 2)).cast(MONEY)
    return lines.withColumn("unit_price", derived).select(*HELD_COLUMNS)


def merge_cart_adds(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Upsert: per (cart, product) quantities add up; line_seq, name and unit
    price come from the row with the smallest line_seq; amount is recomputed."""
    both = lines.select(*LINE_COLUMNS).unionByName(new_lines.select(*LINE_COLUMNS))
    first = F.min(F.struct("line_seq", "customer_name", "unit_price"))
    merged = both.groupBy("cart_id", "product").agg(F.sum("qty").alias("qty"), first.alias("_f"))
    return (merged.select("cart_id", "product", F.col("_f.line_seq").alias("line_seq"),
                          F.col("_f.customer_name").alias("customer_name"), "qty",
                          F.col("_f.unit_price").alias("unit_price"))
            .withColumn("amount", line_amount()))


def append_cart_lines(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Add new lines for products not yet in their cart; existing lines stay
    as they are and new lines for present products are dropped."""
    fresh = new_lines.select(*LINE_COLUMNS).join(lines.select("cart_id", "product"),
                                                 ["cart_id", "product"], "left_anti")
    return lines.select(*LINE_COLUMNS).unionByName(fresh)


def adjust_cart_quantities(lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply a quantity change to cart lines: qty + delta, amount recomputed,
    lines at 0 or below dropped. Deltas for absent lines do nothing; several
    deltas for one line act as their sum."""
    per_line = deltas.groupBy("cart_id", "product").agg(F.sum("delta").alias("_delta"))
    joined = lines.join(per_line, ["cart_id", "product"], "left")
    hit = F.col("_delta").isNotNull()
    new_qty = F.col("qty") + F.col("_delta")
    out = (joined.where(~hit | (new_qty > 0))
           .withColumn("amount", F.when(hit, (new_qty * F.col("unit_price")).cast(MONEY))
                       .otherwise(F.col("amount")))
           .withColumn("qty", F.when(hit, new_qty).otherwise(F.col("qty"))))
    return out.select(*HELD_COLUMNS)


def remove_cart_lines(lines: DataFrame, removals: DataFrame) -> DataFrame:
    """Delete the lines named by (cart_id, product); repeats and misses do nothing."""
    return lines.join(removals.select("cart_id", "product"), ["cart_id", "product"], "left_anti") \
        .select(*HELD_COLUMNS)


def cancel_carts(lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Empty whole carts without a sale."""
    return lines.join(cancels.select("cart_id"), "cart_id", "left_anti").select(*HELD_COLUMNS)


# --------------------------------------------------------- per-cart views

def cart_totals(lines: DataFrame) -> DataFrame:
    """Amount and line count per cart."""
    return lines.groupBy("cart_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum("amount").cast(MONEY).alias("total"))


def cart_owner(lines: DataFrame) -> DataFrame:
    """The customer on each cart's first line (smallest line_seq)."""
    return (lines.groupBy("cart_id").agg(F.min(F.struct("line_seq", "customer_name")).alias("_f"))
            .select("cart_id", F.col("_f.customer_name").alias("customer_name")))


def cart_listing(lines: DataFrame) -> DataFrame:
    """Each cart's lines numbered in product code-point order."""
    w = Window.partitionBy("cart_id").orderBy("product")
    return lines.select("cart_id", F.row_number().over(w).cast("int").alias("position"), "product",
                        "qty", "unit_price", "amount", "line_seq")


def receipt_lines(lines: DataFrame) -> DataFrame:
    """Receipt text '<qty>x <product> - R$ <unit>: Total: R$ <amount>' per
    line, money with two decimals; NULL when the unit price is NULL."""
    text = F.concat(F.col("qty").cast("string"), F.lit("x "), F.col("product"), F.lit(" - R$ "),
                    money_text("unit_price"), F.lit(": Total: R$ "), money_text("amount"))
    return lines.select("cart_id", "line_seq", text.alias("receipt"))
