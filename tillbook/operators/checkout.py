"""Checkout: turning submitted carts into sales ledger rows.

A cart is checked out by its first request, by (ts, request_id); double
clicks and later resubmissions through either channel are ignored. On the
'credit' channel the sale is unpaid; on 'declared' it is paid only when the
customer answered exactly 'Sim'. Each cart line becomes one ledger row with
``sale_id = id_offset + line_seq``, so posting the same checkout again yields
the same ids and appending it twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.carts import HELD_COLUMNS, fold_cart_lines, priced_cart_events
from tillbook.sources.schemas import LEDGER_COLUMNS

ID_OFFSET = 2_000_000_000_000_000
REQUEST_COLUMNS = ["request_id", "cart_id", "ts", "channel", "answer"]


def declared_paid() -> F.Column:
    """Paid at checkout: channel exactly 'declared' and answer exactly 'Sim';
    never NULL."""
    return F.coalesce((F.col("channel") == "declared") & (F.col("answer") == "Sim"), F.lit(False))


def flag_payment(requests: DataFrame) -> DataFrame:
    """Each request with its ``paid`` flag."""
    return requests.select("request_id", "cart_id", "channel", "answer", declared_paid().alias("paid"))


def dedup_checkouts(requests: DataFrame) -> DataFrame:
    """The first request of each cart by (ts, request_id), whatever its channel.

    A grouped minimum, so each task forwards at most one request per cart to
    the shuffle."""
    first = F.min(F.struct("ts", "request_id", "channel", "answer"))
    return (requests.groupBy("cart_id").agg(first.alias("_f"))
            .select(F.col("_f.request_id").alias("request_id"), "cart_id",
                    F.col("_f.ts").alias("ts"), F.col("_f.channel").alias("channel"),
                    F.col("_f.answer").alias("answer")))


def checkouts_with_items(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests whose cart has at least one line (each request once)."""
    return requests.join(lines.select("cart_id"), "cart_id", "left_semi").select(*REQUEST_COLUMNS)


def sales_from_checkouts(checkouts: DataFrame, lines: DataFrame, id_offset: int = ID_OFFSET
                         ) -> DataFrame:
    """Ledger rows for checkouts (one per cart) on the 'credit' or 'declared'
    channel; other channels and carts without lines give nothing."""
    return sales_by_cart(checkouts, lines, id_offset).select(*LEDGER_COLUMNS)


def sales_by_cart(checkouts: DataFrame, lines: DataFrame, id_offset: int = ID_OFFSET) -> DataFrame:
    """The same rows with the ``cart_id`` that each comes from."""
    valid = checkouts.where(F.col("channel").isin("credit", "declared"))
    joined = valid.select("cart_id", "ts", "channel", "answer").join(
        lines.select("cart_id", "line_seq", "customer_name", "product", "qty", "amount"), "cart_id")
    paid = declared_paid()
    return joined.select(
        "cart_id", (F.lit(id_offset).cast("bigint") + F.col("line_seq")).alias("sale_id"),
        F.col("ts").alias("sold_at"), "customer_name", "product", "qty", "amount",
        paid.alias("paid"), F.when(paid, F.col("ts")).alias("paid_at"),
        F.col("ts").alias("recorded_at"))


def checkout_on_credit(lines: DataFrame, requests: DataFrame, id_offset: int = ID_OFFSET) -> DataFrame:
    """Unpaid sale rows for carts whose first request is on credit."""
    first = dedup_checkouts(requests).where(F.col("channel") == "credit")
    return sales_from_checkouts(first, lines, id_offset)


def checkout_declared(lines: DataFrame, requests: DataFrame, id_offset: int = ID_OFFSET) -> DataFrame:
    """Sale rows for carts whose first request declares payment; paid and
    dated only for an exact 'Sim'."""
    first = dedup_checkouts(requests).where(F.col("channel") == "declared")
    return sales_from_checkouts(first, lines, id_offset)


def cart_lines_at_checkout(checkouts: DataFrame, held: DataFrame, priced_events: DataFrame) -> DataFrame:
    """The lines each checked-out cart holds at its checkout time: held lines
    as they are, logged carts replayed over their events up to that time."""
    held_lines = held.select(*HELD_COLUMNS).join(checkouts.select("cart_id"), "cart_id", "left_semi")
    due = checkouts.select("cart_id", F.col("ts").alias("_checkout_ts"))
    events = priced_events.join(due, "cart_id").where(F.col("ts") <= F.col("_checkout_ts"))
    logged = fold_cart_lines(events).select(*HELD_COLUMNS)
    return held_lines.unionByName(logged)


def refused_checkouts(checkouts: DataFrame, lines: DataFrame, held: DataFrame,
                      actions: DataFrame) -> DataFrame:
    """Checkouts that post nothing, with a reason: 'unknown_cart' (no held
    lines and no logged events), 'bad_channel', or 'empty_cart'."""
    known = (held.select("cart_id").unionByName(actions.select("cart_id"))
             .where(F.col("cart_id").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    filled = lines.select("cart_id").distinct().withColumn("_filled", F.lit(True))
    j = checkouts.join(known, "cart_id", "left").join(filled, "cart_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_cart"))
              .when(~F.coalesce(F.col("channel").isin("credit", "declared"), F.lit(False)),
                    F.lit("bad_channel"))
              .when(F.col("_filled").isNull(), F.lit("empty_cart")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select(*REQUEST_COLUMNS, "reason")


def rejected_adds(priced_events: DataFrame) -> DataFrame:
    """Adds that cannot go into a cart, with the reason; accepted adds with no
    price in force at their time are rejected as 'no_price'."""
    reason = F.coalesce(F.col("reason"), F.when(F.col("unit_price").isNull(), F.lit("no_price")))
    return (priced_events.where(F.col("op") == "add").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("event_id", "cart_id", "customer_name", "ts", "product", "qty", "reason"))


def checkout_outcomes(requests: DataFrame, held: DataFrame, actions: DataFrame,
                      prices: DataFrame) -> DataFrame:
    """Per day of a cart's checkout: carts checked out, posted on credit, paid,
    declared unpaid, refused (unknown or empty cart, bad channel), and carts
    submitted more than once."""
    first = dedup_checkouts(requests)
    lines = cart_lines_at_checkout(first, held, priced_cart_events(actions, prices))
    refused = refused_checkouts(first, lines, held, actions).select("cart_id", F.lit(True).alias("_refused"))
    repeats = requests.groupBy("cart_id").agg((F.count(F.lit(1)) > 1).alias("_resubmitted"))
    j = first.join(refused, "cart_id", "left").join(repeats, "cart_id", "left")
    ok = F.col("_refused").isNull()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return (j.groupBy(F.to_date("ts").alias("checkout_date"))
            .agg(F.count(F.lit(1)).alias("carts"),
                 count_if(ok & (F.col("channel") == "credit")).alias("on_credit"),
                 count_if(ok & declared_paid()).alias("paid"),
                 count_if(ok & (F.col("channel") == "declared") & ~declared_paid()).alias("declared_unpaid"),
                 count_if(~ok).alias("refused"),
                 count_if(F.col("_resubmitted")).alias("resubmitted")))
