"""Checkout jobs, including the whole cart-to-ledger posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import checkout as ops
from tillbook.operators.carts import priced_log
from tillbook.operators.checkout import ID_OFFSET
from tillbook.operators.settlement import settle_in_order
from tillbook.session import join_path, new_output_dir, stored
from tillbook.sources.schemas import LEDGER_COLUMNS, LEDGER_LINES
from tillbook.sources.sinks import append_sales, unposted_sales
from tillbook.sources.tables import finish_snapshot, read_path, read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "checkout_requests")


def _held(spark, data_dir):
    return read_table(spark, data_dir, "held_carts")


def flag_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_payment(_requests(spark, data_dir))


def dedup_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedup_checkouts(_requests(spark, data_dir))


def checkouts_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.checkouts_with_items(_requests(spark, data_dir), _held(spark, data_dir))


def checkout_on_credit(spark: SparkSession, data_dir: str, id_offset: int = ID_OFFSET) -> DataFrame:
    return ops.checkout_on_credit(_held(spark, data_dir), _requests(spark, data_dir), id_offset)


def checkout_declared(spark: SparkSession, data_dir: str, id_offset: int = ID_OFFSET) -> DataFrame:
    return ops.checkout_declared(_held(spark, data_dir), _requests(spark, data_dir), id_offset)


def checkout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.checkout_outcomes(_requests(spark, data_dir), _held(spark, data_dir),
                                 read_table(spark, data_dir, "cart_actions"),
                                 read_table(spark, data_dir, "price_versions"))


def sales_of_checkouts(spark: SparkSession, data_dir: str, report_dir: str, id_offset: int = ID_OFFSET) -> DataFrame:
    """The sales that every cart's first checkout makes.

    Rebuilds each checked-out cart as it stood at checkout time (held lines,
    or the action log replayed up to then), and writes rejected adds and refused
    checkouts under ``report_dir``.
    """
    actions = read_table(spark, data_dir, "cart_actions")
    prices = read_table(spark, data_dir, "price_versions")
    held = _held(spark, data_dir)
    # The first request per cart is a cheap grouped minimum, recomputed where
    # used; the rebuilt cart lines (a replay) are checkpointed once.
    first = ops.dedup_checkouts(_requests(spark, data_dir))
    priced = priced_log(actions, prices)
    lines = ops.cart_lines_at_checkout(first, held, priced).transform(stored)
    finish_snapshot(ops.rejected_adds(priced), join_path(report_dir, "rejected_adds"))
    finish_snapshot(ops.refused_checkouts(first, lines, held, actions),
                   join_path(report_dir, "refused_checkouts"))
    return ops.sales_from_checkouts(first, lines, id_offset)


def post_checkouts(spark: SparkSession, data_dir: str, ledger_path: str, report_dir: str,
                   id_offset: int = ID_OFFSET) -> DataFrame:
    """Post every cart's first checkout to the ledger table at ``ledger_path``.

    Rows whose ``sale_id`` is already in the ledger are skipped, so a rerun adds
    nothing. Returns the rows added by this run.
    """
    return append_sales(sales_of_checkouts(spark, data_dir, report_dir, id_offset), ledger_path)


def post_till_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       id_offset: int = ID_OFFSET) -> DataFrame:
    """The whole till: post all checkouts, apply all settle requests in the order things
    happened, and return the final ledger.

    A settle request meets the ledger as it stood at its time, new credit sales
    included; later purchases stay owed until a later request. Written under
    ``out_dir``: the final ``ledger``, the ``outcomes`` of settle requests, and
    ``rejected_adds`` and ``refused_checkouts`` with their reasons. A second run with the
    same ``out_dir`` writes only what the first did not finish.
    """
    out_dir = out_dir or new_output_dir(spark, "post_till_activity")
    before = read_table(spark, data_dir, "ledger_lines")
    sales = unposted_sales(sales_of_checkouts(spark, data_dir, join_path(out_dir, "reports"), id_offset), before)
    after, outcomes = settle_in_order(before.unionByName(sales), read_table(spark, data_dir, "settle_requests"),
                                      read_table(spark, data_dir, "settle_picks"), as_recorded=True)
    finish_snapshot(outcomes, join_path(out_dir, "outcomes"))
    return read_path(spark, finish_snapshot(after, join_path(out_dir, "ledger")), LEDGER_LINES)


def checkout_carts_to_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             id_offset: int = ID_OFFSET) -> DataFrame:
    """Whole checkout job on a working copy of the ledger: the ledger is
    copied to a new table under ``out_dir``, checkouts are posted to it, and
    the appended ledger is returned."""
    out_dir = out_dir or new_output_dir(spark, "checkout_carts_to_ledger")
    ledger_path = finish_snapshot(read_table(spark, data_dir, "ledger_lines"), join_path(out_dir, "ledger"))
    post_checkouts(spark, data_dir, ledger_path, join_path(out_dir, "reports"), id_offset)
    return read_path(spark, ledger_path, LEDGER_LINES).select(*LEDGER_COLUMNS)


# Reference SQL (DuckDB, tables as views under their own names) stating what
# the jobs above return; the test suite runs both and compares.

FIRST_REQUESTS_CTE = """
first_requests AS (
  SELECT request_id, cart_id, ts, channel, answer
  FROM (SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY ts, request_id) AS rn
        FROM checkout_requests) WHERE rn = 1)"""

FLAG_PAYMENT_SQL = """
SELECT request_id, cart_id, channel, answer,
       coalesce(channel = 'declared' AND answer = 'Sim', false) AS paid
FROM checkout_requests"""

DEDUP_CHECKOUTS_SQL = f"""
WITH {FIRST_REQUESTS_CTE}
SELECT * FROM first_requests"""

CHECKOUTS_WITH_ITEMS_SQL = """
SELECT request_id, cart_id, ts, channel, answer FROM checkout_requests r
WHERE EXISTS (SELECT 1 FROM held_carts h WHERE h.cart_id = r.cart_id)"""

SALES_OF_CHANNEL_SQL = """
WITH {cte}
SELECT 2000000000000000 + h.line_seq AS sale_id, f.ts AS sold_at, h.customer_name, h.product, h.qty,
       h.amount, coalesce(f.channel = 'declared' AND f.answer = 'Sim', false) AS paid,
       CASE WHEN coalesce(f.channel = 'declared' AND f.answer = 'Sim', false) THEN f.ts END AS paid_at,
       f.ts AS recorded_at
FROM first_requests f JOIN held_carts h ON h.cart_id = f.cart_id
WHERE f.channel = '{channel}'"""

CHECKOUT_ON_CREDIT_SQL = SALES_OF_CHANNEL_SQL.format(cte=FIRST_REQUESTS_CTE, channel="credit")

CHECKOUT_DECLARED_SQL = SALES_OF_CHANNEL_SQL.format(cte=FIRST_REQUESTS_CTE, channel="declared")

LEDGER_AFTER_CHECKOUTS_SQL = f"""
SELECT * FROM ledger_lines
UNION ALL ({CHECKOUT_ON_CREDIT_SQL})
UNION ALL ({CHECKOUT_DECLARED_SQL})"""
