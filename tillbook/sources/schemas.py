"""Declared schemas of the till's tables.

Money is ``decimal(18,2)`` in reais and times are wall-clock timestamps
without a zone. Readers cast every table to these types, so jobs never depend
on what a file happened to infer.
"""

from pyspark.sql.types import (BooleanType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOPPERS = _schema(("shopper_id", LongType()), ("customer_name", StringType()),
                   ("phone", StringType()))

PHONE_ENTRIES = _schema(("update_id", LongType()), ("customer_name", StringType()),
                        ("phone", LongType()), ("entered_at", TimestampNTZType()))

PRICE_VERSIONS = _schema(("price_id", LongType()), ("product", StringType()),
                         ("category", StringType()), ("unit_price", MONEY),
                         ("effective_at", TimestampNTZType()))

CART_ACTIONS = _schema(("event_id", LongType()), ("cart_id", LongType()),
                       ("customer_name", StringType()), ("ts", TimestampNTZType()),
                       ("op", StringType()), ("product", StringType()), ("qty", LongType()),
                       ("received_at", TimestampNTZType()))

HELD_CARTS = _schema(("cart_id", LongType()), ("line_seq", LongType()),
                     ("customer_name", StringType()), ("product", StringType()),
                     ("qty", LongType()), ("unit_price", MONEY), ("amount", MONEY))

CHECKOUT_REQUESTS = _schema(("request_id", LongType()), ("cart_id", LongType()),
                            ("ts", TimestampNTZType()), ("channel", StringType()),
                            ("answer", StringType()))

LEDGER_LINES = _schema(("sale_id", LongType()), ("sold_at", TimestampNTZType()),
                       ("customer_name", StringType()), ("product", StringType()),
                       ("qty", LongType()), ("amount", MONEY), ("paid", BooleanType()),
                       ("paid_at", TimestampNTZType()), ("recorded_at", TimestampNTZType()))

SETTLE_REQUESTS = _schema(("request_id", LongType()), ("customer_name", StringType()),
                          ("ts", TimestampNTZType()), ("pay_mode", StringType()))

SETTLE_PICKS = _schema(("request_id", LongType()), ("sale_id", LongType()))

TABLES = {
    "shoppers": SHOPPERS,
    "phone_entries": PHONE_ENTRIES,
    "price_versions": PRICE_VERSIONS,
    "cart_actions": CART_ACTIONS,
    "held_carts": HELD_CARTS,
    "checkout_requests": CHECKOUT_REQUESTS,
    "ledger_lines": LEDGER_LINES,
    "settle_requests": SETTLE_REQUESTS,
    "settle_picks": SETTLE_PICKS,
}

LEDGER_COLUMNS = [f.name for f in LEDGER_LINES.fields]
CART_LINE_COLUMNS = [f.name for f in HELD_CARTS.fields]
