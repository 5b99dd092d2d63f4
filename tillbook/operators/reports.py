"""Ledger reports: daily figures, rankings, category revenue and audits.

Every report is a grouped aggregation over the ledger, which Spark computes
partly on each task before the shuffle, so a busy day or the house account
adds work to the scans, not to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.text import customer_key
from tillbook.functions.timeline import HOUR_US, MAX, SECOND_US, hour_of, micros, running
from tillbook.operators.catalog import current_prices, known_products, with_price_asof
from tillbook.operators.receivables import customer_debt
from tillbook.session import stored
from tillbook.sources.schemas import MONEY

TOTAL = "decimal(28,2)"


def daily_sales_summary(ledger: DataFrame) -> DataFrame:
    """Per sale day: lines, amount, amount paid at checkout (paid with
    paid_at equal to sold_at) and distinct buyers (customer keys)."""
    at_sale = F.col("paid") & (F.col("paid_at") == F.col("sold_at"))
    return (ledger.groupBy(F.to_date("sold_at").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast(TOTAL).alias("total"),
                 F.coalesce(F.sum(F.when(at_sale, F.col("amount"))), F.lit(0)).cast(TOTAL)
                 .alias("paid_at_sale"),
                 F.countDistinct(customer_key("customer_name")).alias("buyers")))


def daily_collections(ledger: DataFrame) -> DataFrame:
    """Money collected per payment day, over lines paid with a payment date."""
    paid = ledger.where(F.col("paid") & F.col("paid_at").isNotNull())
    return (paid.groupBy(F.to_date("paid_at").alias("paid_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("collected")))


def top_products_by_month(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products of each month by quantity; ties go to
    the greater amount, then the smaller product name. Months and products
    are aggregated first, so the ranking window sees one row per product."""
    monthly = (ledger.groupBy(F.date_format("sold_at", "yyyy-MM").alias("month"), "product")
               .agg(F.sum("qty").alias("qty"), F.sum("amount").cast(TOTAL).alias("amount")))
    w = Window.partitionBy("month").orderBy(F.col("qty").desc(), F.col("amount").desc(),
                                            F.col("product").asc())
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("month", "rank", "product", "qty", "amount"))


def revenue_by_category(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales per current product category (NULL for unknown products and
    uncategorised ones). Sales are summed per product before the category
    lookup, so the join sees one row per product."""
    per_product = ledger.groupBy("product").agg(F.count(F.lit(1)).alias("_lines"),
                                                F.sum("amount").alias("_amount"))
    cats = current_prices(prices).select("product", "category")
    return (attach_small(per_product, cats, "product", "left")
            .groupBy("category").agg(F.sum("_lines").cast("bigint").alias("lines"),
                                     F.sum("_amount").cast(TOTAL).alias("amount")))


def customer_summary(ledger: DataFrame) -> DataFrame:
    """Purchase history per customer key: first and last sale, lines, spend
    and the still unpaid amount (0.00 when none)."""
    unpaid = F.when(F.col("paid") == F.lit(False), F.col("amount"))
    return (ledger.groupBy(customer_key("customer_name").alias("customer_key"))
            .agg(F.min("sold_at").alias("first_sold_at"), F.max("sold_at").alias("last_sold_at"),
                 F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("total"),
                 F.coalesce(F.sum(unpaid), F.lit(0)).cast(TOTAL).alias("unpaid")))


def approx_distinct_buyers_by_day(ledger: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct buyers (customer keys) per sale day.

    Each task builds a HyperLogLog sketch per day with 2^``lg_config_k``
    buckets (a few KB, however many rows) and the sketches are merged after
    the shuffle. Small days stay in the sketch's exact list mode, so counts of
    a handful of buyers are not blurred by bucket collisions.
    """
    sketch = F.hll_sketch_agg(customer_key("customer_name"), lg_config_k)
    return (ledger.groupBy(F.to_date("sold_at").alias("sale_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("buyers")))


def approx_debt_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th, 90th and 99th percentiles of customer debt.

    A mergeable quantile sketch: its rank error is at most n / ``accuracy``,
    so results are exact below ``accuracy`` customers."""
    q = F.percentile_approx("debt", [0.25, 0.5, 0.9, 0.99], accuracy)
    return (customer_debt(ledger).agg(q.alias("_q"))
            .select(*[F.col("_q")[i].cast(MONEY).alias(name)
                      for i, name in enumerate(["p25", "p50", "p90", "p99"])]))


def ledger_anomalies(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Every (sale_id, issue) breaking a ledger rule: paid_null, paid_no_date,
    unpaid_dated, paid_before_sale, zero_amount, unknown_product,
    recorded_later."""
    checked = attach_small(ledger, known_products(prices), "product", "left")
    rules = [
        ("paid_null", F.col("paid").isNull()),
        ("paid_no_date", F.col("paid") & F.col("paid_at").isNull()),
        ("unpaid_dated", (F.col("paid") == F.lit(False)) & F.col("paid_at").isNotNull()),
        ("paid_before_sale", F.col("paid_at") < F.col("sold_at")),
        ("zero_amount", F.col("amount") == 0),
        ("unknown_product", F.col("_known").isNull()),
        ("recorded_later", F.col("recorded_at") > F.col("sold_at")),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (checked.select("sale_id", F.explode(F.array_compact(issues)).alias("issue")))


def with_look_back(ledger: DataFrame) -> DataFrame:
    """Ledger lines with their time in microseconds (``_t``) and hour (``_hour``), to
    look one second back within an hour: lines of an hour's last second appear again
    in the next hour, where they aren't ``_own``."""
    timed = (ledger.select("sale_id", "customer_name", "product", "qty", "amount", "paid", micros("sold_at").alias("_t"))
             .withColumn("_hour", hour_of("_t")))
    carried = (timed.where(F.col("_t") >= (F.col("_hour") + 1) * F.lit(HOUR_US) - F.lit(SECOND_US))
               .withColumn("_hour", F.col("_hour") + 1).withColumn("_own", F.lit(False)))
    return timed.withColumn("_own", F.lit(True)).unionByName(carried)


def double_posted_sales(ledger: DataFrame) -> DataFrame:
    """Lines written twice by a repeated checkout: same name, product, qty and
    amount as an earlier-id line sold at most one second before (or at the
    same time). ``original_sale_id`` is the smallest id it repeats.

    A range window over each (name, product, qty, amount) in time order finds
    the smallest id within the second before each line, so no pairs of lines
    are ever formed. The window is also split by hour, so one customer buying
    the same thing all year (the house account) is spread over many tasks;
    lines from the last second of an hour are copied into the next hour as
    look-back candidates only, which keeps repeats across the hour exact.
    """
    w = (Window.partitionBy("customer_name", "product", "qty", "amount", "_hour")
         .orderBy(F.col("_t")).rangeBetween(-SECOND_US, 0))
    marked = with_look_back(ledger).withColumn("_orig", F.min("sale_id").over(w))
    return (marked.where(F.col("_own") & (F.col("_orig") < F.col("sale_id")))
            .select("sale_id", F.col("_orig").alias("original_sale_id"), "customer_name", "amount"))


def lines_with_copies(ledger: DataFrame) -> DataFrame:
    """Lines that have another with the same name, product, qty and amount at most a second
    before or after them. Lines are compared per hour; a line within a second of another hour
    is seen from that hour, too."""
    line = ["sale_id", "sold_at", "customer_name", "product", "qty", "amount", "paid"]
    hours = F.sequence(hour_of(F.col("_t") - SECOND_US), hour_of(F.col("_t") + SECOND_US))
    near = (Window.partitionBy("customer_name", "product", "qty", "amount", "_hour")
            .orderBy("_t").rangeBetween(-SECOND_US, SECOND_US))
    return (ledger.select(*line, micros("sold_at").alias("_t")).withColumn("_hour", F.explode(hours))
            .withColumn("_near", F.count(F.lit(1)).over(near))
            .where((F.col("_near") > 1) & (F.col("_hour") == hour_of("_t"))).select(*line))


def void_double_posts(ledger: DataFrame) -> DataFrame:
    """Lines to remove because their sale was posted more than once, one row each:
    ``kept_sale_id`` is the line that stays and ``action`` says whether the customer
    gets money back ('refund') or owes less ('cancel').

    Copies have the same name, product, qty and amount and follow each other by at most
    a second; copies of copies belong together. Of these one line stays: a paid one if
    there is any, else an unpaid one, else one with unknown payment, and among equals
    the smallest id. A line with no copy in the second before it starts a group; the
    latest start up to a line names its group.

    Few lines have copies. They are picked out first, so that the ledger is shuffled once
    and only they are grouped.
    """
    copy = Window.partitionBy("customer_name", "product", "qty", "amount", "_hour").orderBy("_t").rangeBetween(-SECOND_US, -1)
    lines = (with_look_back(stored(lines_with_copies(ledger)))
             .withColumn("_start", F.when(F.count(F.lit(1)).over(copy) == 0, F.col("_t"))).where("_own")
             .select("sale_id", "customer_name", "amount", "paid", "_t", "_start",
                     F.struct("customer_name", "product", "qty", "amount").alias("_same")))
    grouped = running(lines, MAX, "_start", "_same", "_t", "_group")
    rank = F.when(F.col("paid"), 0).when(~F.col("paid"), 1).otherwise(2)
    stays = (grouped.groupBy("_same", "_group")
             .agg(F.min(F.struct(rank.alias("rank"), "sale_id")).alias("_stays"), F.count(F.lit(1)).alias("_lines"))
             .where("_lines > 1").select("_same", "_group", F.col("_stays.sale_id").alias("kept_sale_id")))
    return (grouped.join(stays, ["_same", "_group"]).where("sale_id <> kept_sale_id")
            .select("sale_id", "kept_sale_id", "customer_name", "amount",
                    F.when(F.col("paid"), F.lit("refund")).otherwise(F.lit("cancel")).alias("action")))


def products_bought_together(ledger: DataFrame) -> DataFrame:
    """Pairs of products that share purchases, with how often, and how much more often
    than if customers picked products independently (``lift``).

    A purchase is what a customer's checkout wrote at one time. Purchases of the same
    products are counted first, so each distinct basket forms its pairs once however
    often it was bought.
    """
    baskets = (ledger.groupBy(customer_key("customer_name"), "sold_at", "recorded_at")
               .agg(F.array_sort(F.collect_set("product")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("purchases")).transform(stored))
    everything = baskets.agg(F.sum("purchases")).first()[0]
    single = baskets.select("purchases", F.explode("products").alias("product")).groupBy("product").agg(F.sum("purchases").alias("n"))
    firsts = baskets.select("purchases", "products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (firsts.select("purchases", "product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("purchases").alias("together")))
    for side in ("a", "b"):
        counts = single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"purchases_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    chance = F.col("purchases_a").cast("double") * F.col("purchases_b")
    return pairs.select("product_a", "product_b", "together", "purchases_a", "purchases_b",
                        (F.col("together") * F.lit(float(everything or 0)) / chance).alias("lift"))


def sale_price_audit(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines whose amount differs from qty x the price in force when sold
    (or that have no such price)."""
    priced = with_price_asof(ledger.select("sale_id", "product", "qty", "amount", "sold_at"),
                             prices, "sold_at")
    expected = (F.col("qty") * F.col("unit_price")).cast("decimal(38,2)")
    out = priced.select("sale_id", "product", "qty", "amount", "unit_price", expected.alias("expected"))
    return (out.where(F.col("expected").isNull() | (F.col("expected") != F.col("amount")))
            .withColumn("difference", (F.col("amount") - F.col("expected")).cast("decimal(38,2)")))


def payment_delays(ledger: DataFrame) -> DataFrame:
    """How long each customer takes to pay, over lines paid with a date not
    before the sale: lines paid at the sale itself, lines paid later, the
    average and the longest delay in whole days of the later ones."""
    late = micros("paid_at") - micros("sold_at")
    days = F.floor(late / F.lit(86_400_000_000))
    paid = (ledger.where(F.col("paid") & F.col("paid_at").isNotNull() & (F.col("paid_at") >= F.col("sold_at")))
            .withColumn("_days", days).withColumn("_later", late > 0))
    return (paid.groupBy(customer_key("customer_name").alias("customer_key"))
            .agg(F.count(F.lit(1)).alias("paid_lines"),
                 F.count(F.when(~F.col("_later"), F.lit(1))).alias("paid_at_sale"),
                 F.count(F.when(F.col("_later"), F.lit(1))).alias("paid_later"),
                 F.avg(F.when(F.col("_later"), F.col("_days"))).alias("avg_days_later"),
                 F.max(F.when(F.col("_later"), F.col("_days"))).cast("bigint").alias("max_days_later")))


def customer_name_variants(ledger: DataFrame) -> DataFrame:
    """Customer keys whose ledger lines spell the name in more than one way
    (case or trailing blanks), with each spelling and its line count, most
    used first: the names to clean before they split or merge customers.
    Lines are counted per (key, spelling) before the per-key step, so a busy
    customer adds one row per spelling, not per line."""
    spellings = (ledger.groupBy(customer_key("customer_name").alias("customer_key"), "customer_name")
                 .agg(F.count(F.lit(1)).alias("lines")))
    per_key = spellings.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"),
        F.sort_array(F.collect_list(F.struct((-F.col("lines")).alias("_rank"), "customer_name", "lines")))
        .alias("_v"))
    return (per_key.where(F.col("spellings") > 1)
            .select("customer_key", "spellings", "lines",
                    F.transform("_v", lambda v: F.struct(v["customer_name"].alias("customer_name"),
                                                         v["lines"].alias("lines"))).alias("variants")))
