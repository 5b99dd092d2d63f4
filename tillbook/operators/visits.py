"""How customers shop: visits to the till, returning buyers, and what they buy next."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.positions import with_global_position
from tillbook.functions.text import customer_key
from tillbook.functions.timeline import HOUR_US, MAX, SECOND_US, hour_of, micros, running
from tillbook.session import stored

#: Longest pause within a visit.
PAUSE_US = 1800 * SECOND_US
#: Pairs of products are counted in at least SIDES x SIDES tiles of at most about TILE x TILE pairs.
SIDES, TILE = 8, 3000


def shopping_visits(actions: DataFrame, requests: DataFrame) -> DataFrame:
    """Each customer's visits: runs of cart actions, over all their carts, with at most 30 minutes
    from one to the next. ``submitted`` counts the visit's carts that were ever checked out.

    An action with none in the 30 minutes before it starts a visit, and the latest start up to an
    action names its visit. Both are found per hour of a customer, so a busy account is spread
    over many tasks; actions at the end of an hour are copied into the next to be looked back at.
    """
    timed = (actions.select("event_id", customer_key("customer_name").alias("customer_key"), "cart_id", "ts").dropDuplicates(["event_id"])
             .where("customer_key <> 'none'").withColumn("_t", micros("ts")).withColumn("_hour", hour_of("_t")))
    carried = (timed.where(F.col("_t") >= (F.col("_hour") + 1) * F.lit(HOUR_US) - F.lit(PAUSE_US))
               .withColumn("_hour", F.col("_hour") + 1).withColumn("_own", F.lit(False)))
    before = Window.partitionBy("customer_key", "_hour").orderBy("_t").rangeBetween(-PAUSE_US, -1)
    starts = (timed.withColumn("_own", F.lit(True)).unionByName(carried)
              .withColumn("_start", F.when(F.count(F.lit(1)).over(before) == 0, F.col("_t")))
              .where("_own").select("customer_key", "cart_id", "ts", "_t", "_start"))
    carts = (running(starts, MAX, "_start", "customer_key", "_t", "_visit").groupBy("customer_key", "_visit", "cart_id")
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("actions")))
    submitted = requests.select("cart_id").distinct().withColumn("_submitted", F.lit(True))
    return (carts.join(submitted, "cart_id", "left").groupBy("customer_key", "_visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("actions").alias("actions"),
                 F.count("cart_id").alias("carts"), F.count("_submitted").alias("submitted")).drop("_visit"))


def returning_buyers(ledger: DataFrame, lg_entries: int = 15) -> DataFrame:
    """For every two months with sales, about how many customers bought in the first, and how many
    of them also in the later one.

    Each month's buyers are held as a theta sketch of at most 2^``lg_entries`` hashes, which is
    exact up to that number; sketches are merged after the shuffle and intersected per pair.
    """
    months = (ledger.groupBy(F.date_format("sold_at", "yyyy-MM").alias("month"))
              .agg(F.theta_sketch_agg(customer_key("customer_name"), lg_entries).alias("buyers")))
    months = stored(months)  # one row a month
    later = months.select(F.col("month").alias("later_month"), F.col("buyers").alias("later_buyers"))
    return (months.join(F.broadcast(later), F.col("month") < F.col("later_month"))
            .select("month", "later_month", F.theta_sketch_estimate("buyers").alias("buyers"),
                    F.theta_sketch_estimate(F.theta_intersection("buyers", "later_buyers")).alias("returned")))


def _count_pairs(batches: Iterator[pa.RecordBatch], sides: int, size: int) -> Iterator[pa.RecordBatch]:
    """Add up, in a table for each tile, the customers who bought a tile's ``after`` products on a
    later day than its ``before`` products."""
    tables = {}
    for batch in batches:
        values = lambda name: batch[name].values.to_numpy()
        before, after = values("before") // sides * size, values("after") // sides  # rows and columns of the flat table
        first, last = values("first"), values("last")
        rows, columns = (batch[name].offsets.to_pylist() for name in ("before", "after"))
        for i, (tile, keys) in enumerate(zip(batch["tile"].to_pylist(), batch["keys"].to_pylist())):
            if tile not in tables:
                tables[tile] = np.zeros(size * size, "int64")
            row, column = slice(rows[i], rows[i + 1]), slice(columns[i], columns[i + 1])
            tables[tile][before[row, None] + after[column]] += keys * (last[column] > first[row, None])
    for tile, counts in tables.items():
        table = counts.reshape(size, size)
        for start in range(0, size, 256):
            a, b = np.nonzero(table[start:start + 256])
            customers = table[start + a, b]
            yield pa.RecordBatch.from_arrays([pa.array((start + a) * sides + tile // sides), pa.array(b * sides + tile % sides), pa.array(customers)],
                                             ["id", "next_id", "customers"])


def next_purchases(ledger: DataFrame) -> DataFrame:
    """How many customers bought ``next_product`` on a later day than ``product``, and their share
    of all who bought ``product``.

    Only the first and the last day on which a customer bought a product matter. They are
    gathered per customer, at most one entry for each product of the catalog, and customers with
    the same purchases form their pairs together. The table of all products by all products is
    cut into square tiles. Each is counted in one task, from the purchases of its own products.
    """
    products = with_global_position(ledger.select("product").distinct(), ["product"], "id")
    n = products.count()
    sides = max(SIDES, math.ceil(n / TILE))
    bought = attach_small(ledger.select(customer_key("customer_name").alias("_key"), "product", F.to_date("sold_at").alias("_day")), products, "product")
    spans = bought.groupBy("_key", "id").agg(F.min("_day").alias("first"), F.max("_day").alias("last"))
    # Days as ranks among the customer's own, so that equal sequences become equal rows.
    profiles = spans.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("id", "first", "last"))).alias("bought"))
    days = F.array_sort(F.array_distinct(F.concat(F.transform("bought", lambda b: b["first"]), F.transform("bought", lambda b: b["last"]))))
    ranked = F.transform("bought", lambda b: F.struct(b["id"].cast("int").alias("id"), F.array_position("days", b["first"]).cast("int").alias("first"),
                                                      F.array_position("days", b["last"]).cast("int").alias("last")))
    alike = stored(profiles.withColumn("days", days).select(ranked.alias("bought")).groupBy("bought").agg(F.count(F.lit(1)).alias("keys")))
    buyers = alike.select("keys", F.explode("bought.id").alias("id")).groupBy("id").agg(F.sum("keys").alias("buyers"))

    cut = F.transform(F.sequence(F.lit(0), F.lit(sides - 1)), lambda side: F.filter("bought", lambda b: b["id"] % sides == side))
    rows = alike.select("keys", cut.alias("cut")).select("keys", "cut", F.posexplode("cut").alias("i", "a")).where(F.size("a") > 0)
    tiles = (rows.select("keys", "i", "a", F.posexplode("cut").alias("j", "b")).where(F.size("b") > 0)
             .select((F.col("i") * sides + F.col("j")).alias("tile"), "keys", F.col("a.id").alias("before"), F.col("a.first").alias("first"),
                     F.col("b.id").alias("after"), F.col("b.last").alias("last")))
    pairs = (tiles.repartitionById(sides * sides, "tile")
             .mapInArrow(lambda batches: _count_pairs(batches, sides, n // sides + 1), "id long, next_id long, customers long"))
    named = attach_small(pairs, products.join(buyers, "id"), "id")
    named = attach_small(named, products.select(F.col("id").alias("next_id"), F.col("product").alias("next_product")), "next_id")
    return named.select("product", "next_product", "customers", "buyers", (F.col("customers") / F.col("buyers")).alias("share"))
