"""What sells: totals at every level, the effect of prices, lasting shifts, and a forecast."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.text import customer_key
from tillbook.operators.catalog import current_prices, price_asof, with_price_history
from tillbook.session import stored

TOTAL = "decimal(28,2)"
#: Fewest weeks at one sales level, and what another level must save, in variances times log n.
LEVEL_WEEKS, LEVEL_COST = 8, 3
#: Days forecast at once, and the weights of the newest period that are tried.
PERIOD, WEIGHTS = 28, (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 1.0)


def sales_cube(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines and amount by month, current category and customer, at all eight levels of keeping
    or dropping each. ``by_...`` says what a level keeps: there, NULL is an unknown category and
    no total. Lines are added up to the finest level before they are spread over the levels."""
    month, key = F.date_format("sold_at", "yyyy-MM").alias("month"), customer_key("customer_name").alias("customer_key")
    sums = ledger.groupBy(month, "product", key).agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"))
    finest = (attach_small(sums, current_prices(prices).select("product", "category"), "product")
              .groupBy("month", "category", "customer_key").agg(F.sum("_lines").alias("_lines"), F.sum("_amount").alias("_amount")))
    levels = [(f"by_{name}", F.grouping(column) == 0) for name, column in
              (("month", "month"), ("category", "category"), ("customer", "customer_key"))]
    return (finest.cube("month", "category", "customer_key")
            .agg(*(kept.alias(name) for name, kept in levels), F.sum("_lines").alias("lines"), F.sum("_amount").cast(TOTAL).alias("amount"))
            .select(*(name for name, _ in levels), "month", "category", "customer_key", "lines", "amount"))


def _sold_days(ledger: DataFrame) -> tuple:
    """The first and the last calendar date with a sale."""
    day = F.to_date("sold_at")
    return tuple(ledger.agg(F.min(day), F.max(day)).first())


def price_response(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """How the quantity of a product sold in a day goes with the day's price: slope of the
    least-squares line, its standard error, and the elasticity at the means.

    Every day of the ledger is an observation, also without sales. Days are spread out per product
    of the catalog only, and sales join them as one sum per product and day.
    """
    first, last = _sold_days(ledger)
    daily = ledger.groupBy("product", F.to_date("sold_at").alias("day")).agg(F.sum("qty").alias("sold"))
    products = with_price_history(ledger.select("product").distinct(), prices).where("_versions IS NOT NULL")
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day") if first else F.lit(None).cast("date").alias("day")
    observed = (products.select("product", "_versions", days).withColumn("_at", F.col("day").cast("timestamp_ntz"))
                .withColumn("price", price_asof("_versions", "_at").cast("double")).where("price IS NOT NULL").select("product", "day", "price")
                .join(daily, ["product", "day"], "left").select("product", "price", F.coalesce("sold", F.lit(0)).cast("double").alias("qty")))
    fits = observed.groupBy("product").agg(
        F.count(F.lit(1)).alias("days"), F.regr_sxx("qty", "price").alias("sxx"), F.regr_sxy("qty", "price").alias("sxy"),
        F.regr_syy("qty", "price").alias("syy"), F.avg("price").alias("price"), F.avg("qty").alias("qty"),
        (F.min("price") < F.max("price")).alias("varies")).where("varies").withColumn("slope", F.col("sxy") / F.col("sxx"))
    left_over = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return fits.select("product", "days", "slope", F.sqrt(F.try_divide(left_over, F.col("days") - 2) / F.col("sxx")).alias("slope_error"),
                       F.try_divide(F.col("slope") * F.col("price"), F.col("qty")).alias("elasticity"))


def sales_levels(weeks: np.ndarray) -> list[tuple[int, int, float]]:
    """Cut a series of weekly quantities into runs at one level: ``(start, weeks, level)``.

    The cut has the least sum of squared differences from the runs' means, plus a price for every
    run after the first that grows with the noise between neighbouring weeks.
    """
    n = len(weeks)
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (weeks, weeks * weeks))
    price = LEVEL_COST * np.mean(np.diff(weeks) ** 2) / 2 * math.log(n) if n > 1 else 0.0
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = -price
    for end in range(min(LEVEL_WEEKS, n), n + 1):
        begins = np.arange(0, max(end - LEVEL_WEEKS, 0) + 1)
        spread = square[end] - square[begins] - (total[end] - total[begins]) ** 2 / (end - begins)
        options = cost[begins] + np.maximum(spread, 0) + price
        start[end] = int(np.argmin(options))
        cost[end] = options[start[end]]
    runs, end = [], n
    while end:
        begin = int(start[end])
        runs.append((begin, end - begin, float(total[end] - total[begin]) / (end - begin)))
        end = begin
    return runs[::-1]


def demand_shifts(ledger: DataFrame) -> DataFrame:
    """Each product's sales level and the weeks at which it changed for good: one row per run of
    weeks at one level, ``weeks`` long from Monday ``week_start``.

    Spark adds sales up to one array of weekly quantities per product; each is then cut alone.
    """
    first, last = _sold_days(ledger)
    monday = first + timedelta(days=-first.weekday() % 7) if first else None
    weeks = ((last + timedelta(days=1)) - monday).days // 7 if first else 0
    number = F.floor(F.datediff(F.to_date("sold_at"), F.lit(monday)) / 7).cast("int")
    sums = ledger.groupBy("product", number.alias("week")).agg(F.sum("qty").alias("qty"))
    series = (sums.groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("week", "qty"))).alias("by_week"))
              .select("product", _filled("by_week", weeks).alias("series")))

    def cut(column: pd.Series) -> pd.Series:
        return column.map(lambda weeks: [dict(zip(("start", "weeks", "level"), run)) for run in sales_levels(np.asarray(weeks, dtype=float))])

    runs = F.pandas_udf(cut, "array<struct<start: int, weeks: int, level: double>>")
    return (series.select("product", F.explode(runs("series")).alias("run"))
            .select("product", F.date_add(F.lit(monday), F.col("run.start")  * 7).alias("week_start"), "run.weeks", "run.level"))


def _filled(by_number: str, n: int) -> Column:
    """The values of a map for 0 to ``n`` - 1, with 0 where there is none."""
    if n < 1:
        return F.array().cast("array<bigint>")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.try_element_at(by_number, i), F.lit(0)))


def expected_demand(ledger: DataFrame, start, name: str) -> DataFrame:
    """``(product, <name>)``: the quantity expected to sell in the 28 days from date ``start``,
    judged by the ``ledger`` rows sold before.

    Sales are added up in periods of 28 days back from ``start``, and a product's level moves
    towards each period by a fixed share. That share is the one that would have forecast the
    earlier periods of all products best.
    """
    before = ledger.where(F.to_date("sold_at") < F.lit(start))
    first, _ = _sold_days(before)
    periods = max(1, (start - first).days // PERIOD) if first else 1
    # Period 0 is the oldest; older days that don't fill a period are left out.
    number = (periods - 1 - F.floor((F.datediff(F.lit(start), F.to_date("sold_at")) - 1) / PERIOD)).cast("int")
    series = stored(before.groupBy("product", number.alias("period")).agg(F.sum("qty").alias("qty"))
                    .groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("period", "qty"))).alias("by_period"))
                    .select("product", _filled("by_period", periods).alias("series")))

    def followed(weight: float) -> Column:
        """The level after all periods, and by how much it missed each but the first."""
        start = F.struct(F.get("series", F.lit(0)).cast("double").alias("level"), F.lit(0.0).alias("missed"))
        return F.aggregate("series", start, lambda a, sold: F.struct(
            (a["level"] + weight * (sold - a["level"])).alias("level"), (a["missed"] + F.abs(sold - a["level"])).alias("missed")))

    missed = series.agg(*(F.sum(followed(w)["missed"]) for w in WEIGHTS)).first()
    best = min(zip((m or 0 for m in missed), WEIGHTS))[1]
    return series.select("product", F.greatest(followed(best)["level"], F.lit(0.0)).alias(name))


def forecast_demand(ledger: DataFrame) -> DataFrame:
    """What each product is expected to sell in the 28 days after the ledger's last date, and how
    the same method would have done for the last 28 days from what was recorded before them."""
    _, last = _sold_days(ledger)
    if last is None:
        return ledger.select("product", *(F.lit(0).cast(kind).alias(name) for name, kind in
                                          (("forecast", "double"), ("actual", "long"), ("backtest", "double"))))
    after = last + timedelta(days=1)
    began = after - timedelta(days=PERIOD)
    sold = F.sum(F.when(F.to_date("sold_at") >= F.lit(began), F.col("qty")).otherwise(0)).alias("actual")
    known = ledger.where(F.col("recorded_at") < F.lit(began).cast("timestamp_ntz"))
    out = ledger.groupBy("product").agg(sold)
    for part in (expected_demand(ledger, after, "forecast"), expected_demand(known, began, "backtest")):
        out = out.join(part, "product", "left")
    return out.select("product", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("forecast", "actual", "backtest")))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """How far off the backtest was over all products, beside what was sold."""
    return forecasts.agg(F.sum(F.abs(F.col("backtest") - F.col("actual"))).alias("total_error"), F.sum("actual").alias("sold"))
