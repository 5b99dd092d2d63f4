"""Keeping the books: monthly closings, how long debts stay open, and what changed in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.text import customer_key
from tillbook.functions.timeline import SECOND_US, micros
from tillbook.session import stored

TOTAL = "decimal(28,2)"
DAY_US = 86_400 * SECOND_US
#: How many consecutive sale ids share a checksum.
RANGE = 10_000


def monthly_accounts(ledger: DataFrame) -> DataFrame:
    """Per customer key and month with entries: what they owed before, bought, paid and owe after.

    Every entry counts in the month in which it became known: a purchase when it was recorded, its
    payment when it was paid or, if later, recorded. So new entries never change earlier months.
    Lines with unknown payment are left out. Entries are added up per month before the balance
    runs over a customer's months.
    """
    month = lambda at: F.date_format(at, "yyyy-MM")
    nothing = F.lit(0).cast("decimal(18,2)")
    bought = F.struct(month("recorded_at").alias("month"), F.col("amount").alias("purchases"), nothing.alias("payments"))
    # The later of two times; a missing payment date doesn't count.
    paid = F.struct(month(F.greatest("paid_at", "recorded_at")).alias("month"), nothing.alias("purchases"), F.col("amount").alias("payments"))
    entries = (ledger.where("paid IS NOT NULL").select(customer_key("customer_name").alias("customer_key"), F.explode(
        F.when(F.col("paid"), F.array(bought, paid)).otherwise(F.array(bought))).alias("e")).select("customer_key", "e.*"))
    sums = entries.groupBy("month", "customer_key").agg(*(F.sum(c).cast(TOTAL).alias(c) for c in ("purchases", "payments")))
    so_far = Window.partitionBy("customer_key").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("purchases") - F.col("payments")
    closing = F.sum(change).over(so_far)
    return sums.select("month", "customer_key", (closing - change).cast(TOTAL).alias("opening"), "purchases", "payments",
                       closing.cast(TOTAL).alias("closing"))


def debt_survival(ledger: DataFrame, at) -> DataFrame:
    """The share of debts still open after each number of whole days, as seen at time ``at``.

    Debts still open then have an unknown length: they count as at risk up to their age and leave
    without being paid (the Kaplan-Meier estimate). Lines paid at the sale were never debts. Debts
    are counted per length first, so the running figures need one row a day.
    """
    now = F.lit(str(at)).cast("timestamp_ntz")
    paid = F.coalesce(F.col("paid_at") <= now, F.lit(False)) & F.col("paid")
    debts = (ledger.where((F.col("sold_at") < now) & (~F.col("paid") | (F.col("paid") & (F.col("paid_at") > F.col("sold_at")))))
             .select(paid.alias("paid"), F.when(paid, F.col("paid_at")).otherwise(now).alias("end"), "sold_at"))
    length = F.floor((micros("end") - micros("sold_at")) / F.lit(DAY_US)).cast("int")
    days = debts.groupBy(length.alias("day")).agg(F.count(F.lit(1)).alias("debts"), F.count(F.when(F.col("paid"), 1)).alias("paid"))
    lasting = days.withColumn("at_risk", F.sum("debts").over(Window.orderBy(F.desc("day")))).where("paid > 0")
    return lasting.select("day", "at_risk", "paid", F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.orderBy("day")).alias("share_open"))


def ledger_difference(old: DataFrame, new: DataFrame, key: str = "sale_id", width: int = RANGE) -> DataFrame:
    """One row per ``key`` whose line was 'removed', 'added' or 'changed' from ``old`` to ``new``, with
    the names of the columns that differ. NULL equals NULL only.

    Both ledgers have the same columns and each key once. They are first compared by checksums of
    ranges of ``width`` keys, which read both once and move one row a range. Only lines of ranges
    that differ are joined.
    """
    columns = [c for c in old.columns if c != key]
    place = F.floor(F.col(key) / width)
    line = F.xxhash64(key, *(F.struct(F.col(c).isNull(), c) for c in columns))

    def checksums(ledger: DataFrame, name: str) -> DataFrame:
        hashed = ledger.select(place.alias("range"), line.alias("h"))
        # The exclusive or alone would miss a pair of equal changes.
        return hashed.groupBy("range").agg(F.struct(F.count(F.lit(1)), F.bit_xor("h"), F.sum(F.shiftrightunsigned("h", 32))).alias(name))

    differ = stored(checksums(old, "old").join(checksums(new, "new"), "range", "full").where("NOT old <=> new").select("range"))
    own = lambda ledger, name: attach_small(ledger.withColumn("range", place), differ, "range", "left_semi").select(key, F.struct(*columns).alias(name))
    pairs = own(old, "old").join(own(new, "new"), key, "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns))))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    none = F.array().cast("array<string>")
    return (pairs.select(key, change.alias("change"), F.when(change == "changed", changed).otherwise(none).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
