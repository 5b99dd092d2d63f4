"""Names that the directory doesn't have as written: which customer is meant?

A name is compared with few others, not with the whole directory. Two short names at most two
edits apart are equal once up to two letters are left out of each, so what is left serves as a
join key. Leaving two letters out of a long name in all ways would take too many keys. A long
directory name is cut into three pieces instead: two edits leave one of them whole, at most two
places from where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.text import customer_key
from tillbook.operators.customers import namesake_groups, normalized_name
from tillbook.session import stored
from tillbook.sources.schemas import MONEY

EDITS = 2
#: Directory names of up to so many letters are found by leaving letters out.
SHORT = 24
#: The key under which the till files carts without a name.
NAMELESS = "none"


def _shorter(text: Column) -> Column:
    """All texts that leave one letter out of ``text``."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _left_out(text: Column) -> Column:
    """Hashes of ``text`` with up to two letters left out."""
    one = _shorter(text)
    two = F.flatten(F.transform(one, _shorter))
    return F.array_distinct(F.transform(F.concat(F.array(text), one, two), lambda t: F.xxhash64(t)))


def _pieces(text: Column, length: Column, shifts: range) -> list[Column]:
    """Hashes of the pieces that a name of ``length`` is cut into, read from ``text`` at the
    piece's place and ``shifts`` beside it."""
    cut = lambda k: F.floor(length * k / (EDITS + 1)).cast("int")
    return [F.xxhash64(length, F.lit(k), F.substring(text, cut(k) + 1 + shift, cut(k + 1) - cut(k)))
            for k in range(EDITS + 1) for shift in shifts]


def closest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``(name, distance, candidates)`` for the distinct names of ``wanted(name)`` that are one or
    two edits from a name of ``known(name)``: all known names at the least distance, in
    code-point order. An edit puts in, leaves out or replaces one code point.

    A name has up to some hundred keys, so that a small directory becomes a large index. Names
    are dealt to all tasks before, and the index is always shuffled: by the directory's size
    Spark would take it for small and broadcast it.
    """
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted, known = wanted.repartition(tasks, "name"), known.repartition(tasks, "name")
    name, length = F.col("name"), F.length("name")
    near, shift = range(-EDITS, EDITS + 1), range(-EDITS, EDITS + 1)
    none = F.array().cast("array<bigint>")
    index = known.select(F.col("name").alias("candidate"), F.explode(
        F.when(length <= SHORT, _left_out(name)).otherwise(F.array(*_pieces(name, length, range(1))))).alias("key"))
    probes = wanted.select("name", F.explode(F.concat(
        F.when(length <= SHORT + EDITS, _left_out(name)).otherwise(none),
        F.when(length > SHORT - EDITS, F.array(*(p for d in near for p in _pieces(name, length + d, shift)))).otherwise(none))).alias("key"))
    pairs = (probes.join(index.hint("merge"), "key").select("name", "candidate").distinct()
             .withColumn("distance", F.levenshtein("name", "candidate", EDITS)).where("distance > 0"))
    return (pairs.groupBy("name", "distance").agg(F.array_sort(F.collect_list("candidate")).alias("candidates"))
            .groupBy("name").agg(F.min(F.struct("distance", "candidates")).alias("best")).select("name", "best.*"))


def match_misspelled_customers(ledger: DataFrame, entries: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customer keys of the ledger or the phone entries that no directory row has, with their
    number of ledger lines and the closest directory keys, if any is within two edits."""
    keyed = lambda df: df.select(customer_key("customer_name").alias("name"))
    used = (keyed(ledger).withColumn("line", F.lit(1)).unionByName(keyed(entries).withColumn("line", F.lit(0)))
            .groupBy("name").agg(F.sum("line").alias("lines")).where(F.col("name") != NAMELESS))
    directory = stored(keyed(shoppers).where("name IS NOT NULL").distinct())
    unknown = stored(used.join(directory, "name", "left_anti"))
    found = closest_names(unknown, directory.where("name <> ''"))
    return unknown.join(found, "name", "left").select(
        F.col("name").alias("customer_key"), "lines", "distance", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))


def customer_ids(names: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``(customer_name, customer_id, matched_by)`` for the distinct ``names(customer_name)`` that
    belong to a group of namesakes in the directory: by their normalized name, or else by the
    nearest ones within two edits, if these all belong to one group."""
    groups = namesake_groups(shoppers).select("shopper_id", "group_id")
    directory = stored(shoppers.select("shopper_id", normalized_name("customer_name").alias("name")).where("name IS NOT NULL")
                       .join(groups, "shopper_id").groupBy("name").agg(F.min("group_id").alias("customer_id")))
    written = stored(names.select("customer_name", normalized_name("customer_name").alias("name")).where(F.col("name") != NAMELESS))
    by_name = written.join(directory, "name").select("name", "customer_id", F.lit("name").alias("matched_by")).distinct()
    unknown = written.select("name").distinct().join(directory, "name", "left_anti")
    near = closest_names(unknown, directory).select(F.col("name").alias("misspelled"), F.explode("candidates").alias("name"))
    by_spelling = (near.join(directory, "name").groupBy(F.col("misspelled").alias("name"))
                   .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other"))
                   .where("customer_id = other").select("name", "customer_id", F.lit("spelling").alias("matched_by")))
    return written.join(by_name.unionByName(by_spelling), "name").select("customer_name", "customer_id", "matched_by")


def unify_customer_accounts(ledger: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The ledger with the ``customer_id`` (the smallest directory id of the customer's namesakes)
    that each line belongs to and how it was found, ``matched_by`` 'name' or 'spelling'; both are
    NULL for lines of nobody known. Names are looked up once each, however many lines they have."""
    names = ledger.select("customer_name").distinct()
    return attach_small(ledger, customer_ids(names, shoppers), "customer_name")


def debt_by_customer_id(accounts: DataFrame) -> DataFrame:
    """What each customer id owes; the row without an id adds up the debts of nobody known."""
    return (accounts.where(F.col("paid") == F.lit(False)).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("open_lines"), F.sum("amount").cast(MONEY).alias("debt")))
