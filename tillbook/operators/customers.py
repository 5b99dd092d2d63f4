"""Customer directory: display names, phone capture and namesake groups.

A customer is known only by the name text they signed up with. The ledger and
the phone entries refer to customers by name, so names are matched by their
Unicode lower case (``customer_key``), never by a pattern.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.positions import with_global_position
from tillbook.functions.text import customer_key, first_word, title_case

from tillbook.session import stored

VALID_PHONE = r"^[0-9]{8,11}$"
# Escape character for LIKE patterns that no name contains (patterns have no escape).
NO_ESCAPE = "\u0001"
# Patterns without a fixed beginning that are shipped to every task at a time.
PATTERN_BLOCK = 10_000


def title_case_names(shoppers: DataFrame) -> DataFrame:
    """Every directory row with its display name (see ``title_case``)."""
    return shoppers.select("shopper_id", "customer_name",
                           title_case("customer_name").alias("display_name"))


def first_names(shoppers: DataFrame) -> DataFrame:
    """First word of each display name, used to greet the customer."""
    return shoppers.select("shopper_id", first_word(title_case("customer_name")).alias("first_name"))


def customer_directory(shoppers: DataFrame) -> DataFrame:
    """The directory with display names, sorted by display name (code-point
    order, NULL last) then id, numbered from 1; namesakes stay separate."""
    named = shoppers.select("shopper_id", title_case("customer_name").alias("display_name"), "phone")
    ordered = with_global_position(named, [F.col("display_name").asc_nulls_last(),
                                           F.col("shopper_id").asc()], "position")
    return ordered.select("position", "shopper_id", "display_name", "phone")


def customers_missing_phone(shoppers: DataFrame) -> DataFrame:
    """Display names that must give a phone before buying: some row under the
    name has a NULL phone (an empty phone text is not missing)."""
    named = shoppers.select(title_case("customer_name").alias("display_name"), "phone") \
        .where(F.col("display_name").isNotNull())
    return (named.groupBy("display_name")
            .agg(F.bool_or(F.col("phone").isNull()).alias("_missing"))
            .where("_missing").select("display_name"))


def phone_is_valid(phone) -> F.Column:
    """A typed phone is valid when its decimal text has 8 to 11 digits."""
    col = F.col(phone) if isinstance(phone, str) else phone
    return F.coalesce(col.cast("string").rlike(VALID_PHONE), F.lit(False))


def validate_phones(entries: DataFrame) -> DataFrame:
    """Flag each phone submission as valid or not; the name plays no part."""
    return entries.select("update_id", "customer_name", "phone",
                          phone_is_valid("phone").alias("valid"))


def phone_winners(entries: DataFrame) -> DataFrame:
    """Per lowered name, the valid entry with the highest ``update_id``:
    (``_key``, ``_update_id``, ``_phone`` as decimal text)."""
    valid = entries.where(phone_is_valid("phone") & F.col("customer_name").isNotNull())
    best = F.max(F.struct(F.col("update_id"), F.col("phone").cast("string").alias("phone")))
    return (valid.groupBy(customer_key("customer_name").alias("_key")).agg(best.alias("_w"))
            .select("_key", F.col("_w.update_id").alias("_update_id"),
                    F.col("_w.phone").alias("_phone")))


def apply_phone_winners(shoppers: DataFrame, winners: DataFrame) -> DataFrame:
    """Set the winning phone on every directory row whose lowered name matches;
    never insert. NULL names never match."""
    keyed = shoppers.withColumn("_key", customer_key("customer_name"))
    joined = keyed.join(winners.select("_key", "_phone"), "_key", "left")
    return joined.select("shopper_id", "customer_name",
                         F.when(F.col("_phone").isNotNull(), F.col("_phone"))
                         .otherwise(F.col("phone")).alias("phone"))


def update_customer_phones(shoppers: DataFrame, entries: DataFrame, match: str = "exact") -> DataFrame:
    """The directory after applying the valid phone entries.

    ``match="exact"`` (the bulk path) matches lowered names by equality and the
    latest entry per name wins. ``match="pattern"`` reads each entry's name as
    a case-insensitive LIKE pattern over whole directory names ('%' any run,
    '_' one character, no escape), and each directory row takes the latest
    matching entry.
    """
    if match not in ("exact", "pattern"):
        raise ValueError(f"unknown match mode {match!r}")
    winners = phone_winners(entries)
    return apply_phone_winners(shoppers, winners if match == "exact" else pattern_winners(shoppers, winners))


def pattern_winners(shoppers: DataFrame, winners: DataFrame, block: int = PATTERN_BLOCK) -> DataFrame:
    """Per lowered directory name, the latest of ``winners`` whose key matches it as a pattern.

    A pattern is compared only with names that begin as it does up to its first
    wildcard: names are joined on their beginnings of the lengths that occur. Patterns
    that open with a wildcard can match anything; they are shipped to all names,
    ``block`` at a time.
    """
    names = shoppers.select(customer_key("customer_name").alias("_name")).where("_name IS NOT NULL").distinct()
    patterns = stored(winners.withColumn("_start", F.regexp_extract("_key", "^[^%_]*", 0)))
    open_ended = patterns.where("_start = '' AND _key <> ''")
    anchored = patterns.where("_start <> '' OR _key = ''")
    # As many lengths as the longest pattern has characters.
    lengths = [r[0] for r in anchored.select(F.length("_start")).distinct().collect()]
    starts = F.array_distinct(F.array(*(F.substring("_name", 1, n) for n in lengths))) if lengths else F.array(F.lit(""))
    like = F.expr(f"_name LIKE _key ESCAPE '{NO_ESCAPE}'")
    found = names.select("_name", F.explode(starts).alias("_start")).join(anchored, "_start").where(like).drop("_start")
    blocks = -(-open_ended.count() // block)
    for i in range(blocks):
        own = open_ended.where(F.pmod(F.xxhash64("_key"), F.lit(blocks)) == i).drop("_start")
        found = found.unionByName(names.join(F.broadcast(own), like))
    return (found.groupBy("_name").agg(F.max(F.struct("_update_id", "_phone")).alias("_w"))
            .select(F.col("_name").alias("_key"), F.col("_w._phone").alias("_phone")))


def with_needs_phone(directory: DataFrame) -> DataFrame:
    """Add ``needs_phone``: some row with the same display name has a NULL
    phone. NULL names give false."""
    named = directory.withColumn("_display", title_case("customer_name"))
    gate = (named.where(F.col("_display").isNotNull()).groupBy("_display")
            .agg(F.bool_or(F.col("phone").isNull()).alias("_gate")))
    return (named.join(gate, "_display", "left")
            .select("shopper_id", "customer_name", "phone",
                    F.coalesce(F.col("_gate"), F.lit(False)).alias("needs_phone")))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark has no built-in normalizer)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized_name(name) -> F.Column:
    """Name key for finding namesakes: NFC, '_' read as a blank, lower case,
    whitespace runs collapsed, trimmed; NULL when nothing is left."""
    col = F.col(name) if isinstance(name, str) else name
    text = F.trim(F.regexp_replace(F.lower(F.regexp_replace(nfc(col), "_", " ")), r"(?U)\s+", " "))
    return F.when(text != "", text)


def normalized_phone(phone) -> F.Column:
    """The phone's digits, kept when there are 8 to 11 of them."""
    col = F.col(phone) if isinstance(phone, str) else phone
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(F.length(digits).between(8, 11), digits)


def namesake_groups(shoppers: DataFrame) -> DataFrame:
    """Group directory rows that are likely the same person.

    Two rows are linked when they share a normalized name or a normalized
    phone; groups are the connected components of those links. Names and phones of a
    single row link nothing and are dropped first. Then labels (smallest
    ``shopper_id``) spread: each name or phone takes the smallest label of its rows,
    each row the smallest of its names and phones, and then the label that the row
    it points to has, so long chains take few rounds. Every round is made of grouped
    aggregations (partial aggregation absorbs a name shared by a huge share of rows),
    checkpointed to the shared folder to keep the plan short.
    """
    rows = shoppers.select("shopper_id", normalized_name("customer_name").alias("_n"),
                           normalized_phone("phone").alias("_p"))
    links = stored(rows.select("shopper_id", F.explode(F.array(F.concat(F.lit("n:"), "_n"), F.concat(F.lit("p:"), "_p"))).alias("link"))
                   .where(F.col("link").isNotNull()).distinct())
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("link")
    links = stored(links.join(shared, "link"))
    linked = links.select("shopper_id", F.col("shopper_id").alias("group_id")).distinct()
    while True:
        by_link = links.join(linked, "shopper_id").groupBy("link").agg(F.min("group_id").alias("_lab"))
        near = stored(links.join(by_link, "link").groupBy("shopper_id").agg(F.min("_lab").alias("_near")))
        far = near.select(F.col("shopper_id").alias("_near"), F.col("_near").alias("_far"))
        updated = stored(near.join(far, "_near").join(linked, "shopper_id")
                         .select("shopper_id", F.col("_far").alias("group_id"), (F.col("_far") < F.col("group_id")).alias("_changed")))
        linked = updated.select("shopper_id", "group_id")
        if updated.where("_changed").isEmpty():
            break
    labels = shoppers.select("shopper_id").join(linked, "shopper_id", "left").select(
        "shopper_id", F.coalesce("group_id", "shopper_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("shopper_id", "group_id", "group_size")
