"""Judging URLs by host and path rules with a cascade of Bloom filters.

The first filter holds the listed rules. Of everything the corpus could ask it,
some keys pass by accident; the second filter holds those, the third the listed
rules that pass the second by accident, and so on until none is left. For the URLs
of that corpus the cascade then answers exactly, from a few bits per rule and
without a join. Everything on the way of a URL is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import kept, table

BITS_PER_KEY, HASHES = 12, 6
#: Verdict for URLs that no rule fits.
DEFAULT = "allow"
#: Allowed and blocked parts of the web: host (with its subdomains) and start of the path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, level: int, size: int) -> Column:
    """The places of a key in the filter of a level."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(HASHES)))


def _passes(key: Column, level: int, bits: bytes) -> Column:
    octet = lambda at: F.conv(F.hex(F.substring(F.lit(bytearray(bits)), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.forall(_bits(key, level, 8 * len(bits)), lambda at: octet(at).bitwiseAND(F.expr("1") * F.pow(F.lit(2), at % 8).cast("int")) > 0)


def listed(key: Column, cascade: list[bytes]) -> Column:
    """Whether a key of the universe is one of the listed keys."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(_passes(key, level, cascade[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[bytes]:
    """Filters that tell the ``key``s of ``keys`` from all others of ``universe``.

    What reaches Spark's driver is the filters themselves, 12 bits per key held.
    """
    keys = inside = kept(keys.select("key").distinct())
    outside, cascade = universe.select("key"), []
    while count := inside.count():
        level, size = len(cascade), -(-count * BITS_PER_KEY // 8) * 8
        bits = bytearray(size // 8)
        at = inside.select(F.explode(_bits(F.col("key"), level, size)).alias("at"))
        octets = at.groupBy(F.floor(F.col("at") / 8).alias("octet")).agg(F.bit_or(F.pow(F.lit(2), F.col("at") % 8).cast("int")).alias("bits"))
        for row in octets.toLocalIterator():
            bits[row["octet"]] = row["bits"]
        cascade.append(bytes(bits))
        passing = outside.where(_passes(F.col("key"), level, cascade[-1])).distinct()
        if level == 0:
            passing = passing.join(keys, "key", "left_anti")
        inside, outside = kept(passing), inside
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url)``.

    ``rules`` has ``action`` (``allow`` or ``block``) and ``rule``, a host and the start
    of a path like ``example.org/en/``. A rule fits its host and all subdomains if the
    path starts with the rule's, any path if the rule is a host alone; the longest one that fits decides, of equal ones the
    later in the alphabet, and ``default`` where none does. A null url, or one without
    ``://``, has an empty host and path. Columns of ``pages`` with the new names give way.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rules = rules.where("rule <> ''").select("action", "rule")
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    start = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    # The few combinations of host labels, path characters and action that rules have.
    shapes = rules.select("action", labels.alias("labels"), start.alias("start")).distinct().orderBy("action", "labels", "start").collect()
    dots = F.length(F.col("host")) - F.length(F.replace(F.col("host"), F.lit("."), F.lit("")))
    keys = [F.when((F.col("host") != "") & (dots >= s["labels"] - 1) & (F.length("path") >= s["start"]), F.concat(
        F.lit(s["action"] + " "), F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["start"]))) for s in shapes]
    asked = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    cascade = build_cascade(rules.select(F.concat_ws(" ", "action", "rule").alias("key")), parsed.select(F.explode(asked).alias("key")))
    fits = F.filter(asked, lambda key: listed(key, cascade)) if cascade else asked
    split = lambda key: F.struct((F.length(key) - F.length(F.substring_index(key, " ", 1))).alias("length"),
                                 F.substring_index(key, " ", -1).alias("rule"), F.substring_index(key, " ", 1).alias("action"))
    best = F.array_max(F.transform(fits, split))
    return parsed.withColumn("_best", best).withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.action", F.lit(default))}).drop("_best")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """May each page be used, judging by its address?"""
    rules = spark.createDataFrame(RULES, "action string, rule string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
