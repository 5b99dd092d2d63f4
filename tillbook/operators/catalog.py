"""Price catalog: current prices, labels, categories and as-of pricing.

``price_versions`` holds one row per version of a product; the product name
(exact text: case, blanks and Unicode form count) is the key. The current
version is the one with the greatest ``effective_at``, future dates included;
undated versions lose to any dated one, and ties go to the highest
``price_id``. The table grows with the catalog, not with sales, so per-product
lookups built from it are small enough to ship to every task after a size
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.functions.positions import with_global_position
from tillbook.functions.text import product_label

PRICE_COLUMNS = ["product", "price_id", "category", "unit_price", "effective_at"]


def _version_order() -> list[Column]:
    """Newest first: dated before undated, later date first, higher id first."""
    return [F.col("effective_at").desc_nulls_last(), F.col("price_id").desc()]


def current_prices(prices: DataFrame) -> DataFrame:
    """The current whole version of each product (one row per product).

    Planned as a per-product top-1, which Spark runs partly before the
    shuffle, so each task sends at most one row per product.
    """
    w = Window.partitionBy("product").orderBy(*_version_order())
    return (prices.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*PRICE_COLUMNS))


def product_labels(prices: DataFrame) -> DataFrame:
    """The lookup label '<product> - R$: <price>' of every price version."""
    return prices.select("price_id", "product",
                         product_label("product", "unit_price").alias("label"))


def product_catalog(prices: DataFrame) -> DataFrame:
    """Current products with their labels, ordered by product name (code-point
    order, NULL last) and numbered from 1."""
    cur = current_prices(prices).withColumn("label", product_label("product", "unit_price"))
    numbered = with_global_position(cur, [F.col("product").asc_nulls_last()], "position", "int")
    return numbered.select("position", *PRICE_COLUMNS, "label")


def distinct_categories(prices: DataFrame) -> DataFrame:
    """Categories of the current catalog in order of first appearance by
    product name; NULL is a category of its own. Older versions never count."""
    firsts = current_prices(prices).groupBy("category").agg(F.min("product").alias("first_product"))
    w = Window.orderBy(F.col("first_product").asc_nulls_last())
    return (firsts.withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "category", "first_product")
            .orderBy("position"))


def catalog_by_category(prices: DataFrame, category: str | None, enabled: bool = True) -> DataFrame:
    """The current catalog, restricted to one category when ``enabled``.

    The filter runs after choosing current versions, so a product that moved
    category is listed only under its new one. With the filter on and no
    category chosen, nothing matches.
    """
    cur = current_prices(prices)
    if not enabled:
        return cur
    return cur.where(F.col("category") == F.lit(category))


def resolve_product_labels(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map chosen labels (``price_id``, ``label``) back to the catalog product
    carrying that label; an outdated or unknown label finds none."""
    lookup = catalog.where(F.col("label").isNotNull()).select("label", "product").distinct()
    return attach_small(picks.select("price_id", "label"), lookup, "label", "left") \
        .select("price_id", "label", "product")


def price_changes(prices: DataFrame) -> DataFrame:
    """Each dated version with the price it replaced and the change."""
    w = Window.partitionBy("product").orderBy("effective_at", "price_id")
    dated = prices.where(F.col("effective_at").isNotNull())
    prev = F.lag("unit_price").over(w)
    return (dated.select("product", "price_id", "effective_at", "unit_price",
                         prev.alias("previous_price"))
            .withColumn("change", (F.col("unit_price") - F.col("previous_price")).cast("decimal(19,2)")))


def price_history_by_product(prices: DataFrame) -> DataFrame:
    """One row per product with its versions sorted oldest first (undated
    versions first, then by date, then by id)."""
    version = F.struct(F.col("effective_at").isNotNull().alias("dated"), "effective_at", "price_id",
                       "unit_price")
    return prices.groupBy("product").agg(F.array_sort(F.collect_list(version)).alias("_versions"))


def with_price_asof(facts: DataFrame, prices: DataFrame, ts_col: str,
                    out_col: str = "unit_price") -> DataFrame:
    """Attach the price in force at ``ts_col`` for each row's ``product``.

    Applicable versions are those dated at or before the time, plus undated
    ones, which count as older than any date; the newest applicable one wins
    (ties to the highest id). NULL when none applies, so future prices never
    price the past.

    The catalog is folded into one sorted array per product and joined to the
    facts after a size check, so the facts are never shuffled by product: a
    best-selling product cannot pile its rows into one task.
    """
    return with_price_history(facts, prices).withColumn(out_col, price_asof("_versions", ts_col)) \
        .drop("_versions")


def with_price_history(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach ``_versions``, the product's sorted versions (NULL for a product
    the catalog does not know), after a size check."""
    return attach_small(facts, price_history_by_product(prices), "product", "left")


def price_asof(versions: str, ts_col: str) -> Column:
    """Price of the newest version in ``versions`` applicable at ``ts_col``."""
    ts = F.col(ts_col)
    applicable = F.filter(versions, lambda v: v["effective_at"].isNull() | (v["effective_at"] <= ts))
    return F.try_element_at(applicable, F.lit(-1))["unit_price"]


def known_products(prices: DataFrame) -> DataFrame:
    """Distinct product names of the catalog, with a ``_known`` marker."""
    return prices.select("product").distinct().withColumn("_known", F.lit(True))


def catalog_anomalies(prices: DataFrame) -> DataFrame:
    """Price versions that need a look, one row per (price_id, issue):
    'undated' (no effective date), 'tied_date' (another version of the same
    product starts the same day), 'null_price', 'null_category', and
    'name_variant' (the product text differs from another product only by
    case or blanks, which makes it a separate product)."""
    norm = F.trim(F.regexp_replace(F.lower("product"), r"(?U)\s+", " "))
    variants = (prices.select("product").distinct().groupBy(norm.alias("_norm"))
                .agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") > 1)
                .withColumn("_variant", F.lit(True)).drop("_texts"))
    ties = (prices.where(F.col("effective_at").isNotNull()).groupBy("product", "effective_at")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .withColumn("_tied", F.lit(True)).drop("_n"))
    checked = attach_small(attach_small(prices.withColumn("_norm", norm), variants, "_norm", "left"),
                           ties, ["product", "effective_at"], "left")
    rules = [("undated", F.col("effective_at").isNull()), ("tied_date", F.col("_tied").isNotNull()),
             ("null_price", F.col("unit_price").isNull()), ("null_category", F.col("category").isNull()),
             ("name_variant", F.col("_variant").isNotNull())]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return checked.select("price_id", "product", F.explode(F.array_compact(issues)).alias("issue"))
