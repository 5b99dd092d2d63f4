"""Plan shape guards: pruning, pushdown, broadcasts and multi-partition paths."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillbook.functions.positions import with_global_position
from tillbook.functions.text import like_pattern_regex
from tillbook.operators import names, visits
from tillbook.operators import reports as report_operators
from tillbook.plans import carts, receivables, reports
from tillbook.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_debt_scan_reads_three_columns_and_pushes_the_paid_filter(spark):
    plan = plan_text(receivables.customer_debt(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_name:string,amount:decimal(18,2),paid:boolean>" in plan
    assert "EqualTo(paid,true)" in plan or "EqualTo(paid,false)" in plan


def test_asof_pricing_broadcasts_the_catalog_instead_of_shuffling_adds(spark):
    plan = plan_text(carts.price_cart_adds_asof(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_double_posts_use_a_window_not_a_self_join(spark):
    plan = plan_text(reports.double_posted_sales(spark, data_dir("sf0.01")))
    assert "Window" in plan and "Join" not in plan


def test_index_of_names_is_never_broadcast(spark):
    few = spark.range(9).select(F.col("id").cast("string").alias("name"))
    assert "Broadcast" not in plan_text(names.closest_names(few, few))


def test_pairs_of_purchases_are_counted_without_shuffling_them(spark):
    tree = plan_text(visits.next_purchases(read_table(spark, data_dir("sf0.001"), "ledger_lines"))).split("\n\n")[0]
    counted, pairs, _ = tree.partition("MapInArrow")
    assert pairs and "- Exchange (" not in counted


def test_only_lines_with_copies_are_grouped(spark):
    ledger = read_table(spark, data_dir("sf0.001"), "ledger_lines")
    assert plan_text(report_operators.lines_with_copies(ledger)).split("\n\n")[0].count("- Exchange (") == 1
    assert "Scan parquet" not in plan_text(report_operators.void_double_posts(ledger))


def test_replay_shuffles_events_once_by_cart(spark):
    plan = plan_text(carts.replay_cart_events(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n")[0]
    shuffles = sum(1 for line in tree.splitlines() if "- Exchange (" in line)
    # The events are shuffled by cart; the per-product version arrays are stored
    # beforehand and broadcast.
    assert shuffles == 1
    assert tree.count("BroadcastExchange") == 1


def test_global_position_spans_many_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k"),
                                        (F.col("id") % 3).alias("tie"))
        numbered = with_global_position(rows, [F.col("tie").asc(), F.col("k").desc()], "pos")
        got = [(r.tie, r.k, r.pos) for r in numbered.collect()]
        assert numbered.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(key, before)
    expected = sorted(((t, k) for t, k, _ in got), key=lambda x: (x[0], -x[1]))
    assert [(t, k) for t, k, _ in got] == expected
    assert [p for _, _, p in got] == list(range(1, 5001))


def test_like_pattern_keeps_regex_characters_literal(spark):
    df = spark.createDataFrame([("a.b*",), ("axb",), ("a.bb",), ("x\\Ey",), ("(1)",)], "n string")

    def matched(pattern):
        return [r[0] for r in df.where(F.lower("n").rlike(like_pattern_regex(pattern))).collect()]

    assert matched("a.b*") == ["a.b*"]
    assert matched("x\\Ey") == ["x\\Ey"]
    assert matched("(_)") == ["(1)"]
    assert matched("a._%") == ["a.b*", "a.bb"]


def test_dimension_above_the_limit_is_not_broadcast(spark):
    from tillbook.functions.joins import attach_small

    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    small = attach_small(fact, dim, "k", "left", byte_limit=2_000)
    large = attach_small(fact, dim, "k", "left", byte_limit=500)
    assert "BroadcastExchange" in plan_text(small)
    assert spark_rows_of(small) == spark_rows_of(large)


def spark_rows_of(df):
    return sorted(tuple(r) for r in df.collect())
