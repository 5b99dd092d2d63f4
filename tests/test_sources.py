"""Readers and writers: declared schemas, snapshots, idempotent appends."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tillbook.plans import carts as cart_jobs
from tillbook.plans import checkout as checkout_jobs
from tillbook.sources.schemas import LEDGER_LINES, TABLES
from tillbook.sources.sinks import append_sales
from tillbook.sources.tables import finish_snapshot, read_path, read_table, write_snapshot


@pytest.mark.parametrize("name", sorted(TABLES))
def test_tables_read_with_declared_schema(spark, name):
    df = read_table(spark, data_dir("odd"), name)
    assert [(f.name, f.dataType) for f in df.schema.fields] == \
        [(f.name, f.dataType) for f in TABLES[name].fields]


def test_snapshot_never_overwrites(spark, tmp_path):
    df = read_table(spark, data_dir("sf0.001"), "shoppers")
    path = str(tmp_path / "snap")
    assert write_snapshot(df, path).count() == df.count()
    with pytest.raises(AnalysisException):
        write_snapshot(df, path)


def test_append_adds_each_sale_once_and_reruns_add_nothing(spark, tmp_path):
    ledger = read_table(spark, data_dir("odd"), "ledger_lines")
    target = str(tmp_path / "ledger")
    ledger.write.parquet(target)
    fresh = ledger.where(F.col("sale_id") % 5 == 0).withColumn("sale_id", F.col("sale_id") + F.lit(10**12))
    batch = fresh.unionByName(fresh).unionByName(ledger.where(F.col("sale_id") % 3 == 0))
    added = append_sales(batch, target)
    assert added.count() == fresh.count()
    assert append_sales(batch, target).count() == 0
    after = read_path(spark, target, LEDGER_LINES)
    assert spark_rows(after) == spark_rows(ledger.unionByName(fresh))


def test_ingest_writes_clean_events_by_day_and_a_quarantine(spark, tmp_path):
    out = str(tmp_path / "ingest")
    clean = cart_jobs.ingest_cart_actions(spark, data_dir("odd"), out)
    days = [d for d in os.listdir(os.path.join(out, "events")) if d.startswith("event_day=")]
    assert days and clean.count() == clean.select("event_id").distinct().count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"no_cart", "bad_op"}
    raw = read_table(spark, data_dir("odd"), "cart_actions").select("event_id").distinct().count()
    assert clean.count() + quarantine.select("event_id").distinct().count() == raw


def interrupted(path: str) -> None:
    """Make the table at ``path`` look as if its write had stopped while publishing files."""
    shutil.rmtree(f"{path}-finished")
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    os.remove(os.path.join(path, parts[0]))
    if os.path.exists(os.path.join(path, "_SUCCESS")):
        os.remove(os.path.join(path, "_SUCCESS"))


@pytest.mark.parametrize("job", [checkout_jobs.checkout_carts_to_ledger, checkout_jobs.post_till_activity])
def test_a_half_written_ledger_is_written_again(spark, tmp_path, job):
    out = str(tmp_path / "out")
    finish_snapshot(read_table(spark, data_dir("odd"), "ledger_lines").repartition(5), f"{out}/ledger")
    interrupted(f"{out}/ledger")
    assert spark_rows(job(spark, data_dir("odd"), out)) == spark_rows(job(spark, data_dir("odd")))


def test_a_finished_table_is_not_written_again(spark, tmp_path):
    path = str(tmp_path / "table")
    assert finish_snapshot(spark.range(5), path) == path == finish_snapshot(spark.range(9), path)
    assert spark.read.parquet(path).count() == 5
