"""Streams equal their batch jobs across several micro-batches and a restart.

Each table is cut into files in arrival order (the small tables with odd
rows are stored shuffled, so they are sorted by arrival time first); the
stream first drains part of them, stops, and is restarted on the same output
folder after the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tillbook.operators import carts as cart_ops
from tillbook.operators import checkout as checkout_ops
from tillbook.operators import customers as customer_ops
from tillbook.operators import receivables as receivable_ops
from tillbook.sources.tables import read_path, read_table, table_path
from tillbook.sources.schemas import LEDGER_LINES, SETTLE_PICKS, SETTLE_REQUESTS
from tillbook.streaming import cart_state, checkouts, intake, ledger, reminders

FOLDER = "odd"
PARTS = 4


ARRIVAL = {"cart_actions": "received_at", "checkout_requests": "ts", "ledger_lines": "recorded_at", "settle_requests": "ts"}


def split_table(name: str, dest: str, parts: int = PARTS) -> list[str]:
    table = pq.read_table(table_path(data_dir(FOLDER), name))
    if name in ARRIVAL:
        table = table.sort_by([(ARRIVAL[name], "ascending")])
    step = math.ceil(table.num_rows / parts)
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def staged(tmp_path, name):
    """Split ``name`` into files kept aside, and an empty source folder."""
    parts = split_table(name, str(tmp_path / "parts"))
    source = tmp_path / "source"
    source.mkdir()
    return parts, str(source)


_clock = [1_700_000_000]


def arrive(files, source):
    """Land files in order: the file source reads files by modification time."""
    for f in files:
        dest = shutil.copy(f, source)
        _clock[0] += 60
        os.utime(dest, (_clock[0], _clock[0]))


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_cart_state_equals_replay_across_restart(spark, tmp_path):
    parts, source = staged(tmp_path, "cart_actions")
    prices = read_table(spark, data_dir(FOLDER), "price_versions")
    out = str(tmp_path / "out")
    arrive(parts[:2], source)
    drain(cart_state.run_cart_state(spark, source, prices, out, max_files_per_trigger=1))
    arrive(parts[2:], source)
    drain(cart_state.run_cart_state(spark, source, prices, out, max_files_per_trigger=1))
    live = cart_state.latest_carts(spark, out)

    actions = read_table(spark, data_dir(FOLDER), "cart_actions")
    replayed = cart_ops.replay_cart_events(actions, prices)
    line = F.struct("product", "line_seq", "customer_name", "qty", "unit_price", "amount")
    carts = actions.where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    expected = (carts.join(replayed.groupBy("cart_id").agg(F.array_sort(F.collect_list(line)).alias("lines")),
                           "cart_id", "left")
                .select("cart_id", F.coalesce("lines", F.array_sort(F.array().cast(live.schema["lines"].dataType)))
                        .alias("lines")))
    assert spark_rows(live) == spark_rows(expected)


def test_customer_debt_stream_counts_no_row_twice(spark, tmp_path):
    parts, source = staged(tmp_path, "ledger_lines")
    out = str(tmp_path / "out")
    arrive(parts[:1], source)
    drain(ledger.run_customer_debt(spark, source, out, max_files_per_trigger=1))
    arrive(parts[1:], source)
    drain(ledger.run_customer_debt(spark, source, out, max_files_per_trigger=1))
    drain(ledger.run_customer_debt(spark, source, out, max_files_per_trigger=1))
    batch = receivable_ops.customer_debt(read_table(spark, data_dir(FOLDER), "ledger_lines"))
    assert spark_rows(ledger.current_debt(spark, out)) == spark_rows(batch)


def test_ingest_stream_equals_batch(spark, tmp_path):
    parts, source = staged(tmp_path, "cart_actions")
    out = str(tmp_path / "out")
    arrive(parts[:2], source)
    drain(intake.run_ingest_cart_actions(spark, source, out, max_files_per_trigger=1))
    arrive(parts[2:], source)
    drain(intake.run_ingest_cart_actions(spark, source, out, max_files_per_trigger=1))
    clean, _ = cart_ops.ingest_cart_actions(read_table(spark, data_dir(FOLDER), "cart_actions"))
    assert spark_rows(intake.ingested_events(spark, out)) == spark_rows(clean.select(*cart_ops.ACTION_COLUMNS))


def test_price_adds_stream_equals_batch(spark, tmp_path):
    parts, source = staged(tmp_path, "cart_actions")
    out = str(tmp_path / "out")
    prices_path = table_path(data_dir(FOLDER), "price_versions")
    arrive(parts[:3], source)
    drain(intake.run_price_adds(spark, source, prices_path, out, max_files_per_trigger=1))
    arrive(parts[3:], source)
    drain(intake.run_price_adds(spark, source, prices_path, out, max_files_per_trigger=1))
    actions = read_table(spark, data_dir(FOLDER), "cart_actions")
    prices = read_table(spark, data_dir(FOLDER), "price_versions")
    assert spark_rows(intake.priced_adds(spark, out)) == spark_rows(cart_ops.price_cart_adds(actions, prices))


def test_phone_updates_newest_entry_wins_in_any_order(spark, tmp_path):
    table = pq.read_table(table_path(data_dir(FOLDER), "phone_entries"))
    reversed_rows = table.take(list(range(table.num_rows - 1, -1, -1)))
    source = tmp_path / "source"
    source.mkdir()
    step = math.ceil(table.num_rows / PARTS)
    for i in range(PARTS):
        path = str(source / f"part-{i:03d}.parquet")
        pq.write_table(reversed_rows.slice(i * step, step), path)
        _clock[0] += 60
        os.utime(path, (_clock[0], _clock[0]))
    out = str(tmp_path / "out")
    shoppers_path = table_path(data_dir(FOLDER), "shoppers")
    landed = sorted(str(p) for p in source.iterdir())
    later = tmp_path / "later"
    later.mkdir()
    for path in landed[2:]:
        shutil.move(path, later / os.path.basename(path))
    drain(intake.run_phone_updates(spark, str(source), shoppers_path, out, max_files_per_trigger=1))
    arrive(sorted(str(p) for p in later.iterdir()), str(source))
    drain(intake.run_phone_updates(spark, str(source), shoppers_path, out, max_files_per_trigger=1))
    batch = customer_ops.update_customer_phones(read_table(spark, data_dir(FOLDER), "shoppers"),
                                                read_table(spark, data_dir(FOLDER), "phone_entries"))
    assert spark_rows(intake.latest_directory(spark, out)) == spark_rows(batch)


def test_dedup_checkouts_stream_keeps_one_request_per_cart(spark, tmp_path):
    parts, source = staged(tmp_path, "checkout_requests")
    out = str(tmp_path / "out")
    arrive(parts[:2], source)
    drain(checkouts.run_dedup_checkouts(spark, source, out, max_files_per_trigger=1))
    arrive(parts[2:], source)
    drain(checkouts.run_dedup_checkouts(spark, source, out, max_files_per_trigger=1))
    kept = checkouts.deduplicated_requests(spark, out)
    requests = read_table(spark, data_dir(FOLDER), "checkout_requests")
    assert kept.count() == kept.select("cart_id").distinct().count()
    assert kept.count() == requests.select("cart_id").distinct().count()
    assert kept.exceptAll(requests).count() == 0


@pytest.mark.parametrize("restart_at", [1, 3])
def test_append_sales_stream_posts_each_sale_once(spark, tmp_path, restart_at):
    parts, source = staged(tmp_path, "checkout_requests")
    folder = data_dir(FOLDER)
    out = str(tmp_path / "out")
    ledger_path = str(tmp_path / "ledger")
    read_table(spark, folder, "ledger_lines").write.parquet(ledger_path)
    held_path = table_path(folder, "held_carts")
    arrive(parts[:restart_at], source)
    drain(checkouts.run_append_sales(spark, source, held_path, ledger_path, out, max_files_per_trigger=1))
    arrive(parts[restart_at:], source)
    drain(checkouts.run_append_sales(spark, source, held_path, ledger_path, out, max_files_per_trigger=1))
    held = read_table(spark, folder, "held_carts")
    requests = read_table(spark, folder, "checkout_requests")
    expected = (read_table(spark, folder, "ledger_lines")
                .unionByName(checkout_ops.checkout_on_credit(held, requests))
                .unionByName(checkout_ops.checkout_declared(held, requests)))
    assert spark_rows(read_path(spark, ledger_path, LEDGER_LINES)) == spark_rows(expected)


def late(parts):
    """The files of a table, newest first."""
    return parts[::-1]


def overdue_once_settled(spark, folder):
    """The batch version: settle everything, then see what wasn't paid in time."""
    ledger, requests, picks = (read_table(spark, folder, t) for t in ("ledger_lines", "settle_requests", "settle_picks"))
    now = max(ledger.agg(F.max("recorded_at")).first()[0], requests.agg(F.max("ts")).first()[0])
    return reminders.overdue_lines(ledger, requests, picks).where(F.col("due_at") <= F.lit(now))


@pytest.mark.parametrize("backwards", [False, True])
def test_overdue_debts_equal_the_batch_version_in_any_order(spark, tmp_path, backwards):
    sources = {}
    for name in ("ledger_lines", "settle_requests"):
        parts = split_table(name, str(tmp_path / "parts" / name), parts=3)
        sources[name] = (parts[::-1] if backwards else parts, str(tmp_path / name))
        os.mkdir(sources[name][1])
    picks, out = read_table(spark, data_dir(FOLDER), "settle_picks"), str(tmp_path / "out")
    run = lambda: drain(reminders.run_overdue_debts(spark, *(folder for _, folder in sources.values()), picks, out, max_files_per_trigger=1))
    for own in (slice(0, 2), slice(2, None)):  # the second run resumes from the checkpoint
        for parts, folder in sources.values():
            arrive(parts[own], folder)
        run()
    got = reminders.reported_debts(spark, out)
    assert spark_rows(got) == spark_rows(overdue_once_settled(spark, data_dir(FOLDER)))
    reports = spark_rows(got)
    run()
    assert spark_rows(reminders.reported_debts(spark, out)) == reports


def test_a_late_request_withdraws_a_report(spark, tmp_path):
    sold = dt.datetime(2024, 1, 1, 9)
    day = dt.timedelta(days=1)
    line = lambda i, who, at, paid, paid_at=None: (i, at, who, "Bolo", 1, D("2.00"), paid, paid_at, at)
    lines = [[line(1, "Ana", sold, False), line(2, "Bia", sold, True, sold + 30 * day), line(3, "Bia", sold, True, sold + 31 * day),
              line(4, "Rui", sold + 20 * day, False), line(5, "Rui", sold, None)], [line(6, "Eva", sold + 30 * day, True)], [line(7, "Eva", sold + 60 * day, True)]]
    requests = [(1, "ana", sold + 30 * day, "all")]  # just in time, but it arrives last
    picks, out = spark.createDataFrame([], SETTLE_PICKS), str(tmp_path / "out")
    seen = []
    for i, own in enumerate([*lines, requests]):
        name = "requests" if own is requests else "lines"
        spark.createDataFrame(own, SETTLE_REQUESTS if own is requests else LEDGER_LINES).coalesce(1).write.parquet(str(tmp_path / "new" / str(i)))
        for folder in ("lines", "requests"):
            (tmp_path / folder).mkdir(exist_ok=True)
        part = next((tmp_path / "new" / str(i)).glob("part-*"))
        arrive([str(part)], str(tmp_path / name))
        drain(reminders.run_overdue_debts(spark, str(tmp_path / "lines"), str(tmp_path / "requests"), picks, out))
        seen.append(sorted(r.sale_id for r in reminders.reported_debts(spark, out).collect()))
    assert seen == [[], [1, 3], [1, 3, 4], [3, 4]]
    log = reminders._log(spark, out, "reports").orderBy("batch_id", "sale_id").collect()
    assert [(r.sale_id, r.report) for r in log] == [(1, True), (3, True), (4, True), (1, False)]
