"""Operators on pages, conversations and embeddings against brute-force versions."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillbook.llm.chat_windows import chat_windows, conversation_digests, read_turns
from tillbook.llm.frames import connected_components
from tillbook.llm.hilbert_search import hilbert_keys, nearest_neighbours
from tillbook.llm.small_world import SmallWorld
from tillbook.llm.url_rules import RULES, judge_urls
from tillbook.llm.vector_dedup import _shard_links, linked_vectors
from tillbook.llm.web_archive import read_archives, read_records, warc_record, write_archives
from tillbook.session import new_output_dir


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (300, None)]
    rows = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert {rows[i] for i in range(51)} == {0} and {rows[i] for i in range(100, 140)} == {100} and rows[200] == 200


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/", big, "x"), (5, None, big, "x"), (3, "http://a/\r\nb", big, "x"), (4, "u", None, None), (6, "u", "small", None),
             (7, "u", "small", None), (8, "u", "y" * 3_000_000, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, record_type string")
    rows = {r.page_id: r for r in read_archives(write_archives(table, new_output_dir(spark, "archives"))).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 5, 3: 5, 4: None, 5: None, 6: None, 7: None, 8: None}
    assert all(r.payload_digest == hashlib.sha1((html or "").encode()).hexdigest() for i, _, html, _ in pages for r in [rows[i]])
    assert all(r.intact and r.payload_bytes == len((html or "").encode()) for i, _, html, _ in pages for r in [rows[i]])
    assert all(r.payload.decode() == (html or "") for i, _, html, _ in pages for r in [rows[i]] if r.record_type == "response")
    assert read_archives(write_archives(table.limit(0), new_output_dir(spark, "archives"))).count() == 0


def test_every_archive_has_a_reader_of_its_own(spark):
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "repeat('x', 2000) || id AS html").repartition(6)
    archives = write_archives(pages, new_output_dir(spark, "archives"))
    tasks = read_archives(archives).groupBy(F.spark_partition_id()).count().count()
    assert archives.count() > 1 and tasks == archives.where("records > 0").count()


def test_broken_archives_are_noticed():
    record = warc_record(1, "u", b"payload" * 500, None, "1970-01-01T00:00:00Z")
    assert [f["warc-record-id"] for f, _ in read_records(io.BytesIO(record * 3))] == ["<urn:page:1>"] * 3
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record[:-20])))


# Made-up chat turns, some of which imitate the template.
TURNS = [(1, 0, "system", "be <|end|> brief"), *((1, t, "user" if t % 2 else "assistant", f"turn {t} \\ <|text|> " + "w " * 40) for t in range(1, 30)),
         (2, 0, None, None), (2, None, "assistant", "last"), (2, 1, "assistant", "<"), (2, 1, "assistant", "<"), (3, 0, "system", "alone"),
         (4, 0, "user", "long " * 900), (4, 1, "assistant", "ok\\"), (None, 0, "user", "nobody's")]


def test_windows_hold_every_turn_once_and_keep_the_budget(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, window string")
    rows = chat_windows(turns, budget=300, history=100).withColumn("turns", read_turns("text")).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3, 4):
        own = [r for r in rows if r.conv_id == conv]
        want = sorted(((t is None, t or 0, role or "", text or "") for c, t, role, text in TURNS if c == conv))
        assert [tuple(t) for r in own for t in r.turns[r.repeated:]] == [w[2:] for w in want]
        assert len({r.window for r in own}) == len(own)
        learned = [r.text[s.start:s.end] for r in own for s in r.loss]
        assert len(learned) == sum(w[2] == "assistant" for w in want)
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 3 and all(r.turns[0].text == "be <|end|> brief" for r in first)
    assert all(len(r.turns) * 44 < 400 for r in first) and any(r.repeated > 1 for r in first)
    digests = {r.conv_id: r for r in conversation_digests(chat_windows(turns)).collect()}
    assert digests[2].loss_chars == 6 and digests[2].n_turns == 4 and set(digests) == {1, 2, 3, 4}
    assert chat_windows(turns.limit(0)).count() == 0


def test_repeated_turns_fit_beside_long_ones_and_come_from_several_spans(spark):
    sizes = [200, 900, 30, 30, 180, 30, 500]
    turns = spark.createDataFrame([(1, i, "user", "w " * (n - 4)) for i, n in enumerate(sizes)], "conv_id long, turn long, role string, text string")
    rows = chat_windows(turns, budget=1024, history=256).withColumn("turns", read_turns("text")).orderBy("window").collect()
    words = [[len(t.text.split()) + 4 for t in r.turns] for r in rows]
    assert all(sum(own) <= 1024 for own in words) and [n for own, r in zip(words, rows) for n in own[r.repeated:]] == sizes
    starts = [0, *np.cumsum([sum(own[r.repeated:]) for own, r in zip(words, rows)])]
    for own, r, start in zip(words, rows, starts):  # as much history as fits, whatever spans it was in
        before = sizes[:int(np.searchsorted(np.cumsum(sizes), start, side="right"))][::-1]
        room = min(256, 1024 - sum(own[r.repeated:]))
        assert r.repeated == int((np.cumsum(before) <= room).sum()) if before else r.repeated == 0


def test_a_host_alone_is_a_rule(spark):
    pages = spark.createDataFrame([("http://bad.example/x",), ("http://a.bad.example",), ("http://notbad.example/",), ("http://bad.example/ok/1",)], "url string")
    rules = spark.createDataFrame([("block", "bad.example"), ("allow", "bad.example/ok/"), ("block", None), ("block", "")], "action string, rule string")
    assert [r.verdict for r in judge_urls(pages, rules).orderBy("url").collect()] == ["block", "allow", "block", "allow"]


def test_rules_match_a_plain_reading(spark):
    urls = ["http://A.example.org/es/x?q", "http://example.org/en/12#a", "https://org/", "x://badexample.org/es/", "http://org", "http://a.com/fr/",
            "http://a.com/de/1", "http://fr.com/", None, "example.org/es/", "http://x.net/" + "a" * 10_000, "a://b://c.org/", "http://?/", ""]
    rules = spark.createDataFrame(RULES, "action string, rule string")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert rows == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: ("org/", "allow"), 4: (None, "allow"),
                    5: ("com/fr/", "allow"), 6: ("com/de/", "block"), **{i: (None, "allow") for i in range(7, 14)}}
    assert judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_the_cascade_is_exact_for_many_rules(spark):
    hosts = [f"h{i}.example.net" for i in range(4000)]
    pages = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    rules = spark.createDataFrame([("block", f"{h}/") for h in hosts[::3]], "action string, rule string")
    blocked = {r.host for r in judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == set(hosts[::3])


def vectors(n, seed=4):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 16))
    points[n // 2:] = points[rng.integers(0, 20, n - n // 2)] + rng.normal(size=(n - n // 2, 16)) * 0.15
    rows = [(i, p.tolist(), i % 2 if i % 50 else None) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0], []]
    return points, rows + [(n + i, v, 0) for i, v in enumerate(odd)]


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    points, rows = vectors(1500)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "vec_id % 20 = 0 AS is_query")
    found = nearest_neighbours(table.union(table.limit(5)), k=10).toPandas()
    near = points[::20] @ points.T
    near[np.arange(len(near)), np.arange(0, 1500, 20)] = -np.inf
    least = np.sort(near, axis=1)[:, -10]
    assert len(found) == 10 * len(near) and (found["score"] >= least[found["query_id"] // 20] - 1e-9).mean() >= 0.9
    assert found["score"].to_numpy() == pytest.approx(near[found["query_id"] // 20, found["vec_id"]])
    few = nearest_neighbours(table.where("vec_id < 3"), k=10).collect()
    assert [(r.query_id, r["rank"]) for r in few] == [(0, 1), (0, 2)]
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.1], "a"), (3, [1.0, 0.0, 0.0], "a"), (4, [3.0, 0.0, 0.1], "a"), (5, [1.0, 0.0, 0.0, 0.0], "a"), (6, [0.0, 1.0, 0.0], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert {r.vec_id: r.component_id for r in linked_vectors(table).collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    found = nearest_neighbours(table.selectExpr("*", "vec_id IN (1, 3, 5) AS is_query"), k=5)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [(1, 1, 2), (3, 1, 4), (3, 2, 6)]


@pytest.mark.parametrize("shard", [4096, 300])
def test_vector_links_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr("tillbook.llm.vector_dedup.SHARD", shard)
    points, rows = vectors(2400)
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).toPandas().set_index("vec_id")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.array([r[2] if r[2] is not None else -1 - r[0] for r in rows[:2400]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert len(found) == len(rows) and (found["n_links"].iloc[2400:] == 0).all()
    got = found.sort_index()["n_links"].to_numpy()[:2400]
    assert got.sum() >= 0.99 * near.sum() and (got <= near.sum(axis=1)).all() and near.sum() > 10_000
    assert (found["kept"] == (found.index == found["component_id"])).all()


class ShortSighted(SmallWorld):
    """With a narrow beam it finds only the links of large groups."""

    def within(self, queries, least, beam):
        i, j = super().within(queries, least, len(self.x))
        seen = (np.bincount(i, minlength=len(queries)) > 100)[i] | (beam >= 128)
        return i[seen], j[seen]


@pytest.mark.parametrize("copies, pairs", [(0, 1), (700, 3), (700, 300)])
def test_rare_links_are_found_beside_large_groups_and_among_many_strangers(monkeypatch, copies, pairs):
    monkeypatch.setattr("tillbook.llm.vector_dedup.SmallWorld", ShortSighted)
    points = np.random.default_rng(8).normal(size=(2100, 32))
    points[:copies] = points[0]
    points[2000 - pairs:2000] = points[1000:1000 + pairs]
    shard, turn = (0, 0) if copies else (np.where(np.arange(2100) < 1400, 0, 8), 1)
    frame = pd.DataFrame({"label": "a", "vec_id": np.arange(2100), "embedding": list(points), "shard": shard, "graph": 0, "turn": turn})
    found = pd.concat(_shard_links(0.93, iter([frame]))).set_index("a")["links"]
    assert len(found) == copies + 2 * pairs and (found.loc[copies:] == 1).all()
