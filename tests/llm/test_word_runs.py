"""Runs of repeated words against a search that tries every period. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from tillbook.llm.word_runs import run_digests, runs_of, word_runs


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(least, 2 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcde"])
def test_all_runs_are_found(letters):
    pick = random.Random(len(letters))
    for _ in range(400):
        words = pick.choices(letters, k=pick.randrange(36))
        for least in (2, 12):
            assert runs_of(words, least) == every_run(words, least)


def test_texts_with_odd_rows(spark):
    pick = random.Random(5)
    verse = "the tide comes in and then it all goes out again".split()
    texts = {1: None, 2: "", 3: " \t\n", 4: "one two three", 5: " ".join(verse * 3), 6: " ".join(["x", *verse, *verse[:4], "y"]),
             7: "  ".join(["ha"] * 14), 8: " ".join(["a"] * 11), 9: "\n".join(pick.choices("ab", k=900)), 10: "no " * 30_000}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(5, texts[5], "x", 1), (None, texts[8], "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = word_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    for i, text in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        expected = every_run(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == expected
        gone = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    digest = {r.doc_id: r for r in run_digests(found).collect()}
    assert digest[5].n_runs == 1 and (digest[5].start, digest[5].length, digest[5].period, digest[5].exponent_milli) == (0, 33, 11, 3000)
    assert digest[1].n_runs == 0 and digest[1].start is None and digest[1].runs_sha256 == digest[4].runs_sha256


def test_no_texts(spark):
    assert word_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
