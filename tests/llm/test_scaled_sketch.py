"""Fingerprints against exact shingle sets. All texts are made up."""

from __future__ import annotations

import random

import pytest

from tillbook.llm.scaled_sketch import LEAST, as_text, containment, likeness, merged, with_fingerprint


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    pick = random.Random(2)
    write = lambda n: " ".join(str(pick.randrange(5000)) for _ in range(n))
    long = write(40_000)
    texts = [(None, ""), (None, "a b"), ("", None), ("a b", "A  B"), ("a b", "a c"), ("one two three four five six", "one two three four five"),
             (long, " ".join(long.split()[:2000])), (long, long), (long, write(3000)), (write(30), write(30))]
    base = write(60)
    texts += [(base, base + " " + write(n)) for n in (1, 10, 300, 3000)]
    df = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(texts)], "i long, a string, b string, doc_id string")
    prints = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb")
    rows = prints.select("*", likeness("fa", "fb").alias("like"), containment("fa", "fb").alias("in_b"), containment("fb", "fa").alias("in_a"),
                         merged("fa", "fb").alias("both"), as_text("fa").alias("text")).orderBy("i").collect()
    return texts, rows


def test_likeness_and_containment(pairs):
    for (a, b), row in zip(*pairs):
        one, two = shingles(a), shingles(b)
        small = len(one) < LEAST and len(two) < LEAST
        near = 1e-9 if small else 0.12
        assert row.like == pytest.approx(len(one & two) / len(one | two) if one | two else 1, abs=near)
        assert row.in_b is None if not one else row.in_b == pytest.approx(len(one & two) / len(one), abs=near)
    assert pairs[1][7].like == 1 and pairs[1][8].like == 0
    part = pairs[1][6]  # a twentieth of a long text
    assert part.in_a == 1 and part.like == pytest.approx(0.05, abs=0.02)


def test_text_form_and_order(pairs):
    for row in pairs[1]:
        assert row.fa == sorted(set(row.fa)) and row.text == "".join(f"{h:012x}" for h in row.fa)


def test_merged_fingerprint_is_that_of_the_union(pairs):
    for row in pairs[1]:
        union = sorted(set(row.fa) | set(row.fb))
        low = [h for h in union if h < 1 << 44]
        assert row.both == (low if len(low) >= LEAST else union[:LEAST])
    whole = pairs[1][6]
    assert whole.both == whole.fa  # the part adds nothing


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("a b", 1, 2, "x")], "text string, _words int, ____words int, f string")
    assert tuple(with_fingerprint(docs, "text", "f").select("text", "_words", "____words").first()) == ("a b", 1, 2)


def test_no_texts(spark):
    assert with_fingerprint(spark.createDataFrame([], "text string"), "text", "f").count() == 0
