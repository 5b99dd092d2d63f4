"""Spelling variants against a comparison of all words. All words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillbook.llm import spelling_variants as variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return out


@pytest.mark.parametrize("block", [variants.BLOCK, 3])
def test_forms_roots_and_near_words(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK", block)  # small blocks are cut into parts
    pick = random.Random(4)
    counts = {"".join(pick.choices("abcé", k=pick.randrange(1, 7))): pick.choice([1, 2, 4, 8, 16]) for _ in range(350)}
    counts |= {"": 3, "x" * 3000: 9, "x" * 2999 + "y": 3, "x" * 3001: 40, "a😀c": 2, "a😀😀c": 4}
    rows = [(w, n, "z") for w, n in counts.items()] + [(None, 5, "z")]
    got = variants.spelling_variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == expected(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Águas ÁGUAS do Moinho, moinho-MOINHO 3moinho",), (None,), ("",), ("12 !",)], "text string")
    words = docs.select(F.explode(variants.letter_runs("text")).alias("word"))
    assert sorted(r.word for r in words.collect()) == sorted(["Águas", "Águas", "do"] + ["moinho"] * 4)
    assert [tuple(r) for r in variants.common_words(words).collect()] == [("moinho", 4)]


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
