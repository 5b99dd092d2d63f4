"""Operators on texts against brute-force versions, over small rows made up here."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations
from math import comb

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import near_duplicates, personal_data
from tillbook.llm.jaccard_join import BAND_ROWS, BANDS, MARKS, jaccard_classes, least_marks
from tillbook.llm.packing import default_ranks, pack, plan_slots, token_pieces
from tillbook.llm.personal_data import masked_documents, passes_luhn, personal_spans
from tillbook.llm.piece_lattice import Lattice, decode_ids, encode_texts
from tillbook.llm.quality import distinct_share, good_documents, quality_scores, text_traits
from tillbook.llm.shingles import WINDOW, shingle_sets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
WORDS = "the shop sold nine red apples and two pears to ana before noon on a rainy day in march".split()


def documents(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, None, "s", None, "clash") for i, t in enumerate(texts)], schema)


def variants(seed=1, families=12):
    rng = np.random.default_rng(seed)
    texts = [None, "", " \n", "one", "ONE", "two words", "x" * 50_000]
    for _ in range(families):
        base = rng.choice(WORDS, 60).tolist()
        texts += [" ".join(base), " ".join(base).upper()]
        for changes in (1, 2, 3, 5):
            own = list(base)
            for at in rng.integers(0, 60, changes):
                own[at] = f"w{rng.integers(1000)}"
            texts.append("\t".join(own))
    return texts


def links_by_hand(texts, words, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    component, links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    return {i: (len(s), c, n) for i, (s, c, n) in enumerate(zip(sets, component, links))}


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1000), (5, 80, 1000), (3, 80, 2)])
def test_jaccard_classes_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr("tillbook.llm.jaccard_join.BLOCK", block)
    texts = variants()
    rows = jaccard_classes(documents(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == links_by_hand(texts, words, percent)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_marks_miss_fewer_pairs_than_bands(percent):
    p, least = percent / 100, least_marks(percent)
    assert 0 < least and sum(comb(MARKS, k) * p ** k * (1 - p) ** (MARKS - k) for k in range(least)) < min(1e-10, (1 - p ** BAND_ROWS) ** BANDS)


def test_jaccard_classes_of_repeated_rows_and_of_none(spark):
    docs = documents(spark, ["a b c d", "a b c d", "z"])
    rows = jaccard_classes(docs.union(docs), 3, 90)
    assert sorted(map(tuple, rows.collect())) == [(0, 2, 0, 1), (1, 2, 0, 1), (2, 1, 2, 0)]
    assert jaccard_classes(docs.limit(0)).count() == 0


def test_shingles_do_not_depend_on_where_texts_are_cut():
    long = " ".join(f"w{i}" for i in range(WINDOW // 5))
    alone, among = shingle_sets([long], 3)[0], shingle_sets(["x y z", long, "y"], 3)[1]
    assert len(alone) == len(long.split()) - 2 and (alone == among).all()


def test_plan_is_tight_and_independent_of_the_number_of_pieces():
    counts = {2048: 10**9, 1500: 10**8, 500: 10**8, 48: 10**8, 1: 5}
    plan = plan_slots(counts, 2048)
    assert len(plan) < 20
    assert sum(end - start for _, start, end, *_ in plan) == sum(counts.values())
    assert max(first + (end - start) // each for _, start, end, each, first, _ in plan) <= 10**9 + 10**8 + 1


def test_packed_pieces_are_whole_documents_without_gaps(spark):
    texts = [None, "", "one two", "a  b\n\nc \t d", "<|endoftext|> ok", "é 漢字 🙂", "long " * 700, "one two", *variants(families=3)]
    docs = documents(spark, texts)
    placed = pack(token_pieces(docs, default_ranks(), size=300), size=300).toPandas()
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    for doc, own in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*exact.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert (own["length"].iloc[1:] == 300).all() and (own["start"] == own["length"].cumsum() - own["length"]).all()
    assert set(placed["doc_id"]) == set(range(len(texts)))
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 300
    assert placed["sequence_id"].nunique() <= -(-placed["length"].sum() // 300) + 1
    assert pack(token_pieces(docs.limit(0), default_ranks())).count() == 0


# Made up: no address, number or card below belongs to anyone.
PERSONAL = [
    "mail ana.b+c@mail.example.com, or x@y.z.", "a@b@c.example.org @ @x", "card 4111 1111 1111 1111 and 4111111111111112",
    "host 10.0.0.255 not 10.0.0.256 nor 1.2.3.4.5", "+1 (234) 555-0199 190.1.2.3", "+123", None, "", "7" * 30_000, "a" * 30_000 + "@x.org",
    "1-2-3-4-5-6-7-8-9-0-1-2-3-4-5", "tel. 0171 5550 1234",
]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_by_hand(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text if text and len(text) < 10_000 else ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_base_spans_match_whole_patterns(spark):
    rows = {r.doc_id: r.spans for r in personal_spans(documents(spark, PERSONAL)).collect()}
    for doc, text in enumerate(PERSONAL):
        if text is None or len(text) < 10_000:
            assert [(s.kind, s.start, s.end) for s in rows[doc] if s.base] == list(base_by_hand(text))
    assert [(s.kind, s.end) for s in rows[9]] == [("email", 30_006)] and rows[8] == []


def test_learned_labelers_add_only_likely_spans(spark):
    texts = [f"call +1 (234) 555-{i:04}" for i in range(200)] + [f"isbn {4111111111111112 + 10 * i}" for i in range(200)]
    texts += [f"phone: +1 (234) 555-{i:04} 190.1.2.{i}" for i in range(20)]
    rows = {r.doc_id: r.spans for r in personal_spans(documents(spark, texts)).collect()}
    assert all(len(rows[i]) == 1 for i in range(200))
    assert not any(s for i in range(200, 400) for s in rows[i] if not s.base)
    assert all(any(s.kind == "phone" for s in rows[i]) for i in range(400, 420))


def test_masking_keeps_rows_and_columns(spark):
    docs = documents(spark, PERSONAL)
    masked = masked_documents(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.schema == docs.schema and len(texts) == len(PERSONAL)
    assert texts[0] == "mail <email>, or <email>." and texts[6] is None and texts[5] == "+123"


def test_quality_on_held_out_labels(spark):
    rng = np.random.default_rng(2)
    good = [" ".join(rng.choice(WORDS, 30)) + "." for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choice(WORDS, 30)) for _ in range(100)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(1, None), (None, 1), (0, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r.keep for r in quality_scores(docs, labels).collect()}
    assert len(rows) == 402
    assert np.mean([rows[i] == (i < 300) for i in range(1, 400, 2)]) > 0.97
    assert good_documents(docs, labels).columns == docs.columns
    assert good_documents(docs, labels.limit(0)).count() == 402
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_texts_that_look_alike_are_told_apart_by_their_words(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(w if i % 2 else w[::-1] for w in rng.choice(WORDS, 60)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    rows = {r.doc_id: r.content_score > 0 for r in quality_scores(documents(spark, texts), labels).collect()}
    assert np.mean([rows[i] == bool(i % 2) for i in range(200, 400)]) > 0.95


def test_stages_treat_rows_with_null_and_repeated_ids_like_others(spark):
    rng = np.random.default_rng(6)
    named = " ".join(rng.choice(WORDS, 40))
    other = " ".join(rng.choice(WORDS, 40))
    mail = "write to a.b@example.org"  # made up
    rows = [(None, named), (3, named), (3, named), (2, named + " x"), (None, other), (None, other), (5, other[::-1]), (5, mail), (5, mail),
            (None, mail + " now please"), (7, None), (7, None), (8, None), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates(spark, docs, "").collect()
    want = [(2, named + " x"), (None, other), (5, other[::-1]), (5, mail), (None, mail + " now please"), (7, None), (8, None), (None, ""), (None, "")]
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, want))
    masked = personal_data(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, masked))) == sorted(repr((i, t and t.replace("a.b@example.org", "<email>"))) for i, t in rows)


def test_rejected_documents_go_whatever_their_id(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(w if i < 150 else w.upper() + "!!" for w in rng.choice(WORDS, 30)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(299)], "doc_id long, quality int")
    docs = documents(spark, texts).selectExpr("nullif(doc_id, 299) AS doc_id", "text")
    left = good_documents(docs.union(docs), labels).collect()
    assert len(left) == 300 and all(r.doc_id is not None and r.doc_id < 150 for r in left)


def test_repetition_counts_wherever_it_stands():
    words = np.random.default_rng(5).integers(0, 300, 731)
    for n in (1, 2, 199, 200, 201, 731):
        stretches = [words[i:i + 200] for i in range(max(1, n - 199))] if n >= 200 else [words[:n]]
        assert distinct_share(words[:n]) == pytest.approx(np.mean([len(set(s.tolist())) / len(s) for s in stretches]))
    start = [f"w{i}" for i in range(200)]
    varied, stuck = text_traits([" ".join([*start, *(f"v{i}" for i in range(600))]), " ".join([*start, *["buy", "it", "now"] * 200])])[:, -3]
    assert varied == 1 and stuck < 0.5


def test_pieces_equal_the_library_and_decode_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["One shop, two shops.\nThree", "a  b ", " c", "x" * 3000, "漢字 🙂 \x00é ▁", "", None, *variants(families=2)]
    encoded = encode_texts(documents(spark, texts), path)
    assert {r.doc_id: r.text for r in decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    library = SentencePieceProcessor(model_file=path)
    ids = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in encoded.collect()}
    plain = [i for i, t in enumerate(texts) if t and "▁" not in t and "\x00" not in t]
    assert [ids[i] for i in plain] == library.encode([texts[i] for i in plain])


def test_long_texts_without_blanks_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        lattice = Lattice(file.read())
    draw, library = np.random.default_rng(9), SentencePieceProcessor(model_file=path)
    alphabets = [[chr(c) for c in range(0x4E00, 0x4F00)], list("aeinrst"), ["shop", "ing", "ção", "Über", "🙂", "x" * 70], ["=", "-", "=="]]
    for alphabet in alphabets:
        for size in (60, 70, 5000):
            text = "".join(draw.choice(alphabet, size))
            ids = lattice.encode([f"a {text} b"])[0]
            assert ids.tolist() == library.encode(f"a {text} b")
            assert lattice.decode(ids) == f"a {text} b"


def test_best_path_has_the_highest_total_score():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        lattice = Lattice(file.read())
    scores = dict(zip(lattice.ids.tolist(), (-np.random.default_rng(3).exponential(5, len(lattice.ids))).tolist()))
    lattice.scores, lattice.merges = np.array([scores[i] for i in lattice.ids.tolist()]), False
    pieces = {text.decode(): scores[i] for i, text in lattice.texts.items() if i in scores and text.isascii()}

    def best(word):
        total = [0.0]
        for end in range(1, len(word) + 1):
            total.append(max(total[i] + pieces.get(word[i:end], -np.inf) for i in range(end)))
        return total[-1]

    for word in WORDS:
        found = np.frombuffer(lattice.encode([word])[0].tobytes(), dtype="<u4").tolist()
        assert sum(scores[i] for i in found) == pytest.approx(best(" " + word))


def test_white_space_and_ascii_case_do_not_count():
    assert zlib.crc32(b"".join(s.tobytes() for s in shingle_sets(["a b c d", "A B"], 3))) == zlib.crc32(
        b"".join(s.tobytes() for s in shingle_sets(["A\tb\nC  D ", " a b "], 3)))
