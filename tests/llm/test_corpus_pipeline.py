"""The whole pipeline on odd documents. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from tillbook.llm.byte_pairs import BytePairs
from tillbook.llm.packing import SIZE, default_ranks

WORDS = "the shop sold nine red apples and two pears to ana before noon on a rainy day in march while it was cold".split()


def test_odd_documents_through_all_stages(spark, tmp_path):
    pick = random.Random(8)
    write = lambda n: " ".join(pick.choices(WORDS, k=n)) + "."
    good = [write(pick.randrange(40, 90)) for _ in range(160)]
    bad = ["$$$ " * pick.randrange(40, 90) + "BUY NOW" for _ in range(160)]
    near = write(300)
    extra = [(900, near), (901, near + " really"), (902, near), (903, f"{write(50)} Write to made.up@example.org today."), (None, write(60)),
             (904, None), (905, ""), (906, write(5000)), (907, None)]
    rows = [*enumerate(good + bad), *extra, extra[0], extra[3]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row string, document int, content string"
    spark.createDataFrame([(i, t, None, "s", None, "r", 1, None) for i, t in rows], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 160)) for i in range(320)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    with open(default_ranks(), "rb") as file:
        encoder = BytePairs(file.read())
    texts: dict = {}
    for row in sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        texts.setdefault(row.doc_id, []).append(np.frombuffer(row.ids, dtype="<u4"))
    kept = {i: np.concatenate(parts)[:-1].tolist() for i, parts in texts.items()}
    assert set(range(160)) <= set(kept) and not set(range(160, 320)) & set(kept)
    empty = {904, 905, 907}  # the classifier decides whether they stay
    assert {900, 903, None, 906} == set(kept) - set(range(160)) - empty
    assert all(kept[i] == [] for i in empty & set(kept))
    assert sum(r.doc_id == 900 for r in packed) == sum(r.doc_id == 903 for r in packed) == 1
    assert kept[5] == list(encoder.encode(good[5]))
    assert kept[903] == list(encoder.encode(extra[3][1].replace("made.up@example.org", "<email>")))
    assert len(kept[906]) > SIZE and kept[906] == list(encoder.encode(extra[7][1]))
    places: dict = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= SIZE


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
