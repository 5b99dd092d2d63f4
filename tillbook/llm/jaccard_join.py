"""Documents that share most of their word n-grams, by counting overlaps in fragments.

The n-grams of all documents have one global order (by hash). Cutting it into
fragments cuts every document's sorted set into segments, and the size of a
pair's intersection is the sum of what its segments share in each fragment.

1. Documents with equal sets form a class; only one member goes on.
2. Classes that agree on the first n-grams (under shuffled orders) of at least
   one band become candidates of each other. A pair at the similarity limit is
   missed with a probability under 2e-10 at 0.8, and far less above.
3. Candidates reach each other's task with their whole sets. There the partial
   overlaps are counted fragment by fragment, summed per pair and compared with
   the limit in whole numbers. Large families are cut into blocks, and each
   pair of blocks is a task of its own.
4. Links join into components across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import connected_components, kept, labels_of, table, whole_groups
from tillbook.llm.shingles import shingle_sets, spread

BANDS, BAND_ROWS, MARKS = 32, 3, 64
#: Most members of a family that meet in one task.
BLOCK = 1000
#: Cells of a fragment's document-by-n-gram table.
CELLS = 4_000_000
_ORDERS = spread(BANDS * BAND_ROWS, 71)


def _firsts(grams: np.ndarray) -> np.ndarray:
    """The first n-gram of a set under each of the shuffled orders."""
    best = np.full(len(_ORDERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 2048):
        np.minimum(best, (grams[at:at + 2048, None] * _ORDERS).min(axis=0), out=best)
    return best


def _describe(words: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors = spread(BAND_ROWS, 43)
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at:at + 256]
            rows = []
            for doc, grams in zip(part["doc_id"], shingle_sets(part["text"].tolist(), words)):
                if len(grams):
                    first = _firsts(grams)
                    bands = (first.reshape(BANDS, BAND_ROWS) * factors).sum(axis=1, dtype=np.uint64)
                    rows.append((doc, len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                                 bands.view(np.int64), (first[:MARKS] >> np.uint64(40)).astype(np.uint8).tobytes()))
                else:
                    rows.append((doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "bands", "marks"])


def least_marks(percent: int) -> int:
    """In how many marks candidates must agree: so few that a pair at the limit is
    missed by them less often than by the bands, and than once in 10 ** 10."""
    alike, by_marks, least = percent / 100, 0.0, 0
    rare = min((1 - alike ** BAND_ROWS) ** BANDS, 1e-10)
    while (by_marks := by_marks + comb(MARKS, least) * alike ** least * (1 - alike) ** (MARKS - least)) < rare:
        least += 1
    return least


def _candidates(least: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that hold together the members of each band whose marks agree in ``least`` places."""
    for frame, bounds in whole_groups(batches, ["band"]):
        size = np.diff(bounds)
        head = np.repeat(bounds[:-1], size)
        rows = np.flatnonzero(np.repeat(size, size) > 1)
        if not len(rows):
            continue
        ids = frame["class_id"].to_numpy()
        marks = np.frombuffer(b"".join(frame["marks"].iloc[rows]), dtype=np.uint8).reshape(len(rows), -1)
        head = np.searchsorted(rows, head[rows])
        near = (marks == marks[head]).sum(axis=1) >= least
        found = [(ids[rows[near]], ids[rows[head[near]]])]
        for first in np.unique(head[~near]):  # members unlike the first may still be like each other
            group = np.flatnonzero(head == first)
            found += _spread_out(ids[rows[group]], marks[group], near[group], least)
        links = pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})
        yield links[links["a"] != links["b"]].drop_duplicates()


def _spread_out(ids: np.ndarray, marks: np.ndarray, near: np.ndarray, least: int) -> list[tuple]:
    """Go from member to member; each is compared only with those not reached yet."""
    found, front, left = [], np.flatnonzero(near), np.flatnonzero(~near)
    while len(left):
        if not len(front):
            front, left = left[:1], left[1:]
        at, front = front[0], front[1:]
        new = (marks[left] == marks[at]).sum(axis=1) >= least
        found.append((ids[left[new]], np.full(int(new.sum()), ids[at])))
        front, left = np.concatenate([front, left[new]]), left[~new]
    return found


def overlaps(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """Sizes of all intersections of a set of ``left`` with one of ``right`` (or of
    ``left``): partial counts per fragment of the n-gram order, summed per pair."""
    sets = left + (right or [])
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    shared = ~(new & np.concatenate([new[1:], [True]]))  # the rest is in one set only
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    others = slice(len(left), None) if right else slice(None)
    total = np.zeros((len(left), len(right or left)), dtype=np.int64)
    width = max(1, CELLS // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        cells = np.zeros((len(sets), int(column[hi - 1]) - start + 1), dtype=np.float32)
        cells[owner[lo:hi], column[lo:hi] - start] = 1
        total += np.rint(cells[:len(left)] @ cells[others].T).astype(np.int64)
    if not right:
        np.fill_diagonal(total, [len(s) for s in left])
    return total


def _links(words: int, percent: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, bounds in whole_groups(batches, ["family", "p", "q"]):
        for start, end in zip(bounds, bounds[1:]):
            yield _block_links(frame.iloc[start:end].drop_duplicates("class_id"), words, percent)


def _block_links(group: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Direct links between the members of two blocks, or within one, and for each
    member another one that it reaches by them."""
    ids, copies, block = (group[c].to_numpy() for c in ("class_id", "copies", "block"))
    sets = shingle_sets(group["text"].tolist(), words)
    size = np.array([len(s) for s in sets])
    p, q = group["p"].iat[0], group["q"].iat[0]
    first, second = np.flatnonzero(block == p), np.flatnonzero(block == q)
    count = np.zeros(len(ids), dtype=np.int64)
    if not len(first) or not len(second):
        return pd.DataFrame({"a": ids, "b": ids, "links": count})
    both = overlaps([sets[i] for i in first], [sets[i] for i in second] if p != q else None)
    near = 100 * both >= percent * (size[first][:, None] + size[second] - both)
    if p == q:
        np.fill_diagonal(near, False)
    else:
        count[second] = copies[first] @ near
    count[first] += near @ copies[second]
    i, j = near.nonzero()
    return pd.DataFrame({"a": ids, "b": ids[labels_of(len(ids), first[i], second[j])], "links": count})


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate classes of ``docs(doc_id, text)``.

    Two documents link when ``100 * |intersection| >= percent * |union|`` of
    their sets of distinct ``words``-word shingles. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable
    by links, itself included) and ``n_links`` (documents linked directly).

    A null text, or one without words, has no shingles and links with nothing.
    Fewer than ``words`` words count as one shingle. Rows repeated with the same
    ``doc_id`` and text give one row; rows with a null ``doc_id`` are left out.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    sets = kept(docs.mapInPandas(
        lambda batches: _describe(words, batches),
        "doc_id long, n_shingles long, same binary, bands array<long>, marks binary"))
    one = lambda c: F.first(c, ignorenulls=True).alias(c)
    classes = kept(sets.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("class_id"), F.count_distinct("doc_id").alias("copies"), one("bands"), one("marks")))
    least = least_marks(percent)
    bands = classes.select("class_id", "marks", F.posexplode("bands").alias("band_no", "band"))
    pairs = (bands.select(F.xxhash64("band_no", "band").alias("band"), "class_id", "marks")
             .repartition("band").sortWithinPartitions("band")
             .mapInPandas(lambda batches: _candidates(least, batches), "a long, b long"))
    families = kept(connected_components(pairs))
    texts = _family_texts(docs, classes, families)
    found = kept(texts.mapInPandas(lambda batches: _links(words, percent, batches), "a long, b long, links long"))
    parts = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = classes.select("same", "copies", F.col("class_id").alias("node")).join(
        parts.join(links, "node"), "node", "left")
    joined = joined.select("same", F.coalesce("component", "node").alias("component_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (sets.select("doc_id", "n_shingles", "same").distinct().join(joined, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def _family_texts(docs: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """The texts of each family's classes, once for every pair of blocks they belong to."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (families.join(sizes, "component").join(classes.select(F.col("class_id").alias("node"), "copies"), "node")
               .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "copies", "blocks",
                       F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("other")
    texts = docs.join(members, "doc_id")
    return (texts.select("family", "copies", "block", "text", F.col("doc_id").alias("class_id"), meets)
            .select("*", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q")).drop("other")
            .repartition("family", "p", "q").sortWithinPartitions("family", "p", "q"))


def ngram_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another almost word for word? Three-word shingles, similarity 0.9."""
    return jaccard_classes(table(spark, data_dir, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links")
