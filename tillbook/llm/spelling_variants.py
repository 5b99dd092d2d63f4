"""Words that differ from a more common one by a single letter.

A single edit changes the counts of at most two letters by one each. So words are compared
as vectors of letter counts: for a block of words, one matrix product gives the squared
distances of all pairs, and only pairs of equal or adjacent length at a squared distance of
1 or 2 are checked letter by letter.

Blocks are kept small without losing a pair: letters are dealt into four sets, and an edit
leaves at least two sets untouched. Words therefore meet in a block for each two sets, with
the words that have the same letters from these sets. Blocks of more than ``BLOCK`` words
are cut, and each two parts are a block of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import kept, whole_groups
from tillbook.llm.shingles import spread

LETTERS = "A-Za-zÀ-ÿ"
#: Letters by how common they are, dealt out in turn; others go by their code point.
COMMON = "etaoinsrhldcumfpgwybvkxjqz"
SETS = 4
PAIRS = list(combinations(range(SETS), 2))
BLOCK = 2000
#: Words whose letters are held as numbers at a time, and letters compared at a time.
WORDS, CELLS = 20_000, 4_000_000


def letter_runs(text: str) -> Column:
    """The words of a text, runs of letters with A-Z lower-cased, as an array."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"([{LETTERS}]+)"), 1)


def common_words(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``(word, n)`` for the distinct words of ``words(word)`` that have at least so many
    letters and occur at least so many times."""
    return (words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= times))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts and how long it is."""
    size = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, np.cumsum(size) - size, size


def _set_of(codes: np.ndarray) -> np.ndarray:
    sets = codes.astype(np.int64) % SETS
    for i, letter in enumerate(COMMON):
        sets[codes == ord(letter)] = i % SETS
    return sets


def _block_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word with the keys of its blocks: a hash of its letters from each two sets."""
    factors = spread(len(PAIRS), 91)
    for batch in batches:
        if batch.empty:
            continue
        codes, start, size = _codes(batch["word"].tolist())
        value = spread(1, 3)[0] * (codes.astype(np.uint64) + np.uint64(1))
        value ^= value >> np.uint64(29)
        value *= spread(1, 7)[0]
        value ^= value >> np.uint64(32)
        sets = _set_of(codes)
        totals = [np.concatenate([[np.uint64(0)], np.cumsum(np.where(sets == s, value, np.uint64(0)))]) for s in range(SETS)]
        sums = [total[start + size] - total[start] for total in totals]
        for (i, j), factor in zip(PAIRS, factors):
            key = (sums[i] * factor) ^ (sums[j] + factor)
            yield pd.DataFrame({"block": key.view(np.int64), "word": batch["word"].to_numpy()})


def one_edit(codes: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words ``a[i]``, ``b[i]`` differ by one letter put in, left out or
    replaced. ``b[i]`` is as long as ``a[i]`` or one letter longer."""
    good = np.zeros(len(a), dtype=bool)
    kinds = size[a] * 2 + size[b] - size[a]
    for kind in np.unique(kinds).tolist():
        length, longer = divmod(kind, 2)
        of_kind, place = np.flatnonzero(kinds == kind), np.arange(length)
        for some in np.array_split(of_kind, len(of_kind) * length // CELLS + 1):
            left, right = start[a[some]][:, None] + place, start[b[some]][:, None] + place
            same = codes[left] == codes[right]
            if longer:  # equal up to some place, and from there on one letter apart
                before = np.logical_and.accumulate(same, axis=1).sum(axis=1)
                after = np.logical_and.accumulate((codes[left] == codes[right + 1])[:, ::-1], axis=1).sum(axis=1)
                good[some] = before + after >= length
            else:
                good[some] = same.sum(axis=1) == length - 1
    return good


def _near_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, bounds in whole_groups(batches, ["block", "p", "q"]):
        cut = 0
        for end in range(1, len(bounds)):  # some whole blocks at a time
            if end == len(bounds) - 1 or bounds[end + 1] - bounds[cut] > WORDS:
                yield _pairs_in(frame.iloc[bounds[cut]:bounds[end]], bounds[cut:end + 1] - bounds[cut])
                cut = end


def _pairs_in(frame: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
    words, part = frame["word"].to_numpy(), frame["part"].to_numpy()
    codes, start, size = _codes(words.tolist())
    letters, column = np.unique(codes, return_inverse=True)
    first, second = [], []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo < 2:
            continue
        own = slice(int(start[lo]), int(start[hi - 1] + size[hi - 1]))
        used, place = np.unique(column[own], return_inverse=True)
        counts = np.zeros((hi - lo, len(used)), dtype=np.float64)
        np.add.at(counts, (np.repeat(np.arange(hi - lo), size[lo:hi]), place), 1)
        left, right = _sides(part[lo:hi], frame["p"].iat[lo], frame["q"].iat[lo])
        square, length = (counts * counts).sum(axis=1), size[lo:hi]
        gram = counts[left] @ counts[right].T
        distance = square[left][:, None] + square[right] - 2 * gram
        ahead = length[right] - length[left][:, None]
        near = (distance > 0) & (distance <= 2) & (np.abs(ahead) <= 1)
        if left is right:
            near &= (ahead > 0) | (ahead == 0) & (left[:, None] < right)
        i, j = near.nonzero()
        first.append(left[i] + lo)
        second.append(right[j] + lo)
    if not first:
        return pd.DataFrame({"a": [], "b": []}, dtype=object)
    a, b = np.concatenate(first), np.concatenate(second)
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    good = one_edit(codes, start, size, a, b)
    return pd.DataFrame({"a": words[a[good]], "b": words[b[good]]})


def _sides(part: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    if p == q:
        every = np.arange(len(part))
        return every, every
    return np.flatnonzero(part == p), np.flatnonzero(part == q)


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)`` for each two of the distinct ``words(word)`` that are one edit apart, both ways round."""
    keyed = kept(words.select("word").mapInPandas(_block_keys, "block long, word string"))
    sizes = (keyed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
             .select("block", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = (keyed.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
             .select("block", "word", "part", other)
             .select("block", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "word"))
    pairs = (dealt.repartition("block", "p", "q").sortWithinPartitions("block", "p", "q")
             .mapInPandas(_near_pairs, "a string, b string"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select("pair.*").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms(word, form)`` lead in the end. They must
    not lead in a circle. Each round doubles the number of links followed."""
    links = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = kept(links.join(ahead, "root", "left"))
        links = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """For each row of ``words(word, n)``, distinct words with their number of occurrences,
    the more common word that it may be a variant of.

    ``form`` is the word one edit away with the largest ``n`` (ties: the first in code-point
    order), if that is at least ``factor`` times the word's own; ``form_n`` is its number.
    ``root`` follows forms to the last one and is the word itself if it has none. ``n_near``
    counts the words one edit away. Null words are left out; an empty word is near to words of
    one letter. Other columns are ignored.
    """
    words = kept(words.where("word IS NOT NULL").select("word", "n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("b").alias("word")))
    near = (near_words(words).join(words.select(F.col("word").alias("b"), "n"), "b")
            .groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best")))
    common = -F.col("best.rank") >= factor * F.col("n")
    found = kept(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = with_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
