"""Stretches of a text that repeat themselves, found word by word with a suffix automaton.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal) that
is at least two periods long and that no neighbouring word continues.

The automaton of a text has a state for every set of word sequences that end at the same
places, and a tree that leads from each state to its next shorter ending. Words are then
appended one after the other. The path from the state of the text so far to the root holds
all its endings, and each part of the path remembers where its sequences ended last. If
an ending of length ``l`` was last seen ``p`` words ago and ``p <= l``, the last ``l + p``
words have period ``p``: a square that belongs to a run. The whole path then takes the new
end. As in link-cut trees, that recolours few parts of a path on average: the tree is cut
into heavy chains, and each chain keeps the parts of one colour on a stack.

Only stretches that can hold a run get an automaton: in a run of 12 or more words, every
word lies in a sequence of six that occurs twice in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.shingles import spread, word_hashes

#: Fewest words of a run, and the length of the sequences that must occur twice.
LEAST, GRAM = 12, 6
#: Texts looked at together.
TEXTS = 200
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """For each state the length of its longest sequence and the state of its next shorter
    ending; and the state of each beginning of ``words``."""
    steps, length, link, whole = [{}], [0], [-1], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            found = steps[at][word]
            if length[found] != length[at] + 1:  # only its shorter sequences also end here
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[found])
                steps.append(dict(steps[found]))
                while at >= 0 and steps[at].get(word) == found:
                    steps[at][word] = part
                    at = link[at]
                link[found] = part
                found = part
            link[new] = found
        last = new
        whole.append(new)
    return length, link, whole


def _chains(length: list[int], link: list[int]) -> list[int]:
    """The first state of the chain that each state is on. A chain goes on to the child with
    most states below it, so any path to the root meets few chains."""
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    head = list(range(len(length)))
    for state in order[1:]:
        up = link[state]
        if up and heavy[up] == state:
            head[state] = head[up]
    return head


def runs_of(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``least`` words, by start, then period."""
    length, link, whole = _automaton(words)
    head = _chains(length, link)
    colours: dict[int, list[tuple[int, int]]] = {}  # per chain: (length of the deepest state, last end), top part last
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(whole):
        below = -1
        while state:
            first, reach = head[state], length[state]
            parts = colours.setdefault(first, [])
            top = parts[-1][1] if parts else -1
            while parts:
                deep, end = parts[-1]
                if end != below:  # else the chain below had a longer ending of this colour
                    shared, period = min(deep, reach), now - end
                    if period <= shared:
                        ends[now - shared - period + 1, period] = now
                if deep <= reach:
                    parts.pop()
                if deep >= reach:
                    break
            parts.append((reach, now))
            below, state = top, link[first]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def _candidates(texts: list[str]) -> list[list[tuple[int, int]]]:
    """For each text the stretches of words, as start and end, that may hold runs."""
    hashes, ends = word_hashes(texts)
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.repeat(np.arange(len(texts)), ends - starts)
    grams = owner[:max(0, len(hashes) - GRAM + 1)].astype(np.uint64) * spread(1, 5)[0]
    for i, factor in enumerate(spread(GRAM, 17)):
        grams += hashes[i:i + len(grams)] * factor
    inside = np.flatnonzero(owner[:len(grams)] == owner[GRAM - 1:])
    order = inside[np.argsort(grams[inside])]
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    depth = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + GRAM, -1)
    covered = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
    # A text's last word and the next one's first never belong together.
    edges = np.flatnonzero((covered[1:] != covered[:-1]))
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        for text in range(int(owner[start]), int(owner[end - 1]) + 1):
            a, b = max(start, int(starts[text])), min(end, int(ends[text]))
            if b - a >= LEAST:
                found[text].append((a - int(starts[text]), b - int(starts[text])))
    return found


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part, rows = batch.iloc[at:at + TEXTS], []
            texts = [t or "" for t in part["text"]]
            for doc, text, stretches in zip(part["doc_id"], texts, _candidates(texts)):
                words = text.encode("utf-8", "surrogatepass").split()  # of bytes: at ASCII white space only
                runs = [(start + a, length, period) for a, b in stretches for start, length, period in runs_of(words[a:b])]
                count = len(words)
                if runs:
                    stays = np.ones(count, dtype=bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                rows.append((doc, count, [dict(zip(("start", "length", "period"), run)) for run in runs],
                             b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "runs", "collapsed"])


def word_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``docs(doc_id, text)``.

    ``runs`` are all runs of at least 12 words as ``(start, length, period)`` by start, then
    period; words are numbered from 0 and end at blanks, tabs and line breaks. ``collapsed``
    is the text with one period left of each run and single blanks between words.

    Null and empty texts have no words and no runs. Repeated rows and null ids are kept and
    judged each; other columns are ignored. Time grows a little faster than the length of a
    text, and a stretch that repeats itself takes about a kilobyte of memory a word.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(_describe, RUNS)


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per text of ``word_runs``: the longest run (ties: the first, then the shortest
    period) and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    first = runs.withColumn("_longest", longest)
    return first.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        F.col("_longest.length").alias("length"), F.col("_longest.period").alias("period"),
        F.floor(F.lit(1000) * F.col("_longest.length") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
