"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them.

Words of equal length advance together, and hashes of their substrings are looked up
among the sorted hashes of the pieces. How a word is cut depends on the vocabulary:

- Where scores are log probabilities, the cut with the highest total is taken
  (Viterbi): for each position the best last piece is a maximum over a whole block.
- Where scores are the ranks of learned merges, a sum of them means nothing. There the
  best-ranked neighbours merge, again in a whole block at once, until none can.

Words are remembered, so each is cut once per task. Long stretches without blanks, as in
Chinese, are first divided between letters that no piece holds side by side.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.llm.frames import table

BLANK = "▁"
#: A word with the blanks before it; no piece goes on over the next blank.
UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Stands for a character of a text that looks like the vocabulary's blank; no text can hold it.
MARKED = "\ud800"
REMEMBERED = 400_000
#: Words of more letters are divided where no piece can join them, and merged by themselves.
LONG = 64
#: Cells (words times positions) of a block.
BLOCK = 200_000
_BASE = 0x9E3779B97F4A7C15


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _neighbours(text: str) -> np.ndarray:
    """A number for every two letters that follow each other."""
    letters = _letters(text)
    return letters[:-1] << np.uint64(32) | letters[1:]


class Lattice:
    """``model`` is the content of a vocabulary file with byte pieces.

    A character without a piece of its own becomes its UTF-8 bytes, which cost more
    than any piece. So does one that looks like the vocabulary's sign for a blank;
    every text comes back exactly.
    """

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        names = [pieces.id_to_piece(i) for i in plain]
        self.longest = max(map(len, names))
        powers = [pow(_BASE, i, 1 << 64) for i in range(self.longest + 1)]
        self.powers = np.array(powers, dtype=np.uint64)
        keys = np.array([sum((ord(c) + 1) * powers[len(n) - 1 - i] for i, c in enumerate(n)) % (1 << 64) for n in names], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, dtype=np.int64)[order]
        self.scores = np.array([pieces.get_score(i) for i in plain])[order]
        self.ranks = {n: (-pieces.get_score(i), i) for n, i in zip(names, plain)}
        side_by_side = {n[i:i + 2] for n in names for i in range(len(n) - 1)}
        self.joined = np.unique(_neighbours("".join(side_by_side))[::2])
        self.merges = bool((self.scores == np.round(self.scores)).all())  # ranks are whole numbers
        self.bytes_score = 4 * (self.scores.min() - 10)
        self.texts = {i: n.replace(BLANK, " ").encode() for i, n in zip(plain, names)} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.known: dict[str, bytes] = {}

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and score of the pieces with these hashes; -1 and minus infinity where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[at] == hashes
        return np.where(hit, self.ids[at], -1), np.where(hit, self.scores[at], -np.inf)

    def _cut(self, words: list[str]) -> None:
        """Cut words of one length and remember their ids."""
        size = len(words[0])
        if self.merges and size > LONG:
            last, piece = map(np.stack, zip(*map(self._merged_alone, words)))
        else:
            letters = _letters("".join(words)).reshape(-1, size) + np.uint64(1)
            last, piece = (self._merged if self.merges else self._best_path)(letters)
        ends, row = np.zeros(piece.shape, dtype=bool), np.arange(len(words))
        at = np.full(len(words), size)
        while len(row):  # back from the end, all words at once
            ends[row, at] = True
            at = at - last[row, at]
            row, at = row[at > 0], at[at > 0]
        data = piece[ends].astype("<u4").tobytes()
        bounds = (4 * np.concatenate([[0], np.cumsum(ends.sum(axis=1))])).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, bounds, bounds[1:]))
        for row in np.flatnonzero(((piece < 0) & ends).any(axis=1)).tolist():  # words with bytes
            found = array("I")
            for end in np.flatnonzero(ends[row]).tolist():
                letter = words[row][end - 1].replace(MARKED, BLANK).encode("utf-8", "surrogatepass")
                found.extend([int(piece[row, end])] if piece[row, end] >= 0 else [self.byte_ids[b] for b in letter])
            self.known[words[row]] = found.tobytes()

    def _merged(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and id of the piece that ends at each position, by merging neighbours."""
        many, size = letters.shape
        prefix = np.zeros((many, size + 1), dtype=np.uint64)
        for i in range(size):
            prefix[:, i + 1] = prefix[:, i] * np.uint64(_BASE) + letters[:, i]
        part = lambda row, start, length: prefix[row, start + length] - prefix[row, start] * self.powers[length]
        length = np.ones((many, size), dtype=np.int64)  # of the piece that starts here
        last = np.ones((many, size + 1), dtype=np.int64)  # of the piece that ends here
        starts = np.ones((many, size), dtype=bool)
        score = np.full((many, size), -np.inf)  # of this piece joined with the next one

        def rate(row: np.ndarray, start: np.ndarray, both: np.ndarray) -> None:
            fits = both <= self.longest
            score[row[~fits], start[~fits]] = -np.inf
            row, start, both = row[fits], start[fits], both[fits]
            score[row, start] = self._find(part(row, start, both))[1]

        row, start = np.nonzero(starts[:, :-1])
        rate(row, start, np.full(len(row), 2))
        active = np.arange(many)
        while len(active):
            best = score[active].argmax(axis=1)
            merging = np.isfinite(score[active, best])
            active, best = active[merging], best[merging]
            after = best + length[active, best]
            joined = length[active, best] + length[active, after]
            end = best + joined
            starts[active, after], score[active, after], score[active, best] = False, -np.inf, -np.inf
            length[active, best] = last[active, end] = joined
            more = end < size
            rate(active[more], best[more], joined[more] + length[active[more], end[more]])
            more = best > 0
            before = last[active[more], best[more]]
            rate(active[more], best[more] - before, before + joined[more])
        row, start = np.nonzero(starts)
        piece = np.full((many, size + 1), -1)
        piece[row, start + length[row, start]] = self._find(part(row, start, length[row, start]))[0]
        return last, piece

    def _merged_alone(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for one word, in time that hardly grows faster than its length."""
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size))  # where the next piece and the one before start
        open_merges = [(self.ranks[word[i:i + 2]][0], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in self.ranks]
        heapify(open_merges)
        while open_merges:
            _, start, middle, end = heappop(open_merges)
            if after[start] != middle or after[middle] != end:
                continue  # one of the two has merged with another piece
            after[start], after[middle], before[end] = end, -1, start
            for a, b, c in ((before[start], start, end), (start, end, after[end] if end < size else -1)):
                if a >= 0 and c >= 0 and c - a <= self.longest and word[a:c] in self.ranks:
                    heappush(open_merges, (self.ranks[word[a:c]][0], a, b, c))
        last, piece, start = np.ones(size + 1, dtype=np.int64), np.full(size + 1, -1), 0
        while start < size:
            end = after[start]
            last[end], piece[end] = end - start, self.ranks.get(word[start:end], (0, -1))[1]
            start = end
        return last, piece

    def _best_path(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and id of the last piece of the best cut up to each position."""
        many, size = letters.shape
        row = np.arange(many)
        best = np.full((size + 1, many), -np.inf)
        best[0] = 0
        last, piece = np.zeros((size + 1, many), dtype=np.int64), np.full((size + 1, many), -1)
        hashes = np.zeros((self.longest + 1, many), dtype=np.uint64)  # of the last n letters
        for end in range(1, size + 1):
            most = min(end, self.longest)
            hashes[1:most + 1] = hashes[:most] * np.uint64(_BASE) + letters[:, end - 1]
            ids, gain = self._find(hashes[1:most + 1])
            total = gain + best[end - np.arange(1, most + 1)]
            total[0] = np.maximum(total[0], best[end - 1] + self.bytes_score)
            take = total.argmax(axis=0)
            best[end], last[end], piece[end] = total[take, row], take + 1, ids[take, row]
        return last.T, piece.T

    def _divided(self, word: str) -> list[str]:
        """A long word in parts that no piece reaches across."""
        pairs = _neighbours(word)
        at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
        bounds = [0, *(np.flatnonzero(self.joined[at] != pairs) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[array]:
        """Piece ids of each text; a blank counts as before its first word, null as empty."""
        units = [UNIT.findall(BLANK + t.replace(BLANK, MARKED).replace(" ", BLANK)) if t else [] for t in texts]
        for own in units:
            if own and len(max(own, key=len)) > LONG:
                own[:] = [part for word in own for part in (self._divided(word) if len(word) > LONG else [word])]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        lengths = defaultdict(list)
        for word in {w for own in units for w in own}.difference(self.known):
            lengths[len(word)].append(word)
        for length, words in lengths.items():
            many = max(1, BLOCK // length)
            for at in range(0, len(words), many):
                self._cut(words[at:at + many])
        return [array("I", b"".join(map(self.known.__getitem__, own))) for own in units]

    def decode(self, ids: array) -> str:
        return b"".join([self.texts[i] for i in ids]).decode("utf-8", "surrogatepass")[1:]


def _shared(spark: SparkSession, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs(doc_id, text)``: piece ids of the whole
    text as little-endian 32-bit integers. Null and empty texts have none; repeated
    rows are encoded each, other columns are ignored."""
    model = _shared(docs.sparkSession, model_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [i.tobytes() for i in lattice.encode(part["text"].tolist())]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the exact texts of ``encoded(doc_id, ids)``."""
    model = _shared(encoded.sparkSession, model_file)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield part.assign(text=[lattice.decode(array("I", bytes(i))) for i in part["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces does each document take? With checksums of its piece ids and of
    the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = decode_ids(encode_texts(table(spark, data_dir, "documents"), model), model)
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                        F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
