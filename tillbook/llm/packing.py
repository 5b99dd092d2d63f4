"""Packing documents into as few fixed-size token sequences as possible.

Best fit, longest first, needs only how many pieces have each length. So the
plan is made from a histogram with at most ``size`` entries, whatever the number
of documents, and says which ranks of a length go to which sequences. Documents
then take their slots by joining on length and rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.byte_pairs import BytePairs
from tillbook.llm.frames import kept, table

SIZE = 2048
#: Parts in which the pieces of one length are numbered.
PARTS = 256
PLAN = "length long, from_rank long, to_rank long, per_sequence long, first_sequence long, first_offset long"


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit plan for ``counts`` pieces of each length, longest first.

    A row ``(length, from_rank, to_rank, per_sequence, first_sequence,
    first_offset)`` puts those ranks of a length into consecutive sequences,
    ``per_sequence`` one after the other in each. The number of rows depends on
    the number of lengths, not on that of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number of them)
    free: list[int] = []
    plan, used = [], 0

    def leave(tokens: int, first: int, number: int) -> None:
        if tokens and number:
            if tokens not in room:
                insort(free, tokens)
            room.setdefault(tokens, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                tokens = free[at]
                first, number = room[tokens].pop()
                if not room[tokens]:
                    del room[tokens], free[at]
            else:
                tokens, first, number = size, used, -(-left // (size // length))
                used += number
            each = min(tokens // length, left)
            taken = min(number, left // each)
            plan.append((length, rank, rank + taken * each, each, first, size - tokens))
            leave(tokens - each * length, first, taken)
            leave(tokens, first + taken, number - taken)
            rank, left = rank + taken * each, left - taken * each
    return plan


def token_pieces(docs: DataFrame, ranks_file: str, size: int = SIZE) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the tokens of each whole text and an
    end token (id 0), cut into pieces of ``size`` tokens where there are more; then
    the first piece may be shorter. ``ids`` holds 32-bit little-endian integers.
    A null text counts as empty and has the end token alone."""
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = BytePairs(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for doc, text in zip(batch["doc_id"].iloc[at:at + 200], batch["text"].iloc[at:at + 200]):
                    ids = encoder.encode(text)
                    ids.append(0)
                    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                        start = end
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``) and any
    other columns, which stay. The pieces of a sequence follow each other
    without gaps from offset 0. Equal rows each get a place of their own.
    """
    pieces = kept(pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")))
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("length", "_part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["pieces"] for r in parts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_slots(counts, size), PLAN)
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_row", F.row_number().over(order) - 1)
              .join(F.broadcast(bases), ["length", "_part"])  # at most size * PARTS rows
              .withColumn("_rank", F.col("_row") + F.col("_base")))
    within = F.col("_rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) &
                        (F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .select(*(pieces[c] for c in pieces.columns if c != "_part"),
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + within % F.col("per_sequence") * pieces["length"]).alias("offset")))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document stand in the training sequences? One row per piece,
    with a checksum of its token ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), default_ranks())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
