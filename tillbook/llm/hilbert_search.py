"""Nearest neighbours by windows on several shifted Hilbert curves.

Each curve orders all vectors by a Hilbert key of a few random projections, after a
shift of its own. Vectors that are close are often close on one of the curves, so a
query only meets the part of each order around its own place. How wide that part
has to be is measured: for a bounded number of queries the true neighbours are
found among all rows, and the window is as wide as they need. Candidates from all
curves are merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import kept, table, whole_groups
from tillbook.llm.vectors import exact_scores, matrix, usable_vectors

CURVES, DIMENSIONS, BITS = 8, 6, 6
#: Parts of a curve that are tasks, and steps in which a place on it is measured.
SEGMENTS, STEPS = 32, 512
#: Most candidates of a task; crowded parts of a curve are split beyond it.
TASK_ROWS = 20_000
AUDITED = 200
PAIR = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of integer points (one per row, ``bits`` per coordinate):
    coordinates are turned and mirrored from the coarsest bit down, then Gray-decoded."""
    x = cells.T.astype(np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            mirrored = (x[i] & bit) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(mirrored, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> b & 1
    return key


def curve_keys(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """A key per row and curve. An extra coordinate makes all rows equally long (and is
    zero for queries), so that close by angle means a large inner product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)) * (not query)
    points = np.column_stack([vectors, rest]) / longest
    rng = np.random.default_rng(5)
    keys = []
    for _ in range(CURVES):
        turn = np.linalg.qr(rng.normal(size=(points.shape[1], max(DIMENSIONS, points.shape[1]))))[0]
        view = np.zeros((len(points), DIMENSIONS))
        width = min(DIMENSIONS, turn.shape[1])
        view[:, :width] = points @ turn[:, :width] * np.sqrt(points.shape[1])
        spread = 1 / (1 + np.exp(-1.7 * view))  # about even for projections of many coordinates
        cells = (spread + rng.random(DIMENSIONS)) / 2 * (1 << BITS)
        keys.append(hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS))
    return np.column_stack(keys)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query with other rows, ties to the smaller id."""
    found = []
    for at in range(0, len(query_ids), 256):
        own, block = query_ids[at:at + 256], queries[at:at + 256]
        near = block @ vectors.T
        near[own[:, None] == ids] = -np.inf
        least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        slack = 1e-12 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        i, j = np.nonzero((near >= (least - slack)[:, None]) & np.isfinite(near))
        pairs = pd.DataFrame({"query_id": own[i], "vec_id": ids[j], "score": exact_scores(block[i], vectors[j])})
        pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(pairs.groupby("query_id").head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _needed_width(rows: DataFrame, places: list[np.ndarray], k: int, recall: float) -> float:
    """Half the share of a curve that a query has to see for ``recall``, from a bounded number of queries."""
    audit = rows.where("is_query").orderBy(F.xxhash64("vec_id")).limit(AUDITED).toPandas()
    ids, queries = audit["vec_id"].to_numpy(), matrix(audit["embedding"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best_of(ids, queries, batch["vec_id"].to_numpy(), matrix(batch["embedding"]), k)

    true = _ranked(rows.select("vec_id", "embedding").mapInPandas(scan, PAIR), k)
    pairs = true.join(rows.select("vec_id", "keys"), "vec_id").select("query_id", "keys").toPandas()
    if pairs.empty:
        return 1.0
    mine = matrix(audit.set_index("vec_id").loc[pairs["query_id"], "query_keys"])
    theirs = matrix(pairs["keys"])
    apart = [np.abs(np.searchsorted(p, mine[:, c]) - np.searchsorted(p, theirs[:, c])) for c, p in enumerate(places)]
    return float(np.quantile(np.min(apart, axis=0), recall) + 1) / STEPS


def nearest_neighbours(vectors: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``vectors(vec_id, embedding,
    is_query)`` that is a query, the ``k`` other rows with the largest inner product.

    ``recall`` is the share of true neighbours that the window is made wide enough
    for. Vectors are compared with those of their length. Those that are null, zero, or hold
    null or non-finite components take no part. Of rows with the same ``vec_id`` one counts.
    Ties go to the smaller ``vec_id``.
    """
    sound = kept(usable_vectors(vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce("is_query", F.lit(False)).alias("is_query"))))
    lengths = [r["n"] for r in sound.where("is_query").select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return sound.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, (_neighbours(sound.where(F.size("embedding") == n), k, recall) for n in lengths))


def _neighbours(sound: DataFrame, k: int, recall: float) -> DataFrame:
    """The search among vectors of one length, of which at least one is a query."""
    size = sound.agg(F.count("*").alias("rows"), F.max(
        F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    longest = size["longest"] ** 0.5

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = matrix(batch["embedding"])
                yield batch.assign(keys=list(curve_keys(points, longest, False)), query_keys=list(curve_keys(points, longest, True)))

    rows = kept(sound.mapInPandas(keys, "vec_id long, embedding array<double>, is_query boolean, keys array<long>, query_keys array<long>"))
    steps = [i / STEPS for i in range(1, STEPS)]
    bounds = rows.agg(*(F.percentile_approx(F.col("keys")[c], steps, 10 * STEPS).alias(str(c)) for c in range(CURVES))).first()
    places = [np.array(b) for b in bounds]
    width = _needed_width(rows, places, k, recall)
    segment = lambda c, key: np.searchsorted(places[c], key) * SEGMENTS // STEPS
    crowd = [np.bincount(segment(c, places[c]), minlength=SEGMENTS) / STEPS for c in range(CURVES)]
    parts = np.maximum(1, np.ceil(np.array(crowd) * size["rows"] / TASK_ROWS)).astype(int)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in range(CURVES if len(batch) else 0):
                own = segment(c, matrix(batch["keys"])[:, c].astype(np.int64))
                part = batch["vec_id"].to_numpy() % parts[c, own]
                yield batch[["vec_id", "embedding"]].assign(is_query=False, task=(c * SEGMENTS + own) * 100_000 + part)
                asks = batch[batch["is_query"]]
                if len(asks):
                    at = np.searchsorted(places[c], matrix(asks["query_keys"])[:, c]) / STEPS
                    low = np.maximum(0, np.floor((at - width) * SEGMENTS)).astype(int)
                    high = np.minimum(SEGMENTS - 1, np.floor((at + width) * SEGMENTS)).astype(int)
                    meets = [[(c * SEGMENTS + s) * 100_000 + p for s in range(a, b + 1) for p in range(parts[c, s])] for a, b in zip(low, high)]
                    yield asks[["vec_id", "embedding"]].assign(is_query=True, task=meets).explode("task")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, limits in whole_groups(batches, ["task"]):
            for start, end in zip(limits, limits[1:]):
                group = frame.iloc[start:end]
                asks, others = group[group["is_query"]], group[~group["is_query"]]
                if len(asks) and len(others):
                    yield best_of(asks["vec_id"].to_numpy(), matrix(asks["embedding"]), others["vec_id"].to_numpy(), matrix(others["embedding"]), k)

    tasks = rows.mapInPandas(place, "vec_id long, embedding array<double>, is_query boolean, task long")
    found = tasks.repartition("task").sortWithinPartitions("task").mapInPandas(search, PAIR)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 20 vectors are nearest to every twentieth one?"""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.withColumn("is_query", F.col("vec_id") % 20 == 0))
