"""Near-duplicate embeddings with the same label, by small-world graphs.

The vectors of a label are dealt into shards of limited size. Each shard has a graph,
and every vector of the label searches every shard's graph (a pair of shards once).
In each task a sample of queries is also compared with all rows of the shard, until
enough of them have links; the beams widen until the graph finds what that comparison
finds for each. Where links are too rare for that, the comparison covers all queries.
Every pair found is checked by its exact cosine, and links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import connected_components, kept, labels_of, table, whole_groups
from tillbook.llm.small_world import SmallWorld
from tillbook.llm.vectors import exact_scores, matrix, usable_vectors

#: Rows of a graph, and how many shards of queries come to it in one task.
SHARD, TOGETHER = 4096, 8
AUDITED, RECALL, BEAM = 128, 0.995, 32
#: A beam of more than one row in so many widens to the whole shard.
WIDEST = 16
#: Slack of single-precision cosines before the exact check.
SLACK = 1e-5


def audited_links(x: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) of unit vectors with a cosine of ``least`` or more.

    ``own`` is the row that each query has in ``x`` itself, or -1. Queries are compared
    with all rows until ``AUDITED`` of them have a few links to others; where so many
    don't exist, all have been compared and no graph is needed.
    """
    plain, order = x.astype(np.float32), np.random.default_rng(7).permutation(len(queries))
    compared, few, at = [], 0, 0
    while few < AUDITED and at < len(order):
        part = order[at:at + AUDITED]
        i, j = np.nonzero(queries[part].astype(np.float32) @ plain.T >= least - SLACK)
        compared.append((part[i], j))
        links = np.bincount(i[own[part[i]] != j], minlength=len(part))
        few += int(((links > 0) & (links < BEAM)).sum())
        at += AUDITED
    i, j = (np.concatenate(side) for side in zip(*compared))
    if at >= len(order):
        return i, j
    graph, beam, sample = SmallWorld(x), BEAM, order[:at]
    true = (own[i] != j) & (np.einsum("ij,ij->i", queries[i], x[j]) >= least)
    i, j = i[true], j[true]
    while beam < len(x) and not _reached(i, j, *graph.within(queries[sample], least - SLACK, beam), sample, len(x)):
        beam = 2 * beam if WIDEST * beam < len(x) else len(x)  # from here on, walking costs more than looking at all rows
    return graph.within(queries, least - SLACK, beam)


def _reached(i: np.ndarray, j: np.ndarray, at: np.ndarray, found: np.ndarray, sample: np.ndarray, rows: int) -> bool:
    """Whether the pairs (``sample[at]``, ``found``) hold enough of the links ``(i, j)``: the
    mean share per query counts, for those with few links and those with many apart."""
    hit = np.isin(i * rows + j, sample[at] * rows + found)
    links = np.bincount(i)
    share = np.bincount(i, hit) / np.maximum(links, 1)
    return all(share[own].mean() >= RECALL for own in ((links > 0) & (links < BEAM), links >= BEAM) if own.any())


def _shard_links(least: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, bounds in whole_groups(batches, ["label", "graph", "turn"]):
        for start, end in zip(bounds, bounds[1:]):
            group = frame.iloc[start:end]
            ids, x = group["vec_id"].to_numpy(), matrix(group["embedding"])
            x /= np.sqrt(exact_scores(x, x))[:, None]
            own = (group["shard"] == group["graph"]).to_numpy()
            inside = np.flatnonzero(own)
            first = group["turn"].iat[0] == group["graph"].iat[0] // TOGETHER
            asking = np.arange(len(ids)) if first else np.flatnonzero(~own)
            row = np.where(own, np.cumsum(own) - 1, -1)[asking]
            i, j = audited_links(x[inside], x[asking], row, least) if len(inside) and len(asking) else (inside[:0],) * 2
            a, b = np.minimum(asking[i], inside[j]), np.maximum(asking[i], inside[j])
            pairs = np.unique(a[a < b] * len(ids) + b[a < b])
            a, b = pairs // len(ids), pairs % len(ids)
            exact = exact_scores(x[a], x[b]) >= least if len(a) else np.zeros(0, dtype=bool)
            a, b = a[exact], b[exact]
            count = np.bincount(np.concatenate([a, b]), minlength=len(ids))
            linked = count > 0
            yield pd.DataFrame({"a": ids, "b": ids[labels_of(len(ids), a, b)], "links": count})[linked]


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows link when their labels and lengths are equal and their cosine is ``least`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable by links, itself included, and
    ``kept`` marks that one. A null label or vector, a zero vector, null or non-finite
    components link with nothing. Rows repeated with the same
    ``vec_id`` give one row; a null ``vec_id`` is left out.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    alike = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    sound = kept(usable_vectors(rows.where("label IS NOT NULL")).withColumn("label", alike))
    shards = sound.groupBy("label").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = sound.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    turn = lambda shard: F.floor(shard / TOGETHER).cast("int")
    as_graph = F.transform(F.sequence(turn(F.col("shard")), turn(F.col("shards") - 1)), lambda t: F.struct(F.col("shard").alias("graph"), t.alias("turn")))
    as_query = F.transform(F.sequence(F.lit(0), F.col("shard")), lambda g: F.struct(g.alias("graph"), turn(F.col("shard")).alias("turn")))
    tasks = dealt.select("label", "vec_id", "embedding", "shard", F.explode(F.array_union(as_graph, as_query)).alias("at"))
    tasks = tasks.select("label", "vec_id", "embedding", "shard", "at.graph", "at.turn")
    found = kept(tasks.repartition("label", "graph", "turn").sortWithinPartitions("label", "graph", "turn").mapInPandas(
        lambda batches: _shard_links(least, batches), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("a", "b")).join(links, "node").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").distinct().join(joined, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors repeat another one of their label?"""
    return linked_vectors(table(spark, data_dir, "embeddings"))
