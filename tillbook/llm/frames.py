"""Helpers shared by the operators: reading tables, whole groups, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import join_path, new_output_dir, shared_dir

#: Name of the column by which ``numbered`` tells rows apart.
ROW = "_row"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that
    later steps neither repeat its work nor depend on the executor that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` as ``(_row, document)``, a unique number for every row and all its columns, stored
    in the shared folder: decisions about single rows can be joined back on the number, even
    if their ids are null or repeated."""
    path = new_output_dir(df.sparkSession, "numbered")
    df.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("document")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup the batches of a partition sorted by ``keys`` so that no frame
    ends within a run of equal keys. Comes with the bounds of the runs: run ``i``
    is rows ``bounds[i]`` to ``bounds[i + 1]``."""
    def bounds(frame: pd.DataFrame) -> np.ndarray:
        changes = [c[1:] != c[:-1] for c in (frame[k].to_numpy() for k in keys)]
        return np.concatenate([[0], np.flatnonzero(np.logical_or.reduce(changes)) + 1, [len(frame)]])

    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and any(held[-1][k].iat[-1] != batch[k].iat[0] for k in keys):
            frame = pd.concat(held, ignore_index=True)
            yield frame, bounds(frame)
            held = []
        cut = int(bounds(batch)[-2])
        if cut:
            frame = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            yield frame, bounds(frame)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        frame = pd.concat(held, ignore_index=True)
        yield frame, bounds(frame)


def labels_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and links ``a[i]``-``b[i]``, the smallest node reachable from each."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped
        if (before == label).all():
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both longs.

    ``component`` is the smallest node reachable. Every round points each node
    to the neighbour (or itself) that comes first in a hashed order and merges
    it into that one, so a constant share of the nodes goes each round, however
    the ids run along a chain. Links, nodes and labels stay in Spark. Links
    that are null or lead to their own node only name the node.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    members = None
    edges = kept(known.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while True:
        edges = edges.where("a <> b")
        if edges.isEmpty():
            break
        near = F.explode(F.array(F.struct(F.col("a").alias("from"), F.col("b").alias("to")),
                                 F.struct(F.col("b").alias("from"), F.col("a").alias("to"))))
        ranked = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        step = kept(edges.select(near.alias("e")).select("e.*")
                    .groupBy("from").agg(F.min(ranked("to")).alias("best"))
                    .select("from", F.least(ranked("from"), "best")["node"].alias("to")))
        if members is None:
            members = step.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            moved = step.select(F.col("from").alias("component"), "to")
            members = kept(members.join(moved, "component", "left")
                           .select("node", F.coalesce("to", "component").alias("component")))
        for end in ("a", "b"):
            edges = (edges.join(step.select(F.col("from").alias(end), F.col("to").alias("moved")), end)
                     .drop(end).withColumnRenamed("moved", end))
        edges = kept(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if members is None:
        return nodes.select("node", F.col("node").alias("component"))
    named = members.groupBy("component").agg(F.min("node").alias("smallest"))
    grouped = members.join(named, "component").select("node", F.col("smallest").alias("component"))
    return (nodes.join(grouped, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
