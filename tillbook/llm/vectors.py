"""What the operators on embeddings share: which vectors count, and exact scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame) -> DataFrame:
    """The rows of ``df(vec_id, embedding, ...)`` whose vector can be compared with others of its
    length, once per ``vec_id``: not null, not zero, without null or non-finite components."""
    infinite = F.lit(float("inf"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = df.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    return rows.where(sound & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices; equal rows get equal scores."""
    return np.add.reduce(a * b, axis=1)
