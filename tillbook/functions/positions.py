"""Numbering rows of a globally ordered result without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import shared_dir, stored

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_global_position(df: DataFrame, order_cols: list, name: str = "position",
                         dtype: str = "bigint") -> DataFrame:
    """Sort ``df`` by ``order_cols`` and number its rows from 1 in that order.

    A window with no partition would move every row into one task. Instead the
    data is range-partitioned by the sort, each row gets its partition index
    and in-partition offset, and the sorted result is checkpointed to the
    shared folder so those ids are fixed. A prefix sum over the per-partition
    counts (one row per partition) gives each partition's starting position.
    The result keeps the sorted order.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .transform(stored))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = (ordered.withColumn("_part", part)
           .join(F.broadcast(offsets), "_part")
           .withColumn(name, (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
                              + 1).cast(dtype)))
    return out.drop("_mid", "_part", "_offset")
