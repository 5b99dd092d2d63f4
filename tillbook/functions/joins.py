"""Joining a lookup whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import stored

# Bytes of text that a lookup's rows may take to be shipped to every task. Above it the
# join is left to a shuffle, where adaptive execution splits skewed partitions.
BROADCAST_BYTES = 256 << 20


def attach_small(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                 byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its rows are measured
    to take at most ``byte_limit`` bytes.

    The fact side then keeps its partitioning: it is never shuffled, which is
    what keeps a hot key (one product or customer holding a third of the rows)
    from landing in a single task. ``dim`` is computed once, for measuring and joining.
    """
    dim = stored(dim)
    size = dim.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return fact.join(F.broadcast(dim) if size <= byte_limit else dim, on, how)
