"""Writing to the sales ledger so that a retried batch never doubles a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import attach_small
from tillbook.session import stored
from tillbook.sources.schemas import LEDGER_COLUMNS, LEDGER_LINES
from tillbook.sources.tables import read_path


def unposted_sales(new_sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of ``new_sales`` whose ``sale_id`` is not yet in ``ledger``, each once.

    Only the batch's ids are shipped to the ledger scan (after a size check),
    which reads just the ``sale_id`` column within the batch's id range: the
    ledger is never shuffled.
    """
    batch = new_sales.select(*LEDGER_COLUMNS).dropDuplicates(["sale_id"]).transform(stored)
    bounds = batch.agg(F.min("sale_id").alias("lo"), F.max("sale_id").alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    # The batch's id range reaches the Parquet scan as a pushed filter, so row
    # groups whose sale_id statistics miss it are skipped, not read.
    existing = ledger.select("sale_id").where(F.col("sale_id").between(bounds["lo"], bounds["hi"]))
    present = attach_small(existing, batch.select("sale_id"), "sale_id", "left_semi")
    return batch.join(present, "sale_id", "left_anti").transform(stored)


def append_sales(new_sales: DataFrame, target_path: str) -> DataFrame:
    """Append the rows of ``new_sales`` whose ``sale_id`` is not yet in the
    ledger table at ``target_path``; a ``sale_id`` repeated in the batch is
    added once and existing rows are never changed. Returns the rows added.

    They are checkpointed before the write, so the append does not read the
    folder it writes, and a rerun after a failure finds the committed rows and
    adds nothing twice.
    """
    fresh = unposted_sales(new_sales, read_path(new_sales.sparkSession, target_path, LEDGER_LINES))
    fresh.write.mode("append").parquet(target_path)
    return fresh
