"""tillbook: sales, carts, checkouts and store credit for a self-service till, as Spark jobs.

The package turns the data of a shop till (customer directory, price versions,
cart action logs, checkout requests, the sales ledger and debt settlement
requests) into DataFrame jobs that run over whole tables, in batch or as
Structured Streaming queries.

Layout:

- ``sources``: declared schemas, table readers, snapshot writers, JDBC reader.
- ``functions``: column expressions (customer keys, title case, price and
  money text, case-insensitive patterns).
- ``operators``: DataFrame-in, DataFrame-out jobs per area (customers,
  catalog, carts, checkout, receivables, reports).
- ``plans``: entry points taking ``(spark, data_dir)`` that read the tables and
  run one job, including the whole checkout, phone and settlement jobs.
- ``streaming``: the live versions of cart state, checkout posting, debt,
  ingestion and phone updates.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers running its
    pandas UDFs need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
