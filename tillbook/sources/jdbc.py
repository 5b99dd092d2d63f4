"""Reading the sales ledger from a database table over JDBC, in parallel.

The till keeps its ledger in a relational database under a configurable
schema. This reader loads a schema-qualified table with declared types: the
key range is read first with one small query, then the table is split into
``num_partitions`` ranges of ``sale_id`` read by separate tasks, so no single
connection streams the whole table. Rows outside the measured range (written
after it was taken) still land in the first or last partition, because Spark
leaves the outer ranges open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import stored
from tillbook.sources.schemas import LEDGER_LINES
from tillbook.sources.tables import conform

# Column types the database columns are read as, so text, money and times
# arrive as declared whatever the driver would infer.
LEDGER_CUSTOM_SCHEMA = ("sale_id BIGINT, customer_name STRING, product STRING, qty BIGINT, "
                        "amount DECIMAL(18,2), paid BOOLEAN")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def qualified_name(schema: str, table: str) -> str:
    """Schema-qualified table name, each part quoted as an identifier."""
    return f"{_quote_identifier(schema)}.{_quote_identifier(table)}"


def read_jdbc_table(spark: SparkSession, url: str, schema: str, table: str, key: str = "sale_id",
                    num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``schema.table`` split into ``num_partitions`` ranges of ``key``."""
    options = dict(properties or {})
    source = qualified_name(schema, table)
    bounds = (spark.read.format("jdbc").options(**options)
              .option("url", url)
              .option("query", f"SELECT min({_quote_identifier(key)}) AS lo, "
                               f"max({_quote_identifier(key)}) AS hi FROM {source}")
              .load().first())
    reader = (spark.read.format("jdbc").options(**options)
              .option("url", url).option("dbtable", source)
              .option("preferTimestampNTZ", "true"))
    if bounds is not None and bounds["lo"] is not None and bounds["hi"] > bounds["lo"]:
        reader = (reader.option("partitionColumn", key)
                  .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_ledger_source(spark: SparkSession, url: str, schema: str, table: str = "ledger_lines",
                       num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """The whole ledger from a database table with the declared ledger types."""
    props = dict(properties or {})
    props.setdefault("customSchema", LEDGER_CUSTOM_SCHEMA)
    raw = read_jdbc_table(spark, url, schema, table, "sale_id", num_partitions, props)
    return conform(raw, LEDGER_LINES)


def append_sales_jdbc(new_sales: DataFrame, url: str, schema: str, table: str = "ledger_lines",
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Append sale rows to a database ledger table, skipping sale ids it
    already holds. Returns the rows written.

    Only ids within the batch's own id range are read back from the table.
    A JDBC append commits per task, so a failed run can leave part of a batch
    written; running it again writes only the missing rows.
    """
    spark = new_sales.sparkSession
    options = dict(properties or {})
    batch = new_sales.select(*[f.name for f in LEDGER_LINES.fields]).dropDuplicates(["sale_id"])
    batch = batch.transform(stored)
    bounds = batch.agg(F.min("sale_id").alias("lo"), F.max("sale_id").alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    source = qualified_name(schema, table)
    existing = (spark.read.format("jdbc").options(**options).option("url", url)
                .option("query", f"SELECT sale_id FROM {source} "
                                 f"WHERE sale_id BETWEEN {int(bounds['lo'])} AND {int(bounds['hi'])}")
                .load().select(F.col("sale_id").cast("bigint").alias("sale_id")))
    fresh = batch.join(existing, "sale_id", "left_anti").transform(stored)
    (fresh.write.format("jdbc").options(**options).option("url", url).option("dbtable", source)
     .mode("append").save())
    return fresh
