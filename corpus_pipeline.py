"""From raw documents to packed training sequences.

``STAGES`` run one after the other; each gets the documents that the stage before
kept, stored as Parquet, and the data folder for other tables.

1. ``quality``: documents that the trained classifier rejects go.
2. ``near_duplicates``: of documents that share most of their five-word n-grams, the
   one with the smallest id stays, and one row of it.
3. ``personal_data``: personal data in the texts gives way to its kind.
4. ``packing``: token ids of whole documents, placed in sequences of fixed length.

Null texts count as empty; those that the classifier keeps end up as a single end token. Rows with a null or
repeated ``doc_id`` are judged each; rows repeated in all columns are near duplicates. Long
texts are read whole. Other columns of the documents stay up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import ROW, numbered, table
from tillbook.llm.jaccard_join import jaccard_classes
from tillbook.llm.packing import default_ranks, pack, token_pieces
from tillbook.llm.personal_data import masked_documents
from tillbook.llm.quality import good_documents
from tillbook.session import join_path, new_output_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows = numbered(docs)
    classes = jaccard_classes(rows.select(F.col(ROW).alias("doc_id"), "document.text"), words=5, percent=80).select(
        F.col("doc_id").alias(ROW), "component_id", (F.col("n_shingles") > 0).alias("has_words"))
    # Texts without words are like no other; of those, only rows with the same id are repeats.
    group = [F.when(F.col("has_words") | F.col("doc_id").isNull(), F.col("component_id")), F.when(~F.col("has_words"), F.col("doc_id"))]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW].alias(ROW)
    chosen = rows.select(ROW, "document.doc_id").join(classes, ROW).groupBy(*group).agg(first)
    return rows.join(chosen.select(ROW), ROW, "left_semi").select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = masked_documents(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(token_pieces(docs, default_ranks()))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``: pieces of token ids with
    their sequence and place in it."""
    folder = new_output_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
