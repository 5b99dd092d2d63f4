"""A document quality classifier trained by co-training on two views.

One classifier sees only the text, its words and what it looks like, the other only what is known
about the page (language, source, length, layout). Few documents are labelled.
In each round both are trained, judge all documents, and hand the ones they are
sure of to the other as extra training rows. At the end, labelled documents that
neither has seen calibrate the two verdicts and weigh them against each other,
and the combined score is given to every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillbook.llm.frames import kept, table
from tillbook.llm.shingles import word_hashes

ROUNDS = 2
#: How sure a view must be to label a document for the other.
SURE = 0.98
#: One labelled document in so many is kept back for calibration.
HELD_BACK = 4
SOURCE_BUCKETS = 32
#: Buckets into which all words of a text are counted by their hash, half of them up and half down.
WORD_BUCKETS = 64
#: Words among which distinct ones are counted, so that the share doesn't fall with a text's length.
STRETCH = 200
CHARACTERS = {
    "upper": range(ord("A"), ord("Z") + 1), "lower": range(ord("a"), ord("z") + 1), "digit": range(ord("0"), ord("9") + 1),
    "blank": [0x20, 0x09], "stop": b".,;:'\"-?()", "bracket": b"<>[]{}\\/=_~^`@", "symbol": b"!#$%&*+|", "accent": range(0x80, 0x100),
}
_CLASSES = np.array([[b in set(own) for b in range(256)] for own in CHARACTERS.values()], dtype=float)


def distinct_share(words: np.ndarray) -> float:
    """The share of distinct words in ``STRETCH`` consecutive ones, on average over all
    such stretches of a text; a shorter text is one stretch."""
    size, at = min(STRETCH, len(words)), np.arange(len(words))
    order = np.argsort(words, kind="stable")
    before = np.full(len(words), -1)
    again = words[order[1:]] == words[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    # A word is the first of its kind in the stretches that start after its last occurrence.
    starts = np.minimum(at, len(words) - size) - np.maximum(before, at - size).clip(-1)
    return starts.clip(0).sum() / (size * (len(words) - size + 1))


def text_traits(texts: list[str | None]) -> np.ndarray:
    """A row per text: its words by hash, shares of character classes and of repeated or distinct words."""
    words, ends = word_hashes(texts)
    traits = np.zeros((len(texts), len(CHARACTERS) + 4))
    start = 0
    for row, (text, end) in enumerate(zip(texts, ends.tolist())):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        own = words[start:end]
        start = end
        if len(own):
            traits[row, :len(CHARACTERS)] = np.sqrt(_CLASSES @ np.bincount(data, minlength=256) / len(data))
            traits[row, -4] = np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0
            traits[row, -3] = distinct_share(own)
            traits[row, -2] = np.log(len(data) / len(own))
            traits[row, -1] = 1
    return np.hstack([word_shares(words, ends), traits])


def word_shares(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, the balance of its words in every bucket as a share of all its words, by signed root."""
    lengths = np.diff(ends, prepend=0)
    cell = np.repeat(np.arange(len(ends)), lengths) * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    up_or_down = np.where(words >> np.uint64(63), 1.0, -1.0)
    balance = np.bincount(cell, up_or_down, minlength=len(ends) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    return np.sign(balance) * np.sqrt(np.abs(balance) / np.maximum(lengths, 1)[:, None])


@F.pandas_udf(ArrayType(DoubleType()))
def content_traits(texts: pd.Series) -> pd.Series:
    parts = [text_traits(texts.iloc[at:at + 256].tolist()) for at in range(0, len(texts), 256)]
    return pd.Series([row for part in parts for row in part], index=texts.index, dtype=object)


def _views(docs: DataFrame, *more: Column | str) -> DataFrame:
    """What each classifier sees of every document, beside the columns ``more``."""
    rows = docs.select(*more, _page_traits(docs).alias("page"), content_traits(F.col("text").cast("string")).alias("content"))
    return rows.withColumns({view: array_to_vector(view) for view in ("content", "page")})


def _page_traits(docs: DataFrame) -> Column:
    """Language, source (hashed), length and line length of a page, as numbers."""
    column = lambda name, kind: F.col(name).cast(kind) if name in docs.columns else F.lit(None).cast(kind)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = F.coalesce(column("n_chars", "double"), F.length(text).cast("double"))
    bucket = F.pmod(F.xxhash64(column("source", "string")), F.lit(SOURCE_BUCKETS))
    one_hot = lambda value, among: [F.coalesce((value == a).cast("double"), F.lit(0.0)) for a in among]
    return F.array(F.log1p(F.greatest(length, F.lit(0.0))), F.log1p(length / F.size(F.split(text, "\n"))),
                   *one_hot(column("lang", "string"), ["en", "de", "fr", "es"]), *one_hot(bucket, range(SOURCE_BUCKETS)))


def _fit(rows: DataFrame, view: str, target: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol=target, regParam=1e-3, maxIter=20, probabilityCol="p").fit(
        rows.select(view, target).where(F.col(target).isNotNull()))


def _score(rows: DataFrame, model: LogisticRegressionModel, view: str, name: str) -> DataFrame:
    """Adds the log-odds of good quality that ``model`` gives, as ``name``."""
    model.setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn(name, vector_to_array("_raw")[1]).drop("_raw")


class Judges(NamedTuple):
    """The trained classifiers: one for each view, and one that weighs their verdicts."""
    content: LogisticRegressionModel
    page: LogisticRegressionModel
    both: LogisticRegressionModel


def train_judges(rows: DataFrame) -> Judges | None:
    """Co-train on stored ``rows(content, page, label, held_back)``; null without labels of
    both kinds among the rows held back and among the others."""
    seen = {(r["held_back"], r["label"]) for r in rows.where("label IS NOT NULL").select("held_back", "label").distinct().collect()}
    if len(seen) < 4:
        return None
    own = F.when(~F.col("held_back"), F.col("label"))
    limit = float(np.log(SURE / (1 - SURE)))
    sure = lambda score: F.when(F.col("label").isNull() & (F.abs(score) > limit), (F.col(score) > 0).cast("double"))
    taught = {"content": own, "page": own}
    for turn in range(ROUNDS + 1):
        training = rows.withColumns({f"for_{view}": target for view, target in taught.items()})
        models = {view: _fit(training, view, f"for_{view}") for view in taught}
        scored = rows
        for view, model in models.items():
            scored = _score(scored, model, view, f"{view}_score")
        if turn < ROUNDS:
            rows = scored.select("content", "page", "label", "held_back",
                                 F.coalesce(own, sure("page_score")).alias("for_content"),
                                 F.coalesce(own, sure("content_score")).alias("for_page"))
            taught = {view: F.col(f"for_{view}") for view in taught}
    both = scored.withColumn("views", array_to_vector(F.array("content_score", "page_score")))
    return Judges(**models, both=_fit(both.where("held_back"), "views", "label"))


def judged(rows: DataFrame, judges: Judges | None, reject_below: float) -> DataFrame:
    """Add ``content_score``, ``page_score``, ``quality`` and ``keep`` to ``rows(content, page)``."""
    if judges is None:
        unknown = F.lit(None).cast("double")
        return rows.withColumns({"content_score": unknown, "page_score": unknown, "quality": unknown, "keep": F.lit(True)})
    for view in ("content", "page"):
        rows = _score(rows, getattr(judges, view), view, f"{view}_score")
    rows = rows.withColumn("views", array_to_vector(F.array("content_score", "page_score")))
    return (_score(rows, judges.both, "views", "odds").withColumn("quality", 1 / (1 + F.exp(-F.col("odds"))))
            .withColumn("keep", F.col("quality") >= reject_below))


def labelled_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, content, page, label, held_back)`` of every row of ``docs``, stored."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("double").alias("label"))
    rows = _views(docs, F.col("doc_id").cast("long").alias("doc_id")).join(known, "doc_id", "left")
    return kept(rows.withColumn("held_back", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0, F.lit(False))))


def quality_scores(docs: DataFrame, labels: DataFrame, reject_below: float = 0.5) -> DataFrame:
    """``(doc_id, content_score, page_score, quality, keep)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and, where known, ``lang``, ``source`` and
    ``n_chars``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null
    unknown; of several labels the lowest counts). The scores are log-odds,
    ``quality`` is the combined probability that a document is good, and ``keep``
    says that it isn't below ``reject_below``. Null and empty texts are judged as
    empty, long ones whole. Repeated rows are judged each and other columns ignored.
    Without labels of both kinds nothing can be learned: scores are null and everything
    is kept.
    """
    rows = labelled_views(docs, labels)
    return judged(rows, train_judges(rows), reject_below).select("doc_id", "content_score", "page_score", "quality", "keep")


def good_documents(docs: DataFrame, labels: DataFrame, reject_below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject, with all their columns
    unchanged. Each row is judged where it is read, so texts are neither moved nor stored."""
    judges = train_judges(labelled_views(docs, labels))
    rows = _views(docs, F.struct("*").alias("document"))
    return judged(rows, judges, reject_below).where("keep").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document as training text, and is it kept?"""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
