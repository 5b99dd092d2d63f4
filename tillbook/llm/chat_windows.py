"""Conversations as training texts of limited length, with a mask for the loss.

A running sum of the turns' tokens cuts each conversation into spans of whole
turns. Every span becomes a window: the system turn, a limited repeat of the turns
before the span, then the span. Only assistant texts that no earlier window has
are under the loss mask. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the template puts before a turn's role, between role and text, and after the text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """No ``<|`` is left in the result, and ``unescape`` gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_tokens(text: Column) -> Column:
    """An estimate: words, and characters that are neither letters, digits nor spaces."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens=count_tokens) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)`` with at most ``budget`` tokens.

    Returns ``conv_id``, ``window`` (from 1), ``text``, ``repeated`` (how many turns at
    its start an earlier window has too) and ``loss``, an array of ``(start, end)`` in
    code points of ``text``. Turns go by ``turn``, ties by role and text; a repeated row
    is a turn of its own, a null ``turn`` comes last. The system turn is the first turn if its role is ``system``.
    ``history`` tokens at most are repeated, whole turns only, and fewer where a window's own
    turns leave less room. A turn that alone exceeds what a window can hold stands there whole,
    with the system turn only. ``tokens`` estimates a text's tokens; with ``octet_length`` no
    byte-level tokenizer can exceed the budget. A null role or text
    is empty; rows with a null ``conv_id`` are left out, other columns are ignored.
    """
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    clean = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", clean("role"), clean("text"))
    rows = rows.withColumn("number", F.row_number().over(order))
    rows = rows.withColumn("system", (F.col("number") == 1) & (F.col("role") == "system"))
    rows = rows.withColumn("size", (tokens(F.col("text")) + 4).cast("long"))
    own = F.when(F.col("system"), 0).otherwise(F.col("size"))
    rows = rows.withColumn("end", F.sum(own).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    kept_free = F.coalesce(F.max(F.when(F.col("system"), F.col("size"))).over(whole), F.lit(0))
    rows = rows.withColumn("start", F.col("end") - own).withColumn(
        "step", F.greatest(F.lit(budget - history) - kept_free, F.lit(1)))
    # Turns within one step of the running sum share a span; one that crosses into the next is its own.
    first, last = F.floor(F.col("start") / F.col("step")), F.floor((F.col("end") - 1) / F.col("step"))
    rows = rows.withColumn("span", F.when(~F.col("system"), 2 * first + (last > first).cast("int")))
    rows = rows.withColumn("window", F.when(~F.col("system"), F.dense_rank().over(whole.orderBy(F.col("span").asc_nulls_last()))))
    rows = rows.withColumn("windows", F.coalesce(F.max("window").over(whole), F.lit(1)))
    span = Window.partitionBy("conv_id", "span")
    rows = rows.withColumn("span_start", F.min("start").over(span)).withColumn("span_end", F.max("end").over(span))
    # A turn is repeated in the windows that begin soon after it and have room beside their own span.
    room = F.least(F.lit(history), F.lit(budget) - kept_free - F.col("span_end") + F.col("span_start"))
    rows = rows.withColumn("opens", F.when(~F.col("system") & (F.col("start") == F.col("span_start")), F.struct("window", "start", room.alias("room"))))
    rows = rows.withColumn("soon", F.collect_list("opens").over(whole.orderBy("start").rangeBetween(1, history)))
    place = lambda window, repeated: F.struct(window.cast("int").alias("window"), repeated.alias("repeated"))
    again = F.filter("soon", lambda w: (w["window"] > F.col("window")) & (w["start"] - F.col("start") <= w["room"]))
    places = F.when(F.col("system"), F.transform(F.sequence(F.lit(1), "windows"), lambda w: place(w, w > 1))).otherwise(
        F.concat(F.array(place(F.col("window"), F.lit(False))), F.transform(again, lambda w: place(w["window"], F.lit(True)))))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    placed = rows.select("conv_id", "number", "role", F.explode(places).alias("at"), head.alias("head"),
                         escape(F.col("text")).alias("text"))
    turn = F.struct("number", F.col("at.repeated").alias("repeated"), "head", "text",
                    ((F.col("role") == "assistant") & ~F.col("at.repeated")).alias("learn"))
    packed = placed.groupBy("conv_id", F.col("at.window").alias("window")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return packed.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"), _loss_spans(F.col("turns")).alias("loss"))


def _loss_spans(turns: Column) -> Column:
    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(turns, begin, step, lambda state: state["spans"])


def read_turns(text: Column) -> Column:
    """The turns of a window's text as an array of ``(role, text)``, unescaped."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(role(p)).alias("role"), unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows' texts and masks: the number and
    digest of its turns, length and digest of all text under the loss mask, and the
    characters written."""
    turns = read_turns(F.col("text"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    part = F.struct("window", F.slice(lines, F.col("repeated") + 1, F.greatest(F.size(turns), F.lit(1))).alias("lines"),
                    F.array_join(learned, "").alias("learned"))
    joined = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"),
                                            F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    lines = F.flatten(F.col("parts.lines"))
    learned = F.array_join(F.col("parts.learned"), "")
    return joined.select("conv_id", F.size(lines).cast("long").alias("n_turns"),
                         F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                         F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
