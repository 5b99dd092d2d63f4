"""Finding personal data with weak labelers whose reliability is learned.

Strict patterns with their checks (a card number's checksum, an address part's
range) give the base spans, which always stay. Looser patterns propose more:
disguised addresses, phone numbers without a country code, numbers that fail a
check. Nobody labels them; three weak labelers vote on each proposal instead:

- pattern: does it meet, or fail, the strict rule?
- gazetteer: known top-level domains, country codes, card issuers, reserved addresses;
- context: words just before it that announce such data, or something else.

Expectation-maximisation estimates how reliable each labeler is, and a final
classifier trained on its verdicts decides from votes and shape. Both need only
the number of proposals of each (kind, votes, shape) pattern in the corpus, so
what reaches Spark's driver is bounded by the number of patterns.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import kept, table

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; looking back keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DISGUISED_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{2,63}){1,4}")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[0-9]{3})[ .-][0-9]{3,5}[ .-][0-9]{3,5}(?![0-9.-])")

# What the gazetteer labeler knows: top-level domains, first digits of country
# codes and of card issuers.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "pt", "br", "uk", "us", "ca",
           "ch", "at", "nl", "be", "pl", "se", "mx", "ar", "jp", "cn", "in", "au"}
COUNTRY_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47",
                 "48", "49", "51", "52", "54", "55", "56", "57", "61", "62", "64", "65", "7", "81", "82", "86", "90",
                 "91", "351", "352", "353", "358", "420")
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "35", "36", "38", "6011", "62", "65")
# Words of four languages that announce each kind, and that announce another number.
CONTEXT = {
    "email": r"e-?mail|mail|contact|kontakt|contacto|correo|courriel|write to",
    "ip": r"\bip\b|address|adresse|direcci[oó]n|host|server|client",
    "card": r"card|karte|carte|tarjeta|visa|credit|kredit",
    "phone": r"phone|\btel|call|mobile|cell|fax|anruf|t[eé]l[eé]fono?|handy|m[oó]vil",
}
CONTEXT = {kind: re.compile(words, re.I) for kind, words in CONTEXT.items()}
OTHER_NUMBER = re.compile(r"isbn|order|invoice|version|\bv\b|page|seite|rechnung|factura|facture|pedido|serial|build|\bid\b|#|\$", re.I)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """As one pattern for the whole address would find them, in linear time: each
    ``@`` has its own run of characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free, True
        at = text.find("@", max(at + 1, free))


def _matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Strict matches per kind, with whether they pass their check."""
    for start, end, good in _emails(text):
        yield "email", start, end, good
    for m in IP.finditer(text):
        yield "ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) >= 13:
                yield "card", *m.span(), len(digits) <= 19 and passes_luhn(digits)
    if "+" in text:
        for m in PHONE.finditer(text):
            yield "phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def _pattern(text: str, kind: str, start: int, end: int, rule: int) -> str:
    """Votes (n no, y yes, - none) and shape of a proposed span."""
    found = text[start:end]
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        known = found.replace(")", ".").replace("]", ".").replace(" ", ".").rsplit(".", 1)[-1].lower() in DOMAINS
    elif kind == "ip":
        known = found.split(".")[0] not in ("0", "127", "255")
    elif kind == "card":
        known = digits.startswith(ISSUERS)
    else:
        known = digits.startswith(COUNTRY_CODES) if found[0] == "+" else digits[0] == "0" or found[0] == "("
    before = text[max(0, start - 40):start]
    context = "n" if OTHER_NUMBER.search(before[-16:]) else "y" if CONTEXT[kind].search(before) else "-"
    joined = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    return f"{kind}:{'n-y'[rule + 1]}{'ny'[known]}{context}:{min(len(digits) // 4, 5)}{int(joined)}"


def _overlap(taken: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a stretch meets any of ``taken``, by one search in sorted order."""
    starts, reach = [], []
    for start, end in sorted(taken):
        starts.append(start)
        reach.append(max(end, reach[-1]) if reach else end)

    def meets(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start
    return meets


def proposed_spans(text: str | None) -> list[tuple[str, int, int, bool, str]]:
    """``(kind, start, end, base, pattern)`` of all strict matches and loose proposals."""
    if not text:
        return []
    strict = list(_matches(text))
    meets = _overlap([(s, e) for _, s, e, good in strict if good])
    spans = [(k, s, e, good, _pattern(text, k, s, e, 1 if good else -1)) for k, s, e, good in strict if good or not meets(s, e)]
    loose = [("phone", m) for m in LOCAL_PHONE.finditer(text)]
    if "dot" in text:
        loose += [("email", m) for m in DISGUISED_EMAIL.finditer(text)]
    return spans + [(k, *m.span(), False, _pattern(text, k, *m.span(), 0)) for k, m in loose if not meets(*m.span())]


def _propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "base", "pattern"), s)) for s in proposed_spans(text)] for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})


FOUND = "doc_id long, found array<struct<kind: string, start: int, end: int, base: boolean, pattern: string>>"


def labeler_reliability(votes: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (-1, 0, 1 per labeler).

    Returns the probability that each pattern is personal data and, for both
    truths, how often each labeler gives each vote. Pseudo-counts say that a
    labeler is right more often than wrong, which also fixes which truth is which.
    """
    given = votes[:, :, None] == np.array([-1, 0, 1])
    prior = np.array([[[8.0, 4, 1]], [[1.0, 4, 8]]])
    truth = np.clip(0.5 + 0.25 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(steps):
        share = np.stack([1 - truth, truth]) * weight
        rates = np.einsum("tp,plv->tlv", share, given) + prior
        rates /= rates.sum(axis=2, keepdims=True)
        score = np.log(share.sum(axis=1) + 1)[:, None] + np.einsum("plv,tlv->tp", given, np.log(rates))
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return truth, rates


def train_classifier(features: np.ndarray, truth: np.ndarray, weight: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression on probabilities, by Newton steps with a small ridge."""
    beta = np.zeros(features.shape[1])
    weight = weight / weight.sum() * min(weight.sum(), 10_000)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (truth - p)) - 0.1 * beta
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return beta


def accepted_patterns(counts: dict[str, int], least: float = 0.9) -> list[str]:
    """Patterns that the final classifier takes for personal data with probability ``least``."""
    if not counts:
        return []
    names = sorted(counts)
    weight = np.array([counts[n] for n in names], dtype=float)
    parts = [n.split(":") for n in names]
    votes = np.array([[{"n": -1, "-": 0, "y": 1}[v] for v in p[1]] for p in parts])
    truth = np.empty(len(names))
    kinds = np.array([p[0] for p in parts])
    for kind in np.unique(kinds):
        own = kinds == kind
        truth[own] = labeler_reliability(votes[own], weight[own])[0]
    traits = [[f"kind {p[0]}", *(f"{p[0]} {i}{v}" for i, v in enumerate(p[1])), f"{p[0]} digits {p[2][0]}", f"joined {p[2][1]}"]
              for p in parts]
    column = {t: i for i, t in enumerate(sorted({t for row in traits for t in row}))}
    features = np.zeros((len(names), len(column)))
    for row, own in enumerate(traits):
        features[row, [column[t] for t in own]] = 1
    chance = 1 / (1 + np.exp(-features @ train_classifier(features, truth, weight)))
    return [n for n, c in zip(names, chance) if c >= least]


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs(doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end, base)`` by kind (email, ip, card,
    phone), then start; offsets are code points, ``end`` exclusive. ``base`` spans
    met a strict pattern and its check; the others were added by the trained
    classifier and never overlap a base span. Null or empty texts have none, long ones are
    searched whole, repeated rows are judged each, other columns are ignored.
    """
    found = kept(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(_propose, FOUND))
    counts = found.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count()
    accepted = accepted_patterns({r["pattern"]: r["count"] for r in counts.collect()})
    keep = lambda s: s["base"] | s["pattern"].isin(accepted)
    rank = lambda kind: F.array_position(F.lit(KINDS), kind)
    ordered = F.array_sort(F.transform(F.filter("found", keep), lambda s: F.struct(
        rank(s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
    return found.select("doc_id", F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))


def mask(text: str | None, accepted: set[str]) -> str | None:
    """``text`` with its base spans and those of ``accepted`` patterns replaced by their kind
    in angle brackets; where spans overlap, the first one's kind."""
    parts, done = [], 0
    for kind, start, end, base, pattern in sorted(proposed_spans(text), key=lambda s: (s[1], -s[2])):
        if end > done and (base or pattern in accepted):
            parts += [text[done:start], f"<{kind}>"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]]) if parts else text


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in angle
    brackets. All rows and columns stay, also those with a null or repeated ``doc_id``.

    Texts are read twice, to learn from all proposals and then to mask, but never moved or stored.
    """
    def patterns_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s[4] for s in proposed_spans(t)])

    def masked_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask(t, accepted))

    patterns = F.pandas_udf(patterns_of, "array<string>")
    counts = docs.select(F.explode(patterns(F.col("text").cast("string"))).alias("pattern")).groupBy("pattern").count()
    accepted = set(accepted_patterns({r["pattern"]: r["count"] for r in counts.collect()}))
    return docs.withColumn("text", F.pandas_udf(masked_of, "string")(F.col("text").cast("string")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold personal data, and where?"""
    base = F.filter("spans", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_spans(table(spark, data_dir, "documents")).select(
        "doc_id", *map(number, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
