"""Document fingerprints that compare texts of very unequal length.

A text is hashed into its distinct five-word shingles, and every hash below a fixed
fraction of all possible values stays. As the limit is the same for all texts, what two
fingerprints share estimates what the texts share, also if one is a small part of the
other; and the fingerprint of several texts together is the union of theirs. Short texts
would keep next to nothing, so the ``LEAST`` smallest hashes always stay. Two fingerprints
are then compared only up to the hash to which both are complete.

Everything here is made of Spark's own column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: Hashes have 48 bits; one of SCALE stays.
BITS, SCALE, LEAST = 48, 16, 64
LIMIT = (1 << BITS) // SCALE
SPACES = r"[\x20\x09-\x0D]+"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text``, an ascending array of hashes.

    Letters A-Z count as a-z, and words end at blanks, tabs and line breaks. A text of fewer
    than five words is one shingle. A null text counts as empty: it has no shingles. All rows and other columns
    stay as they are; a column called ``name`` gives way.
    """
    # One step per column: each is used several times by the next and computed once. Their
    # names start with more underscores than any column of ``docs`` has characters.
    free = "_" * (1 + max(map(len, docs.columns)))
    hashes, grams, low = free + "words", free + "grams", free + "low"
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), "")
    last = F.size(hashes) - WORDS + 1
    after = lambda i: [F.get(hashes, i + k) for k in range(1, WORDS)]
    windows = F.transform(F.slice(hashes, 1, F.greatest(last, F.lit(0))), lambda w, i: _hash(w, *after(i)))
    whole = F.when(F.size(hashes) > 0, F.array(_hash(hashes))).otherwise(F.array().cast("array<bigint>"))
    return (docs.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(grams, F.when(last > 0, windows).otherwise(whole))
            .withColumn(low, F.array_distinct(F.filter(grams, lambda h: h < LIMIT)))
            .withColumn(name, F.when(F.size(low) >= LEAST, F.array_sort(low)).otherwise(smallest(F.array_distinct(grams))))
            .drop(hashes, grams, low))


def _hash(*parts: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - BITS)


def smallest(hashes: Column) -> Column:
    return F.slice(F.array_sort(hashes), 1, LEAST)


def complete_to(fingerprint: Column) -> Column:
    """The greatest value up to which ``fingerprint`` has all hashes of its text."""
    return (F.when(F.size(fingerprint) < LEAST, F.lit((1 << BITS) - 1))
            .otherwise(F.greatest(F.lit(LIMIT - 1), F.array_max(fingerprint))))


def _compared(a: str, b: str) -> tuple[Column, Column, Column]:
    """How many hashes both have, and each has, up to where both are complete."""
    bound = F.least(complete_to(F.col(a)), complete_to(F.col(b)))
    number = lambda hashes: F.size(F.filter(hashes, lambda h: h <= bound))
    return number(F.array_intersect(a, b)), number(F.col(a)), number(F.col(b))


def likeness(a: str, b: str) -> Column:
    """Estimated share of the shingles of two texts that both have, from 0 to 1; 1 if
    neither has any."""
    both, own, other = _compared(a, b)
    return F.coalesce(F.try_divide(both, own + other - both), F.lit(1.0))


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1; null
    if the first has none that can be compared."""
    both, own, _ = _compared(a, b)
    return F.try_divide(both, own)


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts together."""
    union = F.array_union(a, b)
    low = F.filter(union, lambda h: h < LIMIT)
    return F.when(F.size(low) >= LEAST, F.array_sort(low)).otherwise(smallest(union))


def as_text(fingerprint: str) -> Column:
    """Twelve hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), BITS // 4, "0")), "")
