"""Text expressions: customer keys, display names, labels and money text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.sources.schemas import MONEY


def customer_key(name: Column | str) -> Column:
    """The identity of a customer in the ledger: the Unicode lower case of the
    name as typed, with no trimming and no accent folding, so 'Ana' and 'ANA'
    are one customer and 'Ana ' another."""
    return F.lower(F.col(name) if isinstance(name, str) else name)


def title_case(name: Column | str) -> Column:
    """Display form of a name: a letter is upper-cased when it starts the text
    or follows a character that is not a letter (blank, apostrophe, hyphen,
    underscore, digit, combining mark), and lower-cased otherwise.

    The text is cut into alternating runs of letters and non-letters; each run
    keeps its head upper-cased and its tail lower-cased. Case changes leave
    non-letters alone, so only letter runs change. NULL stays NULL.
    """
    col = F.col(name) if isinstance(name, str) else name
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(w.substr(F.lit(1), F.lit(1))),
                                              F.lower(w.substr(F.lit(2), F.length(w))))),
        "")


def first_word(text: Column | str) -> Column:
    """First maximal run of non-whitespace characters (Unicode whitespace);
    '' when the text is NULL, empty or all blank."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract(col, r"(?U)(\S+)", 1), F.lit(""))


def price_text(price: Column | str) -> Column:
    """Price as the till prints it in a label: trailing zeros dropped but one
    decimal kept (4.50 -> '4.5', 2.00 -> '2.0', 10.05 -> '10.05')."""
    col = F.col(price) if isinstance(price, str) else price
    return F.regexp_replace(col.cast(MONEY).cast("string"), r"(\.[0-9])0$", "$1")


def product_label(product: Column | str, price: Column | str) -> Column:
    """Lookup label '<product> - R$: <price text>'; NULL when the price is NULL."""
    prod = F.col(product) if isinstance(product, str) else product
    return F.concat(prod, F.lit(" - R$: "), price_text(price))


def money_text(amount: Column | str) -> Column:
    """Money with exactly two decimals and a point, no thousands separator."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast(MONEY).cast("string")


def _quote(literal: str) -> str:
    """Quote text for a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else ""


def like_pattern_regex(pattern: str) -> str:
    """Regular expression for a case-insensitive LIKE pattern with no escape
    character: '%' is any sequence, '_' any one character, everything else is
    literal. Matching is over the whole text, so a trailing blank counts."""
    out, literal = [], []
    for ch in pattern.lower():
        if ch in "%_":
            out.append(_quote("".join(literal)))
            literal = []
            out.append(".*" if ch == "%" else ".")
        else:
            literal.append(ch)
    out.append(_quote("".join(literal)))
    return "(?s)\\A" + "".join(out) + "\\z"


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """True when the lower-cased text matches the LIKE ``pattern`` (a value,
    never spliced into SQL)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(col).rlike(like_pattern_regex(pattern))
