"""Index terms: how text is split into words and which words are kept.

A term is a lower-cased word.  Words are maximal runs of letters, marks,
digits and underscores; a single ``.``, ``:``, apostrophe or ``·`` between
two letters joins them, and a single ``.``, ``,``, ``;`` or apostrophe
between two digits joins them.  Every Han or Hiragana character is a word
of its own.  The rules follow a standard Unicode word-break analyzer closely
enough for alphabetic scripts, and stay inside Spark's JVM regex engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one word.  The possessive ``++`` keeps very long tokens
# (tens of thousands of characters) from exhausting the regex stack.
_LETTER = r"[\p{L}&&[^\p{IsHan}\p{IsHiragana}]]"
WORD_PATTERN = (
    r"(?:[a-z0-9_]++"  # most of a lower-cased text, and much faster than the classes below
    r"|[[\p{L}\p{M}\p{Nd}_]&&[^\p{IsHan}\p{IsHiragana}]]++"
    rf"|[.:'’·](?<={_LETTER}.)(?={_LETTER})"
    r"|[.,;'’](?<=\p{Nd}.)(?=\p{Nd}))++"
    r"|[\p{IsHan}\p{IsHiragana}]"
)

# English stop words removed from the index (the classic analyzer's list).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# Words that read as numbers: hex with 0x, or only digits, commas and a-f,
# or digits and commas around a single dot.  So "face", "bad" and "de" are
# treated as numbers and never indexed.
NUMBER_PATTERN = r"^(0x[0-9a-f]+|[0-9a-f,]*|[0-9,]*\.[0-9,]*)$"

UNDERSCORES_PATTERN = r"^_+$"

MAX_TERM_LENGTH = 255


def is_kept_term(term: Column, drop_numbers: bool = True) -> Column:
    """True for a lower-cased word that belongs in the index."""
    dropped = f"{UNDERSCORES_PATTERN}|{NUMBER_PATTERN}" if drop_numbers else UNDERSCORES_PATTERN
    return (F.length(term) <= MAX_TERM_LENGTH) & ~term.isin(*STOP_WORDS) & ~term.rlike(dropped)


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text`` in text order (null for null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def terms(text: Column, drop_numbers: bool = True) -> Column:
    """Array of the kept index terms of ``text`` in text order."""
    return F.filter(words(text), lambda t: is_kept_term(t, drop_numbers))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_counts(found: Column) -> Column:
    """Array of ``term, tf`` of the different terms in an array without nulls, in byte order.

    Equal terms are neighbours in the sorted array, so that the places where they end tell their counts.
    """

    def counted(ordered: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(ordered)), lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return _bound(ends, lambda own: F.transform(own, lambda end, k: F.struct(
            F.get(ordered, end - 1).alias("term"), (end - F.coalesce(F.get(own, k - 1), F.lit(0))).alias("tf"))))

    return _bound(F.sort_array(found), counted)


def can_be_term(keyword: str) -> bool:
    """False for a keyword that no document can hold as a term (a stop word,
    a number-like word, several words, an over-long word).  Used only to skip
    work; matching itself is always done against the terms."""
    import re

    kw = keyword.lower()
    if not kw or len(kw) > MAX_TERM_LENGTH or kw in STOP_WORDS:
        return False
    if re.search(r"\s", kw) or re.fullmatch(UNDERSCORES_PATTERN[1:-1], kw):
        return False
    return re.fullmatch(NUMBER_PATTERN[1:-1], kw) is None


def keyword_term(keyword: str) -> Column:
    """A search keyword as it is matched against terms: lower-cased only (not
    trimmed or split), by the same function that lower-cases the text.  The
    expression folds to a literal, so filters on it reach Parquet scans."""
    return F.lower(F.lit(keyword))
