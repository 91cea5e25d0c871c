"""Text column functions, all built from Spark's own expressions.

Every function here runs inside the JVM (whole-stage code generation), never
in a Python worker. White space follows Python's ``str.isspace`` so that the
results agree with the per-document Python chunker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() and str.split() treat as white space,
# in code point order: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators U+001C..U+001F, space, next line
# U+0085, no-break space U+00A0, ogham space mark U+1680, the spaces
# U+2000..U+200A, line separator U+2028, paragraph separator U+2029, narrow
# no-break space U+202F, medium mathematical space U+205F, ideographic space
# U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of characters that are not white space in the sense above. Java's
# (?U)\s is Unicode White_Space, which lacks only U+001C..U+001F.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

# ASCII white space as Java's \s without the Unicode flag: space, tab, line
# feed, vertical tab, form feed, carriage return.
ASCII_SPACE_RUN = r"[ \t\n\x0b\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space as ``str.strip()`` does; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def count_words(c: Column | str) -> Column:
    """Number of white-space-separated words, as ``len(text.split())``; NULL gives NULL."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN)).cast("int")


def split_word_count(c: Column | str) -> Column:
    """Pieces of ``split(text, '\\s+')``: empty leading and trailing pieces count; NULL gives NULL.

    ``size`` of NULL is -1 when ANSI mode is off, so NULL is handled first.
    """
    text = _col(c)
    return F.when(text.isNotNull(), F.size(F.split(text, ASCII_SPACE_RUN))).cast("int")


def char_length(c: Column | str) -> Column:
    """Number of characters (code points)."""
    return F.length(_col(c)).cast("int")


def search_text(c: Column | str) -> Column:
    """Lower-cased text for case-insensitive substring search."""
    return F.lower(_col(c))


def contains_keyword(search: Column | str, keyword: str) -> Column:
    """Literal substring test of a lower-cased keyword against lower-cased text."""
    return F.contains(_col(search), F.lit(keyword.lower()))


def prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters, or all of a shorter text."""
    return F.substring(_col(c), 1, n)


def chunk_key(source: Column | str, chunk_id: Column | str) -> Column:
    """``source:chunk_id`` with NULL parts skipped together with their separator."""
    return F.concat_ws(":", _col(source), _col(chunk_id).cast("string"))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(F.length(strip_whitespace(c)) == 0, F.lit(True))
