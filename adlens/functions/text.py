"""String predicates and measures shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage return,
# next line, and every space, line and paragraph separator (U+3000 included).

# The same characters listed one by one: the controls U+0009-U+000D and U+0085, then
# the separators U+0020, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITE_SPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0085"
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one character that is not white space; null is blank.

    Trimming the listed characters keeps the test inside generated code (no regex)."""
    return F.coalesce(F.length(F.btrim(c, F.lit(WHITE_SPACE_CHARS))) > 0, F.lit(False))


def not_empty(c: Column) -> Column:
    """True when ``c`` is neither null nor ''. White space alone passes."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def or_empty(c: Column) -> Column:
    """Null text read as ''."""
    return F.coalesce(c, F.lit(""))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as JVM strings count it: a character outside the
    Basic Multilingual Plane (most emoji) counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")
