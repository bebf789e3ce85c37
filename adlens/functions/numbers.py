"""Parsing of numeric log fields.

A field that is empty or does not follow the rule for its type becomes 0. Ints
are an optional sign and ASCII digits within the 32-bit range; doubles are a
decimal number with an optional exponent and an optional ``d``/``f`` suffix,
surrounded by optional white space (characters up to U+0020).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
_PAD = r"[\x00-\x20]*"
DOUBLE_PATTERN = rf"^{_PAD}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?{_PAD}\z"


def int_or_null(c: Column) -> Column:
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def double_or_null(c: Column) -> Column:
    # Spark's string-to-double cast already trims characters up to U+0020 and accepts a
    # d/f suffix; the pattern rules out the other forms it would take (NaN, Infinity).
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_int(c: Column) -> Column:
    return F.coalesce(int_or_null(c), F.lit(0))


def parse_double(c: Column) -> Column:
    return F.coalesce(double_or_null(c), F.lit(0.0))


def parse_field(c: Column, type_name: str) -> Column:
    if type_name == "int":
        return parse_int(c)
    if type_name == "double":
        return parse_double(c)
    return c
