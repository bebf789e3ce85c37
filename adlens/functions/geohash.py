"""Geohash cells as native column arithmetic.

Each axis is cut into ``2**bits`` equal steps over its full range; a value on a
step edge belongs to the upper step. The step numbers are bit-interleaved,
longitude first, and read five bits at a time through the geohash alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32 symbols of the standard geohash base-32 alphabet, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Masks that spread the low 32 bits of a long onto its even bit positions.
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _step(value: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    idx = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(n))).cast("long")
    return F.least(F.greatest(idx, F.lit(0).cast("long")), F.lit(n - 1).cast("long"))


def _spread(x: Column) -> Column:
    for shift, mask in _SPREAD_STEPS:
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """Geohash text of ``precision`` characters for double columns ``lat`` and ``lon``."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _step(lon, -180.0, 180.0, lon_bits)
    y = _step(lat, -90.0, 90.0, lat_bits)
    if lon_bits == lat_bits:
        code = F.shiftleft(_spread(x), 1).bitwiseOR(_spread(y))
    else:
        code = _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            (F.shiftright(code, total - 5 * (k + 1)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            1,
        )
        for k in range(precision)
    ]
    return F.concat(*chars)


def cell_steps(cell: Column, precision: int) -> tuple[Column, Column]:
    """The longitude and latitude step numbers of a geohash of ``precision`` characters."""
    values = [F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, k + 1, 1)) - 1 for k in range(precision)]
    steps = [F.lit(0), F.lit(0)]
    for bit in range(5 * precision):
        steps[bit % 2] = steps[bit % 2] * 2 + F.shiftright(values[bit // 5], 4 - bit % 5).bitwiseAND(F.lit(1))
    return steps[0].cast("long"), steps[1].cast("long")


def with_geohash(df: DataFrame, lat: Column, lon: Column, out: str = "geohash",
                 precision: int = 8) -> DataFrame:
    """``df`` with an ``out`` column holding the geohash of ``lat`` / ``lon``.

    The same result as :func:`geohash`, built one projection per step: every step
    reads the previous step's column, so each input expression (often a parse of
    coordinate text) is evaluated once per row instead of once per bit."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    t = df.withColumns({"__gh_x": _step(lon, -180.0, 180.0, lon_bits),
                        "__gh_y": _step(lat, -90.0, 90.0, lat_bits)})
    for shift, mask in _SPREAD_STEPS:
        t = t.withColumns({
            c: F.col(c).bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
            for c in ("__gh_x", "__gh_y")})
    if lon_bits == lat_bits:
        code = F.shiftleft("__gh_x", 1).bitwiseOR(F.col("__gh_y"))
    else:
        code = F.col("__gh_x").bitwiseOR(F.shiftleft("__gh_y", 1))
    t = t.withColumn("__gh_code", code)
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            (F.shiftright("__gh_code", total - 5 * (k + 1)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            1,
        )
        for k in range(precision)
    ]
    return t.withColumn(out, F.concat(*chars)).drop("__gh_x", "__gh_y", "__gh_code")
