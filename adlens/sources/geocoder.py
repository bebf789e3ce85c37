"""Stored reverse-geocoder responses: JSON bodies parsed with native JSON functions.

Bodies are irregular: ``status`` is a number or a numeric string, ``businessarea``
may be a string or ``[]``, and arrays may hold non-objects. A body is parsed once into
a variant, which keeps the type of every value, so text that looks like an object or
an array is still text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _field(value: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(value, f"$.{path}", kind)


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def _objects(value: Column, path: str) -> Column:
    """The object items of the array at ``path``; none if there is no array."""
    items = F.coalesce(_field(value, path, "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(items, lambda x: _is(x, "OBJECT"))


def _text(value: Column, name: str) -> Column:
    """The field ``name`` if it is a JSON string; null for numbers, arrays and other values."""
    return F.when(_is(_field(value, name), "STRING"), _field(value, name, "string"))


def parse_bodies(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add parsed columns to ``responses``:

    * ``status``: int, null when the body is not a JSON object or status is absent
      or not numeric
    * ``has_regeocode``: regeocode is a non-empty object
    * ``has_pois_array``: regeocode is an object holding a ``pois`` array
    * ``pois``: object items of ``regeocode.pois`` as ``(businessarea, type)``
    * ``area_names``: string ``name`` of each object item of
      ``regeocode.addressComponent.businessAreas``
    """
    # Read as the only item of an array, a body with anything after its object is malformed.
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))), "$", "array<variant>")
    value, number = F.col("__value"), F.col("__status")
    return (responses.withColumn("__items", items)
            .withColumn("__value", F.when((F.size("__items") == 1) & _is(F.col("__items")[0], "OBJECT"), F.col("__items")[0]))
            .withColumn("__status", _field(value, "status", "string").try_cast("double"))
            .withColumn("status", F.when(number == F.floor(number), number.try_cast("int")))
            .withColumn("has_regeocode", _is(_field(value, "regeocode"), "OBJECT<")
                        & ~F.schema_of_variant(_field(value, "regeocode")).eqNullSafe("OBJECT<>"))
            .withColumn("has_pois_array", _is(_field(value, "regeocode.pois"), "ARRAY"))
            .withColumn("pois", F.transform(_objects(value, "regeocode.pois"), lambda p: F.struct(
                _field(p, "businessarea", "string").alias("businessarea"), _text(p, "type").alias("type"))))
            .withColumn("area_names", F.filter(F.transform(
                _objects(value, "regeocode.addressComponent.businessAreas"), lambda a: _text(a, "name")), lambda n: n.isNotNull()))
            .drop("__items", "__value", "__status"))


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """``(response_id, status, has_regeocode, pois, area_names)`` per stored response."""
    return parse_bodies(responses).select(
        "response_id", "status", "has_regeocode", "pois", "area_names")


def usable(parsed: DataFrame) -> Column:
    """A response whose status is a non-zero number and whose regeocode is a non-empty object."""
    return F.coalesce(F.col("status") != 0, F.lit(False)) & F.col("has_regeocode")
