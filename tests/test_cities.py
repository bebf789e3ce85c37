"""Borrowed business areas against a search of all cells, and guessed cities against hidden ones."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import geo
from adlens.operators.cities import has_city, likely_cities
from adlens.plans import geo as plans
from adlens.schema import BID_EVENT_SCHEMA
from adlens.sources.tables import AREA_CACHE, BID_EVENTS, read_table

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def centre(cell):
    bits = "".join(f"{ALPHABET.index(c):05b}" for c in cell)
    middle = lambda part, span: (int(part, 2) + 0.5) * span / 2 ** len(part) - span / 2
    return math.radians(middle(bits[::2], 360)), math.radians(middle(bits[1::2], 180))


def metres(a, b):
    (x, y), (u, v) = centre(a), centre(b)
    return round(6_371_000 * 2 * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2)))


def nearest(unresolved, cache):
    known = {(r["geohash"], r["areas"]) for r in cache if r["areas"] and len(r["geohash"]) == 8 and set(r["geohash"]) <= set(ALPHABET)}
    found = set()
    for cell, events in unresolved:
        distance, near, areas = min(((metres(cell, k), k, a) for k, a in known), default=(9999, "", ""))
        if distance <= 1000:
            found.add((cell, near, distance, areas, events))
    return found


def test_borrowed_areas_come_from_the_nearest_cell(spark, sf_dir):
    rng = random.Random(3)
    point = lambda lat: (f"{116 + rng.random() / 20:.5f}", f"{lat + rng.random() / 20:.5f}")
    points = [point(rng.choice([3.01, 31.2, 53.9])) for _ in range(300)]
    points += points[:1] * 200  # a busy place
    table = spark.createDataFrame(points, "long string, lat string")
    cells = geo.with_cell(spark.createDataFrame([point(lat) for lat in [3.01, 31.2, 53.9] * 15], "long string, lat string"))
    cache = cells.select("geohash", F.concat(F.lit("near "), "lat").alias("areas")).unionByName(
        spark.createDataFrame([("aaaaaaaa", "no cell"), ("wx4", "short"), ("wx4g0bm6\n", "longer"), ("wx4g0bm6", ""), ("wx4g0bm7", None)], "geohash string, areas string"))
    cache = spark.createDataFrame(cache.collect(), cache.schema)
    for events, known in ((table, cache), (read_table(spark, sf_dir, BID_EVENTS), read_table(spark, sf_dir, AREA_CACHE))):
        want = nearest([(r["geohash"], r["events"]) for r in geo.unresolved_cells(events, known).collect()], known.collect())
        assert {tuple(r) for r in geo.nearest_business_areas(events, known).collect()} == want
        assert want or events is not table
    assert geo.nearest_business_areas(table, cache.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_hidden_cities_are_found_again(spark, sf_dir, seed):
    table = read_table(spark, sf_dir, BID_EVENTS).withColumn("k", F.xxhash64(F.lit(seed), *BID_EVENT_SCHEMA.fieldNames()))
    hide = has_city() & (F.pmod("k", F.lit(10)) == 0)
    masked = table.withColumns({"cityname": F.when(hide, "").otherwise(F.col("cityname")), "rtbcity": F.when(hide, "").otherwise(F.col("rtbcity"))})
    true = {}
    for r in table.where(hide).select("sessionid", "requestdate", "cityname").collect():
        true.setdefault((r[0], r[1]), r[2])
    got = [r for r in likely_cities(masked.drop("k")).collect() if (r["sessionid"], r["requestdate"]) in true]
    right = sum(r["cityname"] == true[r["sessionid"], r["requestdate"]] for r in got) / len(got)
    assert right >= 0.8
    assert abs(sum(r["confidence"] for r in got) / len(got) - right) <= 0.1


def test_every_unknown_city_gets_a_known_one(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        table, got = read_table(spark, base, BID_EVENTS), plans.fill_unknown_cities(spark, base).collect()
        assert len(got) == table.where(~F.coalesce(has_city(), F.lit(False))).count() > 0
        assert {r["cityname"] for r in got} <= {r[0] for r in table.where(has_city()).select("cityname").distinct().collect()}
        assert all(0 <= r["confidence"] <= 1 for r in got)
    nowhere = table.withColumn("cityname", F.lit(None).cast("string"))
    assert {(r["cityname"], r["confidence"]) for r in likely_cities(nowhere).collect()} == {(None, None)}
