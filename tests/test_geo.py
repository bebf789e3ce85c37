"""Geohash cells, geocoder parsing and place counts."""

from __future__ import annotations

import random

import pytest

from adlens.functions.geohash import GEOHASH_ALPHABET, geohash, with_geohash
from adlens.operators import geo
from adlens.plans import geo as geo_plans
from adlens.sources.geocoder import parse_geocode_responses
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_views, rows_of_spark


def bisect_geohash(lat: float, lon: float, precision: int = 8) -> str:
    """Geohash by interval halving, the textbook definition."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for i in range(5 * precision):
        axis = 0 if i % 2 == 0 else 1
        v = lon if axis == 0 else lat
        mid = (lo[axis] + hi[axis]) / 2
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    out = []
    for k in range(precision):
        n = 0
        for b in bits[5 * k:5 * k + 5]:
            n = n * 2 + b
        out.append(GEOHASH_ALPHABET[n])
    return "".join(out)


KNOWN = [
    (39.991957, 116.310003, "wx4ew8q6"),
    (3.0, 73.0, "t8ecj4hu"),
    (54.0, 135.0, "z1850n2h"),
    (45.0, 90.0, "y0000000"),
    (57.64911, 10.40744, "u4pruydq"),
]


def test_known_cells(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KNOWN], "lat double, lon double")
    staged = with_geohash(df, F.col("lat"), F.col("lon")).collect()
    direct = df.select(geohash(F.col("lat"), F.col("lon")).alias("g")).collect()
    assert [r["geohash"] for r in staged] == [g for _, _, g in KNOWN]
    assert [r["g"] for r in direct] == [g for _, _, g in KNOWN]


def test_random_points_match_bisection(spark):
    rnd = random.Random(11)
    pts = [(round(rnd.uniform(-90, 90), 6), round(rnd.uniform(-180, 180), 6)) for _ in range(3000)]
    pts += [(3.0, 73.0), (54.0, 135.0), (0.0, 0.0), (-90.0, -180.0), (90.0, 180.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [(r["lat"], r["lon"], r["geohash"]) for r in with_geohash(df, F.col("lat"), F.col("lon")).collect()]
    for lat, lon, g in got:
        assert g == bisect_geohash(lat, lon), (lat, lon)
    for lat, lon, g in got:
        assert len(g) == 8


# Hand-made geocoder bodies covering odd shapes: '[]' areas, non-object items,
# a failed status, a cut-off body.
BODIES = [
    '{"status":"1","regeocode":{"pois":[{"businessarea":"A","type":"x;y"},{"businessarea":[],"type":"x"},{"businessarea":"","type":"z"},{"type":"z"}],"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}',
    '{"status":1,"regeocode":{"pois":[{"businessarea":"A","type":"x"},7],"addressComponent":{"businessAreas":[[]]}}}',
    '{"status":"1","regeocode":{"pois":[],"addressComponent":{"businessAreas":[[],{"name":"C"}]}}}',
    '{"status":"0"}',
    '{bad',
]


@pytest.fixture
def responses(spark):
    rows = [(i + 1, "116.310003", "39.991957", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, long string, lat string, body string") \
        .withColumn("fetched_at", F.current_timestamp())


def test_business_areas(responses):
    got = {r["response_id"]: r["areas"] for r in geo.geocode_business_areas(responses).collect()}
    assert got == {1: ["A", "B"], 2: [], 3: ["C"]}


def test_parse(responses):
    rows = {r["response_id"]: r for r in parse_geocode_responses(responses).collect()}
    assert rows[1]["status"] == 1 and rows[2]["status"] == 1
    assert rows[4]["status"] == 0 and rows[5]["status"] is None
    assert rows[4]["has_regeocode"] is False and rows[5]["pois"] == []
    assert [(p["businessarea"], p["type"]) for p in rows[1]["pois"]] == [
        ("A", "x;y"), ("[]", "x"), ("", "z"), (None, "z")]
    assert [(p["businessarea"], p["type"]) for p in rows[2]["pois"]] == [("A", "x")]


def test_poi_counts(responses):
    areas = {r["businessarea"]: r["count"] for r in geo.poi_business_area_counts(responses).collect()}
    assert areas == {"A": 2, None: 1}
    types = {r["type_term"]: r["count"] for r in geo.poi_type_counts(responses).collect()}
    assert types == {"x": 3, "y": 1, "z": 2}


def test_refresh_keeps_resolved(spark, responses):
    cache = spark.createDataFrame(
        [("wx4ew8q6", "", None)], "geohash string, areas string, cached_at timestamp")
    out = {r["geohash"]: r["areas"] for r in geo.refresh_area_cache(cache, responses).collect()}
    # Response 3 is the latest usable one for the cell.
    assert out == {"wx4ew8q6": "C"}
    resolved = spark.createDataFrame(
        [("wx4ew8q6", "Old", None)], "geohash string, areas string, cached_at timestamp")
    out = {r["geohash"]: r["areas"] for r in geo.refresh_area_cache(resolved, responses).collect()}
    assert out == {"wx4ew8q6": "Old"}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_refresh_is_idempotent_and_complete(spark, request, which):
    base = request.getfixturevalue(which)
    once = geo_plans.refresh_area_cache(spark, base)
    cache = duck_views(base).execute("SELECT count(*) FROM area_cache").fetchone()[0]
    assert once.select("geohash").distinct().count() == once.count() >= cache
    resp = spark.read.parquet(f"{base}/geo_responses.parquet")
    twice = geo.refresh_area_cache(once, resp)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_odd_json_values(spark):
    from adlens.sources.geocoder import parse_geocode_responses
    area = lambda names: '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": %s}, "pois": []}}' % names
    poi = lambda items: '{"status": 1.0, "regeocode": {"pois": %s}}' % items
    bodies = [area('[{"name": []}, {"name": 5}, {"name": "A"}, [], "{}"]'), poi('[{"type": []}, {"type": 5}, {"type": "a;b", "businessarea": []}, "{\\"type\\": 1}"]'),
              '{"status": 1} stray', '{"status": 1}{"status": 2}', '{"status": "1.5"}', "[1]", None]
    table = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")
    rows = {r["response_id"]: r for r in parse_geocode_responses(table).collect()}
    assert rows[0]["area_names"] == ["A"] and rows[0]["status"] == 1
    assert [tuple(p) for p in rows[1]["pois"]] == [(None, None), (None, None), ("[]", "a;b")] and rows[1]["status"] == 1
    assert all(rows[i]["status"] is None and rows[i]["pois"] == [] for i in range(2, 7))
