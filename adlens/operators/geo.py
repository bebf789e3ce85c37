"""Geo enrichment: located events, geohash cells, the business-area cache and place counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, cell_steps, with_geohash
from adlens.functions.numbers import parse_double
from adlens.operators.graph import connected_components
from adlens.operators.identity import with_user_key
from adlens.operators.lookup import small_side
from adlens.sinks.tables import staged
from adlens.sources.geocoder import parse_bodies, usable

# Bounding box, inclusive, inside which an event counts as located.
LONG_MIN, LONG_MAX = 73.0, 135.0
LAT_MIN, LAT_MAX = 3.0, 54.0
CELL_PRECISION = 8
EARTH_RADIUS = 6_371_000
#: Cells along each side of a block. Inside the box, that is over 1,200 metres.
BLOCK_CELLS = 64


def in_box(lon: Column, lat: Column) -> Column:
    return lon.between(LONG_MIN, LONG_MAX) & lat.between(LAT_MIN, LAT_MAX)


def is_located(long_col: Column | None = None, lat_col: Column | None = None) -> Column:
    lon = parse_double(F.col("long") if long_col is None else long_col)
    lat = parse_double(F.col("lat") if lat_col is None else lat_col)
    return in_box(lon, lat)


def with_cell(df: DataFrame, out: str = "geohash", long_col: str = "long",
              lat_col: str = "lat", located_only: bool = False) -> DataFrame:
    """Add the geohash cell of the coordinate texts ``long_col`` / ``lat_col``.

    The texts are parsed once; with ``located_only`` the cell is null outside the box."""
    parsed = (df.withColumn("__lon", parse_double(F.col(long_col)))
              .withColumn("__lat", parse_double(F.col(lat_col))))
    out_df = with_geohash(parsed, F.col("__lat"), F.col("__lon"), out, CELL_PRECISION)
    if located_only:
        out_df = out_df.withColumn(out, F.when(in_box(F.col("__lon"), F.col("__lat")), F.col(out)))
    return out_df.drop("__lon", "__lat")


def located_cells(events: DataFrame) -> DataFrame:
    """Located events with their ``geohash`` cell."""
    return with_cell(events, located_only=True).where(F.col("geohash").isNotNull())


def point_geohashes(events: DataFrame) -> DataFrame:
    """``(long, lat, geohash, events)`` per distinct located coordinate text pair."""
    pts = (events.select("long", "lat").where(is_located())
           .groupBy("long", "lat").agg(F.count("*").alias("events")))
    return with_cell(pts).select("long", "lat", "geohash", "events")


def unresolved_cells(events: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Cells of located events with no cache entry or an '' one, with the cell's
    smallest point (by long value, lat value, then texts) and its located events."""
    pts = point_geohashes(events)
    per_cell = pts.groupBy("geohash").agg(
        F.min(F.struct(parse_double(F.col("long")).alias("lv"), parse_double(F.col("lat")).alias("av"),
                       F.col("long"), F.col("lat"))).alias("p"),
        F.sum("events").cast("long").alias("events"))
    resolved = area_cache.where(F.col("areas") != F.lit("")).select("geohash")
    return (per_cell.join(small_side(resolved), "geohash", "left_anti")
            .select("geohash", F.col("p.long").alias("long"), F.col("p.lat").alias("lat"), "events"))


def area_cache_coverage(events: DataFrame, area_cache: DataFrame) -> DataFrame:
    """``(status, events, cells)``: each event is unlocated, a hit (areas not ''),
    empty (areas '') or a miss (no entry)."""
    # Points are summed per coordinate pair before the cell lookup, all unlocated ones as one.
    place = lambda c: F.when(is_located(), F.col(c)).alias(c)
    points = events.select(place("long"), place("lat")).groupBy("long", "lat").agg(F.count("*").alias("n"))
    located = with_cell(points).select(F.when(F.col("long").isNotNull(), F.col("geohash")).alias("geohash"), "n")
    cache = small_side(area_cache.select(F.col("geohash").alias("__cell"), "areas"))
    looked = located.join(cache, located["geohash"] == cache["__cell"], "left")
    status = (F.when(F.col("geohash").isNull(), F.lit("unlocated")).when(F.col("__cell").isNull(), F.lit("miss"))
              .when(F.col("areas") == F.lit(""), F.lit("empty")).otherwise(F.lit("hit")))
    return (looked.groupBy(status.alias("status"))
                      .agg(F.sum("n").cast("long").alias("events"),
                           F.count_distinct("geohash").alias("cells")))


def geocode_business_areas(responses: DataFrame) -> DataFrame:
    """``(response_id, geohash, areas)`` for usable responses, areas in order, keyed by
    the cell of the point asked for."""
    parsed = parse_bodies(responses)
    return with_cell(parsed.where(usable(parsed))).select(
        "response_id", "geohash", F.col("area_names").alias("areas"))


def refresh_area_cache(area_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache with absent or '' entries filled from the latest usable response of
    their cell (largest fetched_at, then response_id); resolved entries are kept."""
    parsed = parse_bodies(responses)
    cand = with_cell(parsed.where(usable(parsed))).select(
        "response_id", "geohash", "fetched_at", F.col("area_names").alias("areas"))
    latest = (cand.groupBy("geohash")
              .agg(F.max(F.struct("fetched_at", "response_id", "areas")).alias("c"))
              .select("geohash", F.array_join(F.col("c.areas"), ",").alias("new_areas"),
                      F.col("c.fetched_at").alias("fetched_at"), F.lit(True).alias("found")))
    both = area_cache.select("geohash", "areas", "cached_at").join(latest, "geohash", "full_outer")
    filled = F.col("found") & (F.coalesce("areas", F.lit("")) == F.lit(""))
    pick = lambda new, old: F.when(filled, F.col(new)).otherwise(F.col(old)).alias(old)
    return both.select("geohash", pick("new_areas", "areas"), pick("fetched_at", "cached_at"))


def _centres(cells: DataFrame) -> DataFrame:
    """``cells`` with the centre of each ``geohash`` in radians, and the block it lies in.

    They are written, as Spark would otherwise carry the long terms of the steps into every filter it infers."""
    x, y = cell_steps(F.col("geohash"), CELL_PRECISION)
    count = float(1 << (5 * CELL_PRECISION // 2))
    placed = cells.withColumns({"x": x, "y": y})
    placed = staged(placed, "placed-cells")
    return placed.select(*cells.columns, F.radians((F.col("x") + 0.5) * (360 / count) - 180).alias("lon"), F.radians((F.col("y") + 0.5) * (180 / count) - 90).alias("lat"),
                         F.floor(F.col("x") / BLOCK_CELLS).alias("bx"), F.floor(F.col("y") / BLOCK_CELLS).alias("by"))


def nearest_business_areas(events: DataFrame, area_cache: DataFrame, within: int = 1000) -> DataFrame:
    """``(geohash, near_geohash, distance_m, areas, events)``: unresolved cells that a resolved one lies near.

    Each gets the areas of the nearest cell, at most ``within`` metres off (1,200 at most); of equally near
    ones, that with the smallest geohash. Only cells of neighbouring blocks are compared, and a block holds
    no more than 4,096 cells, however many events they have."""
    if within > 1200:
        raise ValueError("cells further apart than 1,200 metres may lie in blocks that don't touch")
    known = _centres(area_cache.where((F.col("areas") != "") & F.col("geohash").rlike(rf"\A[{GEOHASH_ALPHABET}]{{{CELL_PRECISION}}}\z"))
                     .select("geohash", "areas"))
    known = known.select(F.col("geohash").alias("near_geohash"), "areas", F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), "bx", "by")
    around = F.array(*[F.struct((F.col("bx") + dx).alias("bx"), (F.col("by") + dy).alias("by")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    asked = _centres(unresolved_cells(events, area_cache).select("geohash", "events"))
    asked = asked.select("geohash", "events", "lon", "lat", F.explode(around).alias("b")).select("geohash", "events", "lon", "lat", "b.*")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    metres = F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(half("lat", "lat2") + F.cos("lat") * F.cos("lat2") * half("lon", "lon2")))).cast("long")
    near = asked.join(known, ["bx", "by"]).withColumn("distance_m", metres).where(F.col("distance_m") <= within)
    best = near.groupBy("geohash", "events").agg(F.min(F.struct("distance_m", "near_geohash", "areas")).alias("n"))
    return best.select("geohash", "n.near_geohash", "n.distance_m", "n.areas", "events")


def poi_business_area_counts(responses: DataFrame) -> DataFrame:
    """Places per ``businessarea`` over every response with a regeocode object and a
    pois array (status unchecked); '' and ``[]`` are excluded, a missing value counts
    under null."""
    parsed = parse_bodies(responses).where(F.col("has_pois_array"))
    places = parsed.select(F.explode("pois").alias("p")).select(F.col("p.businessarea").alias("businessarea"))
    keep = F.col("businessarea").isNull() | ~F.col("businessarea").isin("", "[]")
    return places.where(keep).groupBy("businessarea").agg(F.count("*").alias("count"))


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """Counts of every non-empty ``;``-separated type term of the places of usable
    responses with a non-empty pois array; terms of all levels count together."""
    parsed = parse_bodies(responses)
    ok = parsed.where(usable(parsed) & (F.size("pois") > 0))
    terms = (ok.select(F.explode("pois").alias("p"))
             .where(F.col("p.type").isNotNull())
             .select(F.explode(F.split(F.col("p.type"), ";", -1)).alias("type_term"))
             .where(F.col("type_term") != F.lit("")))
    return terms.groupBy("type_term").agg(F.count("*").alias("count"))


def audience_hotspots(events: DataFrame, least_users: int = 10, precision: int = 6) -> DataFrame:
    """``(zone, hotspot, users, hotspot_users)``: zones with ``least_users`` users, and what they join up to.

    A zone is the start of a cell. Busy zones that touch, if only at a corner, belong to one hotspot, which
    is named after its smallest zone. Users are made distinct before they are counted, so a busy
    place costs no task more than others."""
    seen = (located_cells(with_user_key(events)).select(F.substring("geohash", 1, precision).alias("zone"), "user_key").distinct())
    busy = seen.groupBy("zone").agg(F.count("*").alias("users")).where(F.col("users") >= least_users)
    x, y = cell_steps(F.col("zone"), precision)
    busy = staged(busy.select("zone", "users", x.alias("x"), y.alias("y")), "busy-zones")
    # Half of the neighbours are enough, as links have no direction.
    beside = F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    near = busy.select(F.col("zone").alias("src"), F.explode(beside).alias("n")).select("src", "n.x", "n.y")
    links = near.join(busy.select(F.col("zone").alias("dst"), "x", "y"), ["x", "y"]).select("src", "dst")
    zones = connected_components(links).select(F.col("id").alias("zone"), F.col("component").alias("hotspot"))
    reached = seen.join(zones, "zone").select("hotspot", "user_key").distinct().groupBy("hotspot").agg(F.count("*").alias("hotspot_users"))
    return busy.join(zones, "zone").join(reached, "hotspot").select("zone", "hotspot", "users", "hotspot_users")
