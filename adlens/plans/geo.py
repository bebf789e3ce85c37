"""Geo jobs: coordinates, geohash cells, the area cache and geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo
from adlens.operators.cities import likely_cities
from adlens.session import work_path
from adlens.sinks.history import path_exists
from adlens.sinks.tables import replace_table
from adlens.sources.geocoder import parse_geocode_responses as _parse
from adlens.sources.tables import AREA_CACHE, BID_EVENTS, GEO_RESPONSES, read_table


def point_geohashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geohash cell and located events of each distinct coordinate pair."""
    return geo.point_geohashes(read_table(spark, base_dir, BID_EVENTS))


def unresolved_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells that still need geocoding, with one point to look up for each."""
    return geo.unresolved_cells(read_table(spark, base_dir, BID_EVENTS),
                                read_table(spark, base_dir, AREA_CACHE))


def nearest_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business areas for cells that still need geocoding, borrowed from the nearest resolved cell."""
    return geo.nearest_business_areas(read_table(spark, base_dir, BID_EVENTS),
                                      read_table(spark, base_dir, AREA_CACHE))


def fill_unknown_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most likely city of each event whose own is unknown, and how likely it is."""
    return likely_cities(read_table(spark, base_dir, BID_EVENTS))


def area_cache_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many events the cache serves: hit, empty, miss or unlocated."""
    return geo.area_cache_coverage(read_table(spark, base_dir, BID_EVENTS),
                                   read_table(spark, base_dir, AREA_CACHE))


def parse_geocode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, places and business-area names of each stored response."""
    return _parse(read_table(spark, base_dir, GEO_RESPONSES))


def geocode_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area names of each usable response, keyed by its cell."""
    return geo.geocode_business_areas(read_table(spark, base_dir, GEO_RESPONSES))


def refresh_area_cache(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The cache with missing or empty cells filled from stored responses.

    ``target`` is the cache table, which the refreshed one replaces. Where there is none
    yet, by default in the work folder, it starts from ``area_cache``."""
    target = target or work_path(spark, "area-cache")
    current = spark.read.parquet(target) if path_exists(spark, target) else read_table(spark, base_dir, AREA_CACHE)
    merged = geo.refresh_area_cache(current, read_table(spark, base_dir, GEO_RESPONSES))
    return replace_table(spark, merged, target)


def poi_business_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places per business-area name over all stored responses."""
    return geo.poi_business_area_counts(read_table(spark, base_dir, GEO_RESPONSES))


def poi_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place type terms at all levels over usable responses."""
    return geo.poi_type_counts(read_table(spark, base_dir, GEO_RESPONSES))
