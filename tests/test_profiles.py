"""Tag families, profiles, ID and dictionary queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from adlens.plans import dictionaries, geo, profiles, reports

QUERIES = {
    "ad_slot_tags": profiles.ad_slot_tags,
    "app_tags": profiles.app_tags,
    "channel_tags": profiles.channel_tags,
    "device_tags": profiles.device_tags,
    "keyword_tags": profiles.keyword_tags,
    "area_tags": profiles.area_tags,
    "business_area_tags": profiles.business_area_tags,
    "user_profiles": profiles.user_profiles,
    "user_profiles_no_geo": profiles.user_profiles_no_geo,
    "serialize_profiles": profiles.serialize_profiles,
    "tag_audience_sizes": profiles.tag_audience_sizes,
    "top_tags_per_user": profiles.top_tags_per_user,
    "upsert_daily_profiles": profiles.upsert_daily_profiles,
    "latest_user_profiles": profiles.latest_user_profiles,
    "keyword_frequencies": profiles.keyword_frequencies,
    "primary_user_ids": profiles.primary_user_ids,
    "all_user_ids": profiles.all_user_ids,
    "region_user_counts": reports.region_user_counts,
    "app_user_counts": reports.app_user_counts,
    "load_app_dict": dictionaries.load_app_dict,
    "load_device_dict": dictionaries.load_device_dict,
    "load_stopwords": dictionaries.load_stopwords,
    "app_dict_conflicts": dictionaries.app_dict_conflicts,
    "publish_app_dict": dictionaries.publish_app_dict,
    "point_geohashes": geo.point_geohashes,
    "unresolved_cells": geo.unresolved_cells,
    "area_cache_coverage": geo.area_cache_coverage,
}


def test_extension_points(spark):
    from pyspark.sql import functions as F
    from adlens.operators.identity import with_user_key
    from adlens.operators.tags import TagInputs, event_tag_rows, sum_tags
    from adlens.schema import BID_EVENT_SCHEMA
    rows = []
    for imei, title in [("a", "x"), ("a", "y"), ("b", "x")]:
        r = {f.name: None for f in BID_EVENT_SCHEMA.fields}
        r.update(imei=imei, title=title, long="116.310003", lat="39.991957")
        rows.append(r)
    ev = with_user_key(spark.createDataFrame(rows, BID_EVENT_SCHEMA))
    cache = spark.createDataFrame([("wx4ew8q6", "North")], "geohash string, areas string")
    title_tagger = lambda df: df.select("user_key", F.concat(F.lit("T"), "title").alias("tag"),
                                        F.lit(1).alias("weight"))
    got = {(r[0], r[1], r[2]) for r in sum_tags(event_tag_rows(
        ev, TagInputs(area_cache=cache), ["business_area"], include_joined=False,
        extra_taggers=[title_tagger])).collect()}
    assert got == {("IM: a", "North", 2), ("IM: b", "North", 1), ("IM: a", "Tx", 1),
                   ("IM: a", "Ty", 1), ("IM: b", "Tx", 1)}
    joined = {(r[0], r[1], r[2]) for r in sum_tags(event_tag_rows(
        ev, TagInputs(area_cache=cache), ["business_area"])).collect()}
    assert joined == {("IM: a", "North", 4), ("IM: b", "North", 2)}
