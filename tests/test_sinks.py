"""Sink round trips: JSON and text reports, table replacement and the profile history."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel_report
from adlens.sinks.history import read_history, store_day_profiles
from adlens.sinks.reports import (
    kpi_schema, read_kpi_text, read_partitioned_json, write_kpi_text, write_partitioned_json,
)
from adlens.plans import dictionaries, geo, profiles

from conftest import assert_same_rows, rows_of_spark


@pytest.fixture
def events(spark):
    rows = [("", "007", 1, 1, 1, 1, 1, 1, 5, 2000.0, 3000.0),
            ("P,1", "", 2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
            ("P1", " ", 3, 0, 1, 1, 0, 0, 0, 0.0, 0.0)]
    schema = ("provincename string, cityname string, requestmode int, processnode int, "
              "iseffective int, isbilling int, isbid int, iswin int, adorderid int, "
              "winprice double, adpayment double")
    return spark.createDataFrame(rows, schema)


def test_json_keeps_empty_and_leading_zero_keys(spark, events):
    keys = ["provincename", "cityname"]
    report = funnel_report(events, [F.col(k) for k in keys])
    path = tempfile.mkdtemp(prefix="adlens-json-") + "/out"
    write_partitioned_json(report, keys, path)
    write_partitioned_json(report, keys, path)  # a rerun replaces the output
    back = read_partitioned_json(spark, path, kpi_schema(keys), keys)
    assert_same_rows(rows_of_spark(back), rows_of_spark(report.select(*back.columns)))
    assert {(r[0], r[1]) for r in back.collect()} == {("", "007"), ("P,1", ""), ("P1", " ")}


def test_text_lines_round_trip_and_refuse_existing(spark, events):
    report = funnel_report(events, [F.col("provincename")])
    path = tempfile.mkdtemp(prefix="adlens-text-") + "/out"
    write_kpi_text(report, "provincename", path)
    back = read_kpi_text(spark, path, "provincename")
    assert_same_rows(rows_of_spark(back), rows_of_spark(report.select(*back.columns)))
    lines = {r["value"] for r in spark.read.text(path).collect()}
    assert ",1,0,0,0,0,1,1,2.0,3.0" in lines
    with pytest.raises(Exception):
        write_kpi_text(report, "provincename", path)


def test_history_replaces_only_one_user_day(spark):
    path = tempfile.mkdtemp(prefix="adlens-hist-") + "/history"
    p = lambda rows: spark.createDataFrame(rows, "user_key string, tags string")
    store_day_profiles(spark, p([("a", "x,1"), ("b", "y,1")]), "2026-12-01", path)
    store_day_profiles(spark, p([("a", "z,2")]), "2026-12-02", path)
    store_day_profiles(spark, p([("a", "new,3")]), "2026-12-01", path)
    store_day_profiles(spark, p([("a", "new,3")]), "2026-12-01", path)
    got = {(r["user_key"], r["day"], r["tags"]) for r in read_history(spark, path).collect()}
    assert got == {("a", "2026-12-01", "new,3"), ("b", "2026-12-01", "y,1"),
                   ("a", "2026-12-02", "z,2")}


def test_user_profiles_recorded_for_day(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="adlens-up-") + "/history"
    prof = profiles.user_profiles(spark, sf_dir, day="2026-12-08", history=path)
    stored = read_history(spark, path)
    assert stored.select("day").distinct().collect()[0]["day"] == "2026-12-08"
    assert stored.count() == prof.select("user_key").distinct().count()


def test_publishing_again_changes_nothing(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="adlens-tbl-") + "/app_names"
    once = rows_of_spark(dictionaries.publish_app_dict(spark, sf_dir, target=target))
    stored = rows_of_spark(spark.read.parquet(target))
    assert [c for c, _ in spark.read.parquet(target).dtypes] == ["appid", "app_name", "updated_at"]
    assert_same_rows(rows_of_spark(dictionaries.publish_app_dict(spark, sf_dir, target=target)), once)
    assert_same_rows(rows_of_spark(spark.read.parquet(target)), stored)
    assert len({r[0] for r in once}) == len(once)


def test_profiles_are_stored_as_registered(spark, sf_dir, monkeypatch):
    from adlens.plans import identity
    from adlens.sinks.history import read_history
    paths = []
    keep = lambda s, name, make=profiles.work_path: paths.append(make(s, name)) or paths[-1]
    monkeypatch.setattr(profiles, "work_path", keep)
    for fn in (profiles.user_profiles, identity.unified_profiles):
        keys = {r["user_key"] for r in fn(spark, sf_dir).select("user_key").distinct().collect()}
        assert {r["user_key"] for r in read_history(spark, paths[-1]).collect()} == keys


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    from adlens.sinks.history import store_day_profiles
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        rows = spark.range(60_000).selectExpr("cast(id as string) user_key", "sha2(cast(id as string), 256) tags").repartition(4)
        store_day_profiles(spark, rows, "2026-12-08", f"{tmp_path}/h")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len([f for f in os.listdir(f"{tmp_path}/h/day=2026-12-08") if f.endswith(".parquet")]) > 1


def test_refresh_cache_replaces_table(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="adlens-cache-") + "/area_cache"
    spark.read.parquet(os.path.join(sf_dir, "area_cache.parquet")).write.parquet(target)
    got = geo.refresh_area_cache(spark, sf_dir, target=target)
    want = geo.refresh_area_cache(spark, sf_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_upsert_daily_profiles_in_place_matches_merge(spark, sf_dir):
    from adlens.sinks.history import write_history
    hist = tempfile.mkdtemp(prefix="adlens-uph-") + "/history"
    write_history(spark.read.parquet(os.path.join(sf_dir, "daily_profiles.parquet")).distinct(), hist)
    once = rows_of_spark(profiles.upsert_daily_profiles(spark, sf_dir, history=hist))
    twice = rows_of_spark(profiles.upsert_daily_profiles(spark, sf_dir, history=hist))
    merged = rows_of_spark(profiles.upsert_daily_profiles(spark, sf_dir).select("user_key", "day", "tags"))
    assert_same_rows(once, merged)
    assert_same_rows(twice, merged)
