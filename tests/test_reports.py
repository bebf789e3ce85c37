"""Funnel and count reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from adlens.plans import reports
from adlens.plans.sql import load_sql

from conftest import assert_same_rows, duck_views, rows_of_duck, rows_of_spark

QUERIES = {
    "kpi_by_region": reports.kpi_by_region,
    "kpi_by_region_sql": reports.kpi_by_region_sql,
    "kpi_totals": reports.kpi_totals,
    "kpi_by_carrier": reports.kpi_by_carrier,
    "kpi_by_network": reports.kpi_by_network,
    "kpi_by_device_type": reports.kpi_by_device_type,
    "kpi_by_os": reports.kpi_by_os,
    "kpi_by_app": reports.kpi_by_app,
    "kpi_by_app_all": reports.kpi_by_app_all,
    "kpi_by_channel": reports.kpi_by_channel,
    "kpi_by_day": reports.kpi_by_day,
    "funnel_flags": reports.funnel_flags_query,
    "region_event_counts_text": reports.region_event_counts_text,
    "top_apps_by_spend": reports.top_apps_by_spend,
}

ORDERED = {"top_apps_by_spend"}


def test_region_event_counts_ordered(spark, sf_dir):
    got = rows_of_spark(reports.region_event_counts(spark, sf_dir))
    want = rows_of_duck(duck_views(sf_dir), load_sql("region_event_counts"))
    keys = [(r[1], r[2]) for r in got]
    assert keys == sorted(keys)
    assert_same_rows(got, want, ordered=False)


def test_keys_with_line_breaks(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F
    name = F.element_at(F.array(*map(F.lit, ["a\nb", "c\r\nd", "e,f"])), F.pmod(F.hash("sessionid"), F.lit(3)) + 1)
    events = spark.read.parquet(f"{sf_dir}/bid_events.parquet")
    events.withColumns({c: name for c in ("ispname", "networkmannername", "provincename")}).write.parquet(f"{tmp_path}/bid_events.parquet")
    for fn, key in ((reports.kpi_by_carrier, "ispname"), (reports.kpi_by_network, "networkmannername")):
        out = f"{tmp_path}/{key}"
        assert {r[key] for r in fn(spark, str(tmp_path), out=out).collect()} == {"a\nb", "c\r\nd", "e,f"}
        assert spark.read.text(out).count() == 3
    out = f"{tmp_path}/regions"
    lines = {r["line"] for r in reports.region_event_counts_text(spark, str(tmp_path), out=out).collect()}
    assert sum("(a\nb," in line for line in lines) and spark.read.text(out).count() == len(lines)


def test_every_grouping_has_the_same_grand_totals(spark, odd_dir):
    from pyspark.sql import functions as F
    from adlens.operators.funnel import MEASURES
    total = reports.kpi_totals(spark, odd_dir).collect()[0]
    for fn in [reports.kpi_by_region, reports.kpi_by_carrier, reports.kpi_by_network,
               reports.kpi_by_device_type, reports.kpi_by_os, reports.kpi_by_app_all,
               reports.kpi_by_channel, reports.kpi_by_day]:
        sums = fn(spark, odd_dir).agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()[0]
        for m in MEASURES:
            assert abs(sums[m] - total[m]) <= 1e-6 * max(1.0, abs(total[m])), (fn.__name__, m)


def test_partitioning_changes_nothing(spark, odd_dir):
    from adlens.operators.funnel import exact_key, funnel_report
    ev = spark.read.parquet(f"{odd_dir}/bid_events.parquet")
    keys = [exact_key("provincename"), exact_key("cityname")]
    a = rows_of_spark(funnel_report(ev, keys))
    b = rows_of_spark(funnel_report(ev.repartition(13, "sessionid"), keys))
    assert_same_rows(a, b)
