"""Plan checks: pruned scans, pushed filters, size-checked broadcasts, no Python evaluation."""

from __future__ import annotations

import re

from adlens.operators.geo import refresh_area_cache
from adlens.plans import identity, profiles, reports
from adlens.sources.tables import AREA_CACHE, GEO_RESPONSES, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(text: str) -> list[set[str]]:
    """The column list of each Parquet scan in a plan."""
    return [{c.split("#")[0] for c in cols.split(",")}
            for cols in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", text)]


def test_report_scan_reads_only_its_columns(spark, sf_dir):
    scans = scanned_columns(plan_text(reports.kpi_by_region(spark, sf_dir)))
    assert scans == [{"adorderid", "requestmode", "provincename", "cityname", "iseffective",
                      "isbilling", "processnode", "isbid", "winprice", "iswin", "adpayment"}]


def test_filter_reaches_scan(spark, sf_dir):
    text = plan_text(profiles.approx_winprice_quantiles(spark, sf_dir))
    assert "EqualTo(iswin,1)" in text


def test_profiles_broadcast_dictionaries_and_stay_in_jvm(spark, sf_dir):
    text = plan_text(profiles.build_profiles(spark, sf_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in text
    # The events are scanned once for all seven tag families.
    assert text.count("bid_events.parquet") == 1
    # Tag rows are shuffled once; the other exchanges are those of the dictionaries.
    assert text.count("Exchange hashpartitioning(user_key") == 1


def test_geocoder_responses_are_parsed_once(spark, sf_dir):
    cache, responses = (read_table(spark, sf_dir, t) for t in (AREA_CACHE, GEO_RESPONSES))
    assert plan_text(refresh_area_cache(cache, responses)).count("geo_responses.parquet") == 1


def test_unified_profiles_have_no_python_nodes(spark, sf_dir):
    text = plan_text(identity.unified_profiles(spark, sf_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython"]:
        assert node not in text
