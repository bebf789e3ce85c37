"""Estimating queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.plans import profiles, reports


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_distinct_user_estimates(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in reports.region_user_counts(spark, base).collect()}
    est = {(r[0], r[1]): (r[2], r[3]) for r in profiles.approx_users_by_region(spark, base).collect()}
    assert exact.keys() == est.keys()
    for k, (users, events) in exact.items():
        assert abs(est[k][0] - users) <= 0.05 * users and est[k][1] == events
    exact = {r[0]: r[1] for r in reports.app_user_counts(spark, base).collect()}
    est = {r[0]: r[1] for r in profiles.approx_users_by_app(spark, base).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    exact = {r[0]: (r[1], r[2]) for r in profiles.tag_audience_sizes(spark, base).collect()}
    est = {r[0]: (r[1], r[2]) for r in profiles.approx_tag_audience(spark, base).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k][0] - u) <= 0.05 * u and est[k][1] == w for k, (u, w) in exact.items())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_quantile_ranks(spark, request, which):
    base = request.getfixturevalue(which)
    ev = spark.read.parquet(f"{base}/bid_events.parquet").where(F.col("iswin") == 1)
    groups = {}
    for r in ev.select(F.coalesce("ispname", F.lit("")).alias("k"), "winprice").collect():
        groups.setdefault(r["k"], []).append(r["winprice"])
    got = profiles.approx_winprice_quantiles(spark, base).collect()
    assert {r["ispname"] for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r["ispname"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (r, col)
            assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9, (r["ispname"], col)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_heavy_keywords(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {r["keyword"]: r["occurrences"] for r in profiles.keyword_frequencies(spark, base).collect()}
    n = sum(exact.values())
    got = {r["keyword"]: r["occurrences_est"] for r in profiles.approx_top_keywords(spark, base).collect()}
    for k, v in exact.items():
        if v >= 0.001 * n:
            assert k in got
    for k, v in got.items():
        assert exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0005 * n


def test_large_group_estimate_is_close(spark):
    from adlens.operators.estimates import distinct_estimate
    rows = spark.range(400_000).selectExpr("'one' as k", "cast(id % 150000 as string) as v")
    assert abs(distinct_estimate(rows, ["k"], "v").first()["users_est"] - 150_000) < 0.05 * 150_000
