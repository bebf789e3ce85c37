"""Connected components against union-find, and the identity-graph jobs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.graph import component_members, connected_components
from adlens.plans import identity, profiles
from adlens.plans.sql import load_sql

from conftest import duck_views, rows_of_duck


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def run_cc(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["id"]: r["component"] for r in connected_components(df).collect()}


def test_demo_graph(spark):
    # Vertex ids are zero-padded so text order equals numeric order.
    pairs = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138),
             (5, 158), (7, 158)]
    edges = [(f"{a:03d}", f"{b:03d}") for a, b in pairs]
    got = run_cc(spark, edges)
    assert {v for v, c in got.items() if c == "001"} == {
        f"{x:03d}" for x in [1, 2, 6, 9, 16, 21, 44, 133, 138]}
    assert {v for v, c in got.items() if c == "005"} == {"005", "007", "158"}


def test_empty_isolated_cycle_duplicates(spark):
    assert run_cc(spark, []) == {}
    assert run_cc(spark, [("z", "z")]) == {"z": "z"}
    cyc = [("c", "d"), ("d", "e"), ("e", "c"), ("d", "c"), ("c", "d")]
    assert run_cc(spark, cyc) == {"c": "c", "d": "c", "e": "c"}


def test_long_chain(spark):
    names = [f"v{i:04d}" for i in range(1000)]
    random.Random(7).shuffle(names)
    edges = list(zip(names, names[1:]))
    got = run_cc(spark, edges)
    assert set(got.values()) == {min(names)}
    assert len(got) == 1000


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_matches_union_find(spark, pairs):
    edges = [(f"n{a}", f"n{b}") for a, b in pairs]
    assert run_cc(spark, edges) == union_find(edges)


def test_members_sorted(spark):
    labels = spark.createDataFrame([("b", "a"), ("a", "a"), ("c", "a"), ("x", "x")],
                                   "id string, component string")
    rows = {r["component"]: (r["member_count"], r["members"])
            for r in component_members(labels).collect()}
    assert rows == {"a": (3, ["a", "b", "c"]), "x": (1, ["x"])}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_identity_components_match_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    ids = rows_of_duck(duck_views(base), load_sql("all_user_ids"))
    edges = [(r[1][0], x) for r in ids for x in r[1]]
    want = union_find(edges)
    got = {r["id"]: r["component"] for r in identity.identity_components(spark, base).collect()}
    assert got == want
    sizes = {r["member_count"]: (r["components"], r["events"])
             for r in identity.identity_component_sizes(spark, base).collect()}
    comp_size = {}
    for v, c in want.items():
        comp_size[c] = comp_size.get(c, 0) + 1
    expect = {}
    for c, n in comp_size.items():
        k, e = expect.get(n, (0, 0))
        expect[n] = (k + 1, e)
    for r in ids:
        n = comp_size[want[r[1][0]]]
        k, e = expect[n]
        expect[n] = (k, e + 1)
    assert sizes == expect


def test_unified_profile_small(spark, tmp_path):
    from adlens.operators.graph import identity_edges
    from adlens.operators.tags import TagInputs, event_tag_rows, sum_tags
    from adlens.operators.identity import with_user_key
    from adlens.schema import BID_EVENT_SCHEMA
    from pyspark.sql import functions as F
    rows = []
    for imei, mac, idfa in [("a", "b", ""), ("", "b", "c"), ("", "", "c")]:
        r = {f.name: None for f in BID_EVENT_SCHEMA.fields}
        r.update(imei=imei, mac=mac, idfa=idfa, channelid="7")
        rows.append(r)
    ev = spark.createDataFrame(rows, BID_EVENT_SCHEMA)
    edges = identity_edges(ev)
    labels = connected_components(edges)
    per = sum_tags(event_tag_rows(with_user_key(ev), TagInputs(), ["channel"]))
    zero = edges.select(F.col("src").alias("user_key"), F.col("dst").alias("tag"),
                        F.lit(0).cast("long").alias("weight"))
    rel = per.unionByName(zero).join(labels, F.col("user_key") == F.col("id")).select(
        F.col("component").alias("user_key"), "tag", "weight")
    got = {(r["user_key"], r["tag"], r["weight"]) for r in sum_tags(rel).collect()}
    assert got == {("ID: c", "CN7", 3), ("ID: c", "IM: a", 0), ("ID: c", "MC: b", 0),
                   ("ID: c", "ID: c", 0)}
    per_user = {r["user_key"] for r in per.collect()}
    assert per_user == {"IM: a", "MC: b", "ID: c"}


def test_unified_total_weight_equals_user_profiles(spark, sf_dir):
    from pyspark.sql import functions as F
    u = profiles.build_profiles(spark, sf_dir).agg(F.sum("weight")).first()[0]
    v = identity.unified_profiles(spark, sf_dir).agg(F.sum("weight")).first()[0]
    assert u == v


def test_a_hot_key_is_split(spark):
    from adlens.operators.lookup import spread_join
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 5 = 0, cast(id as string), 'hot') as k", "uuid() as v")
        joined = spread_join(rows, rows.groupBy("k").count(), "k")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
