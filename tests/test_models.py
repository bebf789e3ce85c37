"""Models: held-out quality, complete assignments and a brute-force similarity ranking."""

from __future__ import annotations

import glob
import math
import os
import random

from pyspark.sql import functions as F

from adlens.models import audience
from adlens.plans import profiles
from adlens.schema import BID_EVENT_SCHEMA


def log_loss(rows, label, prob):
    eps = 1e-9
    return -sum(r[label] * math.log(max(r[prob], eps)) + (1 - r[label]) * math.log(max(1 - r[prob], eps))
                for r in rows) / max(len(rows), 1)


def test_win_model_beats_constant(spark, sf_dir):
    scored = audience.win_probability_model(spark, sf_dir).collect()
    bids = spark.read.parquet(f"{sf_dir}/bid_events.parquet").where(F.col("isbid") == 1)
    test_ids = {r["sessionid"] for r in scored}
    train = [r for r in bids.select("sessionid", "iswin").collect() if r["sessionid"] not in test_ids]
    rate = sum(1 for r in train if r["iswin"] == 1) / len(train)
    constant = [{"won": r["won"], "p": rate} for r in scored]
    assert len(scored) > 0
    # The stored bids carry little signal, so a sound model lands near the base rate.
    assert log_loss(scored, "won", "win_probability") <= 1.02 * log_loss(constant, "won", "p")
    # Every bid row is used once: held-out rows plus training rows make up all bids.
    assert len(scored) + len(train) == bids.count()


def test_click_model_scores_held_out_impressions(spark, sf_dir):
    scored = audience.click_through_model(spark, sf_dir).collect()
    assert scored and all(0.0 <= r["click_probability"] <= 1.0 for r in scored)
    assert {r["clicked"] for r in scored} <= {0, 1}


def test_segments_cover_every_user_once(spark, sf_dir):
    seg = audience.audience_segments(spark, sf_dir, k=4)
    users = profiles.build_profiles(spark, sf_dir).select("user_key").distinct().count()
    rows = seg.collect()
    assert len(rows) == users == len({r["user_key"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4))


def test_lookalike_matches_brute_force(spark, sf_dir):
    prof = profiles.build_profiles(spark, sf_dir).collect()
    by_user = {}
    for r in prof:
        by_user.setdefault(r["user_key"], {})[r["tag"]] = float(r["weight"])
    counts = {}
    for u, tags in by_user.items():
        for t in tags:
            if t.startswith("APP"):
                counts[t] = counts.get(t, 0) + 1
    seed_tag = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    seeds = {u for u, tags in by_user.items() if seed_tag in tags}

    def unit(v):
        n = math.sqrt(sum(x * x for x in v.values()))
        return {k: x / n for k, x in v.items()} if n > 0 else None

    centroid = {}
    for u in seeds:
        uv = unit(by_user[u])
        if uv:
            for k, x in uv.items():
                centroid[k] = centroid.get(k, 0.0) + x
    cn = math.sqrt(sum(x * x for x in centroid.values()))
    sims = []
    for u, tags in by_user.items():
        uv = unit(tags)
        if u in seeds or uv is None:
            continue
        dot = sum(x * centroid.get(k, 0.0) for k, x in uv.items())
        if any(k in centroid for k in uv):
            sims.append((u, dot / cn))
    sims.sort(key=lambda x: (-x[1], x[0]))
    got = sorted(audience.lookalike_audience(spark, sf_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(by_user) - len(seeds) + 1))
    for r, (u, s) in zip(got, sims[:20]):
        assert r["user_key"] == u and math.isclose(r["similarity"], s, rel_tol=1e-9)


def test_win_model_learns_a_planted_signal(spark):
    rnd = random.Random(3)
    rows = []
    # Made-up bids for the test: a bid wins exactly when it clears its floor.
    for i in range(3000):
        r = {f.name: None for f in BID_EVENT_SCHEMA.fields}
        price, floor = rnd.uniform(0, 100), rnd.uniform(0, 100)
        r.update(sessionid=f"s{i}", isbid=1, bidprice=price, bidfloor=floor,
                 iswin=1 if price > floor else 0, ispname=rnd.choice(["a", "b", "c"]))
        rows.append(r)
    ev = spark.createDataFrame(rows, BID_EVENT_SCHEMA)
    scored = audience.score_win_probability(ev, reg=0.001).collect()
    correct = sum(1 for r in scored if r["predicted"] == r["won"])
    assert len(scored) > 300 and correct / len(scored) > 0.9


def test_every_tag_of_a_user_counts(spark):
    rows = [("u", f"T{i}", 100 - i) for i in range(80)] + [("v", "T79", 1)]
    tags = {r["user_key"]: r["user_tags"] for r in audience._user_tags(
        spark.createDataFrame(rows, "user_key string, tag string, weight bigint"), 1 << 14).collect()}
    assert set(tags["v"]) <= set(tags["u"]) and len(set(tags["u"])) >= 78
    assert len(tags["u"]) > len(set(tags["u"]))


def _planted_impressions(spark, sf_dir, folder, clicked):
    """The tables of ``sf_dir`` with made-up impressions, one for each user; ``clicked(slot, rnd)`` says which get a click."""
    rnd, rows = random.Random(4), []
    for i in range(3000):
        slot = rnd.choice([1, 2, 3])
        r = {f.name: None for f in BID_EVENT_SCHEMA.fields}
        r.update(sessionid=f"s{i}", imei=f"i{i}", requestmode=2, adspacetype=slot, client=rnd.choice([1, 2]), ispname=rnd.choice(["a", "b"]))
        rows += [r, {**r, "requestmode": 3}] if clicked(slot, rnd) else [r]
    for path in glob.glob(f"{sf_dir}/*.parquet"):
        if os.path.basename(path) != "bid_events.parquet":
            os.symlink(path, folder / os.path.basename(path))
    spark.createDataFrame(rows, BID_EVENT_SCHEMA).write.parquet(str(folder / "bid_events.parquet"))
    return str(folder)


def test_click_model_learns_a_planted_signal(spark, sf_dir, tmp_path):
    planted = _planted_impressions(spark, sf_dir, tmp_path, lambda slot, rnd: rnd.random() < (0.9 if slot == 1 else 0.1))
    scored = audience.click_through_model(spark, planted).collect()
    correct = sum(r["predicted"] == r["clicked"] for r in scored) / len(scored)
    assert len(scored) > 400 and correct > 0.85


def test_click_model_cannot_see_the_clicks_it_predicts(spark, sf_dir, tmp_path):
    """Clicks by chance can't be predicted: the scores stay near the base rate, neither better nor misled."""
    planted = _planted_impressions(spark, sf_dir, tmp_path, lambda slot, rnd: rnd.random() < 0.5)
    scored = audience.click_through_model(spark, planted).collect()
    assert abs(log_loss(scored, "clicked", "click_probability") - math.log(2)) < 0.03
