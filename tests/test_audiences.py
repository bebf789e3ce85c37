"""Audience, auction and history reports against their DuckDB statements and small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest

from adlens.operators import auctions, audiences as ops
from adlens.operators.clicks import click_verdicts
from adlens.plans import audiences
from adlens.plans.sql import load_sql
from adlens.schema import BID_EVENT_SCHEMA

from conftest import assert_same_rows, rows_of_duck, rows_of_spark

NAMES = ["advertiser_reach_frequency", "user_retention", "current_interests", "related_apps", "shared_device_ids",
         "purge_opted_out_profiles", "invalid_clicks", "bid_landscape", "session_journeys", "explain_spend_change"]


def events(spark, rows):
    blank = {f.name: {"int": 0, "double": 0.0, "string": None}[f.dataType.simpleString()] for f in BID_EVENT_SCHEMA.fields}
    return spark.createDataFrame([{**blank, **r} for r in rows], BID_EVENT_SCHEMA)


def entries(tags):
    """Tags read from the left, field by field."""
    found, held = [], []
    for field in tags.split(","):
        if held and re.fullmatch("[0-9]+", field):
            found.append((",".join(held), int(field)))
            held = []
        else:
            held.append(field)
    return found


def test_related_sets_with_a_member_of_all_items(spark):
    rng = random.Random(1)
    pairs = {(f"u{rng.randint(0, 40)}", f"a{rng.randint(0, 30)}") for _ in range(200)} | {("hot", f"a{k}") for k in range(31)}
    users = defaultdict(set)
    for u, a in pairs:
        users[a].add(u)
    want = set()
    for a in users:
        near = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users if b != a and users[a] & users[b])
        want |= {(a, k, b, len(users[a] & users[b])) for k, (_, b) in enumerate(near[:4], 1)}
    got = ops.related_sets(spark.createDataFrame(sorted(pairs), "user string, app string"), "app", "user", 4)
    assert {(r["app"], r["rank"], r["related"], r["shared"]) for r in got.collect()} == want


def test_landscape_over_many_blocks_of_levels(spark, monkeypatch):
    rng = random.Random(2)
    rows = [{"adspacetype": 1, "isbid": 1, "iswin": rng.randint(0, 1), "winprice": rng.random() * 9000, "bidprice": rng.random() * 9000} for _ in range(400)]
    rows += [{"adspacetype": 1, "isbid": 1, "bidprice": p} for p in (-1.0, float("nan"), float("inf"))]
    whole = rows_of_spark(auctions.bid_landscape(events(spark, rows)))
    monkeypatch.setattr(auctions, "BLOCK_LEVELS", 7)
    assert_same_rows(rows_of_spark(auctions.bid_landscape(events(spark, rows))), whole)
    left, chance, want = Counter(), 1.0, {}
    for r in rows[:400]:
        left[(r["winprice"] if r["iswin"] else r["bidprice"]) // 100 * 100, r["iswin"]] += 1
    for price in sorted({p for p, _ in left}):
        if wins := left[price, 1]:
            risk = sum(n for (p, _), n in left.items() if p >= price)
            chance *= 1 - wins / risk
            want[price] = (wins, risk, pytest.approx(1 - chance, abs=1e-6))
    assert {r[1]: r[2:] for r in whole} == want


def test_forecast_of_steady_days_and_no_leak(spark, sf_dir):
    day = lambda k, h, p, n: [{"requestmode": 1, "processnode": 1, "requestdate": f"2026-12-{k:02d} {h:02d}:10:00", "provincename": p}] * n
    steady = [r for k in range(1, 7) for r in day(k, 3, "a", 20) + day(k, 15, "a", 10) + day(k, 15, None, 2)]
    forecast = lambda rows: {(r["provincename"], r["hour"]): (r["forecast"], r["actual"]) for r in auctions.request_forecast(events(spark, rows), "2026-12-07").collect()}
    got = forecast(steady + day(7, 15, "a", 4))
    assert len(got) == 48 and got["a", "15"][1] == 4 and got["", "03"][1] == 0
    assert sum(f for (p, _), (f, _) in got.items() if p == "a") == pytest.approx(30, rel=0.1)
    assert got["a", "03"][0] > got["a", "15"][0] > 5
    later = forecast(steady + day(7, 1, "a", 400) + day(8, 1, "new", 9) + day(9, 15, "a", 99))
    assert {k: f for k, (f, _) in later.items()} == pytest.approx({k: f for k, (f, _) in got.items()})
    assert forecast([]) == {} and forecast(day(7, 1, "a", 4)) == {}
    real = audiences.request_forecast(spark, sf_dir).collect()
    assert real and sum(r["forecast"] for r in real) == pytest.approx(sum(r["actual"] for r in real), rel=0.3)


def test_purge_runs_twice(spark, sf_dir, tmp_path):
    first = rows_of_spark(audiences.purge_opted_out_profiles(spark, sf_dir, str(tmp_path / "h")))
    assert_same_rows(rows_of_spark(audiences.purge_opted_out_profiles(spark, sf_dir, str(tmp_path / "h"))), first)


def test_spend_change_names_what_caused_it(spark):
    won = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 5}
    rows = [{**won, "requestdate": f"2026-12-0{d} 10:00:00", "provincename": p, "appid": a, "winprice": c}
            for d, p, a, c in [(6, "x", "one", 1000.0), (6, "y", "two", 1000.0), (7, "x", "one", 1000.0), (7, "y", None, 5000.0)]]
    got = auctions.spend_change(events(spark, rows), "2026-12-07", ["provincename", "appid"]).collect()
    assert {(r["dimension"], r["value"], r["spend_before"], r["spend_day"], r["share"]) for r in got} == {
        ("provincename", "y", 1.0, 5.0, 1.0), ("appid", "", 0.0, 5.0, 1.25)}
    assert auctions.spend_change(events(spark, rows[:2]), "2026-12-07", ["appid"]).count() == 0


def test_clicks_are_shared_among_the_impressions_before_them(spark):
    """One user, a placeholder, has most rows; times lie around the limit of a day."""
    rng, rows = random.Random(5), []
    for _ in range(400):
        at = datetime(2026, 12, 1) + timedelta(seconds=rng.choice([0, 1, 50, 86_399, 86_400, 86_401, 172_800, rng.randint(0, 300_000)]))
        rows.append({"requestmode": rng.choice([2, 2, 3]), "iseffective": 1, "advertisersid": rng.randint(1, 3), "appname": rng.choice(["a", "b", ""]),
                     "imei": rng.choice(["hot", "hot", "hot", "x", "y", None]), "requestdate": str(at)})
    rows += [{"requestmode": 2, "iseffective": 1, "advertisersid": 1, "imei": "x", "appname": "a", "requestdate": "no date"}]
    seen, credit = Counter(), Counter()
    valid = [(r, datetime.fromisoformat(r["requestdate"])) for r in rows[:-1] if r["imei"]]
    for r, at in valid:
        key = r["advertisersid"], r["appname"]
        if r["requestmode"] == 2:
            seen[key] += 1
            continue
        led = [i for i, t in valid if i["requestmode"] == 2 and (i["imei"], i["advertisersid"]) == (r["imei"], r["advertisersid"]) and 0 <= (at - t).total_seconds() <= 86_400]
        for i in led:
            credit[i["advertisersid"], i["appname"]] += 1 / len(led)
    got = ops.click_credit(events(spark, rows).withColumnRenamed("appname", "app_name"), ["advertisersid", "app_name"]).collect()
    assert {(r["advertisersid"], r["app_name"]): r["impressions"] for r in got} == dict(seen)
    assert {(r["advertisersid"], r["app_name"]): r["credit"] for r in got} == pytest.approx({k: credit[k] for k in seen})


def test_reach_plan_is_greedy(spark):
    pairs = [(a, u) for a, users in {"a": range(6), "b": range(4, 9), "c": range(5), "d": [9], "e": [1, 2], "hot": [9]}.items() for u in users]
    got = ops.reach_plan(spark.createDataFrame(pairs, "app string, user int"), "app", "user", 20).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, "a", 6, 6, 6), (2, "b", 5, 3, 9), (3, "d", 1, 1, 10)]
    assert ops.reach_plan(spark.createDataFrame([], "app string, user int"), "app", "user", 3).count() == 0


def test_verdicts_on_clicks_of_a_busy_device_and_a_much_copied_one(spark):
    rng, rows = random.Random(4), []
    for k in range(300):
        at = datetime(2026, 12, 1) + timedelta(seconds=rng.choice([0, 1, 86_400, 86_401, 172_801, rng.randint(0, 900_000)]))
        rows.append({"requestmode": rng.choice([2, 3, 3]), "iseffective": 1, "advertisersid": rng.randint(1, 3), "sessionid": rng.choice(["a", "b", "c", f"s{k}", None]),
                     "imei": rng.choice(["busy", "busy", "x", "y", "z", "", None]), "mac": rng.choice(["placeholder", None]), "androidid": rng.choice(["", "v"]),
                     "requestdate": rng.choice([str(at)] * 9 + ["2026-13-01 00:00:00", "", None])})
    table = events(spark, rows + [r for r in rows if r["requestmode"] == 3][:1] * 5000 + rows[:20])
    con = duckdb.connect()
    con.register("bid_events", table.toArrow())
    got = rows_of_spark(click_verdicts(table))
    assert_same_rows(got, rows_of_duck(con, load_sql("invalid_clicks")))
    assert {r[3] for r in got} == {"copy", "no impression", "burst", "valid"}
    assert click_verdicts(table.limit(0)).count() == 0
