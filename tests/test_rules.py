"""Hand-worked cases: the two funnel rule sets, user keys and the tag families."""

from __future__ import annotations

import pytest

from adlens.operators.funnel import MEASURES, funnel_flags
from adlens.operators.identity import all_user_ids, primary_user_ids
from adlens.operators.tags import TagInputs, event_tag_rows, sum_tags
from adlens.operators.identity import with_user_key
from adlens.schema import BID_EVENT_SCHEMA

# requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid; then the
# nine measures under the main and the looser rules (winprice 2000, adpayment 3000).
TRUTH = [
    ((1, 3, 1, 1, 1, 1, 9), (1, 1, 1, 0, 0, 1, 1, 2, 3), (1, 1, 1, 0, 0, 1, 1, 2, 3)),
    ((1, 4, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((3, 0, 1, 1, 0, 1, 9), (0, 0, 0, 0, 1, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0, 1, 2, 3)),
    ((1, 1, 1, 1, 1, 1, 0), (1, 0, 0, 0, 0, 1, 0, 0, 0), (1, 0, 0, 0, 0, 1, 0, 2, 3)),
]


def event(**values):
    r = {f.name: None for f in BID_EVENT_SCHEMA.fields}
    r.update(values)
    return r


@pytest.mark.parametrize("rules,which", [("core", 1), ("sql", 2)])
def test_truth_table(spark, rules, which):
    rows = []
    for i, (codes, *_) in enumerate(TRUTH):
        m, n, e, b, bid, w, o = codes
        rows.append(event(sessionid=str(i), requestmode=m, processnode=n, iseffective=e,
                          isbilling=b, isbid=bid, iswin=w, adorderid=o,
                          winprice=2000.0, adpayment=3000.0))
    df = spark.createDataFrame(rows, BID_EVENT_SCHEMA)
    got = {r["sessionid"]: tuple(r[m] for m in MEASURES)
           for r in funnel_flags(df, rules=rules).collect()}
    for i, case in enumerate(TRUTH):
        assert got[str(i)] == tuple(float(x) if j >= 7 else x for j, x in enumerate(case[which]))


def test_user_keys(spark):
    rows = [event(sessionid="a", idfa="x", openudid="y"),
            event(sessionid="b", imei=" \t　"),
            event(sessionid="c", mac="m", macmd5="d", imeisha1="s")]
    df = spark.createDataFrame(rows, BID_EVENT_SCHEMA)
    prim = {r["sessionid"]: (r["user_key"], r["id_kind"]) for r in primary_user_ids(df).collect()}
    assert prim == {"a": ("OD: y", "OD"), "c": ("MC: m", "MC")}
    ids = {r["sessionid"]: r["ids"] for r in all_user_ids(df).collect()}
    assert ids == {"a": ["OD: y", "ID: x"], "c": ["MC: m", "MCM: d", "IMS: s"]}


def test_tag_cases(spark):
    app_dict = spark.createDataFrame(
        [("app0", "爱奇艺"), ("app5", "")], "appid string, app_name string")
    device = spark.createDataFrame(
        [("1", "os_android"), ("4", "os_other"), ("NETWORKOTHER", "net_other"),
         ("OPERATOROTHER", "isp_other"), ("Wifi", "net_wifi")], "key string, tag string")
    stop = spark.createDataFrame([("error",)], "word string")
    rows = [
        event(imei="u1", adspacetype=3, appid="app0", client=0, networkmannername="2G",
              ispname="电信", keywords="tv|car|car|error|abcdefgh|abcdefghi"),
        event(imei="u2", adspacetype=12, appid="app5", client=1, networkmannername="Wifi"),
        event(imei="u3", adspacetype=123, appid="app9", appname="raw9", adspacetypename=" "),
        event(imei="u4", adspacetype=0, channelid="7", provincename="未知", cityname="　",
              keywords="😀😀|ab😀"),
    ]
    df = with_user_key(spark.createDataFrame(rows, BID_EVENT_SCHEMA))
    inputs = TagInputs(app_dict=app_dict, device_dict=device, stopwords=stop)
    got = {(r["user_key"], r["tag"], r["weight"]) for r in sum_tags(event_tag_rows(
        df, inputs, ["ad_slot", "app", "channel", "device", "keyword", "area"])).collect()}
    assert got == {
        ("IM: u1", "LC03", 1), ("IM: u1", "APP爱奇艺", 1), ("IM: u1", "os_other", 1),
        ("IM: u1", "net_other", 1), ("IM: u1", "isp_other", 1), ("IM: u1", "Kcar", 2),
        ("IM: u1", "Kabcdefgh", 1),
        ("IM: u2", "LC12", 1), ("IM: u2", "os_android", 1), ("IM: u2", "net_wifi", 1),
        ("IM: u2", "isp_other", 1),
        ("IM: u3", "LC123", 1), ("IM: u3", "APPraw9", 1), ("IM: u3", "os_other", 1),
        ("IM: u3", "net_other", 1), ("IM: u3", "isp_other", 1),
        ("IM: u4", "CN7", 1), ("IM: u4", "ZP未知", 1), ("IM: u4", "os_other", 1),
        ("IM: u4", "net_other", 1), ("IM: u4", "isp_other", 1), ("IM: u4", "K😀😀", 1),
        ("IM: u4", "Kab😀", 1),
    }


def test_missing_fallback_key_fails(spark):
    device = spark.createDataFrame([("1", "os_android")], "key string, tag string")
    df = with_user_key(spark.createDataFrame([event(imei="u1")], BID_EVENT_SCHEMA))
    with pytest.raises(ValueError):
        event_tag_rows(df, TagInputs(device_dict=device), ["device"])
