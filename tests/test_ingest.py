"""Raw log ingest: typed load, rejects and field errors."""

from __future__ import annotations

import pytest

from adlens.functions.numbers import parse_double, parse_int
from adlens.plans import ingest
from adlens.plans.sql import load_sql
from adlens.schema import LOG_FIELDS
from adlens.sources.ingest import ingest_lines

from conftest import assert_same_rows, duck_views, rows_of_duck, rows_of_spark

QUERIES = {
    "ingest_bid_log": ingest.ingest_bid_log,
    "bid_log_rejects": ingest.bid_log_rejects,
    "bid_log_field_errors": ingest.bid_log_field_errors,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    got = QUERIES[name](spark, base)
    want = rows_of_duck(duck_views(base), load_sql(name))
    assert_same_rows(rows_of_spark(got), want)


def test_number_rules(spark):
    values = ["7", "+7", "-7", "", "abc", "1.5", "2147483648", " 7", "7 ", "1\r", "007",
              "1e3", "1.0d", " 2.5 ", ".5", "5.", "n/a", "inf", "NaN", "0x10", "1e", "1.5f\r"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["i"], r["d"]) for r in df.select(
        "v", parse_int(df["v"]).alias("i"), parse_double(df["v"]).alias("d")).collect()}
    assert got["7"] == (7, 7.0) and got["+7"][0] == 7 and got["-7"][0] == -7
    for bad in ["", "abc", "1.5", "2147483648", " 7", "7 ", "1\r", "1e3"]:
        assert got[bad][0] == 0, bad
    assert got["007"][0] == 7
    assert got["1e3"][1] == 1000.0 and got["1.0d"][1] == 1.0 and got[" 2.5 "][1] == 2.5
    assert got[".5"][1] == 0.5 and got["5."][1] == 5.0 and got["1.5f\r"][1] == 1.5
    for bad in ["abc", "n/a", "inf", "NaN", "0x10", "1e", ""]:
        assert got[bad][1] == 0.0, bad


def test_line_shapes(spark):
    n = len(LOG_FIELDS)
    full = ",".join(["x"] * n)
    rows = [
        (full,),                        # 85 fields: kept
        (full + ",extra",),             # 86 fields: extra ignored
        (",".join(["x"] * (n - 1)),),   # 84 fields: dropped
        ("",),                          # empty: dropped
        ("," * (n - 1),),               # 84 commas, 85 empty fields but 84 characters: dropped
        ("," * n,),                     # 85 commas: kept
    ]
    out = ingest_lines(spark.createDataFrame(rows, "line string"))
    assert out.count() == 3
    assert len(out.columns) == n
    assert dict(out.dtypes)["requestmode"] == "int"
    assert dict(out.dtypes)["winprice"] == "double"


def test_raw_text_files(spark):
    import os
    import tempfile
    from adlens.sources.ingest import read_raw_log
    n = len(LOG_FIELDS)
    good = ["x"] * n
    good[8] = "2"          # requestmode
    good[n - 1] = "1"      # mediatype, the last field
    folder = tempfile.mkdtemp(prefix="adlens-raw-")
    with open(os.path.join(folder, "collector-0.log"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(good) + "\n")                 # kept
        f.write(",".join(good) + ",extra\r\n")         # kept; the extra field absorbs the \r
        f.write(",".join(good[:-1]) + ",1 \n")         # kept; ' 1' is not an int
        f.write("short,line\n")                        # dropped
    lines = read_raw_log(spark, folder)
    assert lines.count() == 4
    assert all(r["file_name"].endswith("collector-0.log") for r in lines.collect())
    rows = ingest_lines(lines).select("requestmode", "mediatype").collect()
    assert sorted((r["requestmode"], r["mediatype"]) for r in rows) == [(2, 0), (2, 1), (2, 1)]


def test_loaded_table_is_written_and_read_back(spark, sf_dir, tmp_path):
    from adlens.plans.ingest import ingest_bid_log
    out = str(tmp_path / "events")
    got = ingest_bid_log(spark, sf_dir, out=out)
    assert got.count() > 0
    assert spark.read.parquet(out).exceptAll(ingest_bid_log(spark, sf_dir)).isEmpty()
    assert spark.read.parquet(out).count() == got.count()
