"""Dictionary files read from raw text keep file order across splits."""

from __future__ import annotations

import os
import tempfile

from adlens.sources.dictionaries import load_app_dict, load_device_dict, read_text_lines


def test_last_line_wins_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="adlens-dict-")
    path = os.path.join(folder, "apps.tsv")
    lines, expect = [], {}
    for i in range(20000):
        appid = f"app{i % 500}"
        name = f"name{i}" if i % 7 else ""
        lines.append(f"{i}\t{name}\tA\t\t{appid}\tsome description text {i}")
        expect[appid] = name
    lines.append("short\tline")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = read_text_lines(spark, path)
        assert raw.rdd.getNumPartitions() > 4
        got = {r["appid"]: r["app_name"] for r in load_app_dict(raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expect


def test_device_dict_trailing_tabs(spark):
    rows = [(1, "1\tD1"), (2, ""), (3, "4G\tD2\t"), (4, "4G\tD3\t\t"), (5, "2G"), (6, "\t\t")]
    got = {r["key"]: r["tag"] for r in load_device_dict(
        spark.createDataFrame(rows, "line_no long, line string")).collect()}
    assert got == {"1": "D1", "4G": "D3"}
