"""Importance resampling: exact draws, and good text is told from junk."""

import random

from pyspark.sql import functions as F

from adlens.llm import quality


def test_junk_goes_and_good_text_stays(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.randint(20, 200)).upper() if i % 5 else " ".join(f"{w}$$$" for w in text(60).split())) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, " ")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, bool(i % 5)) for i in range(0, 600, 2)] + [(1, None)], "doc_id int, wanted boolean")
    kept = {r["doc_id"]: r["kept"] for r in quality.select_quality(docs, labels).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] == bool(i % 5) for i in range(600) if i % 2)
    assert not any(kept[i] for i in (1000, 1001, 1002))


def test_exactly_the_highest_k_are_kept(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 20)
    weights = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 * 2.0).alias("log_weight"))
    for k in (0, 1, 777, 3000):
        rows = quality.resample(weights, k).collect()
        assert [r["doc_id"] for r in rows if r["kept"]] == sorted(r["doc_id"] for r in sorted(rows, key=lambda r: -r["key"])[:k])


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, wanted boolean")
    assert {r["doc_id"]: r["kept"] for r in quality.select_quality(docs, labels).collect()} == {1: True, 2: False}
    assert quality.select_quality(docs.limit(0), labels).count() == 0
