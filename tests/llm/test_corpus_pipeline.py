"""Documents whose IDs repeat or are missing. All texts and labels are made up for the test."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from adlens.llm.words import BATCH_SETTING, PIECE_BYTES

RNG = random.Random(9)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(3000)]


def prose(words=40):
    return " ".join(RNG.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


ITEM, COPY, OTHER = prose(20), prose(), prose()


def left(spark, base, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, base).collect()), key=str)


def test_blank_and_poor_texts_go_whatever_their_id(spark, base):
    good, poor = "a clear account of how rivers shape valleys over time " * 4, "buy cheap pills now click here win big prize " * 4
    rows = [(k, good if k % 2 else poor) for k in range(100)] + [(None, good), (None, poor), (None, " "), (1, ""), (1, poor)]
    kept = left(spark, base, corpus_pipeline.keep_good_text, rows)
    assert {text for _, text in kept} == {good}
    assert len(kept) >= 45


def test_one_of_near_copies_stays_whatever_their_ids(spark, base):
    stage = corpus_pipeline.keep_one_of_near_copies
    assert left(spark, base, stage, [(None, COPY), (7, COPY), (7, COPY), (5, COPY), (5, OTHER), (None, "")]) == sorted(
        [(5, COPY), (5, OTHER), (None, "")], key=str)
    assert left(spark, base, stage, [(None, COPY), (None, COPY)]) == [(None, COPY)]
    assert left(spark, base, stage, [(2, COPY), (1, COPY)]) == [(1, COPY)]


def test_only_rows_with_a_benchmark_item_go(spark, base):
    rows = [(None, f"{COPY} {ITEM}"), (None, COPY), (3, ITEM), (3, OTHER)]
    assert left(spark, base, corpus_pipeline.drop_benchmark_items, rows) == sorted([(None, COPY), (3, OTHER)], key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_long_texts_reach_python_a_few_at_a_time(spark, base, stage):
    spark.conf.unset(BATCH_SETTING)
    stage(spark, spark.createDataFrame([(1, COPY), (2, OTHER)], "doc_id long, text string"), base)
    long = spark.range(0, 1000, 1, 1).selectExpr("id", "repeat('word ', 2000) as text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    assert max(r["size"] for r in long.mapInArrow(sizes, "size long").collect()) < 2 * PIECE_BYTES
