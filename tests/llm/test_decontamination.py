"""Benchmark items in documents: whole, edited, and absent."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from adlens.llm import decontamination
from adlens.llm.decontamination import MOST_EDITS, fewest_edits, find_items


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    items = [prose(rng, rng.randint(12, 60)) for _ in range(40)]
    rows, want = [], set()
    for k in range(200):
        words, item = items[k % 40].split(), k % 40
        for _ in range(int(MOST_EDITS * len(words) * (k % 5) / 4)):
            at, how = rng.randrange(len(words)), rng.random()
            words[at:at + 1] = [] if how < 0.3 else ["edited"] if how < 0.7 else [words[at], "more"]
        rows.append((k, f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 40)}"))
        want.add((k, item))
    rows += [(1000 + k, prose(rng, 200)) for k in range(50)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, prose(rng, 20_000) + " " + items[3].upper())]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(docs, benchmark).collect()}
    assert (2003, 3) in found
    assert found <= want | {(2003, 3)}
    assert len(found & want) >= 0.95 * len(want)


@pytest.mark.parametrize("before, after", [(0, 0), (40, 0), (0, 40)])
@pytest.mark.parametrize("cut", ["start", "end", "anywhere"])
def test_shortened_items_are_found_at_the_ends_of_texts(spark, before, after, cut):
    rng = random.Random(6)
    items, rows = [prose(rng, rng.randint(12, 60)) for _ in range(40)], []
    for k in range(200):
        words = items[k % 40].split()
        gone = int(MOST_EDITS * len(words))
        left = {"start": range(gone, len(words)), "end": range(len(words) - gone),
                "anywhere": sorted(rng.sample(range(len(words)), len(words) - gone))}[cut]
        rows.append((k, " ".join([prose(rng, before), *(words[i] for i in left), prose(rng, after)])))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(docs, spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    assert found <= {(k, k % 40) for k in range(200)}
    assert len(found) >= 0.95 * 200


@pytest.mark.parametrize("how", ["dropped", "doubled", "replaced"])
def test_long_items_are_found_with_a_fifth_of_their_words_edited(spark, how):
    rng = random.Random(7)
    items, rows = [prose(rng, words) for words in range(200, 501, 20)], []
    for k in range(4 * len(items)):
        words = items[k % len(items)].split()
        for at in sorted(rng.sample(range(len(words)), int(MOST_EDITS * len(words))), reverse=True):
            words[at:at + 1] = {"dropped": [], "doubled": 2 * [words[at]], "replaced": ["edited"]}[how]
        rows.append((k, f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 40)}"))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(docs, spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    want = {(k, k % len(items)) for k in range(len(rows))}
    assert found <= want
    assert len(found) >= 0.95 * len(want)


def test_edit_distance_matches_the_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 15))
        row = [0] * (len(text) + 1)
        for k, word in enumerate(item):
            new = [k + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = new
        assert fewest_edits(item, text)[0] == min(row)


def test_each_block_of_items_is_searched_before_the_next_is_indexed(spark, monkeypatch):
    steps, rng = [], random.Random(8)
    index, run = decontamination.index_items, DataFrameWriter.parquet
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(decontamination, "index_items", lambda *a: steps.append("index") or index(*a))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a: steps.append("write") or run(*a))
    items = [(k, prose(rng, 20)) for k in range(30)]
    docs = spark.createDataFrame(items, "doc_id int, text string")
    found = find_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert len(steps) > 2 and steps == ["index", "write"] * (len(steps) // 2)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(30)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0
