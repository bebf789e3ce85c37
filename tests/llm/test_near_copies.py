"""Near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm import near_copies as near_copies_module
from adlens.llm.near_copies import near_copies, overlaps


def all_pairs(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)}
        sets[i] = runs or ({tuple(found)} if found else set())
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_match_all_pairs(spark, words, percent):
    rng = random.Random(words)
    some = ["".join(rng.choice("abcdef") for _ in range(3)) for _ in range(150)]
    passage = [rng.choice(some) for _ in range(40)]
    rows = []
    for group in range(12):
        base = [rng.choice(some) for _ in range(rng.choice([2, 9, 30, 120]))] + passage * (group % 2)
        for _ in range(rng.choice([1, 3, 25])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 12))):
                text[rng.randrange(len(text))] = rng.choice(some)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(len(rows) + k, t) for k, t in enumerate([None, "", " \t", "One", "one", "ONE two", rows[0][1], rows[0][1]])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id int, text string, n int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, words, percent).collect()}
    assert got == all_pairs(rows, words, percent)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id int, text string")
    assert sorted((r["component_id"] or 0) for r in near_copies(docs).collect()) == [0, 3, 3]
    assert near_copies(docs.limit(0)).count() == 0


def test_a_hot_group_of_copies_of_an_absent_text(spark, monkeypatch):
    """A third of the rows are edited copies of one text, too many for a tile; some are too far from all others."""
    monkeypatch.setattr(near_copies_module, "TILE_GRAMS", 2000)
    monkeypatch.setattr(near_copies_module, "SLAB_GRAMS", 64)
    rng = random.Random(8)
    some = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(2000)]
    base, passage, rows = [rng.choice(some) for _ in range(60)], [rng.choice(some) for _ in range(12)], []
    for k in range(450):
        text = list(base) if k % 3 == 0 else [rng.choice(some) for _ in range(40)] + passage
        for _ in range(rng.choice([1, 2, 3, 5]) if k % 3 == 0 else 0):
            text[rng.randrange(len(text))] = rng.choice(some)
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, 3, 80).collect()}
    want = all_pairs(rows, 3, 80)
    assert got == want
    assert 2 < len({c for i, (_, c) in want.items() if i % 3 == 0}) < 100


def test_overlaps_of_tiles():
    left, right = [[1, 2, 3], [], [7]], [[2, 3, 9], [7, 1]]
    assert overlaps(pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))).tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left]


def test_texts_that_share_only_a_passage_are_no_candidates(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n)]
    passage, near = words(60), words(400)
    texts = [" ".join(words(340) + passage) for _ in range(60)] + [" ".join(near), " ".join(near[:390] + words(10))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert near_copies_module._agreeing(docs, 5, 80).count() == 2


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_agree_on_enough_ranges(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 20, 45, 100, 333, 1000, 4000] * 20:
        base = rng.integers(0, 1 << 64, size, np.uint64)
        union = size * 100 // percent  # the other set holds as much more as a link allows, or both do
        extra, cut = rng.integers(0, 1 << 64, union - size, np.uint64), rng.integers(0, union - size + 1)
        sets = [np.unique(np.append(base, part)) for part in (extra[:cut], extra[cut:])]
        if np.array_equal(*sets):
            continue
        marks = [near_copies_module.range_signatures(s, percent) for s in sets]
        for own, other in (marks, marks[::-1]):
            held = np.concatenate([found for found, _ in other])
            assert any(np.isin(found, held).sum() >= need for found, need in own)
