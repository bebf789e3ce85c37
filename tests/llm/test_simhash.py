"""Fingerprints and their groups against a plain count of bits and a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest
import xxhash

from adlens.llm import simhash
from adlens.llm.simhash import close_leaves, fingerprint, from_path, group_by_simhash, to_path, tries


def plain(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[k:k + words]) for k in range(len(found) - words + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, budget):
    label = dict(marks)
    ids = sorted(marks)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and (label[a] ^ label[b]).bit_count() <= budget:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    some = ["".join(rng.choice("abcdefÉ汉") for _ in range(3)) for _ in range(200)]
    texts = [None, "", " \t", "One", "one", "ONE two\x1fthree", "x\x85y z"]
    for _ in range(25):
        base = [rng.choice(some) for _ in range(rng.choice([3, 60, 400]))]
        for _ in range(rng.choice([1, 2, 30])):
            text = list(base)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(some)
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, mark int")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in group_by_simhash(docs, 4, 4).collect()}
    marks = {k: plain(t, 4) for k, t in enumerate(texts)}
    groups = components(marks, 4)
    assert got == {k: (m, groups[k]) for k, m in marks.items()}
    assert len(set(groups.values())) < len(texts) / 2


@pytest.mark.parametrize("part, node", [(7, 1), (64, 1), (50, 1 << 20)])
def test_dense_fingerprints_over_many_parts(spark, monkeypatch, part, node):
    """A hot group: a third of all fingerprints lie around one centre and share its top bits."""
    monkeypatch.setattr(simhash, "PART_LEAVES", part)
    monkeypatch.setattr(simhash, "NODE_LEAVES", node)
    rng = random.Random(part)
    flip = lambda m, n: m ^ sum(1 << b for b in rng.sample(range(40), n))
    centre = rng.getrandbits(64)
    marks = {flip(centre, rng.randint(0, 9)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(150)}
    marks |= {m ^ (1 << 63) ^ 1 for m in list(marks)[:40]}
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    rows = spark.createDataFrame([(signed(m),) for m in marks], "mark bigint")
    edges = [(r["src"] % (1 << 64), r["dst"] % (1 << 64)) for r in simhash.close_marks(rows, len(marks), 4).collect()]
    want = components({m: m for m in marks}, 4)
    root = {m: m for m in marks}
    for _ in range(len(marks)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert root == want


def test_node_pairs_find_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    row = np.unique(np.concatenate([base ^ np.uint64(int(x)) for x in rng.integers(0, 1 << 20, 40)]))
    top = row >> np.uint64(58)
    want = {(i, j) for i in range(len(row)) for j in range(i + 1, len(row)) if top[i] == top[j] and int(row[i] ^ row[j]).bit_count() <= 4}
    assert set(zip(*map(np.ndarray.tolist, close_leaves(row, row, 6, 4)))) == want
    assert set(zip(*map(np.ndarray.tolist, close_leaves(row, row.copy(), 6, 4)))) == want | {(j, i) for i, j in want} | {(i, i) for i in range(len(row))}


def test_any_close_pair_agrees_on_the_top_of_some_trie():
    rng = random.Random(2)
    for leaves in (10, 10**6, 10**9):
        shapes = tries(leaves, 4)
        for _ in range(50):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), 4))
            paths = [to_path(np.array([a, b], np.uint64), s) for s in shapes]
            assert any(int(p[0] ^ p[1]) >> (64 - sum(w for _, w in s[:len(s) - 4])) == 0 for p, s in zip(paths, shapes))
            assert from_path(paths[-1], shapes[-1]).tolist() == [a, b]


def test_long_texts_in_blocks(monkeypatch):
    text = " ".join(f"w{k * k % 97}" for k in range(500))
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 10)
    assert fingerprint(text.encode()) == plain(text, 4)
    assert fingerprint(b"x" * 50 + b" y") == plain("x" * 50 + " y", 4)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "z")], "doc_id int, text string")
    assert sorted((r["component_id"] or 0) for r in group_by_simhash(docs).collect()) == [0, 3, 3, 3]
    assert group_by_simhash(docs.limit(0)).count() == 0
