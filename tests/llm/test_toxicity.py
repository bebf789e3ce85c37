"""Toxicity: held-out documents, and the passages that make them toxic. All texts are made up for the test."""

import random
import time

import numpy as np

from adlens.llm.toxicity import best_passage, fit_toxicity, passages, score_toxicity


def test_passages_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.integers(-5, 5, rng.integers(1, 12)).astype(float)
        sums = [scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert best_passage(scores)[0] == max(0.0, max(sums))
        for value, a, b in passages(scores, 1.0):
            assert value > 1 and value == scores[a:b].sum()


def test_held_out_documents(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    bad = ["grublet", "snorkish", "vilemoss"]

    def text(toxic):
        found = [rng.choice(words) for _ in range(rng.randint(20, 300))]
        for _ in range(4 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(bad) + rng.choice(["", "s", "ing"]))
        return " ".join(found)

    rows = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(1500)]
    model = fit_toxicity(spark.createDataFrame([r[1:] for r in rows[:900]] + [("x", None), (None, 0), ("", 1)], "text string, label int"))
    odd = [(2000, None, 0), (2001, "", 0), (2002, " ", 0), (2003, " ".join(rng.choice(words) for _ in range(50_000)), 0)]
    docs = spark.createDataFrame([r[:2] for r in rows[900:] + odd], "doc_id int, text string")
    found = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    wrong = [i for i, _, label in rows[900:] + odd if (found[i]["score"] >= 0.7) != bool(label)]
    assert len(wrong) <= 6
    held = next(r for r in rows[900:] if r[2] and found[r[0]]["passages"])
    assert any(any(b in held[1][p["start"]:p["end"]] for b in bad) for p in found[held[0]]["passages"])


def test_passages_are_the_best_ones_of_what_others_leave():
    def split(scores, a, b, least):
        sums = [(scores[i:j].sum(), -i, -j) for i in range(a, b) for j in range(i + 1, b + 1)]
        value, i, j = max(sums, default=(0.0, 0, 0))
        return split(scores, a, -i, least) + [(-i, -j)] + split(scores, -j, b, least) if value > least else []

    rng = np.random.default_rng(3)
    for size in [0, 1, 2, 5, 12, 25] * 6:
        scores = rng.normal(-0.2, 1, size)
        assert [(a, b) for _, a, b in passages(scores, 0.5)] == split(scores, 0, size, 0.5)


def test_many_passages_take_one_pass():
    began = time.perf_counter()
    assert len(passages(np.tile([5.0, -6.0], 200_000), 1.0)) == 200_000
    assert len(passages(np.tile([5.0, -4.0], 200_000), 1.0)) == 1
    assert time.perf_counter() - began < 10
