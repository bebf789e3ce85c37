"""Phrases against a count of all runs with plain dictionaries. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adlens.llm import phrases
from adlens.llm.phrases import Filters, mine_phrases


def plain(rows, least, covered, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        f = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            f.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) == 3 and a >= least}
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least or any(len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in long.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("block", [50, 1 << 20])
def test_phrases_match_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "SLICE_WORDS", block)
    rng = random.Random(4)
    words = ["new", "York", "CITY", "the", "é", "汉字", "a-b", "\x1f", "\x85", "x" * 300]
    rows = [(None, None), ("en", ""), ("und", " \t ")]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", "!"]) for _ in range(rng.randint(1, 40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", "New York City is large"])))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, word string")
    got = mine_phrases(docs, least=5, covered=50, top=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 50, 60)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 7, 16, 21, 22, 31, 32])
def test_runs_come_back_from_quotient_and_remainder(bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 1 << bits, 500, dtype=np.uint64) for _ in range(3)]
    filters = Filters(bits, 10**9)
    quotient, remainder = filters.cut(*ids)
    assert (filters.unpack(filters.pack(remainder)) == remainder).all()
    for k in range(500):
        assert [int(x[0]) for x in filters.join(int(quotient[k]), remainder[k:k + 1])] == [int(x[k]) for x in ids]
