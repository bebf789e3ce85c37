"""Fingerprints: likeness against exact sets, and the edited text against plain slicing."""

import hashlib
import random

from pyspark.sql import functions as F

from adlens.llm.fingerprints import containment, distinct_shingles, fingerprint, fingerprint_edits, merged, resemblance


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_near_the_exact_values(spark):
    rng = random.Random(6)
    words = [rng.choice("abcdefghij") + str(rng.randint(0, 99)) for _ in range(3000)]
    for end in (2000, 3000, 1100):
        a, b = " ".join(words[:2000]), " ".join(words[1000:end])
        x, y = F.col("x"), F.col("y")
        row = (spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
               .select(resemblance(x, y), containment(y, x), distinct_shingles(x), merged(x, y) == merged(y, x)).first())
        one, two = shingles(a), shingles(b)
        assert abs(row[0] - len(one & two) / len(one | two)) < 0.15
        assert abs(row[1] - len(one & two) / len(two)) < 0.3
        assert abs(row[2] - len(one)) < 0.3 * len(one) and row[3]


def test_edits_take_from_the_next_document(spark):
    rng = random.Random(7)
    texts = {i * 3: " ".join(rng.choice(["ä", "bc", "def"]) + str(rng.randint(0, 50)) for _ in range(rng.randint(0, 80))) for i in range(1500)}
    texts |= {1: None, 4: "", 7: "short", 10: texts[9]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, key string")
    rows = {r["doc_id"]: r for r in fingerprint_edits(docs).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[i]["n_chars"] == len(text)
        one, two = shingles(text), shingles(edited)
        if len(one | two) <= 128:
            assert abs(rows[i]["near_edited"] - (len(one & two) / len(one | two) if one | two else 1)) < 1e-9
    assert rows[9]["fingerprint"] == rows[10]["fingerprint"]
    one = fingerprint_edits(docs.where("doc_id = 7")).first()
    assert one["near_next"] == 1.0
    assert fingerprint_edits(docs.limit(0)).count() == 0
