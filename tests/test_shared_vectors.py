"""Regression on rows that share long vectors: the same weights as from whole rows, with each vector kept a few times only."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from adlens.models import shared_vectors

ENTRIES = "struct<at: array<int>, value: array<float>>"


def _tables(spark, rows, vectors):
    return (spark.createDataFrame(rows, f"user string, label double, fold int, own {ENTRIES}"),
            spark.createDataFrame(vectors, f"user string, shared {ENTRIES}"))


def test_weights_are_those_of_whole_rows(spark):
    rnd = random.Random(5)
    tags = {f"u{i}": ([3, 4 + i % 2], [float(1 + i % 3), 1.0]) for i in range(40)}  # u40 to u49 have none
    rows, whole = [], []
    for i in range(2000):
        user, slot = f"u{rnd.randrange(50)}", rnd.randrange(3)
        at, value = tags.get(user, ([], []))
        label = float(rnd.random() < (0.7 if slot == 1 else 0.3) + 0.2 * (4 in at))
        rows.append((user, label, i % 2, ([slot], [1.0])))
        whole.append((label, Vectors.sparse(6, [slot, *at], [1.0, *value])))
    groups = shared_vectors.grouped(*_tables(spark, rows, list(tags.items())), "user")
    got = shared_vectors.fit(groups, 6, [0.01])
    model = LogisticRegression(regParam=0.01, maxIter=100).fit(spark.createDataFrame(whole, ["label", "features"]))
    assert np.allclose(got, [*model.coefficients, model.intercept], atol=0.01)


def test_a_vector_is_not_repeated_for_each_row(spark):
    rows = [("crowd", float(i % 2), 2, ([i % 3], [1.0])) for i in range(5000)] + [("one", 1.0, 2, ([0], [1.0]))]
    groups = shared_vectors.grouped(*_tables(spark, rows, [("crowd", (list(range(3, 2003)), [1.0] * 2000))]), "user")
    sizes = groups.select("user", F.size("rows").alias("n")).collect()
    assert sum(r.n for r in sizes) == 5001 and 2 <= len(sizes) <= 6
    scored = shared_vectors.score(groups, np.zeros(2004), 2).collect()
    assert len(scored) == 5001 and {r.probability for r in scored} == {0.5}
