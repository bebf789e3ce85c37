"""Logistic regression where many rows share a long sparse vector, such as the tags of one user.

Rows are kept in groups: the shared vector once, and of each row only what is its own. A pass adds up the
margin of the shared part once for a group, so its cost grows with the groups, not with
rows times the length of their vectors. Spark adds up losses and slopes; the driver holds one number for each feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.lookup import small_side
from adlens.sinks.tables import staged

#: Rows of a group, about; a vector that more rows share is repeated for each such part.
GROUP_ROWS = 1024
PASSES = 20
TOLERANCE = 1e-6
REMEMBERED_STEPS = 10


def sparse_entries(vector: str, offset: int = 0) -> "F.Column":
    """The ``(at, value)`` arrays of a sparse vector column, with ``offset`` added to each place."""
    inner = F.unwrap_udt(F.col(vector))
    return F.struct(F.transform(inner["indices"], lambda i: i + F.lit(offset)).alias("at"), inner["values"].cast("array<float>").alias("value"))


def grouped(rows: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """``(key, rows, shared)``: the ``rows`` (``own``, ``label``, ``fold`` and names) of each ``key`` with its vector from ``vectors``."""
    rows = staged(rows.withColumn("__row", F.monotonically_increasing_id()), "model-rows")
    large = staged(rows.groupBy(key).agg(F.ceil(F.count("*") / GROUP_ROWS).alias("__parts")).where("__parts > 1"), "large-groups")
    part = F.pmod("__row", F.coalesce("__parts", F.lit(1)))
    packed = (rows.join(small_side(large), key, "left").groupBy(key, part.alias("__part"))
              .agg(F.collect_list(F.struct(*[c for c in rows.columns if c not in (key, "__row")])).alias("rows")))
    return staged(packed.join(vectors, key, "left").select(key, "rows", "shared"), "model-groups")


class Block(NamedTuple):
    """The groups of an Arrow batch: entries of the shared vectors and of the rows, each with the number of its owner."""

    shared: tuple[np.ndarray, np.ndarray, np.ndarray]
    own: tuple[np.ndarray, np.ndarray, np.ndarray]
    group: np.ndarray
    rows: pa.StructArray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row; the last weight is added to all."""
        total = lambda part, n: np.bincount(part[2], weights[part[0]] * part[1], minlength=n)
        return total(self.own, len(self.group)) + total(self.shared, int(self.group.max(initial=-1)) + 1)[self.group] + weights[-1]

    def spread(self, factors: np.ndarray, size: int, power: int = 1) -> np.ndarray:
        """For each feature the sum over rows of its value times the row's factor; the last one is that of the factors."""
        by_group = np.bincount(self.group, factors, minlength=int(self.shared[2].max(initial=-1)) + 1)
        total = np.zeros(size)
        for (at, value, owner), factor in ((self.own, factors), (self.shared, by_group)):
            total += np.bincount(at, value ** power * factor[owner], minlength=size)
        total[-1] = factors.sum()
        return total


def _entries(column: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, value = column.field("at"), column.field("value")
    sizes = at.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return at.flatten().to_numpy(), value.flatten().to_numpy().astype(float), np.repeat(np.arange(len(column)), sizes)


def _block(batch: pa.RecordBatch) -> Block:
    lists = batch.column("rows")
    rows = lists.flatten()
    return Block(_entries(batch.column("shared")), _entries(rows.field("own")), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), rows)


def _added_up(groups: DataFrame, size: int, wide: int, work: Callable[[Block, np.ndarray, np.ndarray], np.ndarray], folds: tuple[int, ...]) -> np.ndarray:
    """The sum over all blocks of the ``wide`` by ``size`` numbers that ``work`` gets from a block, its labels and which rows count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, size))
        for batch in batches:
            block = _block(batch)
            total += work(block, block.rows.field("label").to_numpy(), np.isin(block.rows.field("fold").to_numpy(), folds).astype(float))
        found = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(t[found]) for t in total)], ["at", *names])

    names = [f"s{i}" for i in range(wide)]
    table = groups.mapInArrow(run, ", ".join(["at bigint", *(f"{n} double" for n in names)])).groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    total = np.zeros((wide, size))
    total[:, table["at"].to_numpy()] = [table[n].to_numpy() for n in names]
    return total


def minimum(function: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], at: np.ndarray) -> np.ndarray:
    """Where each row of ``at`` leads by L-BFGS; ``function`` gives the values and slopes of all rows in one pass."""
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)[:, None]
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    value, slope = function(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(PASSES):
        way, parts = slope.copy(), []
        for moved, turned in reversed(steps):
            parts.append(over(dot(moved, way), dot(moved, turned)))
            way -= parts[-1] * turned
        way *= over(dot(*steps[-1]), dot(steps[-1][1], steps[-1][1])) if steps else 1 / np.maximum(np.sqrt(dot(slope, slope)), 1)
        for (moved, turned), part in zip(steps, reversed(parts)):
            way += (part - over(dot(turned, way), dot(moved, turned))) * moved
        length = np.ones((len(at), 1))
        for _ in range(10):
            new_value, new_slope = function(at - length * way)
            worse = new_value[:, None] > value[:, None] - 1e-4 * length * dot(slope, way)
            if not worse.any():
                break
            length[worse] /= 4
        length[worse] = 0  # as low as it gets
        moved, kept = -length * way, worse[:, 0]
        new_value[kept], new_slope[kept] = value[kept], slope[kept]
        done = np.all(value - new_value <= TOLERANCE * np.maximum(np.abs(value), TOLERANCE))
        steps = [*steps, (moved, new_slope - slope)][-REMEMBERED_STEPS:]
        at, value, slope = at + moved, new_value, new_slope
        if done:
            break
    return at


def fit(groups: DataFrame, features: int, strengths: list[float]) -> np.ndarray:
    """A weight for each feature and, last, the constant, fitted to the rows of folds 0 and 1.

    Features are scaled to unit variance. The L2 strength is the one of ``strengths`` that predicts fold 1 best
    when fitted to fold 0; all are tried in the same passes."""
    size = features + 1
    first = _added_up(groups, size, 3, lambda b, label, counts: np.stack(
        [b.spread(counts, size), b.spread(counts, size, 2), b.spread(counts * label, size)]), (0, 1))
    n, clicked = max(first[0, -1], 1.0), first[2, -1]
    mean = first[0, :-1] / n
    spread = np.sqrt(np.maximum(first[1, :-1] / n - mean ** 2, 0) * n / max(n - 1, 1))
    scale = np.divide(1, spread, out=np.zeros(features), where=spread > 0)

    def unscaled(points: np.ndarray) -> np.ndarray:
        weights = points[:, :-1] * scale
        return np.column_stack([weights, points[:, -1] - weights @ mean])

    def losses(weights: np.ndarray, folds: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        def work(block: Block, label: np.ndarray, counts: np.ndarray) -> np.ndarray:
            found = []
            for w in weights:
                margin = block.margins(w)
                slope = block.spread((0.5 + 0.5 * np.tanh(margin / 2) - label) * counts, size)
                found.append([*slope, ((np.logaddexp(0, margin) - label * margin) * counts).sum(), counts.sum()])
            return np.array(found)

        total = _added_up(groups, size + 2, len(weights), work, folds)
        rows = np.maximum(total[:, -1], 1)
        return total[:, -2] / rows, total[:, :-2] / rows[:, None]

    def best(points: np.ndarray, strength: np.ndarray, folds: tuple[int, ...]) -> np.ndarray:
        def function(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            loss, slope = losses(unscaled(points), folds)
            slope[:, :-1] = (slope[:, :-1] - slope[:, -1:] * mean) * scale + strength[:, None] * points[:, :-1]
            return loss + strength * (points[:, :-1] ** 2).sum(axis=1) / 2, slope
        return minimum(function, points)

    start = np.zeros((len(strengths), size))
    start[:, -1] = np.log((clicked + 0.5) / (n - clicked + 0.5))
    tried = best(start, np.array(strengths), (0,))
    chosen = int(np.argmin(losses(unscaled(tried), (1,))[0]))
    return unscaled(best(tried[chosen:chosen + 1], np.array(strengths[chosen:chosen + 1]), (0, 1)))[0]


def score(groups: DataFrame, weights: np.ndarray, fold: int) -> DataFrame:
    """``(key, row, probability)`` of each row of ``fold``."""
    key, kind = groups.columns[0], groups.schema["rows"].dataType.elementType
    names = [f for f in kind if f.name not in ("own", "fold")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch)
            at = np.flatnonzero(block.rows.field("fold").to_numpy() == fold)
            chance = 0.5 + 0.5 * np.tanh(block.margins(weights)[at] / 2)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(block.group[at])), *(block.rows.field(f.name).take(pa.array(at)) for f in names),
                                              pa.array(chance)], [key, *(f.name for f in names), "probability"])

    shape = [f"{f.name} {f.dataType.simpleString()}" for f in (groups.schema[key], *names)]
    return groups.mapInArrow(run, ", ".join([*shape, "probability double"]))
