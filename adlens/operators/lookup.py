"""Joins against dimension tables, broadcast only when the planner's size estimate allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is shipped whole to every task.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins on ``key`` where one value may hold a large share of the rows.

    Spark splits a hot value only when both sides come straight from a shuffle. A side
    that was grouped by the key would otherwise keep its partitions, so both are
    joined on an expression of the key, which deals them anew."""
    dealt = lambda name: F.concat(F.col(name).cast("string"), F.lit("|"))
    return left.join(right.withColumnRenamed(key, "__key"), dealt(key) == dealt("__key"), how).drop("__key")


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether the estimated size of ``df`` is within ``limit``, by default ``DEFAULT_BROADCAST_LIMIT``."""
    return estimated_bytes(df) <= (DEFAULT_BROADCAST_LIMIT if limit is None else limit)


def small_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is within ``limit``;
    otherwise unchanged, so the join shuffles both sides (and adaptive execution
    may still pick a broadcast from runtime sizes). ``limit`` defaults to
    ``DEFAULT_BROADCAST_LIMIT``."""
    return F.broadcast(df) if is_small(df, limit) else df


def repeated(df: DataFrame, times: str, step: int = 4096) -> DataFrame:
    """Each row as often as its column ``times`` says, which is dropped; not at all for 0.

    Rows are dealt out in steps, so that one with very many copies never makes a huge array."""
    steps = df.where(F.col(times) > 0).withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(step).cast("long"))))
    left = F.least(F.col(times) - F.col("__from"), F.lit(step).cast("long")).cast("int")
    return steps.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), left))).drop(times, "__from", "__copy")
