"""Distinct counts per group from mergeable HyperLogLog sketches.

A sketch per group is merged across tasks, so the shuffle carries one small buffer per
group and task rather than every (group, value) pair. Small groups are kept exactly
inside the sketch, and the error of large ones stays near one percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, out: str = "users_est",
                      extra_aggs: Sequence = ()) -> DataFrame:
    """``keys`` + ``out`` (estimated distinct non-null ``value`` per group) + ``extra_aggs``."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).alias(out), *extra_aggs)
