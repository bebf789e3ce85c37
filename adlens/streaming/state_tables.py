"""Durable outputs of streaming jobs, written once per micro-batch and safe to replay.

An *update log* keeps, per batch, the rows whose values changed, in a folder
``batch=<id>``. The current table is the newest row of each key. A batch that
needs the current state reads only the batches numbered below its own, so a
replayed batch derives, and rewrites into its own folder, the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.sinks.history import _fs_and_path, path_exists


def write_update_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")


def read_update_batch(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.parquet(f"{out.rstrip('/')}/batch={batch_id}")


def read_update_log(spark: SparkSession, out: str, keys: Sequence[str],
                    schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest row of each key over the batches written to ``out`` (only those
    numbered below ``before``, when given)."""
    done = [b for b in _versions(spark, out, "batch=") if before is None or b < before]
    if not path_exists(spark, out) or not done:
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(out)
    if before is not None:
        log = log.where(F.col("batch") < F.lit(before))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values]) \
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _versions(spark: SparkSession, out: str, prefix: str) -> list[int]:
    fs, p = _fs_and_path(spark, out)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            done = st.getPath().toString() + "/_SUCCESS"
            if path_exists(spark, done):
                found.append(int(name[len(prefix):]))
    return sorted(found)
