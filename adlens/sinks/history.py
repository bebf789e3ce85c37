"""The profile history: one serialized profile per (user_key, day), partitioned by day.

Replacing a day rewrites only that day's partition. The new partition is first
staged in the shared work folder, because a job must not overwrite files it is
still reading; the staged copy is removed once the partition is in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import work_path

HISTORY_COLUMNS = ["user_key", "day", "tags"]
HISTORY_SCHEMA = T.StructType([T.StructField("user_key", T.StringType()),
                               T.StructField("tags", T.StringType()),
                               T.StructField("day", T.StringType())])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned history with ``day`` kept as text (not inferred as a date)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def merge_day_profiles(history: DataFrame, profiles: DataFrame, day: str) -> DataFrame:
    """``history`` with ``(user_key, day)`` rows replaced by ``profiles`` (user_key, tags)
    for ``day``; other users and days are kept."""
    new = profiles.select("user_key", F.lit(day).alias("day"), "tags")
    # Only the given day is compared; of its repeated rows, which are copies, one is kept.
    rows, same = history.select(*HISTORY_COLUMNS), F.col("day").eqNullSafe(F.lit(day))
    kept = rows.where(same).distinct().join(new.select("user_key"), "user_key", "left_anti")
    return rows.where(~same).unionByName(kept.select(*HISTORY_COLUMNS)).unionByName(new)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def store_day_profiles(spark: SparkSession, profiles: DataFrame, day: str, history_path: str) -> None:
    """Upsert ``profiles`` (user_key, tags) as ``day`` into the history at ``history_path``.

    Only the ``day`` partition is rewritten; rerunning with the same profiles leaves
    the table unchanged."""
    new = profiles.select("user_key", "tags")
    if path_exists(spark, history_path):
        old_day = read_history(spark, history_path).where(F.col("day") == F.lit(day))
        day_rows = merge_day_profiles(old_day, new, day)
    else:
        day_rows = new.select("user_key", F.lit(day).alias("day"), "tags")
    stage = work_path(spark, "profile-day")
    day_rows.write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    try:
        # Every task writes its own file of the day, so a large day is written in parallel.
        (staged.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(history_path))
    except Exception as exc:
        raise RuntimeError(
            f"replacing day {day} in {history_path} failed; its rows are kept at {stage}") from exc
    remove_own_folder(spark, stage)


def write_history(history: DataFrame, path: str) -> None:
    """Write a whole history, partitioned by day, to a new location."""
    history.select(*HISTORY_COLUMNS).write.mode("errorifexists").partitionBy("day").parquet(path)
