"""Replacing a whole Parquet table with a merged version of itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import work_path
from adlens.sinks.history import remove_own_folder


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    The work behind it runs once however often the result is used, and a lost executor
    repeats only its own tasks. The files stay, as results may read them later. A caller that
    knows when they are no longer needed passes ``made``, which gets the new folder, and
    removes it with ``remove_own_folder``."""
    path = work_path(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(spark: SparkSession, merged: DataFrame, target: str, partition_by: str | None = None) -> DataFrame:
    """Write ``merged`` over the table at ``target`` and return the table as written.

    ``merged`` may read ``target`` itself, so it is staged in the shared work folder
    first; the target is then rewritten from the staged copy, which is removed once
    the rewrite has succeeded. If the rewrite fails, the staged copy is kept and
    named in the error, so the table can be restored from it."""
    stage = work_path(spark, "table-stage")
    merged.write.mode("errorifexists").parquet(stage)
    try:
        spark.read.schema(merged.schema).parquet(stage).write.mode("overwrite").parquet(target, partitionBy=partition_by)
    except Exception as exc:
        raise RuntimeError(f"replacing {target} failed; the merged table is kept at {stage}") from exc
    remove_own_folder(spark, stage)
    return spark.read.parquet(target)
