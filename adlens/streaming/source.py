"""The bid-event table read as a stream of files, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sinks.history import _fs_and_path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or a single file). The schema is
    taken from the files present now; later files must share it."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, p = _fs_and_path(spark, path)
    if fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        return reader.parquet(p.getParent().toString())
    return reader.parquet(path)
