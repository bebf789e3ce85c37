"""Dictionary files: app names, device codes and stop words.

Each arrives as numbered text lines ``(line_no, line)``; when an entry occurs on
several lines the one with the highest ``line_no`` wins. ``read_text_lines``
gives raw text files the same shape, numbering lines in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys the device tagger falls back to when a lookup misses.
DEVICE_FALLBACK_KEYS = ("4", "NETWORKOTHER", "OPERATOROTHER")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line_no, line)``.

    ``line_no`` is a struct that sorts in file order: file name, then the split's
    start offset, then the row's position within the split."""
    return (spark.read.text(path)
            .select(F.struct(F.col("_metadata.file_name").alias("file"),
                             F.col("_metadata.file_block_start").alias("block"),
                             F.monotonically_increasing_id().alias("row")).alias("line_no"),
                    F.col("value").alias("line")))


def _tab_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", F.split(F.col("line"), "\t", -1).alias("f"))


def app_dict_entries(lines: DataFrame) -> DataFrame:
    """Every usable app line as ``(line_no, appid, app_name)``: at least five tab fields,
    field 4 the appid and field 1 the name, both unchanged."""
    return (_tab_fields(lines)
            .where(F.size("f") >= 5)
            .select("line_no", F.col("f")[4].alias("appid"), F.col("f")[1].alias("app_name")))


def load_app_dict(lines: DataFrame) -> DataFrame:
    """``(appid, app_name)``, one row per appid, the latest line winning."""
    return (app_dict_entries(lines)
            .groupBy("appid")
            .agg(F.max_by("app_name", "line_no").alias("app_name")))


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """Appids listed on two or more lines, with the number of distinct names and the winner."""
    return (app_dict_entries(lines)
            .groupBy("appid")
            .agg(F.count("*").alias("lines"),
                 F.count_distinct("app_name").alias("names"),
                 F.max_by("app_name", "line_no").alias("current_name"))
            .where(F.col("lines") >= 2))


def load_device_dict(lines: DataFrame) -> DataFrame:
    """``(key, tag)`` from ``key<TAB>tag`` lines; trailing empty fields are dropped and
    lines left with fewer than two fields ignored."""
    fields = lines.select(
        "line_no", F.split(F.regexp_replace("line", r"\t+\z", ""), "\t", -1).alias("f"))
    return (fields.where(F.size("f") >= 2)
            .groupBy(F.col("f")[0].alias("key"))
            .agg(F.max_by(F.col("f")[1], "line_no").alias("tag")))


def require_keys(device_dict: DataFrame, keys=DEVICE_FALLBACK_KEYS) -> None:
    """Raise unless every fallback key is present. Looks at no more than ``len(keys)`` rows."""
    found = {r["key"] for r in device_dict.where(F.col("key").isin(*keys))
             .select("key").distinct().collect()}
    missing = [k for k in keys if k not in found]
    if missing:
        raise ValueError(f"device dictionary lacks fallback keys: {missing}")


def load_stopwords(lines: DataFrame) -> DataFrame:
    """``(word)``: each whole line, unchanged, repeats collapsed."""
    return lines.select(F.col("line").alias("word")).distinct()


def publish_app_dict(app_names: DataFrame, lines: DataFrame) -> DataFrame:
    """The app name table after publishing the dictionary: dictionary names replace
    stored ones and new appids are added; other apps keep their names. ``updated_at``
    moves only where a name does, so publishing again changes nothing."""
    new = load_app_dict(lines).select("appid", F.col("app_name").alias("new"))
    moved = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("app_name"))
    return app_names.join(new, "appid", "full_outer").select(
        "appid", F.coalesce("new", "app_name").alias("app_name"),
        F.when(moved, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"))
