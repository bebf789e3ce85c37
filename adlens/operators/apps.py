"""Resolving an event's app name through an app dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.lookup import small_side


def with_app_name(events: DataFrame, app_dict: DataFrame, name: str = "app_name") -> DataFrame:
    """Add ``name``: the dictionary name of the event's appid when listed (even ''),
    otherwise the logged ``appname`` with null read as ''.

    ``app_dict`` must hold one row per appid, so the left join never multiplies events."""
    d = app_dict.select(F.col("appid").alias("__appid"),
                        F.col("app_name").alias("__dict_name"),
                        F.lit(True).alias("__listed"))
    joined = events.join(small_side(d), events["appid"] == F.col("__appid"), "left")
    return (joined
            .withColumn(name, F.when(F.col("__listed"), F.col("__dict_name"))
                        .otherwise(F.coalesce(F.col("appname"), F.lit(""))))
            .drop("__appid", "__dict_name", "__listed"))
