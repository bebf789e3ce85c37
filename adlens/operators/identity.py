"""User keys from device IDs.

A user key is an ID kind prefix, ``': '`` and the raw ID value, unchanged. The
primary key of an event is its first non-blank ID in priority order; an event
without one is not identified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.schema import ID_PRIORITY, KEY_SEPARATOR


def _candidates() -> list[Column]:
    return [
        F.when(not_blank(F.col(c)), F.concat(F.lit(p + KEY_SEPARATOR), F.col(c)))
        for c, p in ID_PRIORITY
    ]


def primary_user_key() -> Column:
    """First non-blank ID in priority order, prefixed; null when the event has none."""
    return F.coalesce(*_candidates())


def primary_id_kind() -> Column:
    return F.coalesce(*[F.when(not_blank(F.col(c)), F.lit(p)) for c, p in ID_PRIORITY])


def all_user_keys() -> Column:
    """Every non-blank ID in priority order, prefixed, duplicates kept."""
    return F.array_compact(F.array(*_candidates()))


def with_user_key(events: DataFrame, name: str = "user_key") -> DataFrame:
    """Identified events only, each with its primary key."""
    return events.withColumn(name, primary_user_key()).where(F.col(name).isNotNull())


def primary_user_ids(events: DataFrame) -> DataFrame:
    return (events
            .select("sessionid", primary_user_key().alias("user_key"),
                    primary_id_kind().alias("id_kind"))
            .where(F.col("user_key").isNotNull()))


def all_user_ids(events: DataFrame) -> DataFrame:
    return (events
            .select("sessionid", all_user_keys().alias("ids"))
            .where(F.size("ids") > 0))
