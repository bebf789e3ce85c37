"""Times of log rows, which are texts such as ``2026-12-01 08:30:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_second(text: Column) -> Column:
    """The second that ``yyyy-MM-dd HH:mm:ss`` names, in any session time zone; null for other texts."""
    return F.unix_timestamp(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
