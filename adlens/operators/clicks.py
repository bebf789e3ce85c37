"""Which ad clicks an advertiser should pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.functions.times import epoch_second
from adlens.operators.audiences import RAW_ID_KINDS, shared_ids
from adlens.operators.funnel import conditions
from adlens.operators.lookup import repeated, spread_join
from adlens.schema import KEY_SEPARATOR
from adlens.sinks.tables import staged

DAY_SECONDS = 86_400


def _devices(clicks: DataFrame, shared: DataFrame) -> DataFrame:
    """``(held, device)``: the first ID of each list ``ids`` that no two devices share; lists without one are left out."""
    lists = clicks.select("held", "ids").distinct()
    each = lists.select("held", F.posexplode("ids").alias("place", "id"))
    own = each.join(shared.select("id"), "id", "left_anti")
    return own.groupBy("held").agg(F.min(F.struct("place", "id")).alias("first")).select("held", F.col("first.id").alias("device"))


def _bursts(clicks: DataFrame, most: int, within: int) -> DataFrame:
    """``(device, at)``: seconds in which a device clicks as one of more than ``most`` times ``within`` seconds.

    Clicks are first counted per second, so a device that never stops clicking costs a task no
    more than the seconds that the log covers."""
    seconds = clicks.where("at is not null").groupBy("device", "at").agg(F.sum("different").alias("n"))
    by_time = Window.partitionBy("device").orderBy("at")
    from_here = F.sum("n").over(by_time.rangeBetween(0, within))
    around = F.max("from_here").over(by_time.rangeBetween(-within, 0))
    return seconds.withColumn("from_here", from_here).withColumn("around", around).where(F.col("around") > most).select("device", "at")


def click_verdicts(events: DataFrame, most: int = 3, within: int = DAY_SECONDS) -> DataFrame:
    """``(sessionid, requestdate, advertisersid, verdict)``, a row per click, repeats included.

    The verdict is the first of these that applies:

    * ``copy``: another click is equal in all columns; one of them gets a verdict of its own
    * ``no impression``: the session never showed an ad
    * ``burst``: the device clicks more than ``most`` times ``within`` seconds around this click
    * ``valid``

    A device goes by its first raw ID that isn't shared by several devices. Clicks without such an ID
    or without a valid time are in no burst."""
    stage = conditions()
    ids = F.array_compact(F.array(*[F.when(not_blank(F.col(c)), F.concat(F.lit(p + KEY_SEPARATOR), c)) for c, p in RAW_ID_KINDS]))
    # Copies are equal in all columns; what is left of a click afterwards may be that of several different ones.
    different = events.where(stage["ad_num_click"]).groupBy(*events.columns).agg(F.count("*").alias("rows"))
    clicks = staged(different.withColumn("ids", ids).groupBy("sessionid", "requestdate", "advertisersid", "ids")
                    .agg(F.count("*").alias("different"), F.sum("rows").alias("rows"))
                    .withColumns({"held": F.array_join("ids", "\u0000"), "at": epoch_second(F.col("requestdate"))}), "clicks")
    known = spread_join(clicks, _devices(clicks, shared_ids(events)), "held", "left")
    bursts = _bursts(known.where("device is not null"), most, within).withColumn("burst", F.lit(True))
    shown = events.where(stage["ad_num_show"]).select(F.col("sessionid").alias("shown_in")).distinct()
    rated = (known.join(bursts, ["device", "at"], "left")
             .join(shown.withColumn("shown", F.lit(True)), F.col("sessionid").eqNullSafe(F.col("shown_in")), "left"))
    verdict = F.when(F.col("shown").isNull(), "no impression").when(F.col("burst"), "burst").otherwise("valid")
    counts = F.array(F.struct(verdict.alias("verdict"), F.col("different").alias("n")),
                     F.struct(F.lit("copy").alias("verdict"), (F.col("rows") - F.col("different")).alias("n")))
    return repeated(rated.select("sessionid", "requestdate", "advertisersid", F.explode(counts).alias("c"))
                    .select("sessionid", "requestdate", "advertisersid", "c.verdict", "c.n"), "n")
