"""The most likely city of events that don't name theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.operators.identity import primary_user_key
from adlens.operators.lookup import repeated, spread_join
from adlens.sinks.tables import staged

UNKNOWN = "未知"
#: Evidence is trusted alike where it rests on as many rows (in powers of two) and agrees as much (in tenths).
MOST_SUPPORT = 6
AGREEMENT_LEVELS = 10


def has_city() -> Column:
    return not_blank(F.col("cityname")) & (F.col("cityname") != UNKNOWN)


def _evidence() -> Column:
    """What an event has in common with others of its city: ``kind`` and a text that starts with it."""
    point = F.when(not_blank(F.col("long")) & not_blank(F.col("lat")), F.concat_ws(" ", "long", "lat"))
    filled = lambda c: F.when(not_blank(F.col(c)), F.col(c))
    kinds = {"session": filled("sessionid"), "user": primary_user_key(), "point": point, "named": filled("rtbcity"), "province": filled("provincename")}
    return F.array_compact(F.array(*[F.when(v.isNotNull(), F.struct(F.lit(k).alias("kind"), F.concat(F.lit(k + " "), v).alias("evidence")))
                                     for k, v in kinds.items()]))


def _level(top: Column, total: Column) -> list[Column]:
    return [F.least(F.floor(F.log2(total)), F.lit(MOST_SUPPORT)).alias("support"), F.round(top / total * AGREEMENT_LEVELS).cast("int").alias("agreement")]


def likely_cities(events: DataFrame) -> DataFrame:
    """``(sessionid, requestdate, cityname, confidence)`` for each event whose city is blank or unknown.

    An event's session, user, coordinates, the city its exchange names, and its province each speak for
    the city that most other events with the same value have. How far to trust such a voice is learnt from
    the events with a city: each is left out in turn, and what the others say is compared with its own.
    The most trusted voice decides. An event without any gets the commonest city. Both columns are null
    if no event has a city."""
    held = events.select("sessionid", "requestdate", F.when(has_city(), F.col("cityname")).alias("cityname"), _evidence().alias("held"))
    votes = staged(held.where("cityname is not null").select("cityname", F.explode("held").alias("e"))
                   .groupBy("e.kind", "e.evidence", "cityname").agg(F.count("*").alias("n")), "city-votes")
    whole = Window.partitionBy("evidence")
    order = whole.orderBy(F.desc("n"), "cityname")
    ranked = votes.withColumns({"place": F.row_number().over(order), "next": F.coalesce(F.lead("n").over(order), F.lit(0)),
                                "total": F.sum("n").over(whole), "top": F.max("n").over(whole)})

    # Without one event of a city that doesn't lead, the same city leads; without one of the leading city, the next may.
    leads = F.col("place") == 1
    others = ranked.where("total > 1").withColumn("top", F.when(leads, F.greatest(F.col("n") - 1, "next")).otherwise(F.col("top")))
    right = F.when(leads & (F.col("n") - 1 >= F.col("next")), F.col("n")).otherwise(0)
    trust = (others.select("kind", *_level(F.col("top"), F.col("total") - 1), "n", right.alias("right")).groupBy("kind", "support", "agreement")
             .agg(((F.sum("right") + 0.5) / (F.sum("n") + 1)).alias("confidence")))
    voices = (ranked.where(leads).select("kind", "evidence", F.col("cityname").alias("city"), *_level(F.col("top"), F.col("total")))
              .join(F.broadcast(trust), ["kind", "support", "agreement"], "left")
              .select("evidence", F.struct(F.coalesce("confidence", F.lit(0.5)).alias("confidence"), "city").alias("voice")))

    asked = held.where("cityname is null").groupBy("sessionid", "requestdate", "held").agg(F.count("*").alias("n"))
    heard = spread_join(asked.withColumn("evidence", F.explode_outer("held.evidence")), voices, "evidence", "left")
    best = heard.groupBy("sessionid", "requestdate", "held").agg(F.max("voice").alias("voice"), F.max("n").alias("n"))
    cities = events.where(has_city()).groupBy("cityname").agg(F.count("*").alias("n"))
    common = cities.agg(F.min(F.struct((-F.col("n")).alias("n"), "cityname")).alias("c"), F.sum("n").alias("all")).first()
    city, share = (common["c"]["cityname"], -common["c"]["n"] / common["all"]) if common["all"] else (None, None)
    return repeated(best.select("sessionid", "requestdate", F.coalesce("voice.city", F.lit(city).cast("string")).alias("cityname"),
                                F.coalesce("voice.confidence", F.lit(share).cast("double")).alias("confidence"), "n"), "n")
