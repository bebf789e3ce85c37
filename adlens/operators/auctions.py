"""What bids, requests and sessions cost, win and lead to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import epoch_second
from adlens.operators.funnel import conditions

PRICE_STEP = 100
#: Price levels that one task sums in order.
BLOCK_LEVELS = 1024
#: Half-lives in days between which the forecast chooses, and the requests by which it trusts the usual course of a day.
HALF_LIVES = (0.5, 1.0, 2.0, 4.0, 64.0)
PRIOR_REQUESTS = 50.0


def bid_landscape(events: DataFrame) -> DataFrame:
    """``(adspacetype, price, wins, at_risk, win_probability)`` for each price level with a won bid.

    The product-limit estimate: a lost bid only shows that the market price lay above it, so it counts
    among those at risk up to its own level. Levels are summed in blocks, and the blocks' totals give
    each its start, so no task has to see all levels."""
    won = F.col("iswin") == 1
    shown = F.when(won, F.col("winprice")).otherwise(F.col("bidprice"))
    bids = events.where("isbid = 1").select("adspacetype", won.alias("won"), shown.alias("shown"))
    bids = bids.where((F.col("shown") >= 0) & (F.col("shown") < float("inf")))
    levels = (bids.groupBy("adspacetype", (F.floor(F.col("shown") / PRICE_STEP) * PRICE_STEP).alias("price"))
              .agg(F.count_if("won").alias("wins"), F.count("*").alias("n"))
              .withColumn("block", F.floor(F.col("price") / (PRICE_STEP * BLOCK_LEVELS))))
    in_slot, in_block = Window.partitionBy("adspacetype"), Window.partitionBy("adspacetype", "block")
    above = in_slot.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    below = in_slot.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    upwards = in_block.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)

    later = levels.groupBy("adspacetype", "block").agg(F.sum("n").alias("n")).select(
        "adspacetype", "block", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("later"))
    at_risk = F.sum("n").over(in_block.orderBy(F.desc("price")).rowsBetween(Window.unboundedPreceding, 0)) + F.col("later")
    rated = levels.join(later, ["adspacetype", "block"]).withColumn("at_risk", at_risk).where("wins > 0")
    rated = rated.withColumn("lost", 1 - F.col("wins") / F.col("at_risk"))
    before = rated.groupBy("adspacetype", "block").agg(F.product("lost").alias("lost")).select(
        "adspacetype", "block", F.coalesce(F.product("lost").over(below), F.lit(1.0)).alias("before"))
    return rated.join(before, ["adspacetype", "block"]).select(
        "adspacetype", "price", "wins", "at_risk", (1 - F.col("before") * F.product("lost").over(upwards)).alias("win_probability"))


def session_journeys(events: DataFrame) -> DataFrame:
    """``(sessionid, requested_at, shown_at, clicked_at, seconds_to_click, ad_cost)``, a row per session.

    Copies of a row can only change the cost, so only rows that cost something are compared in all columns."""
    stage = conditions()
    first = lambda m: F.when(stage[m], F.col("requestdate"))
    nothing = F.lit(None).cast("string")
    paid = events.where(stage["ad_cost"]).distinct().select(
        "sessionid", nothing.alias("requested"), nothing.alias("shown"), nothing.alias("clicked"), F.col("winprice").alias("cost"))
    steps = events.select("sessionid", first("request_num_total").alias("requested"), first("ad_num_show").alias("shown"),
                          first("ad_num_click").alias("clicked"), F.lit(None).cast("double").alias("cost"))
    sessions = steps.unionByName(paid).groupBy("sessionid").agg(
        F.min("requested").alias("requested_at"), F.min("shown").alias("shown_at"), F.min("clicked").alias("clicked_at"),
        (F.coalesce(F.sum("cost"), F.lit(0.0)) / 1000).alias("ad_cost"))
    return sessions.select("sessionid", "requested_at", "shown_at", "clicked_at",
                           (epoch_second(F.col("clicked_at")) - epoch_second(F.col("shown_at"))).alias("seconds_to_click"), "ad_cost")


def _level(day: str, first: date, half_life: float) -> Column:
    """The average of ``n`` over all days from ``first`` to the one before ``day``, recent ones weighing more."""
    weigh = lambda age: 0.5 ** (age / half_life)
    days = (date.fromisoformat(day) - first).days
    total = sum(weigh(k) for k in range(days))
    age = F.datediff(F.lit(day).cast("date"), "day") - 1
    return F.coalesce(F.sum(F.when(age >= 0, F.col("n") * F.pow(F.lit(0.5), age / half_life))), F.lit(0.0)) / (total or 1.0)


def request_forecast(events: DataFrame, day: str) -> DataFrame:
    """``(provincename, hour, forecast, actual)``: requests of each province and hour of ``day``.

    A province's day is the weighted average of its earlier ones. How fast weights fall is learnt by
    forecasting the last earlier day from those before it. The day is then dealt over the hours as in
    the province's own past, and as in all provinces together where it has little of it."""
    stamp = F.when(F.col("requestdate").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])"), F.substring("requestdate", 1, 10))
    requests = (events.where(conditions()["request_num_total"])
                .select(F.coalesce("provincename", F.lit("")).alias("provincename"), stamp.alias("day_text"),
                        F.substring("requestdate", 12, 2).alias("hour"))
                .withColumn("day", F.expr("try_cast(day_text as date)")).where("day is not null")
                .groupBy("provincename", "day", "hour").agg(F.count("*").alias("n")))
    past = requests.where(F.col("day") < F.lit(day).cast("date"))
    first, last = past.agg(F.min("day"), F.date_sub(F.lit(day).cast("date"), 1)).first()
    first, before = first or last, last.isoformat()
    tried = past.groupBy("provincename").agg(F.sum(F.when(F.col("day") == F.lit(last), F.col("n")).otherwise(0)).alias("came"),
                                             *[_level(before, first, h).alias(f"h{k}") for k, h in enumerate(HALF_LIVES)])
    errors = tried.agg(*[F.sum(F.abs(F.col("came") - F.col(f"h{k}"))) for k in range(len(HALF_LIVES))]).first()
    best = min(range(len(HALF_LIVES)), key=lambda k: (errors[k] or 0.0, -k))

    hours = past.sparkSession.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    usual = past.groupBy("hour").agg(F.sum("n").alias("n"))
    usual = hours.join(usual, "hour", "left").select("hour", (F.coalesce("n", F.lit(0)) / F.sum("n").over(Window.partitionBy())).alias("usual"))
    totals = past.groupBy("provincename").agg(_level(day, first, HALF_LIVES[best]).alias("level"), F.sum("n").alias("total"))
    own = past.groupBy("provincename", "hour").agg(F.sum("n").alias("own"))
    came = requests.where(F.col("day") == F.lit(day).cast("date")).select("provincename", "hour", F.col("n").alias("actual"))
    share = (F.coalesce("own", F.lit(0)) + PRIOR_REQUESTS * F.col("usual")) / (F.col("total") + PRIOR_REQUESTS)
    return (totals.crossJoin(F.broadcast(usual)).join(own, ["provincename", "hour"], "left").join(came, ["provincename", "hour"], "left")
            .select("provincename", "hour", (F.col("level") * share).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))


def spend_change(events: DataFrame, day: str, dimensions: list[str], least_share: float = 0.1, explained: float = 0.67) -> DataFrame:
    """``(dimension, value, spend_before, spend_day, share, surprise)``: the values that explain how the ad
    spend of ``day`` differs from the day before.

    In each dimension, values whose part of the spend changed most surprisingly come first. Those that
    hold ``least_share`` of the change are taken until they explain enough of it together. A dimension
    that never does has no rows."""
    before = F.date_sub(F.lit(day).cast("date"), 1).cast("string")
    at = F.substring("requestdate", 1, 10)
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("")).alias("value")) for d in dimensions])
    cost = events.where(conditions()["ad_cost"] & ((at == day) | (at == before))).select(
        F.explode(values).alias("v"), *[F.when(at == d, F.col("winprice")).otherwise(0.0).alias(n) for d, n in ((before, "b"), (F.lit(day), "d"))])
    sums = cost.groupBy("v.dimension", "v.value").agg((F.sum("b") / 1000).alias("spend_before"), (F.sum("d") / 1000).alias("spend_day"))
    whole = sums.groupBy("dimension").agg(F.sum("spend_before").alias("tb"), F.sum("spend_day").alias("td"))
    p, q = F.col("spend_before") / F.col("tb"), F.col("spend_day") / F.col("td")
    term = lambda x: F.when(x > 0, x * F.log(2 * x / (p + q))).otherwise(0.0)
    rated = (sums.join(whole, "dimension").where("tb > 0 and td > 0 and abs(td - tb) > 1e-9 * tb")
             .withColumn("share", (F.col("spend_day") - F.col("spend_before")) / (F.col("td") - F.col("tb")))
             .withColumn("surprise", (term(p) + term(q)) / 2).where(F.col("share") > least_share))
    order = Window.partitionBy("dimension").orderBy(F.desc("surprise"), "value")
    reached = rated.withColumn("sum", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    enough = F.max("sum").over(Window.partitionBy("dimension")) > explained
    return (reached.withColumn("enough", enough).where(F.col("enough") & (F.col("sum") - F.col("share") <= explained))
            .select("dimension", "value", "spend_before", "spend_day", "share", "surprise"))
