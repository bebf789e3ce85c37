"""How many users an ad, a day or an app reaches, and which IDs blur that count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.functions.times import epoch_second
from adlens.operators.funnel import conditions
from adlens.operators.identity import all_user_keys, with_user_key
from adlens.operators.lookup import spread_join
from adlens.schema import ID_PRIORITY, KEY_SEPARATOR
from adlens.sinks.history import remove_own_folder
from adlens.sinks.tables import staged

RAW_ID_KINDS = ID_PRIORITY[:5]


def reach_frequency(events: DataFrame) -> DataFrame:
    """``(advertisersid, impressions, users)``: how many users saw an advertiser's ads how often."""
    shown = with_user_key(events.where(conditions()["ad_num_show"]))
    per_user = shown.groupBy("advertisersid", "user_key").agg(F.count("*").alias("impressions"))
    return per_user.groupBy("advertisersid", "impressions").agg(F.count("*").alias("users"))


def retention(events: DataFrame) -> DataFrame:
    """``(first_day, day, users, cohort_users)``: users of each first day who are seen on a later one."""
    days = with_user_key(events).select("user_key", F.substring("requestdate", 1, 10).alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_key")))
    users = first.groupBy("first_day", "day").agg(F.count("*").alias("users"))
    at_start = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users")))
    return users.withColumn("cohort_users", at_start.over(Window.partitionBy("first_day")))


def related_sets(pairs: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """``(item, rank, related, shared, overlap)``: the ``k`` other items whose members overlap most.

    ``pairs`` has one row per item and member. Members of very many items are joined like any
    other: both sides are dealt anew, so Spark can split them over tasks, and pairs of items are
    counted before they are shuffled."""
    own, other = pairs.select(member, F.col(item).alias("a")), pairs.select(member, F.col(item).alias("b"))
    shared = spread_join(own, other, member).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    sizes = pairs.groupBy(item).agg(F.count("*").alias("n"))
    size = lambda side: sizes.select(F.col(item).alias(side), F.col("n").alias(f"n_{side}"))
    rated = (shared.join(size("a"), "a").join(size("b"), "b")
             .withColumn("overlap", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))))
    sides = F.explode(F.array(F.struct(F.col("a").alias(item), F.col("b").alias("related")), F.struct(F.col("b").alias(item), F.col("a").alias("related"))))
    both = rated.select(sides.alias("pair"), "shared", "overlap").select("pair.*", "shared", "overlap")
    order = Window.partitionBy(item).orderBy(F.desc("overlap"), "related")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(item, "rank", "related", "shared", "overlap")


def shared_ids(events: DataFrame) -> DataFrame:
    """``(id, devices, events)``: raw device IDs that stand beside several IDs of one other kind.

    Rows with the same IDs are counted first. Neighbours are made distinct before they are counted,
    so those of a placeholder ID never meet in one task."""
    rows = events.groupBy(*[c for c, _ in RAW_ID_KINDS]).agg(F.count("*").alias("n"))
    ids = F.array_compact(F.array(*[F.when(not_blank(F.col(c)), F.struct(F.lit(p).alias("kind"), F.concat(F.lit(p + KEY_SEPARATOR), c).alias("id")))
                                    for c, p in RAW_ID_KINDS]))
    held = rows.select(ids.alias("ids"), "n")
    own = held.select("ids", F.explode("ids").alias("own"))
    met = own.select("own.id", "own.kind", F.explode("ids").alias("other")).where("other.kind <> kind").select("id", "other").distinct()
    devices = (met.groupBy("id", "other.kind").agg(F.count("*").alias("n")).groupBy("id").agg(F.max("n").alias("devices")).where("devices > 1"))
    counts = held.select(F.explode("ids.id").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("events"))
    return devices.join(counts, "id").select("id", "devices", "events")


def opted_out_ids(events: DataFrame) -> DataFrame:
    """``(user_key)``: every ID on a row whose IDFA is the zero one that devices send when tracking is off."""
    off = events.where(F.col("idfa") == "00000000-0000-0000-0000-000000000000")
    return off.select(F.explode(all_user_keys()).alias("user_key")).distinct()


def click_credit(events: DataFrame, keys: list[str], within: int = 86_400) -> DataFrame:
    """``(keys, impressions, credit)``: each click shared among the impressions that led up to it.

    ``events`` has the columns ``keys``, of which the first is the advertiser, and a ``requestdate``. A click
    counts for the impressions of the same user and advertiser up to ``within`` seconds before it.

    Rows are first counted per second. Two running sums then give the impressions before each click
    and the clicks after each impression: a second adds its rows where it comes into reach, and takes
    them off where it leaves it. So no click is ever paired with an impression."""
    stage, owner = conditions(), ["user_key", keys[0]]
    at = epoch_second(F.col("requestdate"))
    rows = (with_user_key(events).where(stage["ad_num_show"] | stage["ad_num_click"]).select("user_key", *keys, at.alias("at"), stage["ad_num_show"].alias("shown"))
            .where("at is not null").groupBy("user_key", *keys, "at").agg(F.count_if("shown").alias("shown"), F.count_if(~F.col("shown")).alias("clicked")))
    seconds = rows.groupBy(*owner, "at").agg(F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked"))

    def moved(value: str, leaves: int) -> DataFrame:
        steps = F.array(F.struct("at", F.col(value).alias("step"), F.col("clicked").alias("clicked")),
                        F.struct((F.col("at") + leaves).alias("at"), (-F.col(value)).alias("step"), F.lit(0).cast("bigint").alias("clicked")))
        table = seconds if value == "shown" else shares
        return table.select(*owner, F.explode(steps).alias("s")).groupBy(*owner, "s.at").agg(F.sum("s.step").alias("step"), F.sum("s.clicked").alias("clicked"))

    upto = Window.partitionBy(*owner).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy(*owner).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    shares = (moved("shown", within + 1).withColumn("before", F.sum("step").over(upto)).where("clicked > 0 and before > 0")
              .select(*owner, "at", "clicked", (F.col("clicked") / F.col("before")).alias("share")))
    gains = moved("share", -within - 1).select(*owner, "at", F.col("step"), F.lit(False).alias("wanted"))
    asked = seconds.where("shown > 0").select(*owner, "at", F.lit(0.0).alias("step"), F.lit(True).alias("wanted"))
    each = (gains.unionByName(asked).groupBy(*owner, "at").agg(F.sum("step").alias("step"), F.max("wanted").alias("wanted"))
            .withColumn("each", F.greatest(F.sum("step").over(onwards), F.lit(0.0))).where("wanted").select(*owner, "at", "each"))
    return (rows.where("shown > 0").join(each, [*owner, "at"]).groupBy(*keys)
            .agg(F.sum("shown").alias("impressions"), F.sum(F.col("shown") * F.col("each")).alias("credit")))


def reach_plan(pairs: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """``(rank, item, users, new_users, reached_users)``: ``k`` items, each with the most members that those before it lack.

    ``pairs`` has one row per item and member. After each choice, the members it reaches leave the table,
    which is written again and only gets smaller; the driver sees one row a round."""
    spark, chosen, left, reached = pairs.sparkSession, [], pairs, 0
    made: list[str] = []
    sizes = pairs.groupBy(item).agg(F.count("*").alias("users"))
    for rank in range(1, k + 1):
        best = left.groupBy(item).agg(F.count("*").alias("n")).orderBy(F.desc("n"), item).first()
        if best is None:
            break
        reached += best["n"]
        chosen.append((rank, best[item], best["n"], reached))
        gone = left.where(F.col(item) == best[item]).select(member)
        left = staged(left.join(gone, member, "left_anti").select(item, member), "reach-left", made)
        for path in made[:-1]:
            remove_own_folder(spark, path)
        del made[:-1]
    kind = pairs.schema[item].dataType.simpleString()
    plan = spark.createDataFrame(chosen, f"rank int, `{item}` {kind}, new_users bigint, reached_users bigint")
    return plan.join(sizes, item).select("rank", item, "users", "new_users", "reached_users")
