"""Models over bid events and user profiles, built with Spark ML.

* ``win_probability_model``: logistic regression predicting whether a bid wins.
* ``click_through_model``: logistic regression predicting whether an impression's
  session is clicked, from app, slot, region, device and the user's tags.
* ``audience_segments``: k-means over users' hashed tag vectors.
* ``lookalike_audience``: users ranked by cosine similarity to a seed set's mean
  profile, computed with joins and aggregates over the long profile table.

Features are hashed (no dictionary of categories is collected to the driver).
Train and held-out rows are split by a hash of the session ID, so every row of a
session falls on the same side; every row is used, either to train or to score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.models import shared_vectors
from adlens.operators.apps import with_app_name
from adlens.operators.identity import with_user_key
from adlens.operators.lookup import small_side
from adlens.operators.tags import ALL_FAMILIES, profile_tags
from adlens.plans.profiles import build_profiles, tag_inputs
from adlens.session import checkpoint_root
from adlens.sinks.tables import staged
from adlens.sources.dictionaries import load_app_dict
from adlens.sources.tables import APP_DICT_LINES, BID_EVENTS, read_table

HASH_FEATURES = 1 << 14
TAG_FEATURES = 1 << 12
HELD_OUT_PERCENT = 20


def held_out(session: str = "sessionid") -> "F.Column":
    """True for the held-out share of sessions, by a stable hash of the session ID."""
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col(session), F.lit(""))), F.lit(100))
    return bucket < F.lit(HELD_OUT_PERCENT)


REG_GRID = [0.001, 0.01, 0.1, 1.0, 10.0]


def _fit_score(rows: DataFrame, features: list, label: str, key_cols: list[str],
               out: str, reg: float | None = None) -> DataFrame:
    """Fit hashed-feature logistic regression on the training sessions and score the
    held-out ones. Without ``reg`` the L2 strength is chosen from ``REG_GRID`` by
    validation log-loss on a split of the training rows."""
    # String columns hash as categories, numeric columns as values.
    hasher = FeatureHasher(inputCols=features, outputCol="__hashed", numFeatures=HASH_FEATURES)
    lr = LogisticRegression(featuresCol="__hashed", labelCol=label, maxIter=20,
                            probabilityCol="__prob", rawPredictionCol="__raw", predictionCol="__pred")
    pipeline = Pipeline(stages=[hasher, lr])
    # The feature rows are read by every optimisation pass and again for scoring, so
    # they are written once to the shared checkpoint folder.
    checkpoint_root(rows.sparkSession)
    data = rows.withColumn("__test", held_out()).checkpoint()
    train = data.where(~F.col("__test"))
    if reg is None:
        grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
        evaluator = MulticlassClassificationEvaluator(
            labelCol=label, probabilityCol="__prob", predictionCol="__pred", metricName="logLoss")
        model = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                                     trainRatio=0.75, seed=11,
                                     parallelism=len(REG_GRID)).fit(train).bestModel
    else:
        model = pipeline.copy({lr.regParam: reg}).fit(train)
    scored = model.transform(data.where(F.col("__test")))
    return scored.select(*key_cols, F.col(label).cast("int").alias(label),
                         vector_to_array("__prob")[1].alias(out),
                         F.col("__pred").cast("int").alias("predicted"))


def win_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out bids scored with their win probability.

    Trained on the other sessions' bids (rows with ``isbid = 1``); the label is
    ``iswin = 1``. Context: carrier, network, OS code, device type, slot, region,
    app, and the bid price and floor."""
    return score_win_probability(read_table(spark, base_dir, BID_EVENTS))


WIN_CONTEXT = ["ispname", "networkmannername", "client", "devicetype", "adspacetype",
               "provincename", "appid"]


def score_win_probability(events: DataFrame, reg: float | None = None) -> DataFrame:
    """Train on the bids of most sessions and score the held-out sessions' bids."""
    bids = events.where(F.col("isbid") == 1)
    price = F.coalesce("bidprice", F.lit(0.0))
    floor = F.coalesce("bidfloor", F.lit(0.0))
    rows = bids.select(
        "sessionid", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in WIN_CONTEXT],
        F.log1p(F.greatest(price, F.lit(0.0))).alias("log_bid"),
        F.log1p(F.greatest(floor, F.lit(0.0))).alias("log_floor"),
        (price - floor).alias("margin"),
        (F.coalesce("iswin", F.lit(0)) == 1).cast("double").alias("won"))
    return _fit_score(rows, WIN_CONTEXT + ["log_bid", "log_floor", "margin"], "won", ["sessionid"],
                      "win_probability", reg=reg)


def _user_tags(profiles: DataFrame, buckets: int) -> DataFrame:
    """``(user_key, user_tags)``: every tag of each user, weight included.

    Weights are summed per hash bucket first, so a user's list is bounded by the number
    of buckets. A bucket is repeated more the heavier it is, by the logarithm of its weight."""
    summed = (profiles.where("weight > 0").groupBy("user_key", F.pmod(F.xxhash64("tag"), F.lit(buckets)).alias("bucket"))
              .agg(F.sum("weight").alias("weight")))
    repeats = (F.floor(F.log2("weight")) + 1).cast("int")
    return (summed.groupBy("user_key").agg(F.flatten(F.collect_list(F.array_repeat(F.col("bucket").cast("string"), repeats)))
                                           .alias("user_tags")))


def click_through_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out impressions scored with their click probability.

    An impression (``requestmode = 2``) is clicked when its session has a click
    row (``requestmode = 3``). Features: resolved app name, slot, province and
    city, OS, device type, network, carrier, and the user's profile tags. Those come from
    the training sessions alone, so nothing of a held-out session is known before it is scored.
    Click rows add no tags: their weight would tell the model which impressions were clicked."""
    ev = read_table(spark, base_dir, BID_EVENTS)
    clicks = ev.where(F.col("requestmode") == 3).select("sessionid").distinct() \
        .withColumn("clicked", F.lit(1.0))
    imps = with_user_key(with_app_name(ev.where(F.col("requestmode") == 2),
                                       load_app_dict(read_table(spark, base_dir, APP_DICT_LINES))))
    known = profile_tags(ev.where(~held_out() & ~F.col("requestmode").eqNullSafe(3)), tag_inputs(spark, base_dir), ALL_FAMILIES)
    tags = _user_tags(known, TAG_FEATURES)
    cats = ["app_name", "adspacetype", "provincename", "cityname", "client", "devicetype",
            "networkmannername", "ispname"]
    tags = HashingTF(inputCol="user_tags", outputCol="__tag_tf", numFeatures=TAG_FEATURES).transform(tags)
    rows = (imps.join(clicks, "sessionid", "left")
            .select("sessionid", "user_key",
                    *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cats],
                    F.coalesce("clicked", F.lit(0.0)).alias("label")))
    rows = FeatureHasher(inputCols=cats, outputCol="__hashed", numFeatures=HASH_FEATURES).transform(rows)
    # A quarter of the training sessions tells which strength is best.
    tries = F.pmod(F.xxhash64(F.coalesce("sessionid", F.lit("")), F.lit(11)), F.lit(4)) == 0
    fold = F.when(held_out(), 2).when(tries, 1).otherwise(0)
    groups = shared_vectors.grouped(rows.select("user_key", "sessionid", "label", fold.alias("fold"), shared_vectors.sparse_entries("__hashed").alias("own")),
                                    tags.select("user_key", shared_vectors.sparse_entries("__tag_tf", HASH_FEATURES).alias("shared")), "user_key")
    weights = shared_vectors.fit(groups, HASH_FEATURES + TAG_FEATURES, REG_GRID)
    return shared_vectors.score(groups, weights, fold=2).select(
        "sessionid", "user_key", F.col("label").cast("int").alias("clicked"), F.col("probability").alias("click_probability"),
        (F.col("probability") > 0.5).cast("int").alias("predicted"))


def _tag_vectors(profiles: DataFrame) -> DataFrame:
    """Users with TF-IDF vectors of all their tags, normalised to unit length.

    The per-user tag lists are checkpointed once; fitting the weights and every
    k-means pass then read that copy instead of rebuilding the profiles."""
    tf = HashingTF(inputCol="user_tags", outputCol="__tf", numFeatures=1 << 14)
    checkpoint_root(profiles.sparkSession)
    users = tf.transform(_user_tags(profiles, 1 << 14).checkpoint())
    idf = IDF(inputCol="__tf", outputCol="__tfidf").fit(users)
    return Normalizer(inputCol="__tfidf", outputCol="features").transform(idf.transform(users))


def audience_segments(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """``(user_key, segment)``: every profiled user assigned to one of ``k`` k-means segments."""
    vectors = _tag_vectors(build_profiles(spark, base_dir))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment",
                   maxIter=20).fit(vectors)
    return model.transform(vectors).select("user_key", F.col("segment").cast("int").alias("segment"))


def most_common_app_tag(profiles: DataFrame) -> DataFrame:
    """The app tag carried by the most users (ties by tag), as a one-row DataFrame."""
    apps = profiles.where(F.col("tag").startswith("APP")).groupBy("tag").agg(F.count("*").alias("n"))
    return apps.orderBy(F.col("n").desc(), F.col("tag")).limit(1).select("tag")


def ranked(scores: DataFrame) -> DataFrame:
    """``scores`` with ``rank`` by ``similarity``, highest first, ties by ``user_key``.

    Rows are dealt out in that order and written once. Each part then numbers its own rows
    after the total of the parts before it, so no task sees them all."""
    order = [F.col("similarity").desc(), F.col("user_key")]
    parts = staged(scores.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "ranked-users")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("__part").agg(F.count("*").alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset"))
    own = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return (parts.withColumn("__own", own).join(F.broadcast(offsets), "__part")  # one row per part
            .select((F.col("__offset") + F.col("__own")).alias("rank"), "user_key", "similarity"))


def lookalike_scores(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(rank, user_key, similarity)`` of every non-seed user by cosine similarity between
    their tag-weight profile and the mean of the seeds' unit-length profiles; 0 without a shared tag.

    Everything stays in long form: norms are per-user sums, the seed mean is a
    per-tag sum (one row per tag), and scores are a join on tag plus a per-user sum;
    only the mean's length comes back to the driver, as one number."""
    norms = profiles.groupBy("user_key").agg(
        F.sqrt(F.sum(F.col("weight").cast("double") ** 2)).alias("__norm"))
    unit = (profiles.join(norms, "user_key")
            .select("user_key", "tag", F.when(F.col("__norm") > 0, F.col("weight") / F.col("__norm")).otherwise(0.0).alias("w")))
    seed_keys = seeds.select("user_key").distinct()
    centroid = unit.join(seed_keys, "user_key", "left_semi").groupBy("tag").agg(F.sum("w").alias("c"))
    length = centroid.agg(F.sqrt(F.sum(F.col("c") ** 2))).first()[0] or 1.0
    others = unit.join(seed_keys, "user_key", "left_anti")
    return ranked(others.join(small_side(centroid), "tag", "left").groupBy("user_key")
                  .agg((F.coalesce(F.sum(F.col("w") * F.col("c")), F.lit(0.0)) / length).alias("similarity")))


def lookalike_audience(spark: SparkSession, base_dir: str, seed_tag: str | None = None) -> DataFrame:
    """All other users, ranked by how similar they are to the users carrying ``seed_tag`` (by
    default the app tag with the most users)."""
    # Read several times below (seed choice, seed mean, scores): built once.
    profiles = staged(build_profiles(spark, base_dir), "profiles")
    if seed_tag is None:
        tag_rows = most_common_app_tag(profiles).collect()
        seed_tag = tag_rows[0]["tag"] if tag_rows else None
    seeds = profiles.where(F.col("tag") == F.lit(seed_tag)).select("user_key")
    return lookalike_scores(profiles, seeds)
