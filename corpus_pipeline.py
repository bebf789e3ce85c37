"""Prepares a table of documents for training a language model, in five stages.

Each stage takes what the one before kept, and its decisions hold for the next. Between
stages the documents are written as Parquet to the shared work folder, so a lost executor
never sends the job back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontamination, near_copies, pieces, private_data, quality
from adlens.llm.words import use_small_batches
from adlens.operators.lookup import small_side
from adlens.sinks.tables import staged


#: Numbers the rows of documents whose IDs repeat or are missing, until no stage drops documents any more.
ROW = "__row"


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, and the column that tells its rows apart: the ID, or ``ROW`` if IDs repeat or are missing.

    Rows are written once with their number, as another read may deal them out otherwise."""
    if ROW in docs.columns:
        return docs, ROW
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered"), ROW


def _without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """``docs`` but for the rows whose ``key`` is in ``rejected``.

    The keys are written first, so that their size is known and a small list spares the texts a shuffle."""
    keys = staged(rejected.select(key).distinct(), "rejected")
    return docs.join(small_side(keys), key, "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that resampling towards well-rated text leaves out, and blank ones. A label holds for all rows with its ID."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("wanted"))
    docs, key = _keyed(docs)
    if key == ROW:
        known = small_side(labels.where("wanted is not null").dropDuplicates(["doc_id"]))
        labels = staged(docs.select(ROW, "doc_id").join(known, "doc_id").select(ROW, "wanted"), "row-labels")
    return _without(docs, quality.select_quality(docs, labels, key).where(~F.col("kept")), key)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest ID of each group of near copies, and one without an ID only if none has any."""
    use_small_batches(spark)
    docs, key = _keyed(docs)
    groups = near_copies.near_copies(docs, id_col=key)
    if key == "doc_id":
        return _without(docs, groups.where("doc_id <> component_id"), key)
    places = docs.select(ROW, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"))
    first = groups.join(places, ROW).groupBy("component_id").agg(F.min("place").alias("place")).select(f"place.{ROW}")
    return _without(docs, groups.join(first, ROW, "left_anti"), key)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, whole or slightly edited."""
    use_small_batches(spark)
    docs, key = _keyed(docs)
    found = decontamination.find_items(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), key)
    return _without(docs, found, key).drop(ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts the kind of data in place of each address and number that belongs to a person."""
    use_small_batches(spark)
    masked = private_data.mask_private(docs, private_data.train_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds the SentencePiece IDs of each text as ``token_ids``."""
    use_small_batches(spark)
    return pieces.encode_texts(docs, pieces.load_vocabulary())


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
