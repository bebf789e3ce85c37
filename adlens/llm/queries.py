"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import alignment, decontamination, fingerprints, main_text, near_copies, phrases, pieces, private_data, quality, sharding, simhash, toxicity, warc
from adlens.operators.lookup import small_side
from adlens.session import work_path
from adlens.sinks.tables import staged


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(_table(spark, base_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, base_dir, "documents"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike."""
    return near_copies.near_copies(_table(spark, base_dir, "documents"), words=3, percent=90)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece IDs of every document, and the text that they decode to."""
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.encode_texts(_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    return pieces.decode_texts(encoded.drop("text"), vocabulary).withColumn("n_tokens", F.size("token_ids"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(small_side(labels), "doc_id").select("text", "label"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"), "passages")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives and read back: a row for each record."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"), work_path(spark, "warc"))
    whole = lambda c: F.col(c).cast("bigint")
    return warc.read_archives(archives).select(
        whole("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        whole("refers_to").alias("refers_to"), "url")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document for its likeness to good text, and whether resampling keeps it."""
    labels = _table(spark, base_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("wanted"))
    return quality.select_quality(_table(spark, base_dir, "documents"), labels)


def benchmark_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or slightly edited."""
    return decontamination.find_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = _table(spark, base_dir, "documents")
    found = private_data.find_private(docs, private_data.train_field(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    order = F.array(*[F.lit(k) for k in private_data.KINDS])

    def listed(spans: Column) -> Column:
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[count(k) for k in private_data.KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    model = main_text.fit_tree(main_text.labelled_pages())
    texts = main_text.extract_main_text(_table(spark, base_dir, "pages"), model)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document."""
    left, right = (alignment.load_encoder(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = alignment.align_tokens(_table(spark, base_dir, "documents"), left, right)
    links = F.size("links").cast("bigint")
    rows = staged(rows.select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), links.alias("n_groups"), links.alias("n_links"),
        F.when(links > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"), "token-links")
    return alignment.rate_links(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in up to four bits."""
    return simhash.group_by_simhash(_table(spark, base_dir, "documents"), words=4, budget=4)


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two and three words of each language of the documents."""
    return phrases.mine_phrases(_table(spark, base_dir, "documents"), least=10, covered=50, top=2000)
