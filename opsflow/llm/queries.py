"""Named queries over the corpus tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm import hard_negatives, mixing, near_duplicates, packing, privacy, quality, repeated_text, secrets, sequence_packing, sharding, urls, vectors, whitening
from opsflow.llm.fixed_point import is_finite_vector, to_fixed_point
from opsflow.llm.text import count_kind, spans_text, utf8_size, word_count
from opsflow.sources.tables import read_table

SHARDS = 16

# Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("doc.page_id", "host", "path", "rule", "verdict")


def ngram_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between documents with a shingle similarity of 0.8 or more, as a count and a group for each document."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links")


def length_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its batch and slot."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def shard_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled uniformly into equal shards. Size and checksum are those of the text that arrived in the shard."""
    placed = sharding.shuffle_to_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS)
    text = F.col("text")
    crc = F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    return placed.select(
        "doc_id", (utf8_size(text) + 1).alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_digest(spans: Column, kinds: list[str]) -> list[Column]:
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    counts = [count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans")]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms around it that disclose it."""
    found = privacy.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *_span_digest(F.col("spans"), ["email", "ip", "card", "phone"]))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its host's record included."""
    judged = quality.judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc.doc_id", "measures.*", quality.fails_rules(F.col("measures")).alias("base_failed"), "kept")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and one vector to keep of each group."""
    found = vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"), F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the sorted training mix takes from every document, and when."""
    docs = read_table(spark, tables_dir, "documents")
    # The row number tells copies of a document apart when its uses are gathered from the mix.
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.draw_order("doc_id", "text").alias("order"), F.monotonically_increasing_id().alias("row")
    )
    mix = mixing.sort_mix(mixing.plan_mix(sized))
    return (
        mix.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum(F.when(F.col("position").isNotNull(), F.col("size")).otherwise(0)).alias("taken"), F.sort_array(F.collect_list("position")).alias("positions"))
        .drop("row")
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known shapes and random-looking tokens."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_digest(F.col("secrets"), ["assign", "access", "hex"]))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once all passages of 200 bytes that occur twice are removed."""
    found = repeated_text.remove_repeated(read_table(spark, tables_dir, "documents"), with_text=False)
    return found.withColumnRenamed("id", "doc_id")


def white_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened values of all embeddings on the principal components of their fixed-point form."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_finite_vector(F.col("embedding")))
    rows = vectors.select("vec_id", to_fixed_point(F.col("embedding"), 1024, 100_000).alias("x"))
    white = whitening.whiten_vectors(rows, "vec_id", "x")
    return white.select("id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every tokenised document in sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = sequence_packing.pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def hard_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with the label of every seventh moved on by one to stand for label noise."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_finite_vector(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), to_fixed_point(F.col("embedding"), 256).alias("embedding"))
    return hard_negatives.mine_hard_negatives(rows, "vec_id % 100 = 0")
