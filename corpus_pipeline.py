"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is written as Parquet and read again
for the next stage, so that a run can be followed, and resumed by hand, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsflow.llm import mixing, near_duplicates, packing, quality, secrets
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or with their host."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by its kind; all documents stay."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share, in training order."""
    return mixing.mix_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into pieces and pack these, in training order, into batches of similar length."""
    return packing.pack_documents(packing.stored_order(docs, "place"), order_col="place")


STAGES = [
    ("quality rules", filter_quality),
    ("n-gram join", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result lies in a new folder under the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
