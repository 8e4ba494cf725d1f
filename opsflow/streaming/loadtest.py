"""Each load-test run's latest summary, kept current while run logs stream in.

Spark's keyed state holds the line numbers seen, as intervals, and the summary line with the highest
one. So lines may arrive in any order, and a line sent twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsflow.operators.logs import LATEST_FIELDS, SUMMARY_MARKER, _summary_columns
from opsflow.streaming.numbered import read_numbered, start_numbered_stream


def start_latest_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, result_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    summary = F.when(F.col("line").contains(SUMMARY_MARKER), F.col("line"))
    rows = lines.select(F.col("run_id").alias("key"), F.col("line_no").alias("number"), summary.alias("value"))
    return start_numbered_stream(rows, result_dir, checkpoint_dir, available_now)


def latest_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """Each run's latest summary so far, or a 'waiting' row with its number of lines."""
    runs = read_numbered(spark, result_dir)
    has = F.col("value").isNotNull()
    parsed = runs.select("key", "n", "value", F.col("top").alias("line_no"), *_summary_columns(F.col("value")))
    return parsed.select(
        F.col("key").alias("run_id"),
        F.when(has, F.lit("ok")).otherwise(F.lit("waiting")).alias("status"),
        F.when(~has, F.col("n")).alias("line_count"),
        *LATEST_FIELDS,
    )
