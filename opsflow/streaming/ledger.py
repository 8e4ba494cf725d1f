"""The billing ledger as a stream: report lines arrive as files in a landing folder.

Each micro-batch runs the billing job on the files it brings (see ``plans.cost_ledger``). The
job is idempotent: committed files are skipped, every (tag, date) keeps its latest delivered file
whatever order files are read in, and a batch that stops before its summary is never read. So the
stream survives restarts from its checkpoint, replays and files delivered late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsflow.plans.cost_ledger import read_ledger, run_ledger_job


def start_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    as_of: dt.date | str,
    days: object = 30,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet line files in ``landing_dir``."""
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)

    def apply(batch: DataFrame, _epoch: int) -> None:
        run_ledger_job(spark, batch, state_dir, as_of, days)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_of_stream(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_ledger(spark, state_dir)
