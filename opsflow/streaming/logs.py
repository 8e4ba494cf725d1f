"""Hourly error counts per log group from the log export read as a stream with late data.

Event time is ``ts_ms``; the watermark allows ``lateness`` of delay. Events exported twice are
dropped within the watermark by event_id, and each (group, hour) window is appended once the
watermark has passed it, so the sink only ever receives final counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsflow.operators.logs import event_time, is_error


def error_counts_stream(events: DataFrame, lateness: str = "3 days") -> DataFrame:
    e = events.withColumn("event_time", event_time()).withWatermark("event_time", lateness)
    d = e.dropDuplicatesWithinWatermark(["event_id"])
    agg = d.groupBy("log_group", F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("events"), F.count_if(is_error(F.col("message"))).alias("errors")
    )
    return agg.select("log_group", F.col("w.start").alias("hour"), F.col("events").cast("long"), F.col("errors").cast("long"))


def start_error_counts(
    spark: SparkSession, landing_dir: str, schema: StructType, sink_dir: str, checkpoint_dir: str,
    lateness: str = "3 days", max_files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = error_counts_stream(source, lateness).writeStream.outputMode("append").format("parquet").option(
        "path", sink_dir
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
