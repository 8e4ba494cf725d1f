"""The relay as a stream over envelope files, delivering to every sink at least once.

Every delivery carries its envelope's seq, so a sink that sees a replayed batch can tell. Counters
are not incremented in place: each batch appends the seqs it relayed, and a second stream keeps the seqs
seen in Spark's keyed state, so a replay never counts twice. The archive and the message log are appended
to as well, in folders by day; their readers keep one message per key, also across batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsflow.functions.settings import RelayConfig, numbered
from opsflow.operators import events as E
from opsflow.plans.relay import read_archive, read_outbox, write_archive, write_outbox
from opsflow.session import materialize
from opsflow.streaming.numbered import read_numbered, start_numbered_stream

# Up to so many envelopes delivered again are sent to every task that reads the outbox.
MAX_REPEATED = 100_000


def _day(epoch_seconds: Column | str) -> Column:
    return F.to_date(F.timestamp_seconds(epoch_seconds))


def start_relay_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    read_objects: Callable[[], DataFrame],
    settings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Deliver the envelopes that land in ``landing_dir``.

    ``read_objects`` gives the object store's listing. It is called for every micro-batch, so that objects stored
    after the start are found.
    """
    config = RelayConfig.from_settings(settings, E.ALL_TARGETS)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)

    def deliver(batch: DataFrame, epoch: int) -> None:
        # A few large files would keep as few tasks busy. Bodies are parsed once for all sinks.
        spread = batch.repartition(spark.sparkContext.defaultParallelism, "seq")
        classified = E.classified(spread).persist()
        classified.where(F.col("kind") == "invalid").select("seq", "received_at", "queue", "message_id", "body").write.mode(
            "append"
        ).parquet(f"{out_dir}/quarantine")
        extracted = E.event_extract(classified, read_objects(), config.api_mode)
        stamped = E.event_stamp(E.event_loop_guard(extracted, config.node), config.node_kind, config.node).persist()
        try:
            # Each kind is written by itself: sorting payloads into their folders takes a task's memory.
            for kind in [k for k in E.DELIVERY_TARGETS.values() if config.of_kind(k)] or [None]:
                of_kind = E.event_fan_out(stamped, [t for t in config.targets if t[0] == kind])
                write_outbox(E.event_outbox(of_kind), f"{out_dir}/outbox", kind)
            fan = E.event_fan_out(stamped, config.targets)
            write_archive(E.event_archive(fan, config.node), config.node, f"{out_dir}/archive")
            log = E.event_ttl_log(stamped, config.node).withColumn("expires_on", _day("expires_at"))
            log.write.mode("append").partitionBy("expires_on").parquet(f"{out_dir}/message_log")
            stamped.select("seq").write.mode("append").parquet(f"{out_dir}/relayed")
        finally:
            stamped.unpersist()
            classified.unpersist()

    writer = source.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries so far, one row per (seq, target_kind, target) however often each was sent.

    Few envelopes are delivered again. They are found without the payloads, and only theirs are moved and sorted.
    """
    rows = read_outbox(spark, f"{out_dir}/outbox")
    sent = rows.select("seq", F.xxhash64("target_kind", "target").alias("_to")).groupBy("seq", "_to").count()
    repeated = materialize(sent.where("count > 1").select(F.col("seq").alias("_repeated")).distinct())
    keys = ["seq", "target_kind", "target"]
    if repeated.count() > MAX_REPEATED:
        return rows.dropDuplicates(keys)
    same = F.col("seq").eqNullSafe(F.col("_repeated"))
    once = rows.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(rows.join(F.broadcast(repeated), same, "left_semi").dropDuplicates(keys))


def archived(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive so far: one message per target kind and key, the one with the highest seq.

    All messages of a key lie in one ``day``, so a filter on it reads only the folders of those days.
    """
    rows = read_archive(spark, f"{out_dir}/archive")
    newest = rows.groupBy("day", "target_kind", "archive_key").agg(F.max("seq").alias("seq"), F.max_by("body", "seq").alias("body"))
    return newest.select("target_kind", "archive_key", "seq", "body", "day")


def _log_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("id string, seq long, message string, expires_at long, expires_on date").parquet(f"{out_dir}/message_log")


def live_log(spark: SparkSession, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Entries of the message log that have not expired at ``as_of``; an equal id overwrites, also across batches.

    Folders of days before ``as_of`` are not read. ``as_of`` must have a time zone.
    """
    second = int(as_of.timestamp())
    rows = _log_rows(spark, out_dir).where(F.col("expires_on") >= _day(F.lit(second)))
    newest = rows.groupBy("expires_on", "id").agg(F.max_by(F.struct("seq", "message", "expires_at"), "seq").alias("e"))
    return newest.select("id", "e.*").where(F.col("expires_at") > second)


def expired_log_folders(spark: SparkSession, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Folders of the message log in which every entry has expired at ``as_of``, for the storage's clean-up to delete."""
    days = _log_rows(spark, out_dir).where(F.col("expires_on") < _day(F.lit(int(as_of.timestamp())))).select("expires_on").distinct()
    return days.select("expires_on", F.concat(F.lit(f"{out_dir}/message_log/expires_on="), F.col("expires_on").cast("string")).alias("folder"))


def count_relayed(spark: SparkSession, out_dir: str) -> int:
    """Number of messages relayed so far, each seq once. Only what was relayed since the last call is read."""
    source = spark.readStream.schema("seq long").parquet(f"{out_dir}/relayed")
    rows = source.select(F.lit("relayed").alias("key"), F.col("seq").alias("number"), F.lit(None).cast("string").alias("value"))
    start_numbered_stream(rows, f"{out_dir}/relayed_counts", f"{out_dir}/relayed_checkpoint").awaitTermination()
    found = read_numbered(spark, f"{out_dir}/relayed_counts").first()
    return found["n"] if found else 0


def counters(spark: SparkSession, out_dir: str, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table counters, parameter counters) after the messages relayed so far: each message adds one to every counter."""
    config = RelayConfig.from_settings(settings, E.ALL_TARGETS)
    n = count_relayed(spark, out_dir)
    tables = spark.createDataFrame([(target, n) for target in config.of_kind("counter")], "target string, count long")
    names = dict.fromkeys(numbered(config.values, "PARAM_COUNTER"))
    stored = spark.createDataFrame([(name, config.values.get(name)) for name in names], "name string, value string")
    return tables, stored.select("name", E.counted_up(F.col("value"), F.lit(n)).alias("value"))
