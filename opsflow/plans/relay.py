"""Named relay queries and the whole relay job with its sinks.

Inputs: ``envelopes`` (incoming events), ``stored_objects`` (the object listing, bodies included) and
``hub_settings`` (the relay's configuration: node, node kind, API mode, numbered targets, counters).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.columns import json_quote
from opsflow.functions.settings import RelayConfig, numbered
from opsflow.operators import events as E
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table

# The message log hides entries already expired at this time.
TTL_AS_OF = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)


@dataclass
class RelayFrames:
    config: RelayConfig
    classified: DataFrame
    extracted: DataFrame
    guarded: DataFrame
    stamped: DataFrame


def relay_frames(spark: SparkSession, tables_dir: str, envelopes: DataFrame | None = None) -> RelayFrames:
    """The steps of the relay over ``envelopes``, by default the whole table."""
    envelopes = read_table(spark, tables_dir, "envelopes") if envelopes is None else envelopes
    config = RelayConfig.from_settings(read_table(spark, tables_dir, "hub_settings"), E.ALL_TARGETS)
    classified = E.classified(envelopes)
    extracted = E.event_extract(classified, read_table(spark, tables_dir, "stored_objects"), config.api_mode)
    guarded = E.event_loop_guard(extracted, config.node)
    stamped = E.event_stamp(guarded, config.node_kind, config.node)
    return RelayFrames(config, classified, extracted, guarded, stamped)


def deliveries(frames: RelayFrames, kinds: dict[str, str] | None = None) -> DataFrame:
    kinds = kinds or E.ALL_TARGETS
    targets = [(k, t) for k, t in frames.config.targets if k in kinds.values()]
    return E.event_fan_out(frames.stamped, targets)


def event_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.event_classify(read_table(spark, tables_dir, "envelopes"))


def event_attach_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = E.classified(read_table(spark, tables_dir, "envelopes"))
    return E.event_attach_object(classified, read_table(spark, tables_dir, "stored_objects"))


def event_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relay_frames(spark, tables_dir).extracted.select("seq", "kind", "source", "message")


def event_loop_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relay_frames(spark, tables_dir).guarded.select("seq", "source", "message")


def event_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relay_frames(spark, tables_dir).stamped.select("seq", "stamped")


def event_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries(relay_frames(spark, tables_dir)).select("seq", "target_kind", "target")


def event_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of every delivery, written partitioned by target kind and read back."""
    frames = relay_frames(spark, tables_dir)
    out = scratch_path(spark, "relay-outbox")
    write_outbox(E.event_outbox(deliveries(frames, E.DELIVERY_TARGETS)), out)
    return read_outbox(spark, out)


def write_outbox(outbox: DataFrame, path: str, kind: str | None = None) -> None:
    """Payloads partitioned by target kind. Where all are of one ``kind``, naming it saves their sort by kind."""
    if kind is None:
        outbox.write.mode("append").partitionBy("target_kind").parquet(path)
    else:
        outbox.drop("target_kind").write.mode("append").parquet(f"{path}/target_kind={kind}")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("seq long, target string, payload string, target_kind string").parquet(path).select(
        "seq", "target_kind", "target", "payload"
    )


def write_archive(archive: DataFrame, node: str, path: str) -> None:
    """Archive objects as JSON lines partitioned by node and day, the object key kept as a column."""
    archive.select(
        "target_kind",
        "archive_key",
        "seq",
        "body",
        F.lit(node).alias("node"),
        F.to_date("received_at").alias("day"),
    ).write.mode("append").partitionBy("node", "day").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("target_kind string, archive_key string, seq long, body string, node string, day date").json(path)


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = relay_frames(spark, tables_dir)
    archive = E.event_archive(deliveries(frames), frames.config.node)
    out = scratch_path(spark, "relay-archive")
    write_archive(archive, frames.config.node, out)
    return read_archive(spark, out).select("target_kind", "archive_key", "seq", "body")


def event_ttl_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = relay_frames(spark, tables_dir)
    return E.event_ttl_log(frames.stamped, frames.config.node, int(TTL_AS_OF.timestamp())).select(
        "id", "seq", "message", "expires_at"
    )


def event_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = relay_frames(spark, tables_dir)
    return E.event_counter(deliveries(frames), frames.config.of_kind("counter"))


def event_param_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = relay_frames(spark, tables_dir)
    names = numbered(frames.config.values, "PARAM_COUNTER")
    return E.event_param_counter(frames.stamped, names, frames.config.values)


# ---------------------------------------------------------------- SQL sink

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def ensure_sql_table(spark: SparkSession, url: str, table: str, driver: str | None = None) -> None:
    """Create the relay's message table when absent: a generated id, the delivery's seq and the text."""
    jvm = spark.sparkContext._jvm
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table.upper(), None)
        exists = found.next()
        found.close()
        if not exists:
            stmt = conn.createStatement()
            stmt.execute(
                f"CREATE TABLE {table} (id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "
                f"seq BIGINT, texto CLOB)"
            )
            stmt.close()
    finally:
        conn.close()


def event_sql_sink_write(stamped: DataFrame, url: str, table: str, driver: str | None = None, batchsize: int = 1000) -> None:
    """Append each stamped message, JSON-quoted, to the SQL table (created when absent).

    Rows carry their seq, so a replayed delivery can be recognised downstream.
    """
    spark = stamped.sparkSession
    ensure_sql_table(spark, url, table, driver)
    opts = {"batchsize": str(batchsize)}
    if driver:
        opts["driver"] = driver
    stamped.select("seq", json_quote(F.col("stamped")).alias("texto")).write.mode("append").options(**opts).jdbc(
        url, table
    )


def read_sql_table(spark: SparkSession, url: str, table: str, driver: str | None = None) -> DataFrame:
    props = {"driver": driver} if driver else {}
    return spark.read.jdbc(url, table, properties=props).select(
        F.col("SEQ").cast("long").alias("seq"), F.col("ID").cast("long").alias("id"), F.col("TEXTO").alias("texto")
    )


def event_sql_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to an embedded in-memory database (visible to this process only) and read it back."""
    frames = relay_frames(spark, tables_dir)
    table = numbered(frames.config.values, "RDS_TABLE")[0]
    url = f"jdbc:derby:memory:{scratch_path(spark, 'relay-sql').rsplit('/', 1)[-1].replace('-', '_')};create=true"
    event_sql_sink_write(frames.stamped, url, table, DERBY_DRIVER)
    return read_sql_table(spark, url, table, DERBY_DRIVER)


# ---------------------------------------------------------------- the whole job


def run_relay_job(
    spark: SparkSession,
    envelopes: DataFrame,
    objects: DataFrame,
    settings: DataFrame,
    out_dir: str,
    as_of: dt.datetime = TTL_AS_OF,
    sql_url: str | None = None,
    sql_driver: str | None = None,
) -> dict[str, str]:
    """Relay every envelope to every target and write all sinks under ``out_dir``.

    Sinks: ``quarantine`` (envelopes that are not JSON objects), ``outbox`` (partitioned by target
    kind), ``archive`` (partitioned by node and day), ``message_log`` (expiring, latest per id),
    ``counters`` and ``parameters``, and the SQL table when ``sql_url`` is given.
    Returns the sink paths.
    """
    config = RelayConfig.from_settings(settings, E.ALL_TARGETS)
    classified = E.classified(envelopes)
    paths = {k: f"{out_dir}/{k}" for k in ("quarantine", "outbox", "archive", "message_log", "counters", "parameters")}

    classified.where(F.col("kind") == "invalid").select("seq", "received_at", "queue", "message_id", "body").write.mode(
        "append"
    ).parquet(paths["quarantine"])

    extracted = E.event_extract(classified, objects, config.api_mode)
    stamped = E.event_stamp(E.event_loop_guard(extracted, config.node), config.node_kind, config.node)
    stamped = stamped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fan = E.event_fan_out(stamped, config.targets)
        write_outbox(E.event_outbox(fan), paths["outbox"])
        write_archive(E.event_archive(fan, config.node), config.node, paths["archive"])
        E.event_ttl_log(stamped, config.node, int(as_of.timestamp())).write.mode("overwrite").parquet(paths["message_log"])
        E.event_counter(fan, config.of_kind("counter")).write.mode("overwrite").parquet(paths["counters"])
        names = numbered(config.values, "PARAM_COUNTER")
        E.event_param_counter(stamped, names, config.values).write.mode("overwrite").parquet(paths["parameters"])
        if sql_url:
            for table in config.of_kind("sql"):
                event_sql_sink_write(stamped, sql_url, table, sql_driver)
    finally:
        stamped.unpersist()
    return paths


def event_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole relay into a fresh folder and return the outbox read back."""
    out = scratch_path(spark, "relay-job")
    paths = run_relay_job(
        spark,
        read_table(spark, tables_dir, "envelopes"),
        read_table(spark, tables_dir, "stored_objects"),
        read_table(spark, tables_dir, "hub_settings"),
        out,
    )
    return read_outbox(spark, paths["outbox"])


def relay_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deliveries per source kind and target kind over the whole envelope history."""
    frames = relay_frames(spark, tables_dir)
    fan = deliveries(frames, E.DELIVERY_TARGETS)
    return (
        fan.select(F.to_date("received_at").alias("day"), "kind", "target_kind", "seq")
        .groupBy("day", "kind", "target_kind")
        .agg(F.count("*").alias("deliveries"), F.count_distinct("seq").alias("envelopes"))
    )


def relay_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that repeat an earlier message_id, and how many deliveries each caused again."""
    envelopes = read_table(spark, tables_dir, "envelopes")
    repeats = E.redelivered(envelopes)
    frames = relay_frames(spark, tables_dir, envelopes.join(repeats.select("seq"), "seq", "left_semi"))
    extra = deliveries(frames, E.DELIVERY_TARGETS).groupBy("seq").agg(F.count("*").alias("_n"))
    return repeats.join(extra, "seq", "left").select(
        "seq", "message_id", "first_seq", F.coalesce("_n", F.lit(0)).cast("long").alias("extra_deliveries")
    )


def relay_hop_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.relay_hop_trace(relay_frames(spark, tables_dir).stamped)
