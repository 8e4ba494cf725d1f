"""File-change replication as a stream, with event-time state per site and path.

Changes arrive in listed order, some up to ``lateness`` behind newer ones. Copies of a row are
dropped by Spark's streaming deduplication within the watermark. Each micro-batch then takes the
rows that can no longer be preceded by a later arrival (event time before the batch's watermark, the
newest event time seen minus ``lateness``) and runs the batch replication steps on them in
(ts, seq, step) order; the other rows wait as pending state.

The state that carries decisions from one micro-batch to the next is small and kept as tables:

* ``pending`` - change rows not yet final;
* ``anchors`` - per path, the time of the last kept successful upload, while an upload could still
  fall within the debounce window of it (older ones expire);
* ``mirror`` - the replica, (site, rel_path, last_seq);
* ``open`` - per site, the paths of the invalidation batch not yet flushed and the time of its last
  row: at most one batch per site. Only a later row of the same site decides between an idle flush
  and more paths, so it is kept until one comes or the input ends;
* ``counts`` - batches flushed so far per site.

Anchors and open batches re-enter the next micro-batch as rows placed before every new row, so the
batch operators (bucketed, burst- and session-split, skew-safe) run unchanged. Everything a
micro-batch writes goes under ``epoch=<batch id>`` and its ``meta`` row is written last: a replayed
batch rewrites its own folders from the same inputs, and readers only use epochs with a meta row.
After the input ends, :func:`flush_change_stream` processes what is pending and closes open batches
with reason 'end'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsflow.operators import changes as D

DEFAULT_LATENESS_SECONDS = 2 * 3600
_FAR_BEFORE = -(1 << 40)

_SCHEMAS = {
    "anchors": "site string, rel_path string, anchor_us long",
    "mirror": "site string, rel_path string, last_seq long",
    "open": "site string, rel_path string, last_ts_us long",
    "counts": "site string, flushed long",
    "actions": "site string, seq long, step int, rel_path string, action string, invalidate boolean, ts timestamp",
    "batches": "site string, batch long, path string, reason string, flushed_at timestamp",
    "meta": "epoch long, max_ts_us long, final boolean",
}


def _path(state_dir: str, kind: str, epoch: int) -> str:
    return f"{state_dir}/{kind}/epoch={epoch}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _read(spark: SparkSession, state_dir: str, kind: str, epoch: int, schema: str | StructType) -> DataFrame:
    path = _path(state_dir, kind, epoch)
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _meta(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/meta"
    if _exists(spark, path):
        return spark.read.schema(_SCHEMAS["meta"]).parquet(path)
    return spark.createDataFrame([], _SCHEMAS["meta"])


def last_committed(spark: SparkSession, state_dir: str, before: int | None = None):
    """The meta row of the newest committed epoch (before ``before``), or None."""
    m = _meta(spark, state_dir)
    if before is not None:
        m = m.where(F.col("epoch") < before)
    return m.orderBy(F.col("epoch").desc()).limit(1).first()


def _synthetic_anchor_rows(anchors: DataFrame) -> DataFrame:
    """One kept successful upload per anchor, placed before every new row of its path."""
    return anchors.select(
        "site",
        F.lit(-1).cast("long").alias("seq"),
        F.lit(0).alias("step"),
        F.timestamp_micros("anchor_us").alias("ts"),
        F.lit("modified").alias("event_type"),
        F.lit("upload").alias("op"),
        "rel_path",
        F.lit(True).alias("succeeded"),
    )


def _synthetic_open_rows(open_batches: DataFrame) -> DataFrame:
    """The open batch of each site as invalidation rows at the time of its last row."""
    pos = F.row_number().over(Window.partitionBy("site").orderBy("rel_path"))
    return open_batches.select(
        "site",
        (F.lit(_FAR_BEFORE) + pos).cast("long").alias("seq"),
        F.lit(0).alias("step"),
        "rel_path",
        F.lit("overwrite").alias("action"),
        F.lit(True).alias("invalidate"),
        F.timestamp_micros("last_ts_us").alias("ts"),
    )


def replicate_step(
    ready: DataFrame,
    anchors: DataFrame,
    mirror: DataFrame,
    open_batches: DataFrame,
    counts: DataFrame,
    watermark_us: int | None,
    end_us: int | None = None,
    debounce_seconds: int = D.DEBOUNCE_SECONDS,
    max_size: int = D.BATCH_MAX_SIZE,
    idle_seconds: int = D.BATCH_IDLE_SECONDS,
    keep: Callable[[str, DataFrame], DataFrame] = lambda kind, df: df,
) -> dict[str, DataFrame]:
    """Run the replication steps on final change rows, continuing from the carried state.

    ``watermark_us`` None means the input has ended, with its greatest time ``end_us``. Returns the new actions and flushed batches
    and the next state (anchors, mirror, open, counts). ``keep(kind, df)`` may store a result that
    several later steps reuse and return the stored copy, so it is computed once.
    """
    filtered = D.change_filter(D.change_normalize(ready))
    history = filtered.unionByName(_synthetic_anchor_rows(anchors), allowMissingColumns=True)
    debounced = keep("debounced", D.change_debounce(history, debounce_seconds))
    real = debounced.where(F.col("seq") >= 0)
    actions = keep("actions", D.change_actions(filtered, real, mirror.select("site", "rel_path")))

    kept_ok = (
        debounced.where(F.col("kept") & (F.col("op") == "upload"))
        .join(history.select("site", "rel_path", "seq", "step", "ts", "succeeded"), ["site", "rel_path", "seq", "step"])
        .where("succeeded")
    )
    next_anchors = kept_ok.groupBy("site", "rel_path").agg(F.max(F.unix_micros("ts")).alias("anchor_us"))
    if watermark_us is not None:
        next_anchors = next_anchors.where(F.col("anchor_us") > F.lit(watermark_us - debounce_seconds * 1_000_000))

    next_mirror = D.change_mirror(actions, mirror)

    invalidations = actions.select("site", "seq", "step", "rel_path", "action", "invalidate", "ts").unionByName(
        _synthetic_open_rows(open_batches)
    )
    cut = keep("cut", D.cut_batches(invalidations, end_us if watermark_us is None else watermark_us, max_size, idle_seconds, watermark_us is not None, counts))
    flushed = cut.where(F.col("reason") != "open")
    next_open = cut.where(F.col("reason") == "open").select(
        "site", F.expr("substr(path, 2)").alias("rel_path"), F.unix_micros("flushed_at").alias("last_ts_us")
    )
    added = flushed.groupBy("site").agg(F.count_distinct("batch").alias("n"))
    next_counts = counts.join(added, "site", "full").select(
        "site", (F.coalesce(F.col("flushed"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).alias("flushed")
    )
    return {
        "actions": actions,
        "batches": flushed,
        "anchors": next_anchors,
        "mirror": next_mirror,
        "open": next_open,
        "counts": next_counts,
    }


class ChangeStreamState:
    """Reads and writes the per-epoch state of one replication stream."""

    def __init__(self, spark: SparkSession, state_dir: str, replica: DataFrame, change_schema: StructType):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.replica = replica
        self.change_schema = change_schema

    def load(self, before: int | None) -> tuple[dict[str, DataFrame], int | None]:
        meta = last_committed(self.spark, self.state_dir, before)
        if meta is None:
            empty = {k: self.spark.createDataFrame([], _SCHEMAS[k]) for k in ("anchors", "open", "counts")}
            mirror = self.replica.select("site", "rel_path", F.lit(None).cast("long").alias("last_seq"))
            pending = self.spark.createDataFrame([], self.change_schema)
            return {**empty, "mirror": mirror, "pending": pending}, None
        e = meta["epoch"]
        state = {k: _read(self.spark, self.state_dir, k, e, _SCHEMAS[k]) for k in ("anchors", "mirror", "open", "counts")}
        state["pending"] = _read(self.spark, self.state_dir, "pending", e, self.change_schema)
        return state, meta["max_ts_us"]

    def keep(self, epoch: int) -> Callable[[str, DataFrame], DataFrame]:
        def store(kind: str, df: DataFrame) -> DataFrame:
            path = _path(self.state_dir, kind, epoch)
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        return store

    def step(self, new_rows: DataFrame, epoch: int, lateness_seconds: int, final: bool = False) -> None:
        new_rows = new_rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._step(new_rows, epoch, lateness_seconds, final)
        finally:
            new_rows.unpersist()

    def _step(self, new_rows: DataFrame, epoch: int, lateness_seconds: int, final: bool) -> None:
        state, max_ts = self.load(epoch)
        rows = state["pending"].unionByName(new_rows.select(*self.change_schema.fieldNames()))
        seen = new_rows.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
        max_ts = max(v for v in (max_ts, seen) if v is not None) if (max_ts is not None or seen is not None) else None
        if final or max_ts is None:
            watermark = None
            ready, pending = rows, rows.limit(0)
        else:
            watermark = max_ts - lateness_seconds * 1_000_000
            ts_us = F.unix_micros("ts")
            ready, pending = rows.where(ts_us < watermark), rows.where(ts_us >= watermark)
        out = replicate_step(
            ready, state["anchors"], state["mirror"], state["open"], state["counts"], watermark, max_ts, keep=self.keep(epoch)
        )
        out["pending"] = pending
        for kind in ("pending", "batches", "anchors", "mirror", "open", "counts"):
            out[kind].write.mode("overwrite").parquet(_path(self.state_dir, kind, epoch))
        self.spark.createDataFrame([(epoch, max_ts, final)], _SCHEMAS["meta"]).write.mode("overwrite").parquet(
            _path(self.state_dir, "meta", epoch)
        )


def start_change_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    replica: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the replication stream over change files landing in ``landing_dir``.

    ``replica`` is the starting replica, (site, rel_path); it is used only when ``state_dir`` holds
    no committed epoch yet.
    """
    state = ChangeStreamState(spark, state_dir, replica, schema)
    source = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
        .withWatermark("ts", f"{lateness_seconds} seconds")
        .dropDuplicatesWithinWatermark(["seq"])
    )

    def process(batch: DataFrame, epoch: int) -> None:
        state.step(batch, epoch, lateness_seconds)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def flush_change_stream(
    spark: SparkSession, state_dir: str, replica: DataFrame, schema: StructType
) -> None:
    """After the input has ended: process every pending row and close open batches ('end')."""
    state = ChangeStreamState(spark, state_dir, replica, schema)
    meta = last_committed(spark, state_dir)
    if meta is not None and meta["final"]:
        return
    epoch = (meta["epoch"] + 1) if meta is not None else 0
    state.step(spark.createDataFrame([], schema), epoch, DEFAULT_LATENESS_SECONDS, final=True)


def _committed(spark: SparkSession, state_dir: str, kind: str) -> DataFrame:
    epochs = _meta(spark, state_dir).select("epoch")
    path = f"{state_dir}/{kind}"
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{_SCHEMAS[kind]}, epoch long")
    rows = spark.read.schema(f"{_SCHEMAS[kind]}, epoch long").option("basePath", path).parquet(path)
    return rows.join(epochs, "epoch", "left_semi")


def stream_actions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every action the stream decided, from committed micro-batches."""
    return _committed(spark, state_dir, "actions").drop("epoch", "ts")


def stream_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every invalidation batch the stream flushed."""
    return _committed(spark, state_dir, "batches").drop("epoch")


def stream_mirror(spark: SparkSession, state_dir: str) -> DataFrame:
    """The replica after the newest committed micro-batch."""
    meta = last_committed(spark, state_dir)
    if meta is None:
        return spark.createDataFrame([], _SCHEMAS["mirror"])
    return _read(spark, state_dir, "mirror", meta["epoch"], _SCHEMAS["mirror"])
