"""The billing job: report lines -> a retained daily ledger, kept in a folder between runs.

Layout of a ledger folder (all Parquet, written by Spark so any shared file system works):

* ``lines/``   - the report lines a run took in, with the columns that the ledger needs, by hash bucket of their file.
* ``files/``   - the file deliveries these lines belong to, with the number and fingerprint of all their lines so far.
* ``rejects/`` - the quarantined lines of those files, with the reason.
* ``ledger/``  - the whole content of each date the run changed (partitioned by report_date).
* ``dates/``   - which dates the run rewrote, and whether each is still retained.
* ``export/``  - one nested JSON document per tag, plus ``export_meta``, the metadata block.
* ``runs/``    - the run summary; written last, it commits the run.

Every folder is partitioned by ``batch`` (the run number) and ``attempt`` (a fresh id per try), so
a run that stops half-way and is tried again never mixes with or deletes the earlier try's files.
A reader only looks at (batch, attempt) pairs that have a summary, and takes, for each date, the
newest committed batch that wrote it.

A delivery is a file together with its delivery time. One that a run brings unchanged is known by its fingerprint and
skipped. Further lines of a delivery are added to its earlier ones, so it counts the same in one piece or in many; only then
are old lines read, from the buckets of such files and the runs since they first came. A file delivered again later is a
new delivery, which replaces the costs of every tag it has. If a delivery's line comes with another content, the
file was written again, and its earlier lines no longer count.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.columns import MONEY, decimal_or_null
from opsflow.operators import cost as C
from opsflow.session import materialize
from opsflow.sources.billing_files import read_report_files, scan_report_files

DEFAULT_TAG_KEY = "resourceTags/user:Name"

LINE_SCHEMA = (
    "object_key string, line_no long, tag_name string, product_code string, usage_type string, "
    "unblended_cost string, currency_code string, pricing_currency string, delivered_at timestamp"
)
_LINE_COLUMNS = [c.split()[0] for c in LINE_SCHEMA.split(", ")]

DELIVERY = ["object_key", "delivered_at"]
FILE_BUCKETS = 64
_FILE_SCHEMA = "object_key string, delivered_at timestamp, n_lines long, fingerprint long, bucket int, since int, batch int, attempt string"

_LEDGER_STORE = ["tag", "report_date", "product", "usage_type", "cost", "delivered_at", "object_key"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _sized(df: DataFrame) -> DataFrame:
    """``df`` kept and counted. Spark then knows its true size, and joins a small one by sending it to the lines, not the lines to it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def committed_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_if_there(
        spark,
        f"{state_dir}/runs",
        "files_accepted long, files_rejected long, tags_updated long, entries_pruned long, tags_emptied long, "
        "currency_code string, last_report_date date, batch int, attempt string",
    )


def current_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger as of the last committed run, with each group's source file."""
    runs = committed_runs(spark, state_dir).select("batch", "attempt")
    dates = read_if_there(spark, f"{state_dir}/dates", "report_date date, live boolean, batch int, attempt string")
    latest = (
        dates.join(runs, ["batch", "attempt"], "left_semi")
        .groupBy("report_date")
        .agg(F.max_by(F.struct("live", "attempt"), "batch").alias("_l"), F.max("batch").alias("batch"))
        .where("_l.live")
        .select("report_date", "batch", F.col("_l.attempt").alias("attempt"))
    )
    store = read_if_there(
        spark,
        f"{state_dir}/ledger",
        "tag string, product string, usage_type string, cost decimal(38,18), delivered_at timestamp, "
        "object_key string, batch int, attempt string, report_date date",
    )
    return store.join(latest, ["report_date", "batch", "attempt"], "left_semi").select(*_LEDGER_STORE)


def _line_hash() -> Column:
    return F.xxhash64(*_LINE_COLUMNS, *[F.col(c).isNull() for c in _LINE_COLUMNS])


def fingerprints(lines: DataFrame) -> DataFrame:
    """One row per delivery: the number and fingerprint of its distinct lines, in any order."""
    distinct = lines.select(*DELIVERY, "line_no", _line_hash().alias("hash")).distinct()
    return distinct.groupBy(*DELIVERY).agg(F.count("*").alias("n_lines"), F.bit_xor("hash").alias("fingerprint"))


def known_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every delivery that committed runs took in, as of the last run that changed it. Its lines are those of the runs from ``since`` on."""
    runs = committed_runs(spark, state_dir).select("batch", "attempt")
    files = read_if_there(spark, f"{state_dir}/files", _FILE_SCHEMA).join(runs, ["batch", "attempt"], "left_semi")
    return files.groupBy(*DELIVERY).agg(F.max_by(F.struct("n_lines", "fingerprint", "bucket", "since"), "batch").alias("f")).select(*DELIVERY, "f.*")


def stored_lines(spark: SparkSession, state_dir: str, deliveries: DataFrame) -> DataFrame:
    """The committed lines of some known deliveries. Only the folders of their buckets and runs are read."""
    found = deliveries.groupBy("bucket").agg(F.min("since").alias("since")).collect()
    lines = read_if_there(spark, f"{state_dir}/lines", f"{LINE_SCHEMA}, batch int, attempt string, bucket int")
    there = F.lit(False)
    for row in found:
        there = there | ((F.col("bucket") == row["bucket"]) & (F.col("batch") >= row["since"]))
    runs = committed_runs(spark, state_dir).select("batch", "attempt")
    own = deliveries.select(*DELIVERY, "since")
    lines = lines.where(there).join(runs, ["batch", "attempt"], "left_semi")
    return lines.join(own, DELIVERY).where("batch >= since").select(*_LINE_COLUMNS)


def take_in_lines(spark: SparkSession, lines: DataFrame, state_dir: str, batch: int, attempt: str) -> tuple[DataFrame, DataFrame]:
    """Store what is new in ``lines`` and return (the new lines, all lines of the deliveries they belong to)."""
    lines = lines.select(*_LINE_COLUMNS)
    known = known_deliveries(spark, state_dir)
    changed = _sized(materialize(fingerprints(lines).join(known, [*DELIVERY, "n_lines", "fingerprint"], "left_anti")))
    begun = materialize(known.join(changed, DELIVERY, "left_semi"))
    new, old, since = lines.join(changed, DELIVERY, "left_semi"), None, F.lit(batch)
    rewritten = begun.select(*DELIVERY).limit(0)
    if not begun.isEmpty():
        old = materialize(stored_lines(spark, state_dir, begun))
        seen = old.select(*DELIVERY, "line_no", _line_hash().alias("hash"))
        fresh = new.withColumn("hash", _line_hash()).join(seen, [*DELIVERY, "line_no", "hash"], "left_anti")
        rewritten = materialize(fresh.join(seen.select(*DELIVERY, "line_no"), [*DELIVERY, "line_no"], "left_semi").select(*DELIVERY).distinct())
        # A file that was written again counts as it came, also where its lines stayed the same.
        new = fresh.drop("hash").join(rewritten, DELIVERY, "left_anti").unionByName(new.join(rewritten, DELIVERY, "left_semi"))
    bucket = F.pmod(F.xxhash64("object_key"), F.lit(FILE_BUCKETS)).cast("int")
    run = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
    # Few files per bucket, while the lines of a large report stay spread.
    placed = new.select("*", *run, bucket.alias("bucket")).hint("rebalance", "bucket")
    placed.write.mode("append").partitionBy("batch", "attempt", "bucket").parquet(f"{state_dir}/lines")
    stored = read_if_there(spark, f"{state_dir}/lines", f"{LINE_SCHEMA}, batch int, attempt string, bucket int")
    new = stored.where((F.col("batch") == batch) & (F.col("attempt") == attempt)).select(*_LINE_COLUMNS)
    whole = new
    if old is not None:
        whole = new.unionByName(old.join(rewritten, DELIVERY, "left_anti").join(new.select(*DELIVERY).distinct(), DELIVERY, "left_semi"))
        kept = begun.join(rewritten, DELIVERY, "left_anti").select(*DELIVERY, "since")
        files = fingerprints(whole).join(kept, DELIVERY, "left").withColumn("since", F.coalesce("since", since))
    else:
        files = changed.withColumn("since", since)
    files.select(*DELIVERY, "n_lines", "fingerprint", bucket.alias("bucket"), "since", *run).write.mode("append").partitionBy("batch", "attempt").parquet(f"{state_dir}/files")
    changed.unpersist()
    return new, whole


def run_ledger_job(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    as_of: dt.date | str,
    days: object = C.DEFAULT_RETENTION_DAYS,
    tag_key: str = DEFAULT_TAG_KEY,
) -> DataFrame:
    """Take every not yet committed line of ``lines`` into the ledger at ``state_dir``.

    Returns the run summary row read back from the committed batch.
    """
    runs = committed_runs(spark, state_dir)
    last = runs.agg(F.max("batch").alias("b"), F.min_by("currency_code", F.when(F.col("currency_code").isNotNull(), F.col("batch"))).alias("c")).first()
    batch = (last["b"] or 0) + 1
    first_currency = last["c"]
    attempt = uuid.uuid4().hex

    def tagged(df: DataFrame) -> DataFrame:
        return df.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt))

    fresh, new_lines = take_in_lines(spark, lines, state_dir, batch, attempt)
    newest = latest = counted = merged = updates = summary = None
    try:
        # Of a file delivered twice in one run, the later delivery is the one to report on.
        newest = _sized(new_lines.groupBy("object_key").agg(F.max("delivered_at").alias("delivered_at")))
        reported = new_lines.join(newest, DELIVERY, "left_semi")
        catalog = C.file_catalog(reported)
        currencies = C.cost_currency(reported)

        tagged(C.cost_scan_rejects(fresh)).write.mode("append").partitionBy("batch", "attempt").parquet(
            f"{state_dir}/rejects"
        )

        # Most deliveries of a long history are replaced by later ones: find those that count before adding up their lines.
        latest = _sized(C.latest_deliveries(new_lines))
        # Kept, so that dates and costs are parsed for these lines only.
        counted = C.lines_of_latest(new_lines.drop("currency_code", "pricing_currency"), latest).persist(StorageLevel.MEMORY_AND_DISK)
        updates = C.delivery_updates(counted).persist(StorageLevel.MEMORY_AND_DISK)
        merged = C.ledger_merge(current_ledger(spark, state_dir), updates).persist(StorageLevel.MEMORY_AND_DISK)
        cutoff = C.retention_cutoff(as_of, days)
        changed = latest.select("report_date").distinct()
        expired = merged.where(F.col("report_date") < F.lit(cutoff)).select("report_date").distinct()
        touched = changed.unionByName(expired).distinct()

        retained = C.ledger_retain(merged, as_of, days)
        # One file per changed date: a date holds aggregated ledger rows, not billing lines.
        rewritten = retained.join(changed, "report_date", "left_semi").select(*_LEDGER_STORE).repartition("report_date")
        tagged(rewritten).write.mode("append").partitionBy("batch", "attempt", "report_date").parquet(
            f"{state_dir}/ledger"
        )
        tagged(touched.select("report_date", (F.col("report_date") >= F.lit(cutoff)).alias("live"))).write.mode(
            "append"
        ).partitionBy("batch", "attempt").parquet(f"{state_dir}/dates")

        summary = C.ledger_run_summary(catalog, currencies, merged, as_of, days)
        summary = summary.withColumn("tags_updated", F.lit(latest.select("tag").distinct().count()).cast("long"))
        if first_currency is not None:
            summary = summary.withColumn("currency_code", F.lit(first_currency))
        summary = summary.persist(StorageLevel.MEMORY_AND_DISK)

        export = C.ledger_export(retained)
        tagged(export).write.mode("append").partitionBy("batch", "attempt").parquet(f"{state_dir}/export")
        tagged(C.ledger_metadata(summary, tag_key, days)).write.mode("append").partitionBy("batch", "attempt").json(
            f"{state_dir}/export_meta"
        )

        # The summary commits the run.
        tagged(summary).write.mode("append").partitionBy("batch", "attempt").parquet(f"{state_dir}/runs")
    finally:
        for kept in (merged, updates, counted, latest, newest, summary):
            if kept is not None:
                kept.unpersist()
    return committed_runs(spark, state_dir).where((F.col("batch") == batch) & (F.col("attempt") == attempt))


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The committed ledger in its public shape."""
    return current_ledger(spark, state_dir).select(*C.LEDGER_COLUMNS)


def run_ledger_job_on_files(
    spark: SparkSession,
    reports_root: str,
    state_dir: str,
    as_of: dt.date | str,
    days: object = C.DEFAULT_RETENTION_DAYS,
    tag_key: str = DEFAULT_TAG_KEY,
) -> DataFrame:
    """The billing job over the report files (plain or gzip CSV) under ``reports_root``, read by
    header name; lines already committed to the ledger are skipped. A file that can't be read is left out and
    listed in the ledger's ``unreadable`` folder; when it arrives whole, it is taken in."""
    lines = read_report_files(spark, reports_root, tag_header=tag_key)
    lines.where("problem is not null").select("object_key", "problem", "delivered_at").write.mode("append").parquet(f"{state_dir}/unreadable")
    return run_ledger_job(spark, lines.where("problem is null"), state_dir, as_of, days, tag_key)


def run_report_intake(
    spark: SparkSession,
    files: DataFrame,
    out_dir: str,
    as_of: dt.date | str,
    days: object = C.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Bring raw report files (object_key, delivered_at, body) into the ledger at ``out_dir``/ledger.

    Returns one row per file: loaded, with its lines and cost, or rejected, with the reason. A file without a valid
    date in its key is not opened. A file that can't be read whole adds nothing. Each file is read once: its lines go to
    ``out_dir``/scan/readable=true, a damaged file's problem to readable=false. Rejected files are listed in
    ``out_dir``/rejects.
    """
    date, undated = C.report_date_of("object_key")
    catalog = files.select("object_key", "delivered_at", date.alias("report_date"), undated.alias("undated"))
    scan = scan_report_files(files.where(undated.isNull()))
    scan.withColumn("readable", F.col("problem").isNull()).write.partitionBy("readable").parquet(f"{out_dir}/scan")
    stored = spark.read.schema(scan.schema.add("readable", "boolean")).parquet(f"{out_dir}/scan")
    lines = stored.where("readable").drop("problem", "readable")
    damaged = stored.where("not readable").select("object_key", "problem")

    run_ledger_job(spark, lines.join(catalog.select("object_key", "delivered_at"), "object_key"), f"{out_dir}/ledger", as_of, days)

    cost = decimal_or_null("unblended_cost")
    sums = lines.groupBy("object_key").agg(
        F.count("*").alias("lines"), F.count_if(cost != 0).alias("cost_lines"), F.sum(cost).cast(MONEY).alias("total_cost")
    )
    reason = F.coalesce("undated", F.when(F.col("problem").isNotNull(), F.lit("unreadable")))
    outcome = (
        catalog.join(damaged, "object_key", "left")
        .join(sums, "object_key", "left")
        .join(C.cost_currency(lines), "object_key", "left")
        .withColumn("reason", reason)
    )
    outcome.where("reason is not null").select("object_key", "reason", "problem", "delivered_at").write.parquet(f"{out_dir}/rejects")
    loaded = F.col("reason").isNull()
    or_zero = lambda c, kind: F.when(loaded, F.coalesce(c, F.lit(0).cast(kind))).alias(c)
    return outcome.select(
        "object_key",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "report_date",
        or_zero("lines", "long"),
        or_zero("cost_lines", "long"),
        or_zero("total_cost", MONEY),
        "currency",
    )
